"""Column expressions for strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

_PADDING_CHARS = "".join(map(chr, range(0x21)))

# Matches one CSV field and its trailing comma. Possessive quantifiers avoid a stack overflow on long values.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def non_empty(*names: str) -> Column:
    """Return a predicate that is true when all named columns are non-null and non-empty."""
    condition = col(names[0]) != ""
    for name in names[1:]:
        condition &= col(name) != ""
    return condition


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def trim_padding(text: Column) -> Column:
    """Strip spaces and control characters from both ends, as Spark's CSV writer does."""
    return btrim(text, lit(_PADDING_CHARS))


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to upper case, leaving other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def parse_error_list(errors: Column) -> Column:
    """Split a comma-separated error list into an array of distinct, trimmed, non-empty values."""
    return array_distinct(array_remove(split(trim(null_to_empty(errors)), " *, *"), ""))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def csv_fields(record: Column) -> Column:
    """Split a CSV record into an array of fields, unescaping doubled quotes.

    Unlike `from_csv`, this needs no fixed column count and distinguishes empty fields from missing ones.
    An empty record has no fields.
    """

    def unquote(value: Column) -> Column:
        unquoted = value.substr(lit(2), length(value) - 2)
        is_quoted = value.startswith('"') & value.endswith('"') & (value != '"')
        return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(value)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return (
        when(record == "", array().cast("array<string>"))
        .when(record.contains('"'), transform(raw_fields, unquote))
        .otherwise(split(record, ","))
    )
