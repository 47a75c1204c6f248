"""Serialize and deserialize transaction payloads. All functions support batch and streaming DataFrames."""

import secrets
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tillstream.functions.text import decode_utf8
from tillstream.plans.shaping import with_columns_evaluated_once
from tillstream.schema import FIELDS, UNDERSCORE, Dialect, ddl, text_columns

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Random token that a producer cannot predict.
_SENTINEL = f"x{secrets.token_hex(8)}"

# The parser normalizes these unquoted numbers (12.50 becomes 12.5), so they are parsed as sentinel-wrapped strings.
_BARE_NUMBER_PREFILTER = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"
_BARE_NUMBER = r"(?:-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|-0)(?=\s*[,\]}])"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_BARE_NUMBER = rf'\G((?:{_JSON_STRING}|[^":,\[]++|[:,\[](?!\s*{_BARE_NUMBER}))*+[:,\[]\s*)({_BARE_NUMBER})'


def encode_json(transactions: DataFrame, dialect: Dialect) -> DataFrame:
    """Serialize each transaction to `msg_value`, a UTF-8 JSON object with all 15 keys of the dialect."""
    record = struct(*(col(field).alias(key) for field, key in dialect.keys.items()))
    payload = to_json(record, {"ignoreNullFields": "false"})
    return transactions.select(payload.cast("binary").alias("msg_value"))


def _parse_single_object(messages: DataFrame, object_type: str) -> DataFrame:
    """Parse the payload into `record`, which is null unless the payload is exactly one JSON object.

    `from_json` ignores trailing content after the first object. To detect it, the payload is parsed
    as the first element of an array whose second element is a sentinel object. The parser only
    reaches the sentinel if the payload is well formed, and a payload cannot forge it.
    """
    payload = col("msg_value").cast("string")
    quoted = regexp_replace(
        payload, _UP_TO_BARE_NUMBER, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    text = when(payload.rlike(_BARE_NUMBER_PREFILTER), quoted).otherwise(payload)
    pair = from_json(
        concat(lit("["), text, lit(f',{{"{_SENTINEL}":""}}]')),
        f"array<{object_type}>",
        _STRICT_JSON,
    )
    record = when(
        (size("pair") == 2) & get("pair", 1)[_SENTINEL].isNotNull(), get("pair", 0)
    )
    return with_columns_evaluated_once(messages, pair=pair).select(
        *messages.columns, record.alias("record")
    )


def _struct_ddl(keys: Sequence[str]) -> str:
    return f"struct<{ddl(text_columns([*keys, _SENTINEL]))}>"


def _restore_number_literals(value: Column) -> Column:
    """Strip the sentinels from a parsed value to restore its original number literals."""
    return when(
        value.contains(_SENTINEL),
        regexp_replace(value, f'"?{_SENTINEL}(.*?){_SENTINEL}"?', "$1"),
    ).otherwise(value)


def with_json_record(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `record`, a struct of the payload's values for `keys`, or null if the payload is not a JSON object."""
    parsed = _parse_single_object(messages, _struct_ddl(keys))
    record = col("record")
    values = struct(*(_restore_number_literals(record[key]).alias(key) for key in keys))
    return parsed.withColumn("record", when(record.isNotNull(), values))


def with_json_entries(messages: DataFrame) -> DataFrame:
    """Add `entries`, the payload's key-value pairs in order, including duplicate keys; null if it is malformed."""
    entries = transform(
        map_entries("record"),
        lambda entry: entry.withField("value", _restore_number_literals(entry.value)),
    )
    return _parse_single_object(messages, "map<string, string>").select(
        *messages.columns, entries.alias("entries")
    )


def decode_json(
    messages: DataFrame, fields: Sequence[str] = FIELDS, dialect: Dialect = UNDERSCORE
) -> DataFrame:
    """Add the requested payload fields as string columns, plus an `is_readable` flag.

    Keys must match exactly, and a duplicate key takes its last value. A field is null if its key is
    missing or the payload is not a single JSON object. The dialect declares all 15 fields;
    requesting a subset lets the parser skip the rest.
    """
    keys = [dialect.keys[field] for field in fields]
    parsed = _parse_single_object(messages, _struct_ddl(keys))
    record = col("record")
    values = (
        _restore_number_literals(record[key]).alias(field)
        for field, key in zip(fields, keys)
    )
    return parsed.select(
        *messages.columns, *values, record.isNotNull().alias("is_readable")
    )


def may_contain_word(word: str) -> Column:
    """Build a predicate that is false only if no JSON string in the payload can equal this plain word.

    A substring search is much cheaper than parsing, so use this to prefilter ahead of a selective filter.
    """
    payload = col("msg_value").cast("string")
    escape_prefixes = sorted({f"\\u{ord(char) // 16:03x}" for char in word})
    return reduce(
        or_, (payload.contains(substring) for substring in (word, *escape_prefixes))
    )


def split_on_commas(payload: Column) -> Column:
    """Split the payload on commas, even quoted ones. Any extra fields remain in a sixteenth element."""
    return split(decode_utf8(payload), ",", len(FIELDS) + 1)


def decode_delimited(messages: DataFrame) -> DataFrame:
    """Add the 15 fields of comma-separated payloads by position, dropping messages with too few fields."""
    tokenized = with_columns_evaluated_once(
        messages, pieces=split_on_commas(col("msg_value"))
    )
    fields = {field: get("pieces", index) for index, field in enumerate(FIELDS)}
    return (
        tokenized.filter(size("pieces") >= len(FIELDS))
        .withColumns(fields)
        .drop("pieces")
    )
