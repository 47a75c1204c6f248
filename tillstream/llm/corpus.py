"""Document normalization and text column functions shared by all corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per ID, preserving all columns.

    Rows with a null ID are dropped. For duplicate IDs, the row with the maximum `content_column` is
    kept. IDs are counted first to avoid shuffling the full table when there are no duplicates.
    """
    valid_df = df.filter(isnotnull(id_column))
    if not valid_df.groupBy(id_column).count().filter(col("count") > 1).count():
        return valid_df
    max_row = max_by(struct(*map(column_named, df.columns)), struct(content_column))
    return valid_df.groupBy(id_column).agg(max_row.alias("chosen")).select("chosen.*")


def join_by_id(docs: DataFrame, results_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to per-document results, which grow with the corpus and so are never broadcast."""
    return docs.join(results_df.hint("merge"), "doc_id", how)


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return one row per `doc_id` not in `excluded_df`, preserving the column order of `docs`."""
    remaining_df = join_by_id(
        deduplicate_by_id(docs), excluded_df.select("doc_id"), "left_anti"
    )
    return remaining_df.select(*map(column_named, docs.columns))


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized, non-null `text` for every row."""
    return docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def select_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized, non-null `text`, deduplicated by ID."""
    return select_texts(deduplicate_by_id(docs.select("doc_id", "text")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def alphanumeric_words(text: Column, extra_separators: str = "") -> Column:
    """Split text into words on non-alphanumeric ASCII and the regex character class `extra_separators`."""
    # Java regex uses a lookup table for individually listed characters, which is several times faster than ranges.
    separators = "".join(
        rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
    )
    return array_remove(split(text, f"[{separators}{extra_separators}]+"), "")


def fingerprint(value: Column) -> list[Column]:
    """Return a 128-bit hash (`hash_high`, `hash_low`) to shuffle in place of the full value."""
    return [
        xxhash64(lit(seed), value).alias(name)
        for seed, name in enumerate(("hash_high", "hash_low"))
    ]


def indices(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding re-evaluation for each array element."""
    return transform(array(value), lambda x: func(x))[0]
