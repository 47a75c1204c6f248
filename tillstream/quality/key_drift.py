"""Detect schema drift in a topic's JSON keys. A renamed key silently decodes as null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    when,
)

from tillstream.operators.codec import with_json_entries
from tillstream.schema import SPACED, UNDERSCORE, Dialect
from tillstream.sources.tables import SPACED_TOPIC, UNDERSCORE_TOPIC, load_topic


def _deduplicate_entries(entries: Column) -> Column:
    """Keep the last entry for each key. Duplicates are rare, so the filter only runs when there are any."""
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(entries)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def key_usage(messages: DataFrame, expected: Dialect = UNDERSCORE) -> DataFrame:
    """Profile each top-level key: message and null counts, first and last timestamps, and whether it is expected."""
    entries = with_json_entries(messages).select(
        "msg_ts", inline(_deduplicate_entries(col("entries")))
    )
    usage = entries.groupBy(col("key").alias("json_key")).agg(
        count("*").alias("messages"),
        count_if(col("value").isNull()).alias("null_values"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    return usage.withColumn(
        "is_expected", col("json_key").isin(*expected.keys.values())
    )


def payload_key_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the keys in both stored JSON topics with the dialects that their consumers expect."""

    def profile_topic(topic: str, expected: Dialect) -> DataFrame:
        usage = key_usage(load_topic(sf_dir, topic).read(spark), expected)
        return usage.select(lit(topic).alias("topic"), "*")

    return profile_topic(UNDERSCORE_TOPIC, UNDERSCORE).union(
        profile_topic(SPACED_TOPIC, SPACED)
    )
