"""Merge all wire formats into one transaction table, so messages with alternative key names are not lost."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.layouts import Layout
from tillstream.operators.codec import split_on_commas, with_json_record
from tillstream.plans.shaping import with_columns_evaluated_once
from tillstream.schema import (
    FIELDS,
    POSITION_KEYS,
    POSITION_COLUMNS,
    SPACED,
    UNDERSCORE,
    text_columns,
)
from tillstream.sources.files import read_folder
from tillstream.sources.tables import (
    DELIMITED_TOPIC,
    SPACED_TOPIC,
    UNDERSCORE_TOPIC,
    load_topic,
)
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import create_run_paths
from tillstream.streaming.writers import DEFAULT_TRIGGER, AVAILABLE_NOW, append_stream

ACCEPTED = "accepted"
REJECTED = "rejected"
UNIFIED_LAYOUT = Layout(
    POSITION_COLUMNS
    | text_columns(["topic", *FIELDS, "outcome"])
    | {"msg_value": "binary"},
    "parquet",
    folders=("outcome",),
)

# Some producers use this key for the fraud flag, in either JSON dialect.
_FALLBACK_FRAUD_KEY = "IsFraud"


def _keys_by_preference(field: str) -> list[str]:
    fallback = [_FALLBACK_FRAUD_KEY] if field == "is_fraud" else []
    return list(dict.fromkeys([UNDERSCORE.keys[field], SPACED.keys[field], *fallback]))


def _parse_json_messages(messages: DataFrame) -> DataFrame:
    """Parse JSON messages, accepting any object and coalescing each field's candidate keys in order."""
    keys_by_field = {field: _keys_by_preference(field) for field in FIELDS}
    all_keys = [key for keys in keys_by_field.values() for key in keys]
    record = col("record")
    fields = {
        field: coalesce(*(record[key] for key in keys))
        for field, keys in keys_by_field.items()
    }
    return with_json_record(messages, all_keys).withColumns(
        {**fields, "is_accepted": record.isNotNull()}
    )


def _parse_delimited_messages(messages: DataFrame) -> DataFrame:
    """Parse comma-separated messages, requiring exactly 15 fields since an embedded comma shifts the columns."""
    fields = {field: get("pieces", index) for index, field in enumerate(FIELDS)}
    split_df = with_columns_evaluated_once(
        messages, pieces=split_on_commas(col("msg_value"))
    )
    return split_df.withColumns(
        {**fields, "is_accepted": size("pieces").eqNullSafe(len(FIELDS))}
    )


def _to_unified_schema(parsed_df: DataFrame, topic: str) -> DataFrame:
    """Select the parsed fields for accepted messages and the raw payload for rejected ones."""
    is_accepted = col("is_accepted")
    return parsed_df.select(
        lit(topic).alias("topic"),
        *POSITION_KEYS,
        *(when(is_accepted, col(field)).alias(field) for field in FIELDS),
        when(is_accepted, ACCEPTED).otherwise(REJECTED).alias("outcome"),
        when(~is_accepted, col("msg_value")).alias("msg_value"),
    )


def start_unify(
    spark: SparkSession,
    json_sources: Mapping[str, Topic],
    delimited_sources: Mapping[str, Topic],
    output: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Stream named JSON and comma-separated topics into one table, with a partition for rejected messages."""
    streams = [
        _to_unified_schema(parse(source.stream(spark, checkpoint)), name)
        for parse, sources in (
            (_parse_json_messages, json_sources),
            (_parse_delimited_messages, delimited_sources),
        )
        for name, source in sources.items()
    ]
    return append_stream(
        reduce(DataFrame.union, streams), output, UNIFIED_LAYOUT, checkpoint, trigger
    )


def unify_message_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the three stored topics and read the accepted transactions back."""
    json_sources = {
        name: load_topic(sf_dir, name) for name in (UNDERSCORE_TOPIC, SPACED_TOPIC)
    }
    delimited_sources = {DELIMITED_TOPIC: load_topic(sf_dir, DELIMITED_TOPIC)}
    paths = create_run_paths(spark)
    start_unify(
        spark, json_sources, delimited_sources, *paths, trigger=AVAILABLE_NOW
    ).awaitTermination()
    accepted_df = read_folder(spark, paths.output, UNIFIED_LAYOUT).filter(
        col("outcome") == ACCEPTED
    )
    return accepted_df.select("topic", *POSITION_KEYS, *FIELDS)
