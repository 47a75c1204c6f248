"""Publish CSV exports and stored tables as JSON messages with no message key."""

from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_values,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tillstream import filesystem
from tillstream.functions.text import csv_fields
from tillstream.layouts import Layout
from tillstream.operators.codec import decode_json, encode_json
from tillstream.plans.scratch import scratch_path
from tillstream.plans.shaping import with_columns_evaluated_once
from tillstream.schema import DIALECTS, FIELDS, MESSAGE_COLUMNS, Dialect
from tillstream.sinks.files import append_rows
from tillstream.sources.files import (
    is_data_line,
    last_position,
    read_folder,
    read_headers,
)
from tillstream.sources.tables import load_lines, load_transactions
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import create_empty_topic

# Message headers that trace a message back to its source file and line.
_LINEAGE_COLUMNS = ("file_id", "line_no")
_SENT_COLUMNS = {name: MESSAGE_COLUMNS[name] for name in ("msg_value", "msg_headers")}
DEAD_LETTER_LAYOUT = Layout(_SENT_COLUMNS | {"error": "string"}, "parquet")


class DeliveryError(RuntimeError):
    """Raised when some messages could not be delivered to the topic."""


class DeliveryStats(NamedTuple):
    """Counts of delivered and rejected messages."""

    sent: int
    failed: int

    def __str__(self) -> str:
        return f"{self.sent} messages sent, {self.failed} messages failed"


def deliver(
    payloads: DataFrame, topic: Topic, undelivered: str | None = None
) -> DeliveryStats:
    """Send each `msg_value` to the topic and block until delivery completes.

    Each task waits for its deliveries and is retried if one fails, but retries cannot fix oversized
    messages. If `undelivered` specifies a dead-letter directory, they are written there in full, with
    their headers and an `error` column, and the remaining messages are sent.
    """
    if "msg_headers" not in payloads.columns:
        payloads = payloads.withColumn(
            "msg_headers", lit(None).cast(MESSAGE_COLUMNS["msg_headers"])
        )
    payload_bytes = octet_length("msg_value")
    observation = Observation()
    is_rejected = (payload_bytes > topic.max_message_bytes).eqNullSafe(True) & lit(
        bool(undelivered)
    )
    observed = payloads.observe(
        observation,
        count_if(~is_rejected).alias("sent"),
        count_if(is_rejected).alias("failed"),
    )
    try:
        topic.send(observed.filter(~is_rejected))
    except (Py4JJavaError, PySparkException) as error:
        raise DeliveryError(f"could not deliver all messages to {topic}") from error
    stats = DeliveryStats(**observation.get)
    if stats.failed:
        error = format_string(
            f"%d bytes exceed the limit of {topic.max_message_bytes}", payload_bytes
        )
        append_rows(
            payloads.filter(is_rejected).withColumn("error", error),
            undelivered,
            DEAD_LETTER_LAYOUT,
        )
    return stats


def publish(
    payloads: DataFrame, topic: Topic, undelivered: str | None = None
) -> DeliveryStats:
    """Send the payloads with `deliver`, then raise `DeliveryError` if any were rejected."""
    stats = deliver(payloads, topic, undelivered)
    if stats.failed:
        raise DeliveryError(
            f"{stats}, as they are too large for {topic}; see {undelivered}"
        )
    return stats


def publish_table(
    transactions: DataFrame,
    topic: Topic,
    dialect: Dialect,
    undelivered: str | None = None,
) -> DeliveryStats:
    """Publish each row as JSON, using the key dialect that the topic's consumers expect."""
    return publish(encode_json(transactions, dialect), topic, undelivered)


def build_export_payloads(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Build one JSON payload per non-empty data line, using its file's header for the field names.

    Blank values stay empty, missing trailing values become null and extra values are dropped.
    For duplicate header names, the last value is used.
    """
    keys = array_distinct("field_names")
    header_lookup = with_columns_evaluated_once(
        headers, keys=keys, positions=transform(keys, last_position)
    )
    records = lines.filter(is_data_line()).join(header_lookup, "file_id")
    parsed = with_columns_evaluated_once(records, fields=csv_fields(col("line_text")))

    values = transform("positions", lambda position: get("fields", position))
    lineage_headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _LINEAGE_COLUMNS
    ]
    return parsed.select(
        to_json(map_from_arrays("keys", values)).cast("binary").alias("msg_value"),
        array(*lineage_headers).alias("msg_headers"),
    )


def publish_exports(
    lines: DataFrame, topic: Topic, undelivered: str | None = None
) -> DeliveryStats:
    """Publish every export record, without deduplicating lines or files."""
    return publish(
        build_export_payloads(lines, read_headers(lines)), topic, undelivered
    )


def _lineage_from_headers() -> list[Column]:
    """Extract the source `file_id` and `line_no` columns from the message headers."""
    values = col("msg_headers")["value"].cast("array<string>")
    return [
        values[index].cast("bigint").alias(name)
        for index, name in enumerate(_LINEAGE_COLUMNS)
    ]


def publish_delivery_report(
    spark: SparkSession, sf_dir: str, max_message_bytes: int = 1000
) -> DataFrame:
    """Publish the stored exports with a message size limit and summarize deliveries and failures per file."""
    lines = load_lines(spark, sf_dir, "export_lines")
    dead_letter_path = scratch_path(spark, "undelivered")
    headers = read_headers(lines)
    topic = replace(create_empty_topic(spark), max_message_bytes=max_message_bytes)
    filesystem.make_folder(spark, dead_letter_path)
    deliver(build_export_payloads(lines, headers), topic, dead_letter_path)

    delivered = (
        topic.read(spark)
        .select(*_lineage_from_headers())
        .groupBy("file_id")
        .agg(count("*").alias("delivered"))
    )
    rejected = (
        read_folder(spark, dead_letter_path, DEAD_LETTER_LAYOUT)
        .select(*_lineage_from_headers())
        .groupBy("file_id")
    )
    failed = rejected.agg(
        count("*").alias("failed"),
        sort_array(collect_list("line_no")).alias("failed_lines"),
    )
    file_stats = (
        headers.join(delivered, "file_id", "left")
        .join(failed, "file_id", "left")
        .fillna(0)
    )
    record_count = (col("delivered") + col("failed")).alias("records")
    failed_lines = coalesce("failed_lines", array()).alias("failed_lines")
    return file_stats.select(
        "file_id", record_count, "delivered", "failed", failed_lines
    )


def publish_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the stored exports and return each message with its source line, field names and values."""
    lines = load_lines(spark, sf_dir, "export_lines")
    headers = read_headers(lines)
    topic = create_empty_topic(spark)
    publish(build_export_payloads(lines, headers), topic)

    messages = topic.read(spark).select(
        *_lineage_from_headers(), col("msg_value").cast("string").alias("payload")
    )
    parsed = with_columns_evaluated_once(
        messages, sent=from_json("payload", "map<string, string>")
    ).join(headers, "file_id")
    payload_map = col("sent")
    field_names = col("field_names")
    positional_values = when(
        size(payload_map) == size(field_names), map_values(payload_map)
    )
    field_values = positional_values.otherwise(
        transform(field_names, lambda name: payload_map[name])
    )
    return parsed.select(
        *_LINEAGE_COLUMNS, field_names, field_values.alias("field_values"), "payload"
    )


def publish_table_in_dialect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the source table once per dialect and return every message with its decoded fields."""

    def publish_and_decode(dialect: Dialect) -> DataFrame:
        topic = create_empty_topic(spark)
        publish_table(load_transactions(spark, sf_dir), topic, dialect)
        payload = col("msg_value").cast("string").alias("payload")
        decoded = decode_json(topic.read(spark), dialect=dialect)
        return decoded.select(lit(dialect.name).alias("dialect"), payload, *FIELDS)

    return reduce(DataFrame.union, map(publish_and_decode, DIALECTS.values()))
