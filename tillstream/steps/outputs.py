"""Round trips through each sink in isolation: write unfiltered rows and read them back."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.text import decode_utf8
from tillstream.jobs.publish import publish_table
from tillstream.layouts import MESSAGES, VERBATIM_CSV, Layout
from tillstream.operators.codec import decode_json
from tillstream.operators.filters import drop_fraud, keep_fraud
from tillstream.operators.projections import to_merchant_extract
from tillstream.plans.scratch import scratch_path
from tillstream.plans.shaping import AUTO, FileCount
from tillstream.schema import FIELDS, POSITION_KEYS, UNDERSCORE, text_columns
from tillstream.sinks.console import preview
from tillstream.sinks.database import create_scratch_table
from tillstream.sinks.files import append_rows
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_topic, load_transactions
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import (
    drain,
    create_empty_topic,
    replay_and_stop,
    create_run_paths,
    split_by_time,
)
from tillstream.streaming.writers import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW,
    append_stream,
    append_stream_by_batch,
)

_SINGLE_FILE_BYTES = 128 << 20
_CSV_WITH_HEADER = Layout(text_columns(FIELDS), header=True, titles=UNDERSCORE.keys)
_VERBATIM_CSV = Layout(text_columns(FIELDS), options=VERBATIM_CSV)


def _start_copy(
    spark: SparkSession, source: Topic, output: str, checkpoint: str, trigger: str
) -> StreamingQuery:
    return append_stream(
        source.stream(spark, checkpoint), output, MESSAGES, checkpoint, trigger
    )


def _read_copy(spark: SparkSession, output: str) -> DataFrame:
    payload = decode_utf8(col("msg_value")).alias("payload")
    return read_folder(spark, output, MESSAGES).select(
        *POSITION_KEYS, "msg_ts", payload
    )


def streamed_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume the stored topic as a stream and return the messages received."""
    return _read_copy(spark, drain(_start_copy, spark, load_topic(sf_dir)))


def messages_appended_live(
    spark: SparkSession, sf_dir: str, trigger: str = DEFAULT_TRIGGER
) -> DataFrame:
    """Replay the stored messages into a running stream and return its output, with each message exactly once."""
    topic = create_empty_topic(spark)
    run_paths = create_run_paths(spark)
    batches = split_by_time(load_topic(sf_dir).read(spark), 2)
    replay_and_stop(_start_copy(spark, topic, *run_paths, trigger), topic, batches)
    return _read_copy(spark, run_paths.output)


def messages_appended_on_a_timer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `messages_appended_live` with a processing-time trigger, which changes batching but not the rows."""
    return messages_appended_live(spark, sf_dir, trigger="200 milliseconds")


def _round_trip_csv_stream(
    spark: SparkSession, topic: Topic, layout: Layout, files: FileCount | None = None
) -> DataFrame:
    output, checkpoint = create_run_paths(spark)
    decoded = decode_json(topic.stream(spark, checkpoint))
    append_stream(
        decoded, output, layout, checkpoint, AVAILABLE_NOW, files
    ).awaitTermination()
    return read_folder(spark, output, layout)


def through_csv_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip decoded messages through a streaming CSV sink, which trims strings and turns empty ones into null."""
    return _round_trip_csv_stream(spark, load_topic(sf_dir), _CSV_WITH_HEADER)


def through_partitioned_csv_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip decoded messages through a streaming CSV sink partitioned by year and month."""
    return _round_trip_csv_stream(
        spark,
        load_topic(sf_dir),
        _CSV_WITH_HEADER.partitioned_by("txn_year", "txn_month"),
        AUTO,
    )


def through_single_file_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip decoded messages through a streaming CSV sink that writes one file per micro-batch.

    A single task writes each file, so batches are kept small.
    """
    topic = replace(load_topic(sf_dir), max_bytes_per_batch=_SINGLE_FILE_BYTES)
    return _round_trip_csv_stream(spark, topic, _CSV_WITH_HEADER, files=1)


def through_batch_handler(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip decoded messages through a handler that writes each micro-batch as untrimmed CSV."""
    output, checkpoint = create_run_paths(spark)
    decoded = decode_json(load_topic(sf_dir).stream(spark, checkpoint))
    append_stream_by_batch(
        decoded, output, _VERBATIM_CSV, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    return read_folder(spark, output, _VERBATIM_CSV)


def through_csv_appends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append fraudulent transactions, then the rest, to one headerless CSV directory and read it back."""
    transactions = load_transactions(spark, sf_dir)
    output = scratch_path(spark, "appended")
    append_rows(keep_fraud(transactions), output, _VERBATIM_CSV)
    append_rows(drop_fraud(transactions), output, _VERBATIM_CSV)
    return read_folder(spark, output, _VERBATIM_CSV)


def through_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the transactions to a topic, then read them back and decode them."""
    topic = create_empty_topic(spark)
    publish_table(load_transactions(spark, sf_dir), topic, UNDERSCORE)
    return decode_json(topic.read(spark)).select(*FIELDS)


def through_database(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the transactions through a database, overwriting a table with different rows and schema."""
    transactions = load_transactions(spark, sf_dir)
    table = create_scratch_table(spark)
    table.replace(to_merchant_extract(keep_fraud(transactions)))
    table.replace(transactions)
    return table.read(spark)


def first_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print and return the first 20 transactions, ordered by all fields."""
    return preview(load_transactions(spark, sf_dir), order=FIELDS)
