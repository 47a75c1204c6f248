"""Persistent progress log for streaming micro-batches. Spark retains only the last 100 updates."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tillstream import filesystem
from tillstream.operators.ordered import cumulative_frame

_LAST_EVENT_TIMEOUT_SECONDS = 60

# Subset of the StreamingQueryProgress fields to read from the log.
_PROGRESS_SCHEMA = """
    batchId bigint,
    timestamp timestamp,
    durationMs struct<triggerExecution: bigint>,
    sources array<struct<
        startOffset: string,
        endOffset: string,
        numInputRows: bigint,
        metrics: struct<maxOffsetsBehindLatest: string>>>,
    observedMetrics struct<
        consumed: struct<messages: bigint, lowest: bigint, highest: bigint, newest: bigint>,
        written: struct<rows: bigint>>
"""


def observe_consumed(messages: DataFrame) -> DataFrame:
    """Observe each batch's message count, offset range and latest timestamp without an extra scan."""
    return messages.observe(
        "consumed",
        count("*").alias("messages"),
        F.min("msg_offset").alias("lowest"),
        F.max("msg_offset").alias("highest"),
        F.max(unix_micros("msg_ts")).alias("newest"),
    )


def observe_written(rows: DataFrame) -> DataFrame:
    """Observe each batch's output row count."""
    return rows.observe("written", count("*").alias("rows"))


class _ProgressLogListener(StreamingQueryListener):
    """Writes one JSON progress file per batch of a query run. Callbacks block until `run_id` is set."""

    def __init__(self, spark: SparkSession, log: str):
        self.run_id: Future[str | None] = Future()
        self.has_ended = Event()
        self._session, self._log = spark, log

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        path = f"{self._log}/batch-{progress.batchId}.json"
        is_own_batch = (
            str(progress.runId) == self.run_id.result()
            and "addBatch" in progress.durationMs
        )
        if is_own_batch and not filesystem.exists(self._session, path):
            filesystem.write_text(self._session, path, progress.json + "\n")

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.run_id.result():
            self.has_ended.set()


@contextmanager
def logged(
    spark: SparkSession, log: str, start: Callable[[], StreamingQuery]
) -> Iterator[StreamingQuery]:
    """Start a query and log each completed batch. On exit, stop the query and wait for its final events."""
    filesystem.make_folder(spark, log)
    listener = _ProgressLogListener(spark, log)
    query = None
    spark.streams.addListener(listener)
    try:
        try:
            query = start()
        finally:
            listener.run_id.set_result(query and query.runId)
        yield query
    finally:
        if query:
            query.stop()
            listener.has_ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)
        spark.streams.removeListener(listener)


def read_progress(spark: SparkSession, log: str) -> DataFrame:
    """Read the progress log into a DataFrame with one row per batch.

    `start_position` and `end_position` are source-specific; for Kafka they are per-partition
    offsets. `offsets_behind` is the maximum lag across partitions, which only Kafka reports.
    The offset range and `output_rows` are set only for jobs that observe them, such as the main job.
    """
    source = get("sources", 0)
    consumed = col("observedMetrics.consumed")
    duration = col("durationMs.triggerExecution")
    scanned_rows = aggregate(
        "sources.numInputRows", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    input_rows = coalesce(consumed["messages"], scanned_rows)
    return (
        spark.read.schema(_PROGRESS_SCHEMA)
        .json(log)
        .select(
            col("batchId").alias("batch_id"),
            col("timestamp").alias("started_at"),
            source["startOffset"].alias("start_position"),
            source["endOffset"].alias("end_position"),
            consumed["lowest"].alias("lowest_offset"),
            consumed["highest"].alias("highest_offset"),
            timestamp_micros(consumed["newest"]).alias("newest_message_ts"),
            input_rows.alias("input_rows"),
            col("observedMetrics.written.rows").alias("output_rows"),
            duration.alias("duration_ms"),
            try_divide(input_rows * 1000, duration).alias("rows_per_second"),
            source["metrics"]["maxOffsetsBehindLatest"]
            .try_cast("bigint")
            .alias("offsets_behind"),
        )
    )


def with_backlog(batches: DataFrame, topic_messages: int) -> DataFrame:
    """Add `backlog_rows`, the number of unconsumed messages in the topic after each batch."""
    cumulative_rows = F.sum("input_rows").over(
        cumulative_frame(Window.orderBy("batch_id"))
    )
    return batches.withColumn("backlog_rows", topic_messages - cumulative_rows)
