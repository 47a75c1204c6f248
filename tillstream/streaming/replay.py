"""Replay stored messages through streaming jobs, writing output to the shared scratch directory."""

from collections.abc import Callable, Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillstream import filesystem
from tillstream.plans.scratch import scratch_path
from tillstream.plans.shaping import join_lookup
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.writers import AVAILABLE_NOW


class RunPaths(NamedTuple):
    """Output and checkpoint paths for one run of a streaming job."""

    output: str
    checkpoint: str


def create_run_paths(spark: SparkSession) -> RunPaths:
    """Return output and checkpoint paths under a new scratch directory."""
    path = scratch_path(spark, "stream")
    return RunPaths(f"{path}/output", f"{path}/checkpoint")


def drain(
    start_job: Callable[..., StreamingQuery], spark: SparkSession, source, **job_kwargs
) -> str:
    """Run a job over all available source data and return its output path."""
    paths = create_run_paths(spark)
    start_job(
        spark, source, *paths, trigger=AVAILABLE_NOW, **job_kwargs
    ).awaitTermination()
    return paths.output


def create_empty_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in a new scratch directory."""
    path = scratch_path(spark, "topic")
    filesystem.make_folder(spark, path)
    return FolderTopic(path)


def split_by_time(messages: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split messages into `num_splits` contiguous `msg_ts` ranges that cover the whole input."""
    ts_micros = unix_micros("msg_ts")
    min_ts, max_ts = (
        bound or 0 for bound in messages.agg(F.min(ts_micros), F.max(ts_micros)).first()
    )
    split_points = [
        min_ts + (max_ts + 1 - min_ts) * index // num_splits
        for index in range(num_splits + 1)
    ]
    bounds = [timestamp_micros(lit(point)) for point in split_points]
    return [
        messages.filter((col("msg_ts") >= start) & (col("msg_ts") < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def split_at_offsets(
    messages: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split each partition after its highest offset sent before `cutoff`. Return (backlog, remainder)."""
    before_cutoff = messages.filter(col("msg_ts") < lit(cutoff))
    end_offsets = before_cutoff.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("backlog_end")
    )
    joined = join_lookup(messages, end_offsets, ["msg_partition"], "left")
    in_backlog = (col("msg_offset") <= col("backlog_end")).eqNullSafe(True)
    return joined.filter(in_backlog), joined.filter(~in_backlog)


def process_all_available(*queries: StreamingQuery) -> None:
    """Block until the running queries have processed all available messages in their topics."""
    # Call twice: the first call may return on a poll that listed the topic before the latest append.
    for query in queries * 2:
        query.processAllAvailable()


def replay_and_stop(
    query: StreamingQuery, topic: FolderTopic, chunks: Iterable[DataFrame]
) -> None:
    """Append each chunk to the topic and process it in its own micro-batches, then stop the query."""
    try:
        for messages in chunks:
            topic.append(messages)
            process_all_available(query)
    finally:
        query.stop()
