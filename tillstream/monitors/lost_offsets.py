"""Consume a topic with data loss and report the missing offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, shiftright
from pyspark.sql.streaming import StreamingQuery

from tillstream.layouts import MESSAGES
from tillstream.operators.ordered import BLOCK, merge_spans, with_previous
from tillstream.sinks.files import append_batch
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_topic
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.history import History
from tillstream.streaming.replay import drain
from tillstream.streaming.writers import (
    DEFAULT_TRIGGER,
    for_each_batch,
    require_matching_checkpoint,
)

# Sort offsets in blocks of 2^18 to spread a hot topic partition across many tasks.
_BLOCK_BITS = 18
_RANGES_SCHEMA = f"msg_partition bigint, {BLOCK} bigint, first bigint, last bigint, first_ts timestamp"


class MissingOffsetsError(RuntimeError):
    """Raised when offsets are missing from the topic and `tolerate_loss` is false."""


def _to_offset_ranges(messages: DataFrame) -> DataFrame:
    """Convert each message to a single-offset range."""
    offset = col("msg_offset")
    return messages.select(
        "msg_partition",
        shiftright(offset, _BLOCK_BITS).alias(BLOCK),
        offset.alias("first"),
        offset.alias("last"),
        col("msg_ts").alias("first_ts"),
    )


def _merge_contiguous_ranges(ranges: DataFrame) -> DataFrame:
    """Merge contiguous `first`..`last` offset ranges within each partition and block."""
    return merge_spans(
        ranges, ["msg_partition", BLOCK], 1, first_ts=min_by("first_ts", "first")
    )


def _consumed_ranges(spark: SparkSession, output: str) -> History:
    return History(
        spark,
        f"{output}/ranges",
        _RANGES_SCHEMA,
        "msg_partition",
        _merge_contiguous_ranges,
    )


def find_offset_gaps(ranges: DataFrame) -> DataFrame:
    """Find gaps between each partition's offset ranges. Offsets before the first range do not count as a gap."""
    lagged = with_previous(ranges, ["msg_partition"], "last", "previous_last")
    missing_count = col("first") - col("previous_last") - 1
    return lagged.filter(missing_count > 0).select(
        "msg_partition",
        (col("previous_last") + 1).alias("first_missing"),
        (col("first") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        col("first_ts").alias("resumed_at"),
    )


def start_offset_audit(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    start: str = EARLIEST,
    tolerate_loss: bool = True,
) -> StreamingQuery:
    """Start a query that copies all available messages and tracks missing offsets.

    If `tolerate_loss` is false, a batch that reveals a gap fails the query before its messages are copied.
    """
    messages_path = f"{output}/messages"
    require_matching_checkpoint(spark, f"{output}/ranges", checkpoint)
    ranges = _consumed_ranges(spark, output)

    def audit_and_copy(batch: DataFrame, batch_id: int) -> None:
        ranges.add(_to_offset_ranges(batch), batch_id)
        if not tolerate_loss and (gap := read_gaps(spark, output).first()):
            raise MissingOffsetsError(
                f"partition {gap.msg_partition} lacks offsets {gap.first_missing} to {gap.last_missing}"
            )
        append_batch(batch, batch_id, messages_path, MESSAGES)

    messages = source.stream(spark, checkpoint, start, tolerate_loss)
    return for_each_batch(messages, audit_and_copy, checkpoint, trigger)


def read_gaps(spark: SparkSession, output: str) -> DataFrame:
    """Return the gaps in the offsets consumed so far."""
    return find_offset_gaps(
        _merge_contiguous_ranges(_consumed_ranges(spark, output).read())
    )


def read_consumed_messages(spark: SparkSession, output: str) -> DataFrame:
    """Return the messages consumed so far."""
    return read_folder(spark, f"{output}/messages", MESSAGES)


def stream_past_lost_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages and return the missing offset ranges."""
    return read_gaps(spark, drain(start_offset_audit, spark, load_topic(sf_dir)))


def surviving_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages, tolerating gaps, and return each message's partition, offset and timestamp."""
    consumed = read_consumed_messages(
        spark, drain(start_offset_audit, spark, load_topic(sf_dir))
    )
    return consumed.select("msg_partition", "msg_offset", "msg_ts")
