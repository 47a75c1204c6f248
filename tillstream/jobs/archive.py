"""Archive raw payloads as text lines, so data can be backfilled after topic retention expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.streaming import StreamingQuery

from tillstream import filesystem
from tillstream.layouts import ARCHIVE, MANIFEST
from tillstream.operators.filters import keep_payloads
from tillstream.sinks.files import COMMITTED_BATCHES
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_topic
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.replay import drain
from tillstream.streaming.writers import (
    DEFAULT_TRIGGER,
    append_stream,
    append_stream_by_batch,
)


def archive_lines(messages: DataFrame) -> DataFrame:
    """Select the payload as a `line_text` string column for archiving."""
    return messages.select(col("msg_value").cast("string").alias("line_text"))


def start_archive(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    start: str = EARLIEST,
    echo: bool = False,
) -> StreamingQuery:
    """Append every payload to text files, byte for byte and followed by a line feed.

    With `echo`, each payload is also printed after it is written. This uses one directory per micro-batch
    instead of Spark's manifest, so later runs can only use `echo` if the archive was created with it.
    """
    if echo and filesystem.exists(spark, f"{output}/{MANIFEST}"):
        raise ValueError(f"{output} was begun without echo")
    lines = archive_lines(keep_payloads(source.stream(spark, checkpoint, start)))
    if echo or filesystem.exists(spark, f"{output}/{COMMITTED_BATCHES}"):
        return append_stream_by_batch(
            lines, output, ARCHIVE, checkpoint, trigger, echo=echo
        )
    return append_stream(lines, output, ARCHIVE, checkpoint, trigger)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archive's committed lines, replacing invalid UTF-8 with U+FFFD."""
    return read_folder(spark, archive_path, ARCHIVE).withColumn(
        "line_text", make_valid_utf8("line_text")
    )


def archive_raw_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the stored messages and read the lines back."""
    return read_archive(spark, drain(start_archive, spark, load_topic(sf_dir)))
