"""Variant of the main job for topics that may be deleted and recreated.

After a reset, the checkpointed offsets point past the end of the new topic, and a consumer that just
ignores this skips the first messages. A new checkpoint with the old output skips whole batches instead.
Each topic generation therefore gets its own checkpoint and report partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tillstream import filesystem
from tillstream.jobs.clean import REPORT_INTERVAL, clean_messages
from tillstream.layouts import REPORT
from tillstream.schema import DEFAULT_RATE, POSITION_KEYS
from tillstream.sinks.files import COMMITTED_BATCHES, append_batch
from tillstream.sinks.folders import VersionedFolder
from tillstream.sources.files import read_folder
from tillstream.sources.tables import RECREATED_TOPIC, UNDERSCORE_TOPIC, load_topic
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import create_run_paths
from tillstream.streaming.writers import (
    AVAILABLE_NOW,
    for_each_batch,
    require_matching_checkpoint,
)

GENERATION_COLUMN = "topic_life"

# Uniquely identifies a message: a recreated topic reuses offsets, but with different timestamps.
_MESSAGE_ID_COLUMNS = [*POSITION_KEYS, "msg_ts"]


def _bookmarks(spark: SparkSession, gen_checkpoint: str) -> VersionedFolder:
    """Return the bookmark store, which records the last message consumed per partition after each batch."""
    return VersionedFolder(spark, f"{gen_checkpoint}/bookmarks")


def detect_topic_generation(spark: SparkSession, source: Topic, checkpoint: str) -> int:
    """Return the topic's current generation number, starting at 1.

    The latest generation continues if the topic still contains any of its bookmarked messages.
    Otherwise, every message in the topic is unread, whether the topic was recreated or its messages
    just expired, and even if its offsets have already passed the old ones. This check does not read
    messages older than the earliest bookmark.
    """
    generations = VersionedFolder(spark, checkpoint)
    generation = max(generations.numbers(), default=1)
    bookmarks_path = _bookmarks(spark, generations.path_of(generation)).latest()
    if bookmarks_path is None:
        return generation
    bookmarks_df = spark.read.parquet(bookmarks_path)
    since_ms, offsets = bookmarks_df.agg(
        F.min(unix_millis("msg_ts")), collect_set("msg_offset")
    ).first()
    candidates_df = source.read_since(spark, since_ms or 0).filter(
        col("msg_offset").isin(offsets)
    )
    matched_df = candidates_df.join(bookmarks_df, _MESSAGE_ID_COLUMNS, "left_semi")
    return generation + 1 if matched_df.isEmpty() else generation


def start_clean_across_resets(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = REPORT_INTERVAL,
    rate: float = DEFAULT_RATE,
) -> StreamingQuery:
    """Resume the main job, starting from the earliest offsets if the topic has been recreated.

    A reset while the job is running fails the query and is detected on the next start.
    """
    generation = detect_topic_generation(spark, source, checkpoint)
    gen_checkpoint = VersionedFolder(spark, checkpoint).path_of(generation)
    gen_output = f"{output}/{GENERATION_COLUMN}={generation}"
    require_matching_checkpoint(
        spark, f"{gen_output}/{COMMITTED_BATCHES}", gen_checkpoint
    )
    bookmarks = _bookmarks(spark, gen_checkpoint)

    def bookmark_and_append(batch_df: DataFrame, batch_id: int) -> None:
        consumed_df = batch_df.select(*_MESSAGE_ID_COLUMNS)
        if previous_path := bookmarks.latest(before=batch_id):
            consumed_df = consumed_df.unionByName(
                batch_df.sparkSession.read.parquet(previous_path)
            )
        latest_offsets_df = consumed_df.groupBy("msg_partition").agg(
            F.max("msg_offset").alias("msg_offset"),
            max_by("msg_ts", "msg_offset").alias("msg_ts"),
        )
        bookmarks.commit(batch_id, latest_offsets_df.write.parquet)
        append_batch(clean_messages(batch_df, rate), batch_id, gen_output, REPORT)
        bookmarks.expire()

    filesystem.make_folder(spark, output)
    messages = source.stream(spark, gen_checkpoint)
    return for_each_batch(messages, bookmark_and_append, gen_checkpoint, trigger)


def read_report_across_generations(spark: SparkSession, output: str) -> DataFrame:
    """Read the report, with each row's topic generation in `topic_life`."""
    return read_folder(spark, output, REPORT.with_folder(GENERATION_COLUMN, "int"))


def resume_after_topic_reset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job on the stored topic and then on the recreated topic, using the same checkpoint."""
    paths = create_run_paths(spark)
    for name in (UNDERSCORE_TOPIC, RECREATED_TOPIC):
        start_clean_across_resets(
            spark, load_topic(sf_dir, name), *paths, trigger=AVAILABLE_NOW
        ).awaitTermination()
    return read_report_across_generations(spark, paths.output)
