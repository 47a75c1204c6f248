"""Stream fraudulent transactions on a one-second trigger and maintain a compacted copy for batch readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.compaction import require_disjoint_paths
from tillstream.layouts import FRAUD_FEED
from tillstream.operators.codec import decode_json, may_contain_word
from tillstream.operators.filters import keep_fraud
from tillstream.plans.scratch import scratch_path
from tillstream.plans.shaping import AUTO, FileCount
from tillstream.schema import FRAUD
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_topic
from tillstream.sources.topics import EARLIEST, LATEST, Topic
from tillstream.streaming.replay import create_run_paths
from tillstream.streaming.writers import AVAILABLE_NOW, append_stream

FEED_INTERVAL = "1 second"
COMPACTION_SECONDS = 300


def fraud_messages(messages: DataFrame) -> DataFrame:
    """Decode and return the messages flagged as fraud."""
    return keep_fraud(decode_json(messages.filter(may_contain_word(FRAUD))))


def start_fraud_feed(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = FEED_INTERVAL,
    start: str = LATEST,
) -> StreamingQuery:
    """Append the 15 fields of every fraudulent transaction to headerless CSV files."""
    fraud_transactions = fraud_messages(source.stream(spark, checkpoint, start))
    return append_stream(fraud_transactions, output, FRAUD_FEED, checkpoint, trigger)


def compact_fraud_feed(
    spark: SparkSession,
    feed: str,
    compacted: str,
    checkpoint: str,
    files: FileCount = 1,
) -> None:
    """Append feed rows committed since the last compaction to `compacted`, writing `files` files.

    The feed is read as a stream with a separate checkpoint, so each input file is processed once.
    """
    feed_stream = read_folder(spark, feed, FRAUD_FEED, streaming=True)
    append_stream(
        feed_stream, compacted, FRAUD_FEED, checkpoint, AVAILABLE_NOW, files
    ).awaitTermination()


def run_fraud_feed(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    compacted: str,
    *,
    trigger: str = FEED_INTERVAL,
    start: str = LATEST,
    compact_seconds: float = COMPACTION_SECONDS,
    files: FileCount = 1,
) -> None:
    """Run the fraud feed, compacting it periodically and once more when the query terminates."""
    require_disjoint_paths(spark, output, compacted)
    query = start_fraud_feed(
        spark, source, output, checkpoint, trigger=trigger, start=start
    )
    try:
        is_terminated = False
        while not is_terminated:
            is_terminated = query.awaitTermination(compact_seconds)
            compact_fraud_feed(
                spark, output, compacted, f"{checkpoint}/compaction", files
            )
    finally:
        query.stop()


def read_compacted_feed(spark: SparkSession, compacted: str) -> DataFrame:
    """Read the compacted fraud feed."""
    return read_folder(spark, compacted, FRAUD_FEED)


def fraud_feed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the fraud feed over the stored messages from the earliest offset and return the compacted output."""
    topic = load_topic(sf_dir)
    compacted = scratch_path(spark, "compacted")
    run_fraud_feed(
        spark,
        topic,
        *create_run_paths(spark),
        compacted,
        trigger=AVAILABLE_NOW,
        start=EARLIEST,
        files=AUTO,
    )
    return read_compacted_feed(spark, compacted)
