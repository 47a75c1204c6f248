"""Deduplicate messages that are sent again when a publisher is rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from tillstream.layouts import Layout
from tillstream.operators.codec import decode_json
from tillstream.schema import FIELDS, POSITION_KEYS, text_columns
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_topic
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.replay import drain
from tillstream.streaming.upsert import state_settings
from tillstream.streaming.writers import DEFAULT_TRIGGER, append_stream

DISTINCT_TRANSACTIONS = Layout(text_columns(FIELDS), "parquet")
_NUM_BUCKETS = 256


def start_deduplication(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    start: str = EARLIEST,
) -> StreamingQuery:
    """Append each distinct transaction once, regardless of how late its duplicates arrive.

    Messages are duplicates when all 15 fields match, so two real purchases with identical fields
    collapse into one. This is why the main job does not deduplicate.

    State stores a SHA-256 digest instead of the fields. To limit skew, rows are first deduplicated within
    salt buckets (`lane`), so the final stage sees each transaction at most once per bucket.
    """
    readable = decode_json(source.stream(spark, checkpoint, start)).filter(
        "is_readable"
    )
    digest = unhex(sha2(to_json(array(*FIELDS)), 256))
    salted = readable.select(
        *FIELDS,
        digest.alias("digest"),
        pmod(F.hash(*POSITION_KEYS), lit(_NUM_BUCKETS)).alias("lane"),
    )
    deduplicated = salted.dropDuplicates(["digest", "lane"]).dropDuplicates(["digest"])
    with state_settings(spark):
        return append_stream(
            deduplicated, output, DISTINCT_TRANSACTIONS, checkpoint, trigger
        )


def stream_drop_republished(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the stored messages and return the distinct transactions."""
    return read_folder(
        spark,
        drain(start_deduplication, spark, load_topic(sf_dir)),
        DISTINCT_TRANSACTIONS,
    )
