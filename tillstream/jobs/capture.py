"""Ingest a topic into a table of decoded messages, each tagged with the start time of the run that wrote it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.moments import utc_midnight
from tillstream.layouts import Layout
from tillstream.operators.codec import decode_json
from tillstream.operators.projections import with_created_date
from tillstream.schema import (
    CARD_KEYS,
    FIELDS,
    POSITION_KEYS,
    POSITION_COLUMNS,
    UNDERSCORE,
    Dialect,
    text_columns,
)
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_topic
from tillstream.sources.topics import EARLIEST, LATEST, Topic
from tillstream.streaming.replay import (
    create_empty_topic,
    replay_and_stop,
    create_run_paths,
    split_at_offsets,
    split_by_time,
)
from tillstream.streaming.writers import DEFAULT_TRIGGER, AVAILABLE_NOW, append_stream

CAPTURE_LAYOUT = Layout(
    POSITION_COLUMNS
    | {"msg_ts": "timestamp"}
    | text_columns(FIELDS)
    | {"created_date": "timestamp"},
    "parquet",
)


def start_capture(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    start: str = EARLIEST,
    dialect: Dialect = UNDERSCORE,
    started_at: datetime | None = None,
) -> StreamingQuery:
    """Append every message to a Parquet table, with its partition, offset and the job's start time."""
    decoded = decode_json(source.stream(spark, checkpoint, start), dialect=dialect)
    return append_stream(
        with_created_date(decoded, started_at),
        output,
        CAPTURE_LAYOUT,
        checkpoint,
        trigger,
    )


def stamp_job_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capture the stored messages over several micro-batches of one run, with a start time of 2024-02-01."""
    topic = create_empty_topic(spark)
    paths = create_run_paths(spark)
    batches = split_by_time(load_topic(sf_dir).read(spark), 2)
    query = start_capture(spark, topic, *paths, started_at=utc_midnight(2024, 2, 1))
    replay_and_stop(query, topic, batches)
    return read_folder(spark, paths.output, CAPTURE_LAYOUT).select(
        *POSITION_KEYS, *CARD_KEYS, "amount", "created_date"
    )


def stream_new_messages_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capture the stored topic from its latest offsets as of 2023-01-01, restarting the query once.

    Later messages are split into two time ranges. The first is published while the consumer is running,
    the second while it is stopped.
    """
    backlog, new_messages = split_at_offsets(
        load_topic(sf_dir).read(spark), utc_midnight(2023, 1, 1)
    )
    live_batch, downtime_batch = split_by_time(new_messages, 2)

    topic = create_empty_topic(spark)
    paths = create_run_paths(spark)
    topic.append(backlog)
    replay_and_stop(
        start_capture(spark, topic, *paths, start=LATEST), topic, [live_batch]
    )
    topic.append(downtime_batch)
    start_capture(
        spark, topic, *paths, start=LATEST, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return read_folder(spark, paths.output, CAPTURE_LAYOUT).select(
        *POSITION_KEYS, *CARD_KEYS, "amount", "is_fraud"
    )
