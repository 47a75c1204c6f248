"""Flag transactions labelled as legitimate that follow fraud on the same card.

A stream-stream join would match every charge to every fraud in the preceding week, and without a
watermark its state would grow without bound. Instead, each micro-batch is appended to a narrow
history table, and only the charges it can affect are re-evaluated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.moments import (
    DAY,
    WEEK,
    floor_divide,
    epoch_minute_to_timestamp,
)
from tillstream.functions.text import non_empty
from tillstream.layouts import BATCH_COLUMN
from tillstream.operators.codec import decode_json
from tillstream.operators.filters import keep_fraud, keep_labelled, keep_legitimate
from tillstream.operators.ordered import (
    BLOCK,
    assign_overlapping_blocks,
    summarise_recent_events,
)
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize, scratch_scope
from tillstream.plans.shaping import join_lookup
from tillstream.schema import (
    CARD_KEYS,
    MOMENT_FIELDS,
    POSITION_KEYS,
    POSITION_COLUMNS,
    ddl,
    text_columns,
)
from tillstream.sources.tables import load_topic
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.history import History
from tillstream.streaming.replay import drain
from tillstream.streaming.upsert import UpsertTable
from tillstream.streaming.writers import for_each_batch, require_matching_checkpoint

# The history is partitioned into 13-week quarters so each batch reads only partitions near its event times.
_QUARTER = 13 * WEEK
_INDEX_COLUMNS = dict.fromkeys(["minute", "quarter", BATCH_COLUMN], "bigint")
_HISTORY_SCHEMA = ddl(
    POSITION_COLUMNS | text_columns([*CARD_KEYS, "is_fraud"]) | _INDEX_COLUMNS
)


def _get_affected_quarters(new_events: DataFrame, window_minutes: int) -> list[int]:
    """Return the quarters within `window_minutes` of any new event. A late event adds only the quarters near it."""
    event_quarters = assign_overlapping_blocks(
        new_events, _QUARTER, lookback=window_minutes, lookahead=window_minutes
    )
    return event_quarters.agg(collect_set(BLOCK)).first()[0]


def _recompute_suspects(
    events: DataFrame, batch_id: int, window_minutes: int
) -> DataFrame:
    """Find suspects among this batch's charges and previously seen charges that follow this batch's frauds."""
    minute = col("minute")
    frauds = keep_fraud(events)
    charges = keep_legitimate(events).withColumn(
        BLOCK, floor_divide(minute, window_minutes)
    )

    # A fraud can affect charges in its own time block and the next one.
    fraud_blocks = assign_overlapping_blocks(
        frauds, window_minutes, lookback=window_minutes
    )
    latest_fraud_batches = fraud_blocks.groupBy(*CARD_KEYS, BLOCK).agg(
        F.max(BATCH_COLUMN).alias("fraud_batch")
    )
    affected = join_lookup(charges, latest_fraud_batches, [*CARD_KEYS, BLOCK]).filter(
        greatest(BATCH_COLUMN, "fraud_batch") == batch_id
    )
    candidates = materialize(
        affected.select(*POSITION_KEYS, *CARD_KEYS, minute), "candidates"
    )

    recent_frauds = summarise_recent_events(
        candidates, frauds, CARD_KEYS, window_minutes
    ).filter(col("event_count") > 0)
    return join_lookup(candidates, recent_frauds, [*CARD_KEYS, "minute"]).select(
        *POSITION_KEYS,
        *CARD_KEYS,
        epoch_minute_to_timestamp(minute).alias("moment"),
        col("event_count").alias("fraud_count"),
        epoch_minute_to_timestamp(col("latest_event")).alias("last_fraud_moment"),
    )


def _suspect_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/suspects", POSITION_KEYS)


def start_charges_after_fraud(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = "1 minute",
    start: str = EARLIEST,
    days: int = 7,
) -> StreamingQuery:
    """Start a query that upserts charges made within `days` after fraud on the same card, regardless of arrival order."""
    require_matching_checkpoint(spark, f"{output}/history", checkpoint)
    history = History(spark, f"{output}/history", _HISTORY_SCHEMA, "quarter")
    suspects = _suspect_table(spark, output)
    window_minutes = days * DAY

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        index_columns = {
            "quarter": floor_divide(col("minute"), _QUARTER),
            BATCH_COLUMN: lit(batch_id),
        }
        with scratch_scope(spark):
            new_events = materialize(
                batch.select(
                    *POSITION_KEYS, *CARD_KEYS, "is_fraud", "minute"
                ).withColumns(index_columns),
                "arrivals",
            )
            history.add(new_events, batch_id)
            # Read twice the window: whole blocks of charges are re-evaluated, and each charge looks back one more window.
            nearby_events = history.read(
                _get_affected_quarters(new_events, 2 * window_minutes)
            )
            suspects.upsert(
                _recompute_suspects(nearby_events, batch_id, window_minutes), batch_id
            )

    decoded = decode_json(
        source.stream(spark, checkpoint, start),
        [*CARD_KEYS, *MOMENT_FIELDS, "is_fraud"],
    )
    labelled = with_parsed(
        keep_labelled(decoded).filter(non_empty(*CARD_KEYS)), "minute"
    )
    return for_each_batch(
        labelled.filter(col("minute").isNotNull()), process_batch, checkpoint, trigger
    )


def read_suspects(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per suspect message, with the count and latest timestamp of frauds in its lookback window."""
    return _suspect_table(spark, output).read()


def stream_charges_after_fraud(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages and return all suspect charges."""
    return read_suspects(
        spark, drain(start_charges_after_fraud, spark, load_topic(sf_dir))
    )
