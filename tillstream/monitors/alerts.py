"""Per-card alerts for transaction bursts and fraud episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence

from tillstream.functions.moments import (
    DAY,
    HOUR,
    floor_divide,
    epoch_minute_to_timestamp,
)
from tillstream.functions.money import total
from tillstream.functions.text import non_empty
from tillstream.monitors.running import StreamingAggregate
from tillstream.operators.codec import decode_json, may_contain_word
from tillstream.operators.filters import keep_fraud
from tillstream.operators.ordered import merge_spans
from tillstream.operators.projections import with_parsed
from tillstream.schema import CARD_KEYS, FRAUD, MOMENT_FIELDS
from tillstream.sources.tables import load_topic

_PANE_MINUTES = 15


def _valid_card_transactions(decoded: DataFrame) -> DataFrame:
    """Parse `minute` and `usd`, keeping transactions with non-empty card keys and a valid event time."""
    return with_parsed(decoded.filter(non_empty(*CARD_KEYS)), "minute", "usd").filter(
        col("minute").isNotNull()
    )


def card_quarter_hours(messages: DataFrame) -> DataFrame:
    """Aggregate transaction count and USD total per card and 15-minute pane, for burst detection."""
    transactions = _valid_card_transactions(
        decode_json(messages, [*CARD_KEYS, *MOMENT_FIELDS, "amount"])
    )
    panes = transactions.groupBy(
        *CARD_KEYS, floor_divide(col("minute"), _PANE_MINUTES).alias("pane")
    )
    return panes.agg(
        count("*").alias("txn_count"), total(col("usd")).alias("total_usd")
    )


def card_bursts(panes: DataFrame, least_uses: int = 4) -> DataFrame:
    """Find one-hour windows, sliding every 15 minutes, in which a card has at least `least_uses` transactions.

    The stream aggregates each message into one pane rather than four overlapping windows. Counts only
    increase, so an alert can be updated but is never retracted.
    """
    start_panes = sequence(col("pane") - (HOUR // _PANE_MINUTES - 1), col("pane"))
    exploded = panes.withColumn("pane", explode(start_panes))
    by_window = exploded.groupBy(
        *CARD_KEYS,
        epoch_minute_to_timestamp(col("pane") * _PANE_MINUTES).alias("window_start"),
    )
    window_totals = by_window.agg(
        F.sum("txn_count").alias("txn_count"),
        total(col("total_usd")).alias("total_usd"),
    )
    return window_totals.filter(col("txn_count") >= least_uses)


def fraud_days(messages: DataFrame) -> DataFrame:
    """Aggregate fraud per card and calendar day, including the `first` and `last` event minute."""
    decoded = decode_json(
        messages.filter(may_contain_word(FRAUD)),
        [*CARD_KEYS, *MOMENT_FIELDS, "amount", "is_fraud"],
    )
    return (
        _valid_card_transactions(keep_fraud(decoded))
        .groupBy(*CARD_KEYS, floor_divide(col("minute"), DAY).alias("day"))
        .agg(
            F.min("minute").alias("first"),
            F.max("minute").alias("last"),
            count("*").alias("txn_count"),
            total(col("usd")).alias("total_usd"),
        )
    )


def fraud_episodes(days: DataFrame) -> DataFrame:
    """Sessionize each card's daily fraud aggregates into episodes, splitting on gaps longer than 24 hours.

    A late message can merge two episodes, and an upsert cannot retract the obsolete row. A day never
    spans episodes, so the stream stores daily aggregates and episodes are derived as a view, which
    sorts at most one row per card and day.
    """
    episodes = merge_spans(
        days,
        CARD_KEYS,
        DAY,
        txn_count=F.sum("txn_count"),
        total_usd=total(col("total_usd")),
    )
    return episodes.select(
        *CARD_KEYS,
        epoch_minute_to_timestamp(col("first")).alias("first_moment"),
        epoch_minute_to_timestamp(col("last")).alias("last_moment"),
        "txn_count",
        "total_usd",
    )


CARD_BURSTS = StreamingAggregate(
    card_quarter_hours, keys=(*CARD_KEYS, "pane"), view=card_bursts
)
FRAUD_EPISODES = StreamingAggregate(
    fraud_days, keys=(*CARD_KEYS, "day"), view=fraud_episodes
)


def stream_card_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages and return all burst alerts."""
    return CARD_BURSTS.run_to_end(spark, load_topic(sf_dir))


def stream_fraud_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All fraud episodes, once the stored messages have been streamed."""
    return FRAUD_EPISODES.run_to_end(spark, load_topic(sf_dir))
