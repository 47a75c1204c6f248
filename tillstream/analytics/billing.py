"""Cardholder billing analytics: statements, refunds, subscriptions and double charges."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when

from tillstream.functions import money
from tillstream.functions.moments import (
    DAY,
    floor_divide,
    month_number,
    month_start,
    epoch_minute_to_timestamp,
)
from tillstream.functions.text import non_empty, null_to_empty
from tillstream.operators.filters import drop_fraud, keep_legitimate
from tillstream.operators.ordered import (
    BLOCK,
    merge_spans,
    summarise_recent_events,
    cumulative_frame,
)
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import join_lookup, prefilter_by_keys
from tillstream.schema import CARD_KEYS
from tillstream.sources.tables import load_transactions

# Charges match when they have the same card, merchant and amount.
_CHARGE_KEY = (*CARD_KEYS, "merchant_name", "usd")


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """Return charges, refunds and the running total per card and month, including inactive months.

    Fraud is excluded. Rows are aggregated by month first, so each card's window partition has at
    most one row per month.
    """
    usd, month = col("usd"), col("month")
    billed_df = with_parsed(
        drop_fraud(transactions).filter(non_empty(*CARD_KEYS)), "txn_date", "usd"
    )
    monthly_df = (
        billed_df.filter(col("txn_date").isNotNull() & usd.isNotNull())
        .groupBy(*CARD_KEYS, month_number(col("txn_date")).alias("month"))
        .agg(
            F.count("*").alias("txn_count"),
            money.total_charged(usd).alias("charged_usd"),
            money.total_refunded(usd).alias("refunded_usd"),
        )
    )
    card_window = Window.partitionBy(*CARD_KEYS).orderBy("month")
    balance = F.sum(col("charged_usd") - col("refunded_usd")).over(
        cumulative_frame(card_window)
    )
    active_months_df = monthly_df.withColumns(
        {
            "running_usd": balance.cast(money.MONEY_TOTAL_TYPE),
            "quiet_until": coalesce(lead(month).over(card_window) - 1, month),
        }
    )
    filled_df = active_months_df.withColumn(
        "shown", explode(sequence(month, col("quiet_until")))
    )

    def zero_if_inactive(name: str) -> Column:
        return when(col("shown") == month, col(name)).otherwise(0).alias(name)

    activity_cols = map(zero_if_inactive, ["txn_count", "charged_usd", "refunded_usd"])
    return filled_df.select(
        *CARD_KEYS,
        month_start(col("shown")).alias("month_start"),
        *activity_cols,
        "running_usd",
    )


def trace_refunds(transactions: DataFrame, days: int = 90) -> DataFrame:
    """Return each refund with the count and latest time of matching purchases in the trailing `days` days."""
    usd = col("usd")
    valid_df = with_parsed(
        transactions.filter(non_empty(*CARD_KEYS, "merchant_name")), "usd"
    )

    def select_timestamped(df: DataFrame) -> DataFrame:
        return (
            with_parsed(df, "minute")
            .filter(col("minute").isNotNull())
            .select(*_CHARGE_KEY, "minute")
        )

    refunds_df = materialize(
        select_timestamped(valid_df.filter(usd < 0).withColumn("usd", -usd)), "refunds"
    )
    candidates_df = prefilter_by_keys(valid_df.filter(usd > 0), refunds_df, _CHARGE_KEY)
    matches_df = summarise_recent_events(
        refunds_df, select_timestamped(candidates_df), _CHARGE_KEY, days * DAY
    )
    return join_lookup(refunds_df, matches_df, [*_CHARGE_KEY, "minute"]).select(
        *CARD_KEYS,
        "merchant_name",
        epoch_minute_to_timestamp(col("minute")).alias("refund_moment"),
        (-usd).alias("refund_usd"),
        epoch_minute_to_timestamp(col("latest_event")).alias("purchase_moment"),
        col("event_count").alias("candidate_count"),
    )


def find_subscriptions(transactions: DataFrame, least_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which a merchant charged a card the same amount."""
    valid_df = keep_legitimate(transactions).filter(
        non_empty(*CARD_KEYS, "merchant_name")
    )
    charges_df = with_parsed(valid_df, "txn_date", "usd").filter(
        col("txn_date").isNotNull() & (col("usd") > 0)
    )
    monthly_df = charges_df.groupBy(
        *_CHARGE_KEY, month_number(col("txn_date")).alias("first")
    ).count()
    runs_df = merge_spans(
        monthly_df.withColumn("last", col("first")),
        _CHARGE_KEY,
        1,
        charge_count=F.sum("count"),
    )
    month_count = col("last") - col("first") + 1
    return runs_df.filter(month_count >= least_months).select(
        *_CHARGE_KEY,
        month_start(col("first")).alias("first_month"),
        month_start(col("last")).alias("last_month"),
        month_count.alias("month_count"),
        "charge_count",
    )


def find_double_charges(transactions: DataFrame, minutes: int = 10) -> DataFrame:
    """Find sessions of matching charges with gaps of at most `minutes`, deduplicated by minute.

    Attempts with an error are excluded because they were not charged. Charges are sessionized
    within each day first. Single-charge sessions are then dropped unless they are near midnight,
    leaving few rows to merge across days.
    """
    successful_df = transactions.filter(
        non_empty(*CARD_KEYS, "merchant_name") & (null_to_empty(col("errors")) == "")
    )
    minute = col("minute")
    count = col("charge_count")
    charges_df = with_parsed(successful_df, "minute", "usd").filter(
        minute.isNotNull() & (col("usd") > 0)
    )
    spans_df = (
        charges_df.select(*_CHARGE_KEY, minute)
        .distinct()
        .select(
            *_CHARGE_KEY,
            floor_divide(minute, DAY).alias(BLOCK),
            minute.alias("first"),
            minute.alias("last"),
        )
    )
    intraday_df = merge_spans(
        spans_df, [*_CHARGE_KEY, BLOCK], minutes, charge_count=F.count("*")
    )
    near_midnight = floor_divide(col("first") - minutes, DAY) != floor_divide(
        col("last") + minutes, DAY
    )
    sessions_df = merge_spans(
        intraday_df.filter((count > 1) | near_midnight),
        _CHARGE_KEY,
        minutes,
        charge_count=F.sum(count),
    )
    return sessions_df.filter(count > 1).select(
        *_CHARGE_KEY,
        epoch_minute_to_timestamp(col("first")).alias("first_moment"),
        epoch_minute_to_timestamp(col("last")).alias("last_moment"),
        count,
        (col("usd") * (count - 1)).cast(money.MONEY_TOTAL_TYPE).alias("excess_usd"),
    )


def card_monthly_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gap-filled monthly statements for each card in the source table."""
    return monthly_statements(load_transactions(spark, sf_dir))


def match_refunds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each refund in the source table to its purchase, if any."""
    return trace_refunds(load_transactions(spark, sf_dir))


def recurring_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the subscriptions detected in the source table."""
    return find_subscriptions(load_transactions(spark, sf_dir))


def double_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return purchases in the source table that were charged more than once."""
    return find_double_charges(load_transactions(spark, sf_dir))
