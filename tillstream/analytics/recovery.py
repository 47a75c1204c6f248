"""Retry recovery rates and lost revenue for failed payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, size, when

from tillstream.functions.money import total
from tillstream.functions.text import parse_error_list, non_empty
from tillstream.operators.ordered import summarise_recent_events
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import join_lookup, prefilter_by_keys
from tillstream.schema import CARD_KEYS
from tillstream.sources.tables import load_transactions

_PAYMENT_KEY = [*CARD_KEYS, "merchant_name", "usd"]


def payment_recovery(transactions: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Compute distinct failures, recoveries and lost USD per error type.

    A failure is recovered if a retry with the same card, merchant and amount succeeds within
    `within_minutes`.
    """
    parsed_txns = with_parsed(
        transactions.filter(non_empty(*CARD_KEYS, "merchant_name")), "minute", "usd"
    )
    # Negate the timestamp so that later retries fall inside the lookback window.
    attempts = parsed_txns.filter((col("usd") > 0) & isnotnull("minute")).select(
        *_PAYMENT_KEY,
        (-col("minute")).alias("minute"),
        parse_error_list(col("errors")).alias("errors")
    )
    exploded_errors = attempts.select(
        *_PAYMENT_KEY, "minute", explode("errors").alias("error_name")
    )
    failures = materialize(exploded_errors.distinct(), "failures")
    successes = prefilter_by_keys(
        attempts.filter(size("errors") == 0), failures, _PAYMENT_KEY
    )
    retries = summarise_recent_events(failures, successes, _PAYMENT_KEY, within_minutes)

    is_recovered = col("event_count") > 0
    return (
        join_lookup(failures, retries, [*_PAYMENT_KEY, "minute"])
        .groupBy("error_name")
        .agg(
            count("*").alias("failures"),
            count_if(is_recovered).alias("recovered"),
            (count_if(is_recovered) / count("*")).alias("recovery_rate"),
            total(when(~is_recovered, col("usd"))).alias("lost_usd"),
        )
    )


def failed_payment_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute payment recovery metrics for the source table with a ten-minute retry window."""
    return payment_recovery(load_transactions(spark, sf_dir))
