"""Fraud rates by segment and likely points of card compromise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, grouping_id, when

from tillstream.functions import money
from tillstream.functions.moments import DAY, WEEK, floor_divide
from tillstream.functions.text import non_empty, null_to_empty
from tillstream.operators.filters import keep_fraud, keep_labelled, keep_legitimate
from tillstream.operators.ordered import BLOCK, assign_overlapping_blocks
from tillstream.operators.projections import with_parsed
from tillstream.plans.shaping import join_lookup
from tillstream.schema import CARD_KEYS, FRAUD
from tillstream.sources.tables import load_transactions

_DIMENSIONS = ("use_chip", "mcc", "merchant_state")


def fraud_rates(transactions: DataFrame) -> DataFrame:
    """Compute fraud counts, rates and losses over a cube of channel, merchant category and state.

    `rolled_up` is the grouping ID bitmask: 4 for channel, 2 for category and 1 for state. Rows are
    pre-aggregated at the finest grain so the cube does not replicate each transaction eight times.
    """
    is_fraud = col("is_fraud") == FRAUD
    dimension_cols = [null_to_empty(col(name)).alias(name) for name in _DIMENSIONS]
    pre_aggregated = (
        keep_labelled(transactions)
        .groupBy(*dimension_cols)
        .agg(
            count("*").alias("txn_count"),
            count_if(is_fraud).alias("fraud_count"),
            F.sum(when(is_fraud, money.usd(col("amount")))).alias("fraud_usd"),
        )
    )
    segments = pre_aggregated.cube(*_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("fraud_count").alias("fraud_count"),
        money.total(col("fraud_usd")).alias("fraud_usd"),
    )
    fraud_rate = (col("fraud_count") / col("txn_count")).alias("fraud_rate")
    return segments.select(
        "rolled_up",
        *dimension_cols,
        "txn_count",
        "fraud_count",
        fraud_rate,
        "fraud_usd"
    )


def points_of_compromise(
    transactions: DataFrame, days: int = 30, least_cards: int = 2
) -> DataFrame:
    """Find merchants visited by at least `least_cards` cards in the `days` before their first fraud.

    Visits are joined to first frauds on card and week, which spreads a high-volume card across
    tasks to reduce skew.
    """
    minute = col("minute")
    first_fraud = col("first_fraud")
    valid_txns = with_parsed(
        transactions.filter(non_empty(*CARD_KEYS)), "minute"
    ).filter(minute.isNotNull())
    first_frauds = (
        keep_fraud(valid_txns).groupBy(*CARD_KEYS).agg(F.min(minute).alias("minute"))
    )
    exposure_weeks = assign_overlapping_blocks(first_frauds, WEEK, lookahead=days * DAY)
    visits = (
        keep_legitimate(valid_txns)
        .filter(non_empty("merchant_name"))
        .withColumn(BLOCK, floor_divide(minute, WEEK))
    )
    joined = join_lookup(
        visits,
        exposure_weeks.withColumnRenamed("minute", "first_fraud"),
        [*CARD_KEYS, BLOCK],
        "left",
    )

    is_exposed = bool_or((first_fraud - minute).between(1, days * DAY)).alias(
        "is_exposed"
    )
    merchants = (
        joined.groupBy("merchant_name", *CARD_KEYS)
        .agg(is_exposed)
        .groupBy("merchant_name")
        .agg(
            count_if("is_exposed").alias("exposed_cards"),
            count("*").alias("visiting_cards"),
        )
    )
    flagged_merchants = merchants.filter(col("exposed_cards") >= least_cards)
    return flagged_merchants.withColumn(
        "exposed_share", col("exposed_cards") / col("visiting_cards")
    )


def fraud_rate_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the source table's fraud rates by channel, merchant category and state."""
    return fraud_rates(load_transactions(spark, sf_dir))


def common_purchase_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely points of compromise in the source table."""
    return points_of_compromise(load_transactions(spark, sf_dir))
