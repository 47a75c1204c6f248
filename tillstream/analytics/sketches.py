"""Approximate distinct counts and quantiles using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from tillstream.functions.money import MONEY_TYPE, from_cents, to_cents
from tillstream.functions.text import non_empty
from tillstream.layouts import Layout
from tillstream.operators.filters import keep_legitimate
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import scratch_path
from tillstream.schema import CARD_KEYS
from tillstream.sinks.files import replace_rows
from tillstream.sources.files import read_folder
from tillstream.sources.tables import load_transactions

CARD_SKETCHES = Layout(
    {
        "merchant_name": "string",
        "year": "int",
        "txn_count": "bigint",
        "cards": "binary",
    },
    "parquet",
)
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def yearly_card_sketches(
    transactions: DataFrame, precision_bits: int = 12
) -> DataFrame:
    """Build a HyperLogLog sketch of cards per merchant and year; 12 bits give about 1.6% relative error."""
    parsed_txns = with_parsed(
        transactions.filter(non_empty(*CARD_KEYS, "merchant_name")), "txn_date"
    )
    return (
        parsed_txns.filter(col("txn_date").isNotNull())
        .groupBy("merchant_name", year("txn_date").alias("year"))
        .agg(
            count("*").alias("txn_count"),
            hll_sketch_agg(xxhash64(*CARD_KEYS), precision_bits).alias("cards"),
        )
    )


def active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate each merchant's distinct cards per year and overall by merging sketches.

    Sketches of new transactions can be appended; a card present in several sketches is counted once.
    """
    period_name = explode(array(col("year").cast("string"), lit("all")))
    return (
        sketches.withColumn("period_name", period_name)
        .groupBy("merchant_name", "period_name")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("cards_estimate"),
        )
    )


def amount_quantiles(transactions: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of legitimate purchase amounts per merchant category.

    The relative rank error is at most 1 / `accuracy`.
    """
    purchases = with_parsed(
        keep_legitimate(transactions).filter(non_empty("mcc")), "usd"
    ).filter(col("usd") > 0)
    cents = percentile_approx(to_cents(col("usd")), list(QUANTILES.values()), accuracy)
    quantile_cols = [
        from_cents(cents[index]).cast(MONEY_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return purchases.groupBy("mcc").agg(count("*").alias("txn_count"), *quantile_cols)


def approx_active_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the source table's yearly sketches and use them to estimate distinct cards per merchant."""
    sketch_path = scratch_path(spark, "card-sketches")
    replace_rows(
        yearly_card_sketches(load_transactions(spark, sf_dir)),
        sketch_path,
        CARD_SKETCHES,
    )
    return active_cards(read_folder(spark, sketch_path, CARD_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles per merchant category in the source table."""
    return amount_quantiles(load_transactions(spark, sf_dir))
