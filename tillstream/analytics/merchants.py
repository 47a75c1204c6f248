"""Merchant volume and processing error metrics, computed from the merchant extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    split,
    transform,
    trim,
    when,
)

from tillstream.functions import money
from tillstream.functions.text import non_empty, null_to_empty
from tillstream.jobs.merchant_extract import extract_merchants
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize
from tillstream.sources.tables import SPACED_TOPIC, load_topic


def monthly_totals(extract: DataFrame) -> DataFrame:
    """Aggregate volume, charges, refunds, errors and distinct cities per merchant and month."""
    year = col("txn_year")
    month = col("txn_month")
    has_valid_period = year.rlike(r"^[0-9]{4}\z") & month.rlike(
        r"^(?:0?[1-9]|1[0-2])\z"
    )
    valid_txns = with_parsed(
        extract.filter(non_empty("merchant_name") & has_valid_period), "usd"
    )
    period_cols = [
        year.try_cast("int").alias("txn_year"),
        month.try_cast("int").alias("txn_month"),
    ]
    return valid_txns.groupBy("merchant_name", *period_cols).agg(
        count("*").alias("txn_count"),
        money.total_charged(col("usd")).alias("charged_usd"),
        money.total_refunded(col("usd")).alias("refunded_usd"),
        count_if(non_empty("errors")).alias("error_count"),
        count_distinct(when(non_empty("merchant_city"), col("merchant_city"))).alias(
            "city_count"
        ),
    )


def error_breakdown(extract: DataFrame) -> DataFrame:
    """Compute each error type's count and share of transactions per merchant.

    Every transaction is also counted under an empty error name, so one pass yields the totals too.
    """
    error_names = transform(
        split(null_to_empty(col("errors")), ","), lambda token: trim(token)
    )
    error_name = explode(array_union(error_names, array(lit("")))).alias("error_name")
    exploded_errors = extract.filter(non_empty("merchant_name")).select(
        "merchant_name", error_name
    )
    counts = materialize(
        exploded_errors.groupBy("merchant_name", "error_name").count(), "error-counts"
    )

    totals = counts.filter(~non_empty("error_name")).select(
        "merchant_name", col("count").alias("txn_count")
    )
    errors = counts.filter(non_empty("error_name")).withColumnRenamed(
        "count", "error_count"
    )
    return errors.join(totals, "merchant_name").withColumn(
        "error_rate", col("error_count") / col("txn_count")
    )


def _read_merchant_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extract_merchants(load_topic(sf_dir, SPACED_TOPIC).read(spark))


def merchant_monthly_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly merchant totals from the stored messages with spaced JSON keys."""
    return monthly_totals(_read_merchant_extract(spark, sf_dir))


def merchant_error_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the merchant error breakdown from the stored messages with spaced JSON keys."""
    return error_breakdown(_read_merchant_extract(spark, sf_dir))
