"""Precision and recall metrics for choosing a fraud alert threshold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from tillstream.functions import money
from tillstream.models.fraud_score import fraud_score_model
from tillstream.operators.filters import keep_labelled
from tillstream.operators.ordered import cumulative_frame, unbounded_frame
from tillstream.schema import FRAUD


def threshold_curve(scored: DataFrame, num_bins: int = 100) -> DataFrame:
    """Compute the alert count, precision, recall and detected fraud amount at each non-empty score bin's threshold.

    The input should be labelled transactions held out from training. Rows are aggregated into
    score bins first, so the cumulative window processes at most `num_bins` rows.
    """
    is_fraud = col("is_fraud") == FRAUD
    threshold = (
        least(floor(col("fraud_score") * num_bins), lit(num_bins - 1)) / num_bins
    )
    bin_totals = (
        keep_labelled(scored)
        .groupBy(threshold.alias("threshold"))
        .agg(
            count("*").alias("rows"),
            count_if(is_fraud).alias("frauds"),
            money.total(when(is_fraud, money.usd(col("amount")))).alias("usd"),
        )
    )
    threshold_window = Window.orderBy(desc("threshold"))
    alerts, true_positives, usd = (
        F.sum(name).over(cumulative_frame(threshold_window))
        for name in ("rows", "frauds", "usd")
    )
    return bin_totals.select(
        "threshold",
        alerts.alias("alerts"),
        true_positives.alias("frauds_caught"),
        (true_positives / alerts).alias("precision"),
        try_divide(
            true_positives, F.sum("frauds").over(unbounded_frame(threshold_window))
        ).alias("recall"),
        usd.cast(money.MONEY_TOTAL_TYPE).alias("usd_caught"),
    )


def fraud_threshold_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest each alert threshold on the source table's transactions from 2023 onwards."""
    return threshold_curve(fraud_score_model(spark, sf_dir))
