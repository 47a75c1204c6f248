"""Report spend aggregated by period, location and hour of the week.

Periods are derived from each row's transaction date, not from its partition directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    regexp_extract,
    row_number,
    struct,
    substring_index,
    trunc,
    weekday,
    when,
    year,
)

from tillstream.functions import moments
from tillstream.functions.money import MONEY_TOTAL_TYPE, parse_decimal, total
from tillstream.functions.text import null_to_empty
from tillstream.operators.ordered import cumulative_frame
from tillstream.plans.shaping import with_columns_evaluated_once
from tillstream.schema import ONLINE_CITY
from tillstream.sources.tables import stored_report

_HOURS_PER_WEEK = 7 * 24


def _parse_dated_rows(report_rows: DataFrame) -> DataFrame:
    """Parse the date into `day` and the amount into a decimal `value`, dropping rows without a valid date."""
    day = moments.parse_date_text(col("transaction_date"))
    parsed = with_columns_evaluated_once(
        report_rows, day=day, value=parse_decimal(col("amount"))
    )
    return parsed.filter(col("day").isNotNull())


def _month_start() -> Column:
    return trunc("day", "month").alias("month_start")


def spend_rollup(report_rows: DataFrame) -> DataFrame:
    """Roll up transaction counts and spend by day, month, year and overall, pre-aggregating by day."""
    daily_totals = (
        _parse_dated_rows(report_rows)
        .groupBy("day")
        .agg(
            count("*").alias("txn_count"),
            count_if(col("value").isNull()).alias("missing_amounts"),
            total(col("value")).alias("total_amount"),
        )
    )
    iso_date = col("day").cast("string")
    periods = {
        "day": iso_date,
        "month": substring_index(iso_date, "-", 2),
        "year": substring_index(iso_date, "-", 1),
        "all": lit("all"),
    }
    grains = [
        struct(lit(grain).alias("grain"), name.alias("period_name"))
        for grain, name in periods.items()
    ]
    exploded_totals = daily_totals.select(
        inline(array(*grains)), "txn_count", "missing_amounts", "total_amount"
    )
    # Ensure the grand total row exists even for an empty report.
    zero_total = report_rows.sparkSession.sql("SELECT 'all', 'all', 0, 0, 0")
    return (
        exploded_totals.union(zero_total)
        .groupBy("grain", "period_name")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("missing_amounts").alias("missing_amounts"),
            total(col("total_amount")).alias("total_amount"),
        )
    )


def top_cities(report_rows: DataFrame, places: int = 10) -> DataFrame:
    """Return each month's top `places` cities by spend. Each task shuffles only its local top rows for ranking."""
    in_store_txns = _parse_dated_rows(
        report_rows.filter(col("merchant_city") != ONLINE_CITY)
    )
    spend = in_store_txns.groupBy(
        _month_start(), "merchant_city", "merchant_state"
    ).agg(count("*").alias("txn_count"), total(col("value")).alias("total_amount"))
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("total_amount"), "merchant_city", asc_nulls_last("merchant_state")
    )
    ranked = spend.withColumn("city_rank", row_number().over(rank_window)).filter(
        col("city_rank") <= places
    )
    return ranked.select(
        "month_start",
        "city_rank",
        "merchant_city",
        "merchant_state",
        "txn_count",
        "total_amount",
    )


def state_growth(report_rows: DataFrame) -> DataFrame:
    """Compute each state's monthly spend, growth over the previous calendar month and year-to-date total."""
    state = null_to_empty(col("merchant_state")).alias("merchant_state")
    monthly_spend = (
        _parse_dated_rows(report_rows)
        .groupBy(state, _month_start())
        .agg(total(col("value")).alias("total_amount"))
    )

    state_window = Window.partitionBy("merchant_state").orderBy("month_start")
    ytd_window = cumulative_frame(
        Window.partitionBy("merchant_state", year("month_start")).orderBy("month_start")
    )
    is_consecutive_month = lag("month_start").over(state_window) == add_months(
        "month_start", -1
    )
    current = col("total_amount")
    previous = col("previous_amount")
    return (
        monthly_spend.withColumn(
            "previous_amount",
            when(is_consecutive_month, lag(current).over(state_window)),
        )
        .withColumn(
            "growth",
            when(
                previous > 0,
                (current - previous).cast("double") / previous.cast("double"),
            ),
        )
        .withColumn(
            "year_to_date", F.sum(current).over(ytd_window).cast(MONEY_TOTAL_TYPE)
        )
    )


def busy_hours(report_rows: DataFrame) -> DataFrame:
    """Aggregate transaction counts and spend for each of the week's 168 hours; weekday 1 is Monday."""
    time_str = regexp_extract("txn_time", r"^([^:]*:[^:]*):00\z", 1)
    hour_of_week = weekday("day") * 24 + moments.floor_divide(
        col("minute"), moments.HOUR
    )
    parsed = with_columns_evaluated_once(
        _parse_dated_rows(report_rows), minute=moments.minute_of_day(time_str)
    )
    valid_txns = parsed.filter(col("minute").isNotNull()).select(
        hour_of_week.alias("hour"), "day", "merchant_city", "value"
    )
    all_hours = report_rows.sparkSession.range(0, _HOURS_PER_WEEK, 1, 1).toDF("hour")
    weekday_no = (
        (moments.floor_divide(col("hour"), 24) + 1).cast("int").alias("weekday_no")
    )
    hour_no = (col("hour") % 24).cast("int").alias("hour_no")
    return (
        valid_txns.unionByName(all_hours, allowMissingColumns=True)
        .groupBy(weekday_no, hour_no)
        .agg(
            count("day").alias("txn_count"),
            count_if(col("merchant_city") == ONLINE_CITY).alias("online_count"),
            total(col("value")).alias("total_amount"),
        )
    )


def report_spend_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the stored report's spend by day, month, year and overall."""
    return spend_rollup(stored_report(spark, sf_dir).rows())


def report_top_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored report's top ten cities by spend for each month."""
    return top_cities(stored_report(spark, sf_dir).rows())


def report_state_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the stored report's monthly spend and growth per state."""
    return state_growth(stored_report(spark, sf_dir).rows())


def report_busy_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the stored report's transactions by hour of the week."""
    return busy_hours(stored_report(spark, sf_dir).rows())
