"""Forecast daily transaction volume per state.

Individual states are too noisy to estimate trend or seasonality, so both come from pooled data:
the overall level of recent weeks, scaled by the change over the same period a year ago. That level
is allocated according to each state's volume per weekday over the last 26 weeks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
)

from tillstream.functions.text import null_to_empty
from tillstream.operators.filters import keep_legitimate
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize
from tillstream.sources.tables import load_transactions

_DAYS_PER_WEEK = 7
_SEASONAL_PERIOD_DAYS = 52 * _DAYS_PER_WEEK
_LEVEL_DAYS = 4 * _DAYS_PER_WEEK
_SHARE_DAYS = 26 * _DAYS_PER_WEEK
# Pseudo-counts (in transactions) that shrink states towards the pooled weekly pattern, and the seasonal factor towards 1.
_PATTERN_PRIOR = 500.0
_SEASON_PRIOR = 500.0


def _sum_volume_if(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def _in_day_range(start_offset: int, num_days: int) -> Column:
    """Check whether `day` is in the given range. Offsets are relative to the forecast start date."""
    return col("day").between(start_offset, start_offset + num_days - 1)


def _recent_weekday_volumes() -> Column:
    """Aggregate recent volume per weekday into an array that starts at the forecast's first weekday."""
    is_recent = _in_day_range(-_SHARE_DAYS, _SHARE_DAYS)
    weekday = pmod("day", lit(_DAYS_PER_WEEK))
    return array(
        *(
            _sum_volume_if(is_recent & (weekday == index))
            for index in range(_DAYS_PER_WEEK)
        )
    )


def forecast_volumes(
    transactions: DataFrame, start_date: date, weeks: int = 4
) -> DataFrame:
    """Return forecast and actual legitimate transaction counts per state and day, fitted on data before `start_date`."""
    if not 1 <= weeks <= _SEASONAL_PERIOD_DAYS // _DAYS_PER_WEEK:
        raise ValueError("a forecast covers 1 to 52 weeks")
    horizon = weeks * _DAYS_PER_WEEK
    day = col("day")
    dated = with_parsed(keep_legitimate(transactions), "txn_date").filter(
        col("txn_date").isNotNull()
    )
    state = null_to_empty(col("merchant_state")).alias("merchant_state")
    counts = dated.groupBy(
        state, datediff("txn_date", lit(start_date)).alias("day")
    ).count()
    daily_volumes = materialize(counts, "daily-volumes")
    history = daily_volumes.filter(day < 0)

    pooled = history.agg(
        _recent_weekday_volumes().alias("weekdays"),
        _sum_volume_if(_in_day_range(-_LEVEL_DAYS, _LEVEL_DAYS)).alias("level"),
        _sum_volume_if(
            _in_day_range(-_SEASONAL_PERIOD_DAYS - _LEVEL_DAYS, _LEVEL_DAYS)
        ).alias("level_then"),
        _sum_volume_if(_in_day_range(-_SEASONAL_PERIOD_DAYS, horizon)).alias(
            "outcome_then"
        ),
        coalesce(-F.min(day), lit(1)).alias("days_known"),
    ).first()
    weekly_total = pooled.level * _DAYS_PER_WEEK / min(_LEVEL_DAYS, pooled.days_known)
    if pooled.days_known >= _SEASONAL_PERIOD_DAYS + _LEVEL_DAYS:
        last_year_volume = pooled.outcome_then * _LEVEL_DAYS / horizon
        weekly_total *= (last_year_volume + _SEASON_PRIOR) / (
            pooled.level_then + _SEASON_PRIOR
        )
    recent_total = max(sum(pooled.weekdays), 1)
    pooled_pattern = lit([volume / recent_total for volume in pooled.weekdays])

    state_volumes = history.groupBy("merchant_state").agg(
        _recent_weekday_volumes().alias("weekdays"),
        _sum_volume_if(_in_day_range(-_SHARE_DAYS, _SHARE_DAYS)).alias("volume"),
    )
    weekday = day % _DAYS_PER_WEEK
    volume = col("volume")
    smoothed_weekday_volume = get("weekdays", weekday) + _PATTERN_PRIOR * get(
        pooled_pattern, weekday
    )
    forecast = (
        weekly_total
        * (volume / recent_total)
        * smoothed_weekday_volume
        / (volume + _PATTERN_PRIOR)
    )
    state_days = state_volumes.withColumn(
        "day", explode(sequence(lit(0), lit(horizon - 1)))
    )
    return state_days.join(
        daily_volumes.filter(_in_day_range(0, horizon)),
        ["merchant_state", "day"],
        "left",
    ).select(
        "merchant_state",
        date_add(lit(start_date), day).alias("txn_date"),
        coalesce("count", lit(0)).alias("actual_count"),
        forecast.alias("forecast_count"),
    )


def forecast_daily_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual volumes for the last four weeks of 2023 in the source table."""
    return forecast_volumes(load_transactions(spark, sf_dir), date(2023, 12, 4))
