"""Running totals, each upserted into a keyed table on every micro-batch.

Messages can arrive months late and must still be counted, so there is no watermark. Spark partially
aggregates each batch before the shuffle, so a hot card or day does not cause task skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last_day, struct, trunc

from tillstream.functions import moments, money
from tillstream.functions.text import non_empty, null_to_empty
from tillstream.monitors.running import StreamingAggregate
from tillstream.operators.codec import decode_json
from tillstream.operators.filters import keep_legitimate
from tillstream.operators.projections import with_parsed
from tillstream.schema import (
    CARD_KEYS,
    DATE_FIELDS,
    DEFAULT_RATE,
    FRAUD,
    MOMENT_FIELDS,
    POSITION_KEYS,
)
from tillstream.sources.tables import load_topic

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def _dated_spend(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Return legitimate transactions that have a valid date, with the amount parsed as `usd`."""
    decoded = decode_json(messages, [*DATE_FIELDS, "amount", "is_fraud", *extra_fields])
    return with_parsed(keep_legitimate(decoded), "txn_date", "usd").filter(
        col("txn_date").isNotNull()
    )


def daily_totals(messages: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Sum legitimate spend in local currency by transaction date and state, net of refunds."""
    state = null_to_empty(col("merchant_state")).alias("merchant_state")
    local_amount = money.exact_local_currency(money.total(col("usd")), rate)
    return (
        _dated_spend(messages, "merchant_state")
        .groupBy("txn_date", state)
        .agg(
            count("*").alias("txn_count"),
            count_if(col("usd").isNull()).alias("missing_amounts"),
            local_amount.cast(money.MONEY_TOTAL_TYPE).alias("local_amount"),
        )
    )


def latest_per_card(messages: DataFrame) -> DataFrame:
    """Return each card's latest transaction and counts, breaking event-time ties by the latest message."""
    decoded = decode_json(
        messages, [*CARD_KEYS, *MOMENT_FIELDS, "amount", "merchant_name", "is_fraud"]
    )
    parsed = with_parsed(decoded.filter(non_empty(*CARD_KEYS)), "moment", "usd").filter(
        col("moment").isNotNull()
    )
    latest = F.max(struct("moment", "msg_ts", *POSITION_KEYS, "merchant_name", "usd"))
    return parsed.groupBy(*CARD_KEYS).agg(
        latest["moment"].alias("last_moment"),
        latest["merchant_name"].alias("last_merchant"),
        latest["usd"].alias("last_usd"),
        count("*").alias("txn_count"),
        count_if(col("is_fraud") == FRAUD).alias("fraud_count"),
    )


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Aggregate message counts and transaction-to-message delays by arrival date."""
    parsed = with_parsed(decode_json(messages, MOMENT_FIELDS), "minute")
    delay_seconds = moments.epoch_second(col("msg_ts")) - col("minute") * 60
    return parsed.groupBy(moments.utc_date(col("msg_ts")).alias("arrival_date")).agg(
        count("*").alias("messages"),
        count(delay_seconds).alias("timed"),
        count_if(delay_seconds < 0).alias("early"),
        count_if(delay_seconds > _HOUR_SECONDS).alias("over_1h"),
        count_if(delay_seconds > _DAY_SECONDS).alias("over_1d"),
        F.max(delay_seconds).alias("max_delay_s"),
    )


def reopened_periods(messages: DataFrame) -> DataFrame:
    """Return the months that need reloading because legitimate transactions arrived after month end."""
    late_arrivals = _dated_spend(messages).filter(
        moments.utc_date(col("msg_ts")) > last_day("txn_date")
    )
    return late_arrivals.groupBy(trunc("txn_date", "month").alias("month_start")).agg(
        count("*").alias("late_count"),
        money.total(col("usd")).alias("late_usd"),
        F.max("msg_ts").alias("last_arrival"),
    )


DAILY_TOTALS = StreamingAggregate(daily_totals, keys=("txn_date", "merchant_state"))
CARD_LATEST = StreamingAggregate(latest_per_card, keys=CARD_KEYS)
ARRIVAL_DELAYS = StreamingAggregate(arrival_delays, keys=("arrival_date",))
REOPENED_PERIODS = StreamingAggregate(reopened_periods, keys=("month_start",))


def stream_daily_totals_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages and return daily spend per state."""
    return DAILY_TOTALS.run_to_end(spark, load_topic(sf_dir))


def stream_card_latest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages and return the latest row for each card."""
    return CARD_LATEST.run_to_end(spark, load_topic(sf_dir))


def stream_arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages and return delay metrics per arrival date."""
    return ARRIVAL_DELAYS.run_to_end(spark, load_topic(sf_dir))


def stream_reopened_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages and return the reopened months."""
    return REOPENED_PERIODS.run_to_end(spark, load_topic(sf_dir))
