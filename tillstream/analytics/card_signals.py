"""Fraud rule features derived from each card's history: velocity, state hops and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillstream.functions.moments import (
    DAY,
    HOUR,
    WEEK,
    floor_divide,
    epoch_minute_to_timestamp,
)
from tillstream.functions.money import MONEY_TOTAL_TYPE, from_cents, to_cents
from tillstream.functions.text import ascii_upper, non_empty, null_to_empty
from tillstream.operators.medians import compute_doubled_medians
from tillstream.operators.ordered import (
    BLOCK,
    in_own_block,
    assign_overlapping_blocks,
    cumulative_frame,
)
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import join_lookup
from tillstream.schema import CARD_KEYS
from tillstream.sources.tables import load_transactions

_CARD_PRESENT_CHANNELS = ("Chip", "Swipe")


def _aggregate_by_minute(df: DataFrame) -> DataFrame:
    """Aggregate transaction counts, cents and merchant window entries and exits per card, week and minute.

    A merchant enters the trailing 24-hour window on a visit with no other in the preceding day, and
    exits one day after a visit with no other in the following day. This turns a distinct merchant
    count into a sum. Each weekly block also includes the last day of the previous week.
    """
    minute = col("minute")
    merchant = null_to_empty(col("merchant_name")).alias("merchant")
    visits_df = df.groupBy(*CARD_KEYS, merchant, minute).agg(
        count("*").alias("uses"),
        F.sum(coalesce(to_cents(col("usd")), lit(0))).alias("cents"),
    )

    merchant_window = Window.partitionBy(*CARD_KEYS, "merchant", BLOCK).orderBy(minute)

    def flag_session_boundary(adjacent_minute: Column) -> Column:
        is_within_day = F.abs(adjacent_minute.over(merchant_window) - minute) < DAY
        return when(is_within_day | ~non_empty("merchant"), 0).otherwise(1)

    flagged_df = (
        assign_overlapping_blocks(visits_df, WEEK, lookback=DAY)
        .repartition(*CARD_KEYS, BLOCK)
        .withColumns(
            {
                "enters": flag_session_boundary(lag(minute)),
                "leaves": flag_session_boundary(lead(minute)),
            }
        )
    )
    sums = [F.sum(name).alias(name) for name in ("uses", "cents", "enters", "leaves")]
    return flagged_df.groupBy(*CARD_KEYS, BLOCK, minute).agg(*sums)


def trailing_activity(transactions: DataFrame) -> DataFrame:
    """Compute rolling 1h/24h transaction counts and 24h spend and distinct merchants per card and minute.

    Spark recomputes a sliding frame for every row, which is quadratic for a high-volume card.
    Instead, each active minute emits deltas that are reversed an hour or a day later, so cumulative
    sums suffice. Each window partition holds at most eight days of one card's minutes, and after
    the first aggregation the windows share a single shuffle by card and week.
    """
    minute = col("minute")
    txn_count = col("uses")
    cents = col("cents")
    valid_df = with_parsed(transactions.filter(non_empty(*CARD_KEYS)), "minute").filter(
        minute.isNotNull()
    )
    weekly_df = valid_df.groupBy(
        *CARD_KEYS, floor_divide(minute, WEEK).alias(BLOCK)
    ).agg(F.max(minute).alias("last"))
    prev_block_df = weekly_df.select(
        *CARD_KEYS,
        BLOCK,
        lag("last")
        .over(Window.partitionBy(*CARD_KEYS).orderBy(BLOCK))
        .alias("previous"),
    )
    per_minute_df = join_lookup(
        _aggregate_by_minute(with_parsed(valid_df, "usd")),
        prev_block_df,
        [*CARD_KEYS, BLOCK],
    )
    prev_in_block = lag(minute).over(
        Window.partitionBy(*CARD_KEYS, BLOCK).orderBy(minute)
    )
    lagged_df = per_minute_df.withColumn(
        "previous", coalesce(prev_in_block, "previous")
    )

    metrics = ("count_1h", "count_24h", "cents_24h", "merchants_24h")

    def build_delta(delay: int, *amounts: Column | int) -> Column:
        """Build a struct of per-metric deltas that take effect after `delay` minutes."""
        fields = (lit(amount).alias(name) for amount, name in zip(amounts, metrics))
        return struct(lit(delay).alias("delay"), *fields)

    deltas = array(
        build_delta(0, txn_count, txn_count, cents, col("enters")),
        build_delta(HOUR, -txn_count, 0, 0, 0),
        build_delta(DAY, 0, -txn_count, -cents, -col("leaves")),
    )
    deltas_df = lagged_df.select("*", inline(deltas))
    expiry_first_window = Window.partitionBy(*CARD_KEYS, BLOCK).orderBy(
        minute + col("delay"), desc("delay")
    )
    totals_df = deltas_df.withColumns(
        {
            name: F.sum(name).over(cumulative_frame(expiry_first_window))
            for name in metrics
        }
    )
    return totals_df.filter((col("delay") == 0) & in_own_block(WEEK)).select(
        *CARD_KEYS,
        epoch_minute_to_timestamp(minute).alias("moment"),
        "count_1h",
        "count_24h",
        from_cents(col("cents_24h")).cast(MONEY_TOTAL_TYPE).alias("usd_24h"),
        "merchants_24h",
        (minute - col("previous")).alias("minutes_since_last"),
    )


def state_hops(transactions: DataFrame, within_minutes: int = HOUR) -> DataFrame:
    """Find state changes between a card's consecutive card-present transactions at most `within_minutes` apart."""
    minute, state = col("minute"), col("to_state")
    card_present_df = transactions.filter(
        non_empty(*CARD_KEYS, "merchant_state")
        & col("use_chip").isin(*_CARD_PRESENT_CHANNELS)
    )
    valid_df = with_parsed(card_present_df, "minute").filter(minute.isNotNull())
    locations_df = valid_df.select(
        *CARD_KEYS, minute, ascii_upper(col("merchant_state")).alias("to_state")
    ).distinct()

    block_width = max(DAY, within_minutes)
    window = Window.partitionBy(*CARD_KEYS, BLOCK).orderBy(minute, state)
    transitions_df = assign_overlapping_blocks(
        locations_df, block_width, lookback=within_minutes
    ).withColumns(
        {
            "from_state": lag(state).over(window),
            "minutes_apart": (minute - lag(minute).over(window)).cast("int"),
        }
    )
    is_hop = (col("from_state") != state) & (col("minutes_apart") <= within_minutes)
    hops_df = transitions_df.filter(in_own_block(block_width) & is_hop)
    return hops_df.select(
        *CARD_KEYS,
        epoch_minute_to_timestamp(minute).alias("moment"),
        state,
        "from_state",
        "minutes_apart",
    )


def outlying_purchases(
    transactions: DataFrame, least_purchases: int = 20, deviations: int = 10
) -> DataFrame:
    """Find purchases more than `deviations` median absolute deviations (MAD) above the cardholder's median.

    The median of whole cents can fall on a half cent and the MAD on a quarter cent, so they are
    stored in half-cent and quarter-cent units for exact comparison.
    """
    user_keys = ["user_id"]
    purchases_df = with_parsed(
        transactions.filter(non_empty(*user_keys)), "usd"
    ).filter(col("usd") > 0)
    cents = to_cents(col("usd"))
    amount_counts_df = purchases_df.groupBy(*user_keys, cents.alias("value")).agg(
        count("*").alias("weight")
    )
    histogram_df = materialize(amount_counts_df, "price-histogram")

    eligible_users_df = compute_doubled_medians(histogram_df, user_keys).filter(
        col("weight") >= least_purchases
    )
    medians_df = materialize(
        eligible_users_df.select(*user_keys, col("doubled_median").alias("half_cents")),
        "medians",
    )
    deviations_df = histogram_df.join(medians_df, user_keys).withColumn(
        "value", F.abs(2 * col("value") - col("half_cents"))
    )
    mad_df = compute_doubled_medians(
        deviations_df, [*user_keys, "half_cents"]
    ).withColumnRenamed("doubled_median", "quarter_cents")

    median = col("half_cents")
    mad = col("quarter_cents")
    enriched_df = join_lookup(purchases_df, mad_df.filter(mad > 0), user_keys)
    return enriched_df.filter(4 * cents > 2 * median + deviations * mad).select(
        *CARD_KEYS,
        "merchant_name",
        "is_fraud",
        "usd",
        (from_cents(median) / 2).cast("decimal(18,4)").alias("median_usd"),
        (from_cents(mad) / 4).cast("decimal(18,4)").alias("mad_usd"),
    )


def card_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rolling activity metrics for each card in the source table."""
    return trailing_activity(load_transactions(spark, sf_dir))


def state_hop_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for cards in the source table that were used in two states within an hour."""
    return state_hops(load_transactions(spark, sf_dir))


def amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return purchases in the source table that are unusually large for their cardholder."""
    return outlying_purchases(load_transactions(spark, sf_dir))
