"""Unsupervised anomaly scoring of transactions against each cardholder's history.

A trait value's probability is its relative frequency among the cardholder's other transactions.
Estimates for short histories are smoothed towards the population frequencies. A value's surprisal
is its negative log probability, and the anomaly score is the total surprisal across all traits.

Transactions are scored through a single join to a profile that maps values to their surprisal.
Long histories are salted into blocks whose profiles hold only that block's values, which bounds
task and profile size. Frequencies are always computed over the cardholder's full history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    ln,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.functions.text import non_empty
from tillstream.models.traits import TRAITS, error_kinds, trait_values
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import with_columns_evaluated_once, join_lookup
from tillstream.sources.tables import load_transactions

# Weight of the population prior, as a pseudo-count of transactions per cardholder.
_PRIOR_TRANSACTIONS = 20.0
_DIGEST_BYTES = 64
_BLOCK_KEYS = ["user_id", "_block"]
# Traits are identified by their index in `TRAITS`. Only the last one can be multi-valued.
_TRAIT_INDICES = range(len(TRAITS))
*_SINGLE, _ERRORS = _TRAIT_INDICES


def _key(value: Column) -> Column:
    """Replace long values, such as stack traces, with their SHA-256 digest."""
    return when(octet_length(value) < _DIGEST_BYTES, value).otherwise(sha2(value, 256))


def _with_salt_block(transactions: DataFrame, rows_per_block: int) -> DataFrame:
    """Add a `_block` salt that spreads a cardholder's rows evenly. Block sizing counts a row once per listed error."""
    num_blocks = ceil(F.sum(size(error_kinds())) / rows_per_block).alias("_blocks")
    skewed_users = (
        transactions.groupBy("user_id").agg(num_blocks).filter(col("_blocks") > 1)
    )
    salt = pmod(xxhash64(monotonically_increasing_id()), coalesce("_blocks", lit(1)))
    salted = join_lookup(transactions, skewed_users, ["user_id"], "left").withColumn(
        "_block", salt
    )
    return materialize(salted.drop("_blocks"), "habit-blocks")


def _count_trait_values(salted: DataFrame) -> DataFrame:
    """Count rows per block, trait and value."""
    # Repartition before exploding the traits so the aggregation needs no further shuffle.
    partitioned = salted.select(
        *_BLOCK_KEYS, trait_values().alias("values")
    ).repartition(*_BLOCK_KEYS)
    exploded = partitioned.select(
        *_BLOCK_KEYS, posexplode_outer("values").alias("position", "value")
    )
    trait = least("position", lit(_ERRORS)).alias("trait")
    return materialize(
        exploded.groupBy(
            *_BLOCK_KEYS, trait, _key(col("value")).alias("value")
        ).count(),
        "habit-counts",
    )


def _compute_surprisal(counts: DataFrame, total_rows: int) -> DataFrame:
    """Compute `surprise`, `weight` and the cardholder's `history_rows` per block, trait and value.

    The weight is the cardholder's row count for the value. It is set on only one block to avoid double counting.
    """
    count, total = col("count"), col("total")
    value_window = Window.partitionBy("user_id", "trait", "value")
    totals = counts.withColumns(
        {
            "total": F.sum(count).over(value_window),
            "first": F.min("_block").over(value_window),
        }
    )
    priors = counts.groupBy("trait", "value").agg(
        (F.sum(count) / total_rows).alias("share")
    )
    block_sizes = (
        counts.filter(col("trait") == _SINGLE[0])
        .groupBy(*_BLOCK_KEYS)
        .agg(F.sum(count).alias("rows"))
    )
    history_sizes = block_sizes.select(
        *_BLOCK_KEYS,
        F.sum("rows").over(Window.partitionBy("user_id")).alias("history_rows")
    )
    joined = join_lookup(totals, priors, ["trait", "value"]).join(
        history_sizes.hint("merge"), _BLOCK_KEYS
    )
    probability = (total - 1 + _PRIOR_TRANSACTIONS * col("share")) / (
        col("history_rows") - 1 + _PRIOR_TRANSACTIONS
    )
    return joined.withColumns(
        {
            "surprise": -ln(probability),
            "weight": when(col("_block") == col("first"), total),
        }
    )


def _build_profiles(surprisals: DataFrame) -> DataFrame:
    """Build one profile per block: `history_rows` and, per trait, a `_surprises` map and the cardholder's `_averages`."""
    weight = col("weight")
    surprisal = col("surprise")

    def split_by_trait(column: Column) -> list[Column]:
        return [when(col("trait") == index, column) for index in _TRAIT_INDICES]

    def sum_over_user(name: str, index: int) -> Column:
        return F.sum(col(name)[index]).over(Window.partitionBy("user_id"))

    surprisal_maps = (
        map_from_entries(collect_list(entry))
        for entry in split_by_trait(struct("value", surprisal))
    )
    summaries = surprisals.groupBy(*_BLOCK_KEYS, "history_rows").agg(
        array(*surprisal_maps).alias("_surprises"),
        array(*map(F.sum, split_by_trait(weight * surprisal))).alias("sums"),
        array(*map(F.sum, split_by_trait(weight))).alias("weights"),
    )
    profiles = materialize(summaries, "habit-profiles")
    mean_surprisals = array(
        *(
            sum_over_user("sums", index) / sum_over_user("weights", index)
            for index in _TRAIT_INDICES
        )
    )
    averages = profiles.select(*_BLOCK_KEYS, mean_surprisals.alias("_averages"))
    return profiles.drop("sums", "weights").join(averages.hint("merge"), _BLOCK_KEYS)


def _with_anomaly_score(transactions: DataFrame) -> DataFrame:
    """Add `unusualness` and `main_departure` to transactions already joined to their profiles.

    A trait's deviation is its surprisal minus the cardholder's mean for that trait, which makes
    low- and high-cardinality traits comparable.
    """
    values = col("_values")
    surprisal_maps = col("_surprises")
    surprisals = col("_found")
    scalar_surprisals = array(
        *(surprisal_maps[index][_key(values[index])] for index in _SINGLE)
    )
    # Carry only the error map forward to avoid copying the full profile into every row.
    projected = with_columns_evaluated_once(
        with_columns_evaluated_once(transactions, _values=trait_values()),
        _single=scalar_surprisals,
        _errors=surprisal_maps[_ERRORS],
    )
    error_surprisals = transform(
        F.slice(values, _ERRORS + 1, size(values)),
        lambda error: col("_errors")[_key(error)],
    )
    with_surprisals = projected.withColumn(
        "_found", concat("_single", error_surprisals)
    )

    max_surprisals = [
        *(surprisals[index] for index in _SINGLE),
        array_max(F.slice(surprisals, _ERRORS + 1, size(surprisals))),
    ]
    deviations = (
        (surprisal - col("_averages")[index]).alias("departure")
        for index, surprisal in enumerate(max_surprisals)
    )
    max_deviation = greatest(
        *map(struct, deviations, (lit(name).alias("trait") for name in TRAITS))
    )
    anomaly_score = aggregate(
        surprisals, lit(0.0), lambda acc, surprisal: acc + surprisal
    )
    return with_surprisals.withColumns(
        {"unusualness": anomaly_score, "main_departure": max_deviation["trait"]}
    )


def with_unusualness(transactions: DataFrame, rows_per_block: int = 1024) -> DataFrame:
    """Compute an anomaly score for every transaction with a non-empty `user_id`.

    `unusualness` is the score in nats (higher is more anomalous), `main_departure` is the trait that
    deviates most from the cardholder's baseline, and `history_rows` is the size of their history.
    `rows_per_block` only controls partitioning and does not affect the scores.
    """
    salted = _with_salt_block(transactions.filter(non_empty("user_id")), rows_per_block)
    profiles = _build_profiles(
        _compute_surprisal(_count_trait_values(salted), salted.count())
    )
    # Use a sort-merge join instead of a broadcast: profiles are far larger in memory than on disk.
    scored = _with_anomaly_score(salted.join(profiles.hint("merge"), _BLOCK_KEYS))
    return scored.select(
        *transactions.columns, "history_rows", "unusualness", "main_departure"
    )


def unusual_behaviour_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each transaction in the source table against its cardholder's history."""
    return with_unusualness(load_transactions(spark, sf_dir))
