"""Cardholder segmentation by purchase amount, channel and time of day."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    ln,
    pmod,
    stddev_pop,
    struct,
)

from tillstream.functions.moments import DAY, HOUR
from tillstream.functions.text import non_empty
from tillstream.operators.filters import keep_legitimate
from tillstream.operators.projections import with_parsed
from tillstream.plans.scratch import materialize
from tillstream.sources.tables import load_transactions

FEATURES = ("mean_log_usd", "online_share", "evening_share")

_EVENING_START = 18 * HOUR
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def build_purchase_profiles(
    transactions: DataFrame, min_purchases: int = 10
) -> DataFrame:
    """Compute features for each cardholder with at least `min_purchases` legitimate purchases."""
    parsed = with_parsed(
        keep_legitimate(transactions).filter(non_empty("user_id")), "minute", "usd"
    )
    purchases = parsed.filter(col("minute").isNotNull() & (col("usd") > 0))
    profiles = purchases.groupBy("user_id").agg(
        count("*").alias("purchases"),
        avg(ln("usd")).alias("mean_log_usd"),
        avg(col("use_chip").eqNullSafe("Online").cast("int")).alias("online_share"),
        avg((pmod("minute", lit(DAY)) >= _EVENING_START).cast("int")).alias(
            "evening_share"
        ),
    )
    return profiles.filter(col("purchases") >= min_purchases).drop("purchases")


def segment_cardholders(
    transactions: DataFrame, segments: int = 5, restarts: int = 6
) -> DataFrame:
    """Return each cardholder's features and `segment`, assigned by k-means on the standardised features.

    A single run can converge to a poor local optimum, so fit several seeds in parallel and keep the lowest-cost model.
    """
    profiles = materialize(build_purchase_profiles(transactions), "buying-profiles")
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in FEATURES]
    num_cardholders, *feature_stats = profiles.agg(count("*"), *stat_exprs).first()
    if num_cardholders < 2:
        return profiles.withColumn("segment", lit(0))
    standardised = [
        (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    feature_vectors = profiles.withColumn(
        "features", array_to_vector(array(*standardised))
    )

    @inheritable_thread_target(transactions.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(
            feature_vectors
        )

    with ThreadPoolExecutor(restarts) as pool:
        best_model = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(feature_vectors).drop("features")


def cardholder_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the source table's cardholders into five segments."""
    return segment_cardholders(load_transactions(spark, sf_dir))
