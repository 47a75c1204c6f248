"""Find heavy-hitter merchants in a stream using a fixed-size summary.

Uses a Misra-Gries summary, merged per micro-batch as in Agarwal et al., "Mergeable
Summaries" (2012). With k counters, a count is underestimated by at most 1 / (k + 1) of the
total message count, regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, nth_value, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.text import non_empty
from tillstream.operators.codec import decode_json
from tillstream.operators.ordered import unbounded_frame
from tillstream.sinks.folders import VersionedFolder
from tillstream.sources.tables import load_topic
from tillstream.sources.topics import EARLIEST, Topic
from tillstream.streaming.replay import drain
from tillstream.streaming.writers import (
    DEFAULT_TRIGGER,
    for_each_batch,
    require_matching_checkpoint,
)

# The row with a null `merchant_name` holds the exact total message count.
_SUMMARY_SCHEMA = "merchant_name string, count_estimate bigint"


def merge_into_summary(
    merchants: DataFrame, summary: DataFrame | None, counters: int
) -> DataFrame:
    """Merge a batch of `merchant_name` values into the Misra-Gries summary.

    The batch is counted exactly and in parallel; only the top counts reach the final single-partition stage.
    """
    name = col("merchant_name")
    count = col("count_estimate")
    counts = merchants.select(explode(array(name, lit(None))), lit(1).cast("bigint"))
    if summary is not None:
        counts = counts.union(summary)
    merged = (
        counts.toDF("merchant_name", "count_estimate")
        .groupBy(name)
        .agg(F.sum(count).alias("count_estimate"))
    )

    sort_order = [count.desc(), name.asc_nulls_first()]
    cutoff_rank = counters + 2
    rank_window = unbounded_frame(Window.orderBy(*sort_order))
    cutoff_count = coalesce(nth_value(count, cutoff_rank).over(rank_window), lit(0))
    decremented_count = when(name.isNull(), count).otherwise(count - cutoff_count)
    top_counts = merged.orderBy(*sort_order).limit(cutoff_rank)
    return top_counts.withColumn("count_estimate", decremented_count).filter(count > 0)


def start_heavy_merchants(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    start: str = EARLIEST,
    counters: int = 2000,
) -> StreamingQuery:
    """Start a query that maintains a fixed-size summary of the most frequent merchants across batches and restarts."""
    require_matching_checkpoint(spark, output, checkpoint)
    summaries = VersionedFolder(spark, output)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        path = summaries.latest(before=batch_id)
        previous_summary = (
            batch.sparkSession.read.schema(_SUMMARY_SCHEMA).parquet(path)
            if path
            else None
        )
        summaries.commit(
            batch_id,
            merge_into_summary(batch, previous_summary, counters).write.parquet,
        )
        summaries.expire()

    decoded = decode_json(source.stream(spark, checkpoint, start), ["merchant_name"])
    merchants = decoded.filter(non_empty("merchant_name")).select("merchant_name")
    return for_each_batch(merchants, merge_batch, checkpoint, trigger)


def read_heavy_merchants(
    spark: SparkSession, output: str, share: float = 0.004
) -> DataFrame:
    """Return merchants whose estimated count is at least `share` of all messages.

    With the defaults, no merchant with a true share below 0.4% is returned, and none at or above 0.45% is missed.
    """
    summary = spark.read.schema(_SUMMARY_SCHEMA).parquet(
        VersionedFolder(spark, output).current()
    )
    total = summary.agg(F.max("count_estimate")).first()[0] or 0
    heavy_hitters = summary.filter(
        col("merchant_name").isNotNull() & (col("count_estimate") >= share * total)
    )
    return heavy_hitters.withColumn("total_messages", lit(total).cast("bigint"))


def approx_heavy_merchants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored messages and return the heavy-hitter merchants."""
    return read_heavy_merchants(
        spark, drain(start_heavy_merchants, spark, load_topic(sf_dir))
    )
