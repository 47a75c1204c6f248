"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt, when

from tillstream.functions.moments import floor_divide
from tillstream.operators.ordered import cumulative_frame, unbounded_frame


def compute_doubled_medians(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the total `weight` and `doubled_median` (the sum of the two middle values) per key.

    Each histogram row has a non-negative integer `value` and a `weight`, so twice the median is also
    an integer. Spark's `median` collects a group's values in a single task. This instead uses a coarse
    histogram to find the buckets containing the middle ranks and sorts only those. Bucket width grows
    with the square root of the value, which bounds both the number and the size of the buckets.
    """
    bucketed = histogram.withColumn("bucket", floor(sqrt("value") / 16))
    bucket_sizes = bucketed.groupBy(*keys, "bucket").agg(F.sum("weight").alias("size"))
    key_window = Window.partitionBy(*keys).orderBy("bucket")
    offsets = bucket_sizes.withColumns(
        {
            "below": F.sum("size").over(cumulative_frame(key_window)) - col("size"),
            "total": F.sum("size").over(unbounded_frame(key_window)),
        }
    )
    lower_rank = floor_divide(col("total") + 1, 2)
    upper_rank = floor_divide(col("total"), 2) + 1
    median_buckets = offsets.filter(
        (col("below") < upper_rank) & (col("below") + col("size") >= lower_rank)
    )

    bucket_window = cumulative_frame(
        Window.partitionBy(*keys, "bucket").orderBy("value")
    )
    ranked = bucketed.join(median_buckets, [*keys, "bucket"]).withColumn(
        "rank", col("below") + F.sum("weight").over(bucket_window)
    )
    lower_median = F.min(when(col("rank") >= lower_rank, col("value")))
    upper_median = F.min(when(col("rank") >= upper_rank, col("value")))
    return ranked.groupBy(*keys).agg(
        F.max("total").alias("weight"),
        (lower_median + upper_median).alias("doubled_median"),
    )
