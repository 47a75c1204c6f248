"""Working tables and partition counts for operators of several steps."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.plans.scratch import scratch_path, scratch_scope
from tillstream.plans.shaping import join_lookup

# Once a step stands in the shared folder, nothing reads its shuffle files again.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[None]:
    """Free each step's shuffle files when it is written, and all working tables when the block ends."""
    before = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        with scratch_scope(spark):
            yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run an operator at once, and leave only its result in the shared folder."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, operator.__name__.strip("_"))
        with working_steps(spark):
            result = operator(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def partition_count(spark: SparkSession, total: int | None, per_partition: int) -> int:
    """Enough partitions to give each `per_partition` of a measured total, and at least the session's number."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil((total or 0) / per_partition),
    )


def keep_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key another row has too. Counts are combined before the shuffle, and the join can be split."""
    shared = rows.groupBy(key).count().filter(col("count") > 1).select(key)
    return join_lookup(rows, shared, [key], "left_semi")
