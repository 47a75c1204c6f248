"""Query plan optimizations for large datasets."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillstream.plans.scratch import materialize

# Let Spark choose the number of output files based on its advisory partition size.
AUTO = "auto"
FileCount = int | Literal["auto"]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that they are evaluated only once per row.

    Catalyst's predicate pushdown inlines a projected expression at every reference, so a filter on
    three decoded fields would parse the payload four times. Wrapping the columns in a generator
    blocks pushdown for them, while filters on other columns are still pushed down.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(record)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a derived lookup table with one row per key.

    The lookup is materialized first, so Spark broadcasts it only if its actual size is below
    `spark.sql.autoBroadcastJoinThreshold`. Otherwise both sides come directly from shuffles, which
    adaptive query execution requires to split skewed partitions. Joining directly to the lookup's
    aggregation would force each key into a single task.
    """
    return rows.join(materialize(lookup, "lookup"), list(join_keys), how)


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows whose keys are not in `lookup`, ahead of a more expensive exact operation.

    The semi join uses key hashes to keep the lookup narrow. Collisions only cause false positives.
    """
    key_hash = xxhash64(*join_keys).alias("_key_hash")
    hashed = rows.select("*", key_hash)
    return join_lookup(
        hashed, lookup.select(key_hash).distinct(), ["_key_hash"], "left_semi"
    ).drop("_key_hash")


def repartition_for_write(
    rows: DataFrame, num_files: FileCount = 1, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition so that a write produces `num_files` files per output directory, regardless of data size.

    Using a shuffle preserves upstream parallelism. Each file is written by a single task, so
    use `AUTO` for data of unknown size.
    """
    if num_files == AUTO:
        return (
            rows.withColumn("_all", lit(0))
            .hint("rebalance", "_all", *partition_by)
            .drop("_all")
        )
    if num_files < 1:
        raise ValueError("the number of files must be at least 1")
    if not partition_by:
        return rows.repartition(num_files)
    # Each directory maps to `num_files` consecutive tasks. Salting spreads duplicates from different input partitions.
    num_tasks = num_files * rows.sparkSession.sparkContext.defaultParallelism
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), lit(num_files))
    return rows.repartitionById(
        num_tasks, pmod(F.hash(*partition_by) + salt, lit(num_tasks)).cast("int")
    )
