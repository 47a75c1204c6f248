"""Upsert streaming aggregation results into keyed Parquet tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from tillstream.plans.scratch import runs_in_one_process
from tillstream.sinks.folders import VersionedFolder
from tillstream.streaming.writers import (
    BatchHandler,
    for_each_batch,
    require_matching_checkpoint,
)

_REVISION = "revision"
_CHANGES = "changes"

# There is no watermark to evict state, so store it on disk in RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class UpsertTable:
    """Merge-on-read Parquet table with one current row per key.

    An upsert writes only the changed rows, so its cost scales with batch size rather than table
    size. Changes are compacted into a snapshot every `fold_every` upserts, which bounds the number
    of revisions that a reader has to merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], fold_every: int = 50
    ):
        self._spark = spark
        self._keys = keys
        self._fold_every = fold_every
        self._changes = VersionedFolder(spark, f"{path}/{_CHANGES}")
        self._snapshots = VersionedFolder(spark, f"{path}/snapshots")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key. Idempotent for a given `batch_id`."""
        if not self._changes.commit(
            batch_id, rows.withColumn(_REVISION, lit(batch_id)).write.parquet
        ):
            advance_state(rows)
        if len(self._parts()) > self._fold_every:
            self._snapshots.commit(batch_id, self._current_revisions().write.parquet)
            self._snapshots.expire()
            self._changes.expire(keep=self._fold_every + 1)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current_revisions().drop(_REVISION)

    def _parts(self) -> list[str]:
        """Return the paths of the latest snapshot and the changes committed after it."""
        snapshot_ids = self._snapshots.numbers()[-1:]
        change_ids = [
            n
            for n in self._changes.numbers()
            if not snapshot_ids or n > snapshot_ids[0]
        ]
        return [
            *map(self._snapshots.path_of, snapshot_ids),
            *map(self._changes.path_of, change_ids),
        ]

    def _current_revisions(self) -> DataFrame:
        paths = self._parts() or [self._changes.current()]
        revisions = self._spark.read.parquet(*paths)
        if len(paths) == 1:
            return revisions
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc(_REVISION))
        )
        return (
            revisions.withColumn("_age", row_num).filter(col("_age") == 1).drop("_age")
        )


def advance_state(batch: DataFrame) -> None:
    """Run a replayed batch through the no-op sink so that Spark still updates its state store."""
    batch.write.format("noop").mode("append").save()


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store settings that are not already set; a query copies them at startup."""
    settings = dict(_STATE_SETTINGS)
    if runs_in_one_process(spark):
        # State partitions are never coalesced, and Spark's default of 200 state stores overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def for_each_update(
    aggregates: DataFrame, handler: BatchHandler, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, calling `handler` with each micro-batch's changed rows."""
    with state_settings(aggregates.sparkSession):
        return for_each_batch(aggregates, handler, checkpoint, trigger, mode="update")


def upsert_stream(
    aggregates: DataFrame,
    output: str,
    keys: Sequence[str],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into the `UpsertTable` at `output`."""
    spark = aggregates.sparkSession
    require_matching_checkpoint(spark, f"{output}/{_CHANGES}", checkpoint)
    return for_each_update(
        aggregates, UpsertTable(spark, output, keys).upsert, checkpoint, trigger
    )
