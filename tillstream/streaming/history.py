"""Storage for the rows of all micro-batches so far, compacted into a logarithmic number of directories."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tillstream import filesystem
from tillstream.plans.shaping import AUTO, repartition_for_write
from tillstream.sinks.folders import VersionedFolder


def _covering_versions(num_batches: int) -> list[int]:
    """Return the versions that cover the first `num_batches` batches, one per set bit of that number."""
    return [
        (num_batches >> bit << bit) - 1
        for bit in range(num_batches.bit_length())
        if num_batches >> bit & 1
    ]


class History:
    """Accumulated rows with the given schema, partitioned by the integer column `shard_column`.

    Versions merge like carries in a binary counter, so after n batches at most log2(n) + 1 are active and each
    row has been written at most that many times. `reduce_rows` is applied on every write and may shrink the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        shard_column: str,
        reduce_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._schema = schema
        self._shard = shard_column
        self._condense = reduce_rows
        self._versions = VersionedFolder(spark, path)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the rows of the next batch. Retrying the latest batch is idempotent."""
        versions_to_merge = set(_covering_versions(batch_id)) - set(
            _covering_versions(batch_id + 1)
        )

        def write_version(path: str) -> None:
            existing = self._scan(map(self._versions.path_of, versions_to_merge))
            merged = self._condense(batch_df.select(*existing.columns).union(existing))
            sharded = merged.withColumn("shard", merged[self._shard])
            repartition_for_write(sharded, AUTO, ["shard"]).write.partitionBy(
                "shard"
            ).parquet(path)

        self._versions.commit(batch_id, write_version)
        # Retain the versions merged by this batch until the next one, for readers that have already listed them.
        self._versions.discard(
            set(_covering_versions(max(batch_id - 1, 0)))
            - set(_covering_versions(batch_id))
        )

    def read(self, shards: Iterable[int] | None = None) -> DataFrame:
        """Read all rows, or only the given shards without listing other partition directories."""
        paths = list(
            map(
                self._versions.path_of,
                _covering_versions(max(self._versions.numbers(), default=-1) + 1),
            )
        )
        if shards is None:
            return self._scan(paths)
        shard_paths = (f"{path}/shard={shard}" for shard in shards for path in paths)
        return self._scan(
            shard_path
            for shard_path in shard_paths
            if filesystem.exists(self._spark, shard_path)
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
