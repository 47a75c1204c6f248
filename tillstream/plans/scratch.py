"""Scratch tables on shared storage, so that intermediate results survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstream.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share this machine's disk and memory."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return a directory all executors can access: the checkpoint directory, or else one in the warehouse."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillstream-scratch"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the innermost active `scratch_scope`, or else under the shared directory."""
    return (
        f"{_scope.get() or shared_folder(spark)}/tillstream-{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit.

    DataFrames are lazy, so consume or write their results before exiting. Like Spark's own
    checkpoints, scratch tables created outside any scope are not cleaned up.
    """
    folder = ManagedFolder(spark, scratch_path(spark, "scope"))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch table on shared storage and read it back.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
