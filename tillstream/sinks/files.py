"""Batch writers for file-based datasets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.readwriter import DataFrameWriter

from tillstream import filesystem
from tillstream.functions.folders import encode_partition_columns
from tillstream.functions.text import empty_to_null, trim_padding
from tillstream.layouts import BATCH_COLUMN, Layout
from tillstream.plans.shaping import FileCount, repartition_for_write
from tillstream.sinks.folders import commit_folder, replace_folder

COMMITTED_BATCHES = "_batches"


def prepare_for_write(
    df: DataFrame, layout: Layout, files: FileCount | None = None
) -> DataFrame:
    """Select the layout's columns under their stored names, repartitioned for `files` files per folder.

    String partition values are trimmed like the values in the files, so ` 2022` and `2022` share a partition.
    """
    trimmed_columns = {
        name: empty_to_null(trim_padding(col(name))).alias(name)
        for name in layout.text_folders
    }
    output_df = df.select(*(trimmed_columns.get(name, name) for name in layout.columns))
    if trimmed_columns:
        output_df = output_df.withColumns(
            encode_partition_columns(layout.text_folders, layout.carrier)
        )
    if files is not None:
        output_df = repartition_for_write(output_df, files, layout.folders)
    return output_df.toDF(*map(layout.title, layout.columns))


def _build_writer(
    df: DataFrame, layout: Layout, files: FileCount | None
) -> DataFrameWriter:
    writer = prepare_for_write(df, layout, files).write.format(layout.file_format)
    return writer.options(**layout.file_options).partitionBy(*layout.folder_titles)


def append_rows(
    df: DataFrame, path: str, layout: Layout, files: FileCount | None = None
) -> None:
    """Append `df` to the dataset at `path` as new files."""
    _build_writer(df, layout, files).mode("append").save(path)


def replace_rows(
    df: DataFrame, path: str, layout: Layout, files: FileCount | None = None
) -> None:
    """Overwrite the dataset at `path` with `df`. A failed write leaves the existing data unchanged."""
    replace_folder(df.sparkSession, path, _build_writer(df, layout, files).save)


def append_batch(
    df: DataFrame,
    batch_id: int,
    path: str,
    layout: Layout,
    files: FileCount | None = None,
) -> bool:
    """Append a micro-batch exactly once. Return True if this call computed its rows.

    The batch is committed atomically to a hidden location, and its `batch=N` partitions are then
    moved into place; a retry only completes the pending moves. There is no manifest, so any tool
    can read any partition, and partitions can be replaced individually.
    """
    spark = df.sparkSession
    batch_df = df.withColumn(BATCH_COLUMN, lit(batch_id))
    commit_path = f"{path}/{COMMITTED_BATCHES}/{batch_id}"
    is_new = commit_folder(
        spark, commit_path, _build_writer(batch_df, layout.by_batch(), files).save
    )

    pending_partitions = [""]
    for _ in layout.by_batch().folders:
        pending_partitions = [
            f"{partition}/{name}"
            for partition in pending_partitions
            for name in filesystem.list_children(spark, commit_path + partition)
        ]
    for partition in pending_partitions:
        filesystem.rename(spark, commit_path + partition, path + partition)
    return is_new
