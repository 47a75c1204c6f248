"""Validate CSV exports before they are published."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    sha2,
    shiftright,
    size,
    unhex,
    when,
    xxhash64,
)

from tillstream.functions.text import csv_fields
from tillstream.operators.ordered import BLOCK, with_running_totals
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import join_lookup
from tillstream.schema import DIALECTS
from tillstream.sources.files import is_data_line, read_headers
from tillstream.sources.tables import load_lines

# Rank lines in blocks of 2^16 so that a large file is distributed across tasks.
_BLOCK_BITS = 16


def _detect_dialect(field_names: Column) -> Column:
    """Return the name of the first dialect whose keys all appear in the header, or `unknown`."""
    matches = [
        when(
            size(array_except(lit(list(dialect.keys.values())), field_names)) == 0,
            dialect.name,
        )
        for dialect in DIALECTS.values()
    ]
    return coalesce(*matches, lit("unknown"))


def check_exports(lines: DataFrame) -> DataFrame:
    """Report each file's dialect, its short and long record counts, and the earliest file it duplicates.

    Files are compared by fingerprint: the line count and two sums of 64-bit hashes over each line's
    rank and digest. Sums support partial aggregation, so no task has to hold an entire file.
    """
    text = col("line_text")
    line_stats = lines.select(
        "file_id",
        "line_no",
        shiftright("line_no", _BLOCK_BITS).alias(BLOCK),
        when(is_data_line(), size(csv_fields(text))).alias("fields"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    ranked = with_running_totals(line_stats, ["file_id"], "line_no", rank=lit(1))
    hashes = [
        xxhash64(lit(seed), "rank", "digest").cast("decimal(28,0)") for seed in (1, 2)
    ]
    by_field_count = ranked.groupBy("file_id", "fields").agg(
        count("*").alias("lines"),
        F.sum(hashes[0]).alias("left"),
        F.sum(hashes[1]).alias("right"),
    )

    def count_records(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    field_names = col("field_names")
    field_count = col("fields")
    header_field_count = col("header_fields")
    with_headers = by_field_count.join(
        read_headers(lines), "file_id", "left"
    ).withColumns(
        {
            "dialect": _detect_dialect(field_names),
            "header_fields": coalesce(array_size(field_names), lit(0)),
        }
    )
    file_stats = with_headers.groupBy("file_id", "dialect", "header_fields").agg(
        count_records(field_count.isNotNull()).alias("records"),
        count_records(field_count < header_field_count).alias("short_records"),
        count_records(field_count > header_field_count).alias("long_records"),
        concat_ws(":", F.sum("lines"), F.sum("left"), F.sum("right")).alias(
            "fingerprint"
        ),
    )
    files = materialize(file_stats, "export-files")
    originals = files.groupBy("fingerprint").agg(F.min("file_id").alias("original"))
    copy_of = when(col("original") < col("file_id"), col("original"))
    return (
        join_lookup(files, originals, ["fingerprint"])
        .withColumn("copy_of", copy_of)
        .drop("fingerprint", "original")
    )


def validate_export_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the stored CSV exports."""
    return check_exports(load_lines(spark, sf_dir, "export_lines"))
