"""Compact the small files written by streaming jobs into a few large ones, always in a separate directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream import filesystem
from tillstream.layouts import REPORT_TEXT, SHORT_FRAUD_FEED, Layout
from tillstream.plans.scratch import scratch_path
from tillstream.plans.shaping import AUTO, FileCount
from tillstream.sinks.files import replace_rows
from tillstream.sources.files import parse_lines, read_folder
from tillstream.sources.report import Report, ReportFolder
from tillstream.sources.tables import load_lines, stored_report

COMPACT_REPORT = REPORT_TEXT.partitioned_by("txn_year", "txn_month")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise `ValueError` if the source and target are the same path or one is nested under the other."""
    if filesystem.paths_overlap(spark, source, target):
        raise ValueError(
            f"the target {target} must be separate from the source {source}"
        )


def compact_files(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    layout: Layout = SHORT_FRAUD_FEED,
    files: FileCount = 1,
) -> None:
    """Overwrite the target directory with the source records, parsed using the layout's typed schema.

    The source is either a directory path or a DataFrame of raw lines.
    """
    if isinstance(source, DataFrame):
        df = parse_lines(source, layout)
    else:
        require_disjoint_paths(spark, source, target)
        df = read_folder(spark, source, layout)
    replace_rows(df, target, layout, files)


def compact_report(report: Report, target: str, files: FileCount = 1) -> None:
    """Rewrite all committed report rows partitioned by year and month, with `files` files per partition."""
    if isinstance(report, ReportFolder):
        require_disjoint_paths(report.spark, report.path, target)
    replace_rows(report.rows(), target, COMPACT_REPORT, files)


def compact_feed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the stored feed files and read the output back."""
    target = scratch_path(spark, "compact-feed")
    compact_files(spark, load_lines(spark, sf_dir, "feed_lines"), target, files=AUTO)
    return read_folder(spark, target, SHORT_FRAUD_FEED)


def compact_report_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the stored report and read the output back."""
    target = scratch_path(spark, "compact-report")
    compact_report(stored_report(spark, sf_dir), target, files=AUTO)
    return read_folder(spark, target, COMPACT_REPORT)
