"""Report folder audits, used to decide what to clean up, rebuild or compact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillstream.sources.report import Report
from tillstream.sources.tables import stored_report


def audit_folders(report: Report, small_below: int = 10) -> DataFrame:
    """Count uncommitted files from failed writes, missing committed files and small files per folder."""
    is_committed = col("is_committed")
    data_lines = col("data_lines")
    row_count = coalesce(data_lines, lit(0))
    return (
        report.inventory()
        .groupBy("folder")
        .agg(
            count("*").alias("file_count"),
            count_if(~is_committed).alias("uncommitted_files"),
            count_if(is_committed & data_lines.isNull()).alias("lost_files"),
            count_if(is_committed & (data_lines < small_below)).alias("small_files"),
            F.sum(when(is_committed, row_count).otherwise(0)).alias("committed_rows"),
            F.sum(when(~is_committed, row_count).otherwise(0)).alias("leftover_rows"),
            F.max(when(is_committed, col("written_at"))).alias("last_commit"),
        )
    )


def audit_report_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the stored report."""
    return audit_folders(stored_report(spark, sf_dir))
