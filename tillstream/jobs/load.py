"""Load the report into the serving table that dashboards read."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstream.functions.moments import utc_midnight
from tillstream.operators.filters import ALL_DATED, Period
from tillstream.plans.scratch import materialize
from tillstream.schema import REPORT_FIELDS, REPORT_TITLES
from tillstream.sinks.console import preview
from tillstream.sinks.database import ServingTable, create_scratch_table
from tillstream.sources.report import Report
from tillstream.sources.tables import stored_report

_LINE_KEY = ("file_id", "line_no")


def load_report(
    report: Report, table: ServingTable, period: Period = ALL_DATED, show: bool = False
) -> None:
    """Overwrite the table with the report rows for `period`, with all columns as strings.

    The entire table is overwritten, not just that period. If `show` is set, sample rows and the
    schema are printed first.
    """
    rows = report.rows(period).select(*REPORT_FIELDS).withColumnsRenamed(REPORT_TITLES)
    if show:
        preview(rows)
    table.replace(rows)


def load_new_files(report: Report, table: ServingTable) -> int:
    """Incrementally load dated rows from files not yet loaded, and return the load number.

    The table's load manifest (`receipts`) has one entry per loaded file. Rows and entries are committed
    atomically, so a failed load is safe to retry. An entry with a null `file_id` records the load itself.
    Without a manifest, e.g. after a full load, the table's contents are unknown and it is fully reloaded.
    """
    files = report.committed_files()
    spark = files.sparkSession
    load_no = 1
    manifest = table.receipts(spark)
    if manifest is not None:
        load_no += manifest.agg(F.max("load_no")).first()[0]
        files = files.join(manifest, "file_id", "left_anti")
    files = materialize(files, "new-files")

    rows = report.rows(ALL_DATED, files).withColumnsRenamed(REPORT_TITLES)
    manifest_entries = files.union(spark.range(1).select(lit(None)))
    write = table.replace if manifest is None else table.append
    write(
        rows.withColumn("load_no", lit(load_no)),
        manifest_entries.withColumn("load_no", lit(load_no)),
    )
    return load_no


def read_serving_table(spark: SparkSession, table: ServingTable) -> DataFrame:
    """Read the serving table and rename its columns to the library's internal names."""
    return table.read(spark).withColumnsRenamed(
        {title: name for name, title in REPORT_TITLES.items()}
    )


def load_report_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all dated rows of the stored report and read the table back."""
    table = create_scratch_table(spark)
    load_report(stored_report(spark, sf_dir), table)
    return read_serving_table(spark, table)


def load_report_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load 2021 and then March 2023 into the same table, returning a snapshot from after each load."""
    table = create_scratch_table(spark)
    snapshots = []
    for load_no, period in enumerate([Period(2021), Period(2023, 3)], start=1):
        load_report(stored_report(spark, sf_dir), table, period)
        snapshot = read_serving_table(spark, table).select(
            lit(load_no).alias("load_no"), "*"
        )
        snapshots.append(materialize(snapshot, "table-content"))
    return reduce(DataFrame.union, snapshots)


def load_report_increments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally load the stored report as of 2022-01-01 and 2023-01-01, then twice in its current state."""
    report = stored_report(spark, sf_dir)
    table = create_scratch_table(spark)
    for year in (2022, 2023):
        load_new_files(report.as_of(utc_midnight(year, 1, 1)), table)
    load_new_files(report, table)
    load_new_files(report, table)
    return read_serving_table(spark, table).select(
        *_LINE_KEY, "load_no", *REPORT_FIELDS
    )


def report_month_all_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored report's September rows across all years. `matches_as_text` is false for month `09`."""
    rows = stored_report(spark, sf_dir).rows(Period(month=9))
    matches_as_text = Period(month="9").holds_month(col("txn_month"))
    return rows.select(*REPORT_FIELDS, matches_as_text.alias("matches_as_text"))


def preview_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print and return the first 20 rows that would be loaded from the stored report."""
    return preview(stored_report(spark, sf_dir).rows(ALL_DATED), order=_LINE_KEY)
