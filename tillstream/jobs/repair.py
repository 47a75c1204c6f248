"""Reconcile the serving table with the report by overwriting only the months that differ."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from tillstream.functions.text import null_to_empty
from tillstream.jobs.load import read_serving_table
from tillstream.operators.filters import ALL_DATED, Period, keep_period
from tillstream.plans.scratch import materialize
from tillstream.schema import REPORT_FIELDS, REPORT_TITLES
from tillstream.sinks.database import ServingTable, create_scratch_table
from tillstream.sources.report import Report
from tillstream.sources.tables import load_database_rows, stored_report


def _period_key() -> Column:
    return struct(
        *(null_to_empty(col(name)).alias(name) for name in ("txn_year", "txn_month"))
    ).alias("period")


def repair_table(
    report: Report, table: ServingTable, period: Period | None = None
) -> DataFrame:
    """Atomically replace stale periods and return their `txn_year` and `txn_month`, with nulls as empty strings.

    A period is stale if any row's occurrence count differs between the table and the report's dated rows.
    `period` limits the scope of the repair. The diff is recomputed on every run, so a failed repair is safe to retry.
    """
    expected = keep_period(report.rows(period or ALL_DATED)).select(
        *REPORT_FIELDS, _period_key()
    )
    spark = expected.sparkSession
    if table.receipts(spark) is not None:
        raise ValueError(
            "this table is loaded file by file, and would get repaired rows again; load it in full first"
        )
    expected = materialize(expected, "expected")
    actual = read_serving_table(spark, table).select(*REPORT_FIELDS, _period_key())
    if period is not None:
        actual = keep_period(actual, period)
    signed_rows = expected.withColumn("sign", lit(1)).union(
        actual.withColumn("sign", lit(-1))
    )
    count_diffs = signed_rows.groupBy(*expected.columns).agg(
        F.sum("sign").alias("balance")
    )
    stale_periods = materialize(
        count_diffs.filter("balance <> 0").select("period").distinct(), "stale-periods"
    )
    if not stale_periods.isEmpty():
        replacements = expected.join(stale_periods, "period", "left_semi").drop(
            "period"
        )
        table.replace_groups(
            *(
                df.withColumnsRenamed(REPORT_TITLES)
                for df in (stale_periods.select("period.*"), replacements)
            )
        )
    return stale_periods.select("period.*")


def repair_report_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the stored database table from the stored report. `reloaded` flags rows in periods that were stale."""
    table = create_scratch_table(spark)
    table.replace(load_database_rows(spark, sf_dir).withColumnsRenamed(REPORT_TITLES))
    stale_periods = repair_table(stored_report(spark, sf_dir), table).select(
        _period_key(), lit(True).alias("reloaded")
    )
    rows = (
        read_serving_table(spark, table)
        .select("*", _period_key())
        .join(stale_periods, "period", "left")
    )
    return rows.select(*REPORT_FIELDS, isnotnull("reloaded").alias("reloaded"))
