"""Pipeline reconciliation: rows dropped before the serving table, and rows not yet loaded into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from tillstream.functions import money
from tillstream.functions.moments import utc_midnight
from tillstream.functions.text import empty_to_null, trim_padding
from tillstream.jobs.load import load_report, read_serving_table
from tillstream.operators.codec import with_json_record
from tillstream.operators.filters import ALL_DATED
from tillstream.schema import FRAUD, LEGITIMATE, REPORT_FIELDS, SPACED, UNDERSCORE
from tillstream.sinks.database import ServingTable, create_scratch_table
from tillstream.sources.report import Report
from tillstream.sources.tables import stored_report, load_topic


def message_fates(messages: DataFrame) -> DataFrame:
    """Return the message count and exact USD total for each outcome of the main job and the load.

    Only `reported` and `reported_without_amount` reach the serving table. All other messages are
    silently dropped, and any of them except `fraud` may be legitimate spend.
    """
    record = col("record")
    json_keys = [
        *(UNDERSCORE.keys[field] for field in ("txn_year", "amount", "is_fraud")),
        SPACED.keys["is_fraud"],
    ]
    year, amount, fraud_flag, spaced_fraud_flag = (record[key] for key in json_keys)
    has_valid_year = ALL_DATED.holds_year(empty_to_null(trim_padding(year))).eqNullSafe(
        True
    )
    outcome = (
        when(record.isNull(), "unreadable")
        .when(fraud_flag.isNull() & spaced_fraud_flag.isNotNull(), "spaced_keys")
        .when(fraud_flag == FRAUD, "fraud")
        .when(~fraud_flag.eqNullSafe(LEGITIMATE), "unlabelled")
        .when(~has_valid_year, "undated")
        .when(money.report_amount(amount).isNull(), "reported_without_amount")
        .otherwise("reported")
    )
    return (
        with_json_record(messages, json_keys)
        .groupBy(outcome.alias("fate"))
        .agg(
            count("*").alias("messages"),
            money.total(money.usd(amount)).alias("total_usd"),
        )
    )


def compare_table_with_report(report: Report, table: ServingTable) -> DataFrame:
    """Return report and table row counts per year and month, with the table's missing and surplus counts.

    Rows have no primary key and may be duplicated, so the two sides are compared as multisets.
    """
    report_df = report.rows(ALL_DATED).select(
        *REPORT_FIELDS, lit(True).alias("in_report")
    )
    table_df = read_serving_table(report_df.sparkSession, table).select(
        *REPORT_FIELDS, lit(False)
    )
    occurrences = (
        report_df.union(table_df)
        .groupBy(*REPORT_FIELDS)
        .agg(
            count_if("in_report").alias("reported"),
            count_if(~col("in_report")).alias("loaded"),
        )
    )
    count_diff = col("reported") - col("loaded")
    return occurrences.groupBy("txn_year", "txn_month").agg(
        F.sum("reported").alias("report_rows"),
        F.sum("loaded").alias("table_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
    )


def message_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the stored messages by processing outcome."""
    return message_fates(load_topic(sf_dir).read(spark))


def reconcile_report_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the stored report against a table last loaded at midnight UTC on 2023-01-01."""
    report = stored_report(spark, sf_dir)
    table = create_scratch_table(spark)
    load_report(report.as_of(utc_midnight(2023, 1, 1)), table)
    return compare_table_with_report(report, table)
