"""Check the physical plan properties that the jobs depend on at scale."""

import re

import pytest
from pyspark.sql.functions import col, md5, spark_partition_id, when

from tests.builders import count_by, make_transactions_df, make_txn
from tests.compare import assert_matches_sql
from tillstream.analytics import (
    billing,
    card_signals,
    expected_sql,
    fraud,
    networks,
    spend,
)
from tillstream.jobs.clean import clean_messages, clean_transactions_partitioned
from tillstream.jobs.publish import build_export_payloads
from tillstream.jobs.routing import validate_messages
from tillstream.models.habits import with_unusualness
from tillstream.monitors.alerts import card_quarter_hours
from tillstream.plans.shaping import join_lookup, prefilter_by_keys
from tillstream.quality.exports import validate_export_files
from tillstream.quality.key_drift import key_usage
from tillstream.sources.files import read_headers
from tillstream.sources.report import ReportTables
from tillstream.sources.tables import load_topic, load_transactions


def get_executed_plan(df, run: bool = False) -> str:
    execution = df._jdf.queryExecution()
    if run:
        execution.toRdd().count()
    return execution.executedPlan().toString()


@pytest.fixture
def as_if_huge(configure):
    """Simulate large inputs by disabling auto-broadcast joins and lowering the AQE skew threshold to 20 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


@pytest.fixture
def skewed_lines(spark):
    """Return lines from 1,000 files, skewed so that one file holds about a third of the rows."""
    row_id = col("id")
    file_id = when((row_id >= 1000) & (row_id % 3 == 0), 0).otherwise(row_id % 1000)
    line_no = when(row_id < 1000, 1).otherwise(row_id)
    lines_df = spark.range(0, 60_000, 1, 8).select(
        file_id, line_no, md5(row_id.cast("string"))
    )
    return lines_df.toDF("file_id", "line_no", "line_text")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_clean_messages_has_no_shuffle_or_python_udf(spark, data_dir, scale):
    plan = get_executed_plan(clean_messages(load_topic(data_dir / scale).read(spark)))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan


@pytest.mark.parametrize(
    "step", [clean_messages, validate_messages, card_quarter_hours, key_usage]
)
def test_payload_is_parsed_once(spark, odd_tables, step):
    assert (
        get_executed_plan(step(load_topic(odd_tables).read(spark))).count("from_json(")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scan = get_executed_plan(billing.recurring_charges(spark, odd_tables)).partition(
        "PushedFilters"
    )[2]
    assert "EqualTo(is_fraud,No)" in scan and "merchant_city" not in scan


def test_period_filter_prunes_report_partitions(spark, odd_tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    year_df = clean_transactions_partitioned(spark, odd_tables).filter(
        col("txn_year") == "2022"
    )
    regular_filters, overflow_filters = re.findall(
        r"PartitionFilters: (.*), PushedFilters", get_executed_plan(year_df)
    )
    assert (
        re.search(r"\(Year#\d+ = 2022\)", regular_filters)
        and "__OVERFLOW__" in overflow_filters
    )


def test_card_velocity_shuffles_transactions_twice(spark, odd_tables, as_if_huge):
    plan = get_executed_plan(card_signals.card_velocity(spark, odd_tables))
    # The third shuffle only moves one row per card and week.
    assert plan.count("Exchange") == 3 and plan.count("FileScan") == 2


def test_anomaly_scoring_avoids_explode_before_shuffle_and_splits_hot_user(
    spark, as_if_huge, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scored_df = with_unusualness(make_transactions_df(spark, [make_txn()] * 20_000))
    pre_shuffle_plan = get_executed_plan(scored_df).partition("Exchange")[2]
    assert "FileScan" in pre_shuffle_plan and "Generate" not in pre_shuffle_plan
    rows_per_partition = count_by(scored_df.select(spark_partition_id().alias("task")))
    assert (
        rows_per_partition.total() == 20_000 and max(rows_per_partition.values()) < 5000
    )


def test_top_cities_applies_limit_before_shuffle(spark, odd_tables):
    assert "row_number(), 10, Partial" in get_executed_plan(
        spend.report_top_cities(spark, odd_tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        card_signals.card_velocity,
        billing.double_charges,
        fraud.common_purchase_points,
        validate_export_files,
    ],
)
def test_no_single_partition_cross_join_forced_broadcast_or_python_udf(
    spark, odd_tables, as_if_huge, query
):
    plan = get_executed_plan(query(spark, odd_tables))
    assert not any(
        keyword in plan
        for keyword in ("SinglePartition", "Cartesian", "Broadcast", "Python")
    )


def test_lookup_uses_skew_join_for_hot_key(skewed_lines, as_if_huge):
    counts_df = skewed_lines.groupBy("file_id").count()
    assert "skew=true" in get_executed_plan(
        join_lookup(skewed_lines, counts_df, ["file_id"]), run=True
    )
    assert "skew=true" in get_executed_plan(
        prefilter_by_keys(skewed_lines, counts_df, ["file_id"]).distinct(), run=True
    )


def test_header_lookup_uses_skew_join_for_large_export(skewed_lines, as_if_huge):
    assert "skew=true" in get_executed_plan(
        build_export_payloads(skewed_lines, read_headers(skewed_lines)), run=True
    )


def test_folder_lookup_uses_skew_join_for_large_report_file(
    spark, skewed_lines, as_if_huge
):
    files_df = spark.range(1000).selectExpr(
        "id AS file_id", "'Year=2022' AS folder", "true AS is_committed"
    )
    report = ReportTables(files_df, skewed_lines)
    assert "skew=true" in get_executed_plan(report.rows(), run=True)
    assert "skew=true" in get_executed_plan(
        report.rows(files=report.committed_files()), run=True
    )


def test_sharding_high_degree_nodes_preserves_risk_scores(spark, odd_tables):
    scores_df = networks.spread_risk(
        load_transactions(spark, odd_tables), edges_per_shard=3
    )
    assert_matches_sql(scores_df, expected_sql.RISK_SCORES_SQL, odd_tables)
