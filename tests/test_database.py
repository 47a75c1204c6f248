"""Tests for loading into Spark's embedded Derby database and into Parquet tables."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import make_df, make_payload, count_by
from tests.compare import assert_matches_sql
from tillstream.jobs import expected_sql
from tillstream.jobs.clean import start_clean_transactions
from tillstream.jobs.load import (
    load_new_files,
    load_report,
    load_report_increments,
    load_report_period,
)
from tillstream.jobs.repair import repair_report_table, repair_table
from tillstream.layouts import REPORT_BY_MONTH
from tillstream.operators.filters import Period
from tillstream.quality.reconcile import compare_table_with_report
from tillstream.schema import REPORT_TITLES
from tillstream.sinks.database import (
    JDBC_URL_SETTING,
    JdbcTable,
    ParquetTable,
    build_page_predicates,
    create_scratch_table,
)
from tillstream.sources.report import ReportFolder


@pytest.fixture(params=["jdbc", "parquet"])
def table(request, spark, tmp_path):
    return (
        create_scratch_table(spark)
        if request.param == "jdbc"
        else ParquetTable(str(tmp_path / "table"))
    )


def words(spark, *values):
    return make_df(spark, [(value,) for value in values], "word string")


def test_full_load_overwrites_table(spark, rig, table, capsys):
    rig.send(
        make_payload(txn_year="2021"),
        make_payload(txn_month="03", amount="$559.00"),
        make_payload(txn_year="-1"),
    )
    rig.run(start_clean_transactions, layout=REPORT_BY_MONTH)
    report = ReportFolder(spark, rig.output)

    load_report(report, table, show=True)
    assert count_by(table.read(spark), "Year") == {"2021": 1, "2022": 1}
    assert "Is_Fraud?: string" in capsys.readouterr().out
    load_report(report, table, Period(2022, 3))
    assert table.read(spark).columns == list(REPORT_TITLES.values())
    assert count_by(table.read(spark), "Year", "Month", "Amount") == {
        ("2022", "03", "1.3416E7"): 1
    }


def test_incremental_load_ingests_each_file_once(spark, rig, table):
    report = ReportFolder(spark, rig.output)
    for _ in range(2):
        rig.send(make_payload(), make_payload())
        rig.run(start_clean_transactions)
        load_new_files(report, table)
    assert [load_new_files(report, table), load_new_files(report, table)] == [3, 4]
    assert count_by(table.read(spark), "load_no") == {1: 2, 2: 2}


def test_interleaved_full_and_incremental_loads_do_not_duplicate_rows(
    spark, rig, table
):
    report = ReportFolder(spark, rig.output)
    for expected_count, load_fn in enumerate(
        [load_new_files, load_report, load_new_files, load_new_files], start=1
    ):
        rig.send(make_payload())
        rig.run(start_clean_transactions)
        load_fn(report, table)
        assert table.read(spark).count() == expected_count
    with pytest.raises(ValueError, match="file by file"):
        repair_table(report, table)


def test_repair_overwrites_only_stale_periods_matching_filter(spark, rig, table):
    rig.send(*(make_payload(txn_month=month) for month in ("9", "09", "10")))
    rig.run(start_clean_transactions)
    report = ReportFolder(spark, rig.output)
    edited_city = when(col("txn_month") == "10", col("merchant_city")).otherwise(
        "edited"
    )
    table.replace(
        report.rows()
        .drop("file_id")
        .withColumn("merchant_city", edited_city)
        .withColumnsRenamed(REPORT_TITLES)
    )

    assert count_by(repair_table(report, table, Period(month="09"))) == {
        ("2022", "09"): 1
    }
    assert set(count_by(table.read(spark), "Month", "Merchant_City")) == {
        ("9", "edited"),
        ("09", "Town"),
        ("10", "Town"),
    }
    assert count_by(repair_table(report, table)) == {("2022", "9"): 1}
    assert repair_table(report, table).isEmpty() and count_by(
        table.read(spark), "Merchant_City"
    ) == {"Town": 3}


def test_reconciliation_detects_row_mismatch_when_counts_match(spark, rig, table):
    rig.send(make_payload(txn_day="1"), make_payload(txn_day="2"))
    rig.run(start_clean_transactions)
    report = ReportFolder(spark, rig.output)
    table.replace(
        report.rows()
        .withColumn("transaction_date", lit("1/3/2022"))
        .withColumnsRenamed(REPORT_TITLES)
    )
    assert count_by(compare_table_with_report(report, table)) == {
        ("2022", "3", 2, 2, 1, 1): 1
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (load_report_period, expected_sql.LOADED_PERIODS_SQL),
        (load_report_increments, expected_sql.LOADED_INCREMENTS_SQL),
        (repair_report_table, expected_sql.REPAIRED_TABLE_SQL),
    ],
    ids=["periods", "increments", "repair"],
)
def test_scratch_table_falls_back_to_parquet_on_cluster(
    spark, odd_tables, monkeypatch, query, sql
):
    monkeypatch.setattr(
        "tillstream.sinks.database.runs_in_one_process", lambda session: False
    )
    with pytest.warns(UserWarning, match=JDBC_URL_SETTING):
        assert isinstance(create_scratch_table(spark), ParquetTable)
        assert_matches_sql(query(spark, odd_tables), sql, odd_tables)


def test_scratch_table_uses_configured_jdbc_url_on_any_master():
    session = SimpleNamespace(
        conf={"spark.master": "yarn", JDBC_URL_SETTING: "jdbc:postgresql://host/trials"}
    )
    first = create_scratch_table(session)
    second = create_scratch_table(session)
    assert first.url == "jdbc:postgresql://host/trials" and first.name != second.name


def test_page_predicates_partition_table_by_ctid_range():
    assert build_page_predicates(0, 4) == ["ctid >= '(0,0)'::tid"]
    assert build_page_predicates(9, 2) == [
        "ctid >= '(0,0)'::tid AND ctid < '(4,0)'::tid",
        "ctid >= '(4,0)'::tid",
    ]


def test_append_commits_rows_and_receipts_atomically(spark, table):
    table.append(words(spark, "first"), words(spark, "receipt"))
    failing_receipts_df = words(spark, "receipt").withColumn(
        "word", raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(words(spark, "second"), failing_receipts_df)
    assert count_by(table.read(spark)) == {"first": 1}
    assert count_by(table.receipts(spark)) == {"receipt": 1}


def test_append_rolls_back_on_database_error(spark):
    table = create_scratch_table(spark)
    table.append(words(spark, "first"), words(spark, "receipt"))
    with pytest.raises(Exception, match="unknown_column"):
        table.append(
            words(spark, "second"), words(spark, "receipt").toDF("unknown_column")
        )
    assert count_by(table.read(spark)) == {"first": 1}


def test_task_retry_does_not_duplicate_rows_in_target_table(spark, monkeypatch):
    original_insert, attempts = JdbcTable._insert, []

    def insert_twice_on_first_attempt(self, df, staging_table):
        attempts.append(staging_table)
        inserted = original_insert(self, df, staging_table)
        if len(attempts) == 1:
            df.write.jdbc(self.url, staging_table, mode="append")
        return inserted

    monkeypatch.setattr(JdbcTable, "_insert", insert_twice_on_first_attempt)
    table = create_scratch_table(spark)
    table.replace(words(spark, "a", "a", "b"))
    assert count_by(table.read(spark)) == {"a": 2, "b": 1}


def test_truncate_preserves_table_schema(spark):
    table = replace(create_scratch_table(spark), truncate=True)
    table.replace(words(spark, "old").withColumn("note", col("word")))
    table.replace(words(spark, "😀" * 40_000, "", None))
    assert set(count_by(table.read(spark))) == {
        ("😀" * 40_000, None),
        ("", None),
        (None, None),
    }


def test_unreachable_database_raises_instead_of_returning_empty(spark, tmp_path):
    unreachable_table = replace(
        create_scratch_table(spark), url=f"jdbc:derby:{tmp_path}/absent"
    )
    with pytest.raises(Exception, match="not found"):
        unreachable_table.receipts(spark)


def test_repr_omits_credentials():
    # This is a dummy password for the test.
    table = JdbcTable(
        "jdbc:postgresql://host/db?password=opensesame",
        properties={"password": "opensesame"},
    )
    assert "opensesame" not in repr(table)
