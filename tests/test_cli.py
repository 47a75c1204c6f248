import json

import pytest

from tests.builders import list_data_files, make_payload, count_by, make_txn
from tillstream.cli import COMMANDS, build_parser, main
from tillstream.schema import UNDERSCORE
from tillstream.sinks.database import ParquetTable, create_scratch_table


def run(command: str, *flags: str, **options) -> None:
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    main([command, *flags, *option_args])


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_pipeline_loads_csv_exports_into_database(spark, tmp_path):
    rows = [
        UNDERSCORE.keys,
        make_txn(),
        make_txn(is_fraud="Yes"),
        make_txn(txn_year="2021"),
    ]
    (tmp_path / "export.csv").write_text(
        "".join(",".join(row.values()) + "\n" for row in rows)
    )
    table = create_scratch_table(spark)
    report_dir = tmp_path / "report"
    path_options = {
        "topic": tmp_path / "topic",
        "report": report_dir,
        "checkpoint": tmp_path / "checkpoint",
    }

    run(
        "chain",
        exports=tmp_path / "export.csv",
        database=table.url,
        rate=2,
        **path_options,
    )
    assert count_by(table.read(spark), "Year", "Amount") == {
        ("2021", "20.0"): 1,
        ("2022", "20.0"): 1,
    }
    run("load-report", "--truncate", report=report_dir, database=table.url, year=2021)
    assert count_by(table.read(spark), "Year") == {"2021": 1}
    run("load-new-files", report=report_dir, database=tmp_path / "tables")
    assert ParquetTable(str(tmp_path / "tables/report")).read(spark).count() == 2


def test_clean_writes_month_partitioned_parquet_and_logs_progress(spark, rig, tmp_path):
    rig.send(make_payload(), make_payload(is_fraud=None))
    stream_options = {
        "source": rig.topic.path,
        "output": rig.output,
        "checkpoint": rig.checkpoint,
        "trigger": "drain",
    }
    run(
        "clean",
        "--by-month",
        "--keep-unlabelled",
        file_format="parquet",
        progress_log=tmp_path / "log",
        **stream_options,
    )
    assert count_by(spark.read.parquet(rig.output), "Year", "Month", "Amount") == {
        (2022, 3, 240000.0): 2
    }
    assert [
        json.loads(path.read_text())["numInputRows"]
        for path in list_data_files(tmp_path / "log", ".json")
    ] == [2]


def test_read_monitor_prints_monitor_output(spark, rig, capsys):
    rig.send(*[make_payload(user_id="busy")] * 4)
    run(
        "monitor-card-bursts",
        source=rig.topic.path,
        output=rig.output,
        checkpoint=rig.checkpoint,
        trigger="drain",
    )
    run("read-monitor", name="card-bursts", path=rig.output)
    assert capsys.readouterr().out.count("busy") == 4


def test_analyse_writes_result_to_parquet(spark, odd_tables, tmp_path):
    run(
        "analyse",
        name="profile",
        path=f"{odd_tables}/card_transactions.parquet",
        output=tmp_path / "profile",
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 15


def test_load_and_repair_accept_string_period_filters(spark, rig, tmp_path):
    rig.send(
        *(make_payload(txn_year="unknown", txn_month=month) for month in ("9", "09"))
    )
    run(
        "clean",
        source=rig.topic.path,
        output=rig.output,
        checkpoint=rig.checkpoint,
        trigger="drain",
        files="auto",
    )
    table = ParquetTable(str(tmp_path / "report"))
    run(
        "load-report",
        report=rig.output,
        database=tmp_path,
        year_text="unknown",
        month_text="09",
    )
    assert count_by(table.read(spark), "Month") == {"09": 1}
    run("repair-table", report=rig.output, database=tmp_path, month_text="9")
    assert count_by(table.read(spark), "Month") == {"09": 1, "9": 1}


def test_publish_reports_delivery_counts_and_tail_prints_messages(
    spark, rig, tmp_path, capsys
):
    (tmp_path / "export.csv").write_text("name\n" + "value\n" * 30)
    run("publish-exports", exports=tmp_path / "export.csv", topic=rig.topic.path)
    assert "30 messages sent, 0 messages failed" in capsys.readouterr().out
    for tail_options, expected_count in (({}, 30), ({"rows_per_batch": 3}, 3)):
        run(
            "tail",
            source=rig.topic.path,
            start="earliest",
            trigger="drain",
            **tail_options,
        )
        assert capsys.readouterr().out.count("value") == expected_count


def test_consumers_run_concurrently_and_report_lag(spark, rig, capsys):
    rig.send(make_payload(user_id="echoed"), make_payload(is_fraud="Yes"), None)
    consumer_options = {
        "source": rig.topic.path,
        "output": rig.output,
        "checkpoint": rig.checkpoint,
    }
    run(
        "consumers",
        "--echo",
        trigger="drain",
        consumer=f"report={rig.topic.path}?max_bytes_per_batch=1",
        **consumer_options,
    )
    assert capsys.readouterr().out.count("echoed") == 1
    rig.send(make_payload())
    run("consumer-lags", **consumer_options)
    lags = [line.split() for line in capsys.readouterr().out.splitlines()[1:]]
    rows_written = {"archive": "2", "fraud_feed": "1", "report": "1"}
    assert lags == [
        [name, "0", "2", "3", count, "1"] for name, count in rows_written.items()
    ]
