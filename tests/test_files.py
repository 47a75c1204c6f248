import csv
import io
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, md5, raise_error

from tests.builders import (
    list_data_files,
    make_df,
    make_payload,
    count_by,
    make_transactions_df,
    make_txn,
)
from tillstream.jobs.clean import start_clean_transactions
from tillstream.jobs.compaction import COMPACT_REPORT, compact_files, compact_report
from tillstream.jobs.typed_table import TYPED_TABLE, build_typed_table
from tillstream.layouts import (
    REPORT,
    REPORT_BY_MONTH,
    SHORT_FRAUD_FEED,
    VERBATIM_CSV,
    Layout,
)
from tillstream.operators.filters import Period
from tillstream.plans import scratch
from tillstream.quality.report_folder import audit_folders
from tillstream.schema import REPORT_FIELDS, text_columns
from tillstream.sinks import files as file_sinks
from tillstream.sinks.folders import VersionedFolder, finish_replacement
from tillstream.sources.files import read_csv_lines, read_folder, read_csv_with_headers
from tillstream.sources.report import ReportFolder

PAIR_LAYOUT = Layout(text_columns(["a", "b"]))
PADDING_CHARS = "".join(map(chr, range(33)))


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def make_special_char_pairs(count: int) -> list[tuple[str, str]]:
    """Generate random string pairs containing characters that need special handling in CSV."""
    rng = random.Random(0)

    def make_value() -> str:
        return "".join(rng.choices('a"\\,\n\r #\t\0é', k=rng.randrange(6)))

    return [(make_value(), make_value()) for _ in range(count)]


@pytest.mark.parametrize(
    "options, padding",
    [({}, PADDING_CHARS), (VERBATIM_CSV, "")],
    ids=["spark", "verbatim"],
)
def test_special_characters_round_trip_through_csv(spark, tmp_path, options, padding):
    rows = make_special_char_pairs(5000)
    layout = Layout(PAIR_LAYOUT.columns, options=options)
    file_sinks.append_rows(
        make_df(spark, rows, "a string, b string"), str(tmp_path), layout
    )
    expected = Counter(
        tuple(value.strip(padding) or None for value in row) for row in rows
    )
    assert count_by(read_folder(spark, str(tmp_path), layout)) == expected


def test_csv_with_headers_reads_blanks_as_empty_strings(spark, tmp_path):
    write(tmp_path / "export.csv", 'User,Errors?\n007,\n," a ""b"" \\"\n')
    df = read_csv_with_headers(spark, str(tmp_path))
    assert df.columns == ["User", "Errors?"]
    assert set(count_by(df)) == {("007", ""), ("", ' a "b" \\')}


def test_multiline_records_are_reassembled_across_file_splits(
    spark, tmp_path, configure
):
    records = ['5" disk,x']
    for row in make_special_char_pairs(400):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    write(tmp_path / "export.csv", "\r\n".join(records) + "\r\n")
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    lines_df = read_csv_lines(spark, str(tmp_path)).orderBy("line_no")
    start_lines = accumulate((record.count("\n") + 1 for record in records), initial=1)
    assert [(row.line_no, row.line_text) for row in lines_df.collect()] == list(
        zip(start_lines, records)
    )


def test_bare_quotes_line_endings_and_reordered_headers_match_csv_module(
    spark, tmp_path, configure
):
    rng, expected = random.Random(3), Counter()
    values = [
        'Pizza 12"',
        '5" disk',
        "$1.00",
        "",
        '"a,""b""\n,c"',
        '"\r\n"',
        '"x\n"""',
        'a""b',
        '",\n,"',
    ]
    for header, eol in (("a,b,c", "\n"), ("c,a,b", "\r\n")):
        text = eol.join(
            [header, *(",".join(rng.choices(values, k=3)) for _ in range(150)), ""]
        )
        write(tmp_path / f"{header[0]}.csv", text)
        expected.update(
            (row["a"], row["b"], row["c"])
            for row in csv.DictReader(io.StringIO(text, newline=""))
        )
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    assert count_by(read_csv_with_headers(spark, str(tmp_path))) == expected


def test_quoted_field_can_span_many_lines(spark, tmp_path):
    write(tmp_path / "export.csv", 'a,b\n1,"' + "x\n" * 12_000 + '"\n2,y\n')
    assert count_by(read_csv_with_headers(spark, str(tmp_path))) == {
        ("1", "x\n" * 12_000): 1,
        ("2", "y"): 1,
    }


def test_readers_handle_crlf_line_endings(spark, tmp_path):
    write(
        tmp_path / "report/part.csv",
        "header\r\n1/2/2021,2021,2,6:26:00,1.0,Town,AA,No\r\n",
    )
    write(tmp_path / "feed/part.csv", '1,No\r\n\r\n2\r\n3,\r\n4,"a\nb"\r\n')
    assert count_by(
        ReportFolder(spark, str(tmp_path / "report")).rows(), "is_fraud"
    ) == {"No": 1}
    assert count_by(
        read_folder(spark, str(tmp_path / "report"), REPORT), "is_fraud"
    ) == {"No": 1}
    feed_df = read_folder(spark, str(tmp_path / "feed"), PAIR_LAYOUT)
    assert count_by(feed_df) == Counter(
        [("1", "No"), ("2", None), ("3", None), ("4", "a\nb")]
    )


def test_partition_discovery_ignores_folders_above_report_root(spark, tmp_path):
    write(
        tmp_path / "Year=2020/report/part.csv",
        "header\n1/2/2022,2022,2,6:26:00,1.0,Town,AA,No\n",
    )
    df = ReportFolder(spark, str(tmp_path / "Year=2020/report")).rows()
    assert count_by(df, "txn_year", "txn_month", "is_fraud") == {("2022", "2", "No"): 1}


def test_path_unsafe_partition_values_round_trip(spark, rig):
    periods = [
        ("9" * 300, "3"),
        ("2022", "é" * 300),
        ("2\0 2", "3"),
        ("__OVERFLOW__", "3"),
        ("2022", "3"),
    ]
    rig.send(*(make_payload(txn_year=year, txn_month=month) for year, month in periods))
    rig.run(start_clean_transactions, layout=REPORT_BY_MONTH)
    expected = Counter((f"5/{month}/{year}", year, month) for year, month in periods)
    for df in (
        read_folder(spark, rig.output, REPORT_BY_MONTH),
        ReportFolder(spark, rig.output).rows(),
    ):
        assert count_by(df, *REPORT_FIELDS[:3]) == expected
    assert ReportFolder(spark, rig.output).rows(Period("9" * 300)).count() == 1


def test_unclosed_quote_raises_with_file_and_line_number(spark, tmp_path):
    write(tmp_path / "export.csv", 'a,b\n1,"cut short\n2,3\n')
    with pytest.raises(ValueError, match="line 2 of .*export.csv"):
        read_csv_lines(spark, str(tmp_path))


@pytest.fixture
def mixed_report(spark, tmp_path):
    folder = tmp_path / "old report"
    write(folder / "flat.csv", "header\n1/2/2021,2021,2,6:26:00,1.0,Town,AA,No\n")
    write(folder / "Year=2022/part.csv", "header\n1/2/2022,02,6:26:00,1.0,Town,AA,No\n")
    write(
        folder / "Year=2023/Month=2/part.csv",
        "header\n1/2/2023,6:26:00,1.0,Town,AA,No\n",
    )
    write(
        folder / "Year=a%2Fb+/Month=__HIVE_DEFAULT_PARTITION__/part.csv",
        "header\nx,6:26:00,1.0,Town,AA,No\n",
    )
    return ReportFolder(spark, str(folder))


def test_mixed_layout_report_maps_values_to_correct_columns(mixed_report):
    periods = [
        ("1/2/2021", "2021", "2"),
        ("1/2/2022", "2022", "02"),
        ("1/2/2023", "2023", "2"),
        ("x", "a/b+", None),
    ]
    expected = {(*period, "6:26:00", "1.0", "Town", "AA", "No") for period in periods}
    assert set(count_by(mixed_report.rows(), *REPORT_FIELDS)) == expected
    assert (
        set(
            count_by(
                mixed_report.rows(files=mixed_report.committed_files()), *REPORT_FIELDS
            )
        )
        == expected
    )
    assert count_by(mixed_report.rows(), "file_id") == count_by(
        mixed_report.committed_files()
    )


def test_reads_manifest_with_mixed_layouts_and_missing_file(spark, rig):
    for layout in (REPORT, REPORT.partitioned_by("txn_year"), REPORT_BY_MONTH):
        rig.send(make_payload())
        rig.run(start_clean_transactions, layout=layout)
    row = ("5/3/2022", "2022", "3", "6:26:00", "240000.0", "Town", "AA", "No")
    assert count_by(
        ReportFolder(spark, rig.output).rows(Period(2022, 3)), *REPORT_FIELDS
    ) == {row: 3}

    list_data_files(rig.output)[0].unlink()
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        ReportFolder(spark, rig.output).rows().count()
    assert ReportFolder(spark, rig.output, skip_lost=True).rows().count() == 2


def test_partitions_outside_period_are_not_read(mixed_report):
    write(
        Path(mixed_report.path) / "Year=2020/part.csv.gz",
        "made up for the test, and not gzip",
    )
    assert count_by(mixed_report.rows(Period(2022, 2)), "transaction_date") == {
        "1/2/2022": 1
    }


def test_report_reader_rejects_parquet_files(spark, tmp_path):
    make_transactions_df(spark, [make_txn()]).write.parquet(str(tmp_path / "report"))
    with pytest.raises(Exception, match="Parquet files"):
        ReportFolder(spark, str(tmp_path / "report")).rows().count()


def test_repeated_compaction_writes_one_file_with_header_per_partition(
    spark, mixed_report, tmp_path
):
    source_files = list_data_files(mixed_report.path)
    target = tmp_path / "compact"
    compact_report(mixed_report, str(target))
    compact_report(mixed_report, str(target))
    assert count_by(read_folder(spark, str(target), COMPACT_REPORT)) == count_by(
        mixed_report.rows(), *REPORT_FIELDS
    )
    (february_file,) = list_data_files(target / "Year=2022/Month=02")
    assert february_file.read_text().startswith("Transaction_Date,Time,Amount,")
    assert list_data_files(mixed_report.path) == source_files


def test_audit_detects_missing_and_orphaned_files_on_disk(spark, rig):
    rig.send(make_payload(), make_payload(), make_payload(txn_month="4"))
    rig.run(start_clean_transactions, layout=REPORT_BY_MONTH)
    march_file, april_file = list_data_files(rig.output)
    write(march_file.with_name("part-of-a-failed-task.csv"), march_file.read_text())
    april_file.unlink()
    audit_df = audit_folders(ReportFolder(spark, rig.output)).drop("last_commit")
    assert set(count_by(audit_df)) == {
        ("Year=2022/Month=3", 2, 1, 0, 1, 2, 2),
        ("Year=2022/Month=4", 1, 0, 1, 0, 0, 0),
    }


@pytest.mark.parametrize("settings, count", [({}, 1), ({"files": 3}, 3)])
def test_feed_compaction_applies_schema_and_file_count(
    spark, tmp_path, settings, count
):
    for index, amount in enumerate(["1.5", "n/a", "1e2"] * 4):
        write(
            tmp_path / f"feed/{index}.csv",
            f"Yes,2022,3,5/3/2022,6:26,Shop,Town,{amount}\n" * 3,
        )
    target = str(tmp_path / "compact")
    compact_files(spark, str(tmp_path / "feed"), target, **settings)
    assert len(list_data_files(target)) == count
    assert count_by(read_folder(spark, target, SHORT_FRAUD_FEED), "amount") == {
        1.5: 12,
        None: 12,
        100.0: 12,
    }


@pytest.mark.parametrize(
    "target", ["feed", "feed/", "other/../feed", "feed/compact", "."]
)
def test_compaction_rejects_target_overlapping_source(spark, tmp_path, target):
    with pytest.raises(ValueError, match="separate"):
        compact_files(spark, str(tmp_path / "feed"), f"file:{tmp_path}/{target}")


def test_files_per_partition_is_configurable(spark, tmp_path):
    df = make_df(
        spark, [(str(n), "xy"[n % 2]) for n in range(200)], "a string, b string"
    )
    file_sinks.append_rows(df, str(tmp_path), PAIR_LAYOUT.partitioned_by("b"), files=3)
    assert Counter(path.parent.name for path in list_data_files(tmp_path)) == {
        "b=x": 3,
        "b=y": 3,
    }


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize(
    "layout", [PAIR_LAYOUT, PAIR_LAYOUT.partitioned_by("b")], ids=["flat", "in folders"]
)
def test_explicit_file_count_is_fixed_and_auto_splits_by_size(
    spark, tmp_path, configure, adaptive, layout
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.enabled": adaptive,
        }
    )
    df = spark.range(0, 40_000, 1, 8).select(
        md5(col("id").cast("string")).alias("a"), lit("x").alias("b")
    )
    for num_files in (1, 2, "auto"):
        file_sinks.append_rows(df, str(tmp_path / str(num_files)), layout, num_files)
    assert [len(list_data_files(tmp_path / name)) for name in "12"] == [1, 2] and len(
        list_data_files(tmp_path / "auto")
    ) > 2


def test_finish_replacement_recovers_from_crash_between_renames(
    spark, tmp_path, monkeypatch
):
    target = str(tmp_path / "table")
    original_rename = file_sinks.filesystem.rename
    file_sinks.replace_rows(
        make_df(spark, [("old", "x")], "a string, b string"), target, PAIR_LAYOUT
    )

    def fail_on_final_rename(session, source, destination):
        if destination == target:
            raise OSError("made-up failure")
        original_rename(session, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(file_sinks.filesystem, "rename", fail_on_final_rename)
        file_sinks.replace_rows(
            make_df(spark, [("new", "x")], "a string, b string"), target, PAIR_LAYOUT
        )
    finish_replacement(spark, target)
    assert count_by(read_folder(spark, target, PAIR_LAYOUT), "a") == {"new": 1}


def test_build_typed_table_overwrites_existing_table(spark, tmp_path):
    target = str(tmp_path / "typed")
    build_typed_table(make_transactions_df(spark, [make_txn(txn_year="2021")]), target)
    build_typed_table(
        make_transactions_df(spark, [make_txn(), make_txn(txn_day="32")]), target
    )
    assert count_by(read_folder(spark, target, TYPED_TABLE), "year", "month") == {
        (2022, 3): 1,
        (None, None): 1,
    }


def test_failed_overwrite_leaves_target_unchanged(spark, tmp_path):
    df = make_df(spark, [("1", "2")], "a string, b string")
    target = str(tmp_path / "table")
    file_sinks.replace_rows(df, target, PAIR_LAYOUT)
    with pytest.raises(Exception, match="made-up failure"):
        file_sinks.replace_rows(
            df.withColumn("a", raise_error("made-up failure").cast("string")),
            target,
            PAIR_LAYOUT,
        )
    assert count_by(read_folder(spark, target, PAIR_LAYOUT)) == {("1", "2"): 1}
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_retrying_partially_moved_batch_writes_rows_exactly_once(
    spark, tmp_path, monkeypatch
):
    df = make_df(spark, [("1", "x"), ("2", "y")], "a string, b string")
    layout = PAIR_LAYOUT.partitioned_by("b")
    original_rename = file_sinks.filesystem.rename

    def fail_on_second_partition(session, source, target):
        if "b=y" in target:
            raise OSError("made-up failure")
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(file_sinks.filesystem, "rename", fail_on_second_partition)
        file_sinks.append_batch(df, 7, str(tmp_path), layout)
    file_sinks.append_batch(df, 7, str(tmp_path), layout)
    assert count_by(read_folder(spark, str(tmp_path), layout)) == count_by(df)


def test_expire_only_removes_versions_from_current_run(spark, tmp_path):
    def create_version_dir(path: str) -> None:
        Path(path.removeprefix("file:")).mkdir()

    VersionedFolder(spark, str(tmp_path)).commit(0, create_version_dir)
    versions = VersionedFolder(spark, str(tmp_path))
    assert [versions.commit(version, create_version_dir) for version in range(4)] == [
        False,
        True,
        True,
        True,
    ]
    versions.expire()
    assert versions.numbers() == [0, 2, 3]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        (path,) = scratch.materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
        assert scratch.shared_folder(spark) in path
    assert not Path(path.removeprefix("file://")).exists()


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_scratch_folder_falls_back_to_warehouse_without_checkpoint_dir(master):
    settings = {"spark.master": master, "spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    session = SimpleNamespace(
        conf=settings, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    assert scratch.shared_folder(session) == "hdfs:///warehouse/tillstream-scratch"
