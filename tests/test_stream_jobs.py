"""Tests for streaming job output and recovery from restarts and crashes.

The corrupted payloads are synthetic test data.
"""

import json
import threading
import time
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import SENT_AT, list_data_files, make_payload, count_by, make_txn
from tillstream import layouts
from tillstream.jobs import (
    archive,
    backfill,
    capture,
    deduplicate,
    delimited,
    fraud_feed,
    routing,
    topic_reset,
)
from tillstream.jobs.clean import start_clean_transactions, stream_progress_log
from tillstream.jobs.merchant_extract import start_merchant_extract
from tillstream.jobs.unify import start_unify
from tillstream.schema import SPACED
from tillstream.sources.files import read_folder
from tillstream.sources.report import ReportFolder
from tillstream.sources.topics import EARLIEST, LATEST
from tillstream.streaming import progress
from tillstream.streaming.writers import AVAILABLE_NOW, CheckpointMismatch

DELIMITED_PAYLOAD = ",".join(
    make_txn(amount="12.5", merchant_name=' "Shop" ').values()
).encode()


def read_file_contents(directory) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in list_data_files(directory)}


def start_unify_of_one_topic(spark, topic, *folders, trigger):
    return start_unify(spark, {"sales": topic}, {}, *folders, trigger=trigger)


def test_report_files_have_header_and_formatted_values(rig):
    rig.send(
        make_payload(amount="$40.81", merchant_state=""),
        make_payload(amount="($9.00)"),
        make_payload(is_fraud="Yes"),
    )
    rig.run(start_clean_transactions)
    (path,) = list_data_files(rig.output)
    assert path.read_text().splitlines() == [
        "Transaction_Date,Year,Month,Time,Amount,Merchant_City,Merchant_State,Is_Fraud?",
        '5/3/2022,2022,3,6:26:00,979440.06,Town,"",No',
        "5/3/2022,2022,3,6:26:00,,Town,AA,No",
    ]


def test_partitioned_report_files_omit_partition_columns(rig):
    rig.send(make_payload(txn_month="09", amount="$40.81"))
    rig.run(
        start_clean_transactions, layout=layouts.REPORT_BY_MONTH, rate=2, exact=True
    )
    (path,) = list_data_files(Path(rig.output, "Year=2022/Month=09"))
    assert path.read_text().splitlines() == [
        "Transaction_Date,Time,Amount,Merchant_City,Merchant_State,Is_Fraud?",
        "5/09/2022,6:26:00,81.62,Town,AA,No",
    ]


@pytest.mark.parametrize(
    "start_job, layout, message",
    [
        (start_clean_transactions, layouts.REPORT, make_payload()),
        (archive.start_archive, layouts.ARCHIVE, b"text"),
        (delimited.start_delimited_non_fraud, layouts.NON_FRAUD, DELIMITED_PAYLOAD),
        (routing.start_routing, routing.ROUTED_LAYOUT, make_payload()),
        (routing.start_quarantine, routing.VALIDATED_LAYOUT, b"text"),
    ],
    ids=["clean", "archive", "delimited", "routing", "quarantine"],
)
def test_writes_exactly_once_despite_crash_before_commit(
    spark, rig, start_job, layout, message
):
    rig.send(message, message)
    rig.run(start_job)
    files_before_crash = read_file_contents(rig.output)
    rig.forget_last_commit()
    rig.send(message)
    rig.run(start_job)
    rig.run(start_job)
    assert read_folder(spark, rig.output, layout).count() == 3
    assert files_before_crash.items() <= read_file_contents(rig.output).items()

    rig.checkpoint += "-new"
    with pytest.raises(CheckpointMismatch):
        rig.run(start_job)


def test_readers_ignore_uncommitted_files(spark, rig):
    rig.send(make_payload())
    rig.run(start_clean_transactions)
    (path,) = list_data_files(rig.output)
    path.with_name("part-of-a-failed-task.csv").write_bytes(path.read_bytes())
    assert read_folder(spark, rig.output, layouts.REPORT).count() == 1
    assert ReportFolder(spark, rig.output).rows().count() == 1


def test_extract_writes_single_file_with_header_or_headerless_year_partitions(
    rig, tmp_path
):
    for _ in range(3):
        rig.send(make_payload(dialect=SPACED))
    header = "Year,Month,Amount,Merchant Name,Merchant City,Errors?"
    row = '3,$10.00,Shop,Town,""'
    rig.run(start_merchant_extract)
    (path,) = list_data_files(rig.output)
    assert path.read_text().splitlines() == [header] + [f"2022,{row}"] * 3

    rig.output, rig.checkpoint = str(tmp_path / "years"), str(
        tmp_path / "years-checkpoint"
    )
    rig.run(start_merchant_extract, by_year=True)
    (path,) = list_data_files(tmp_path / "years/Year=2022")
    assert path.read_text().splitlines() == [row] * 3


def test_archive_preserves_non_utf8_bytes(spark, rig):
    rig.send(b' "a\xfc" ', None, b"")
    rig.run(archive.start_archive)
    assert [path.read_bytes() for path in list_data_files(rig.output, ".txt")] == [
        b' "a\xfc" \n\n'
    ]
    assert set(count_by(archive.read_archive(spark, rig.output))) == {' "a\ufffd" ', ""}


def test_delimited_records_are_headerless_and_can_be_echoed(rig, capsys):
    rig.send(DELIMITED_PAYLOAD)
    rig.run(delimited.start_delimited_non_fraud, echo=True)
    (path,) = list_data_files(rig.output)
    assert path.read_text().startswith('1,0,2022,3,5,6:26,12.5,Chip," ""Shop"" ",Town,')
    assert "12.5" in capsys.readouterr().out


@pytest.mark.parametrize(
    "start_job, good, bad",
    [
        (routing.start_routing, "route=legitimate", "route=unreadable"),
        (routing.start_quarantine, "outcome=accepted", "outcome=quarantined"),
        (start_unify_of_one_topic, "outcome=accepted", "outcome=rejected"),
    ],
    ids=["routing", "quarantine", "unify"],
)
def test_partitions_by_outcome_and_preserves_rejected_payloads(
    spark, rig, start_job, good, bad
):
    rig.send(make_payload(), b"\xff{")
    rig.run(start_job)
    assert count_by(spark.read.parquet(f"{rig.output}/{good}"), "merchant_name") == {
        "Shop": 1
    }
    assert count_by(spark.read.parquet(f"{rig.output}/{bad}"), "msg_value") == {
        b"\xff{": 1
    }


def test_latest_starting_offsets_are_persisted_in_checkpoint(spark, rig):
    rig.send(make_payload(user_id="backlog"))
    rig.run(capture.start_capture, start=LATEST)
    rig.send(make_payload(user_id="while stopped"))
    rig.run(capture.start_capture, start=LATEST)
    rig.send(make_payload(user_id="new partition"), partition=1)
    rig.run(capture.start_capture)
    captured_df = read_folder(spark, rig.output, capture.CAPTURE_LAYOUT)
    assert count_by(captured_df, "user_id") == {"while stopped": 1, "new partition": 1}


def test_batches_in_same_run_share_created_date(spark, rig):
    rig.topic = replace(rig.topic, max_bytes_per_batch=1)
    rig.send(make_payload())
    rig.send(make_payload())
    assert len(rig.run(capture.start_capture).recentProgress) == 2
    rig.send(make_payload())
    rig.run(capture.start_capture)
    counts = count_by(
        read_folder(spark, rig.output, capture.CAPTURE_LAYOUT), "created_date"
    )
    assert [counts[timestamp] for timestamp in sorted(counts)] == [2, 1]


def test_clean_job_tolerates_source_data_loss(spark, rig):
    source_file = rig.send(make_payload())
    rig.run(start_clean_transactions)
    rig.forget_last_commit()
    for entry in Path(rig.output, "_spark_metadata").iterdir():
        entry.unlink()
    source_file.unlink()
    rig.send(make_payload(txn_day="6"))
    rig.run(start_clean_transactions)
    rig.run(start_clean_transactions)
    assert count_by(
        read_folder(spark, rig.output, layouts.REPORT), "transaction_date"
    ) == {"6/3/2022": 1}


def test_deduplicates_across_batches_and_crashes(spark, rig):
    rig.send(
        make_payload(), make_payload().replace(b": ", b":"), make_payload(errors=None)
    )
    rig.run(deduplicate.start_deduplication)
    rig.send(make_payload(), make_payload(user_id="2"))
    rig.run(deduplicate.start_deduplication)
    rig.forget_last_commit()
    rig.run(deduplicate.start_deduplication)
    rig.send(make_payload(user_id="2"), make_payload(user_id="3"))
    rig.run(deduplicate.start_deduplication)
    output_df = read_folder(spark, rig.output, deduplicate.DISTINCT_TRANSACTIONS)
    assert count_by(output_df, "user_id", "errors") == {
        ("1", ""): 1,
        ("1", None): 1,
        ("2", ""): 1,
        ("3", ""): 1,
    }


def test_fraud_feed_skips_backlog_and_compacts_while_running(spark, rig, tmp_path):
    compacted_dir = str(tmp_path / "compacted")

    def wait_for(condition):
        deadline = time.monotonic() + 60
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    def is_compacted(user_id: str) -> bool:
        return any(
            user_id in content.decode()
            for content in read_file_contents(compacted_dir).values()
        )

    rig.send(make_payload(user_id="backlog", is_fraud="Yes"))
    run_feed = partial(
        fraud_feed.run_fraud_feed,
        spark,
        rig.topic,
        rig.output,
        rig.checkpoint,
        compacted_dir,
    )
    feed_thread = threading.Thread(
        target=run_feed, kwargs={"trigger": "100 milliseconds", "compact_seconds": 0.2}
    )
    feed_thread.start()
    try:
        wait_for(lambda: spark.streams.active)
        for user_id in ("first", "second"):
            rig.send(make_payload(user_id=user_id, is_fraud="Yes"), make_payload())
            wait_for(partial(is_compacted, user_id))
    finally:
        spark.streams.get(
            json.loads(Path(rig.checkpoint, "metadata").read_text())["id"]
        ).stop()
        feed_thread.join()

    feed_files = read_file_contents(rig.output)
    run_feed(trigger=AVAILABLE_NOW)
    assert read_file_contents(rig.output) == feed_files
    assert count_by(
        fraud_feed.read_compacted_feed(spark, compacted_dir), "user_id"
    ) == {"first": 1, "second": 1}


def test_compaction_merges_only_new_feed_files_into_one_file(spark, rig, tmp_path):
    compacted_dir = str(tmp_path / "compacted")
    rig.topic = replace(rig.topic, max_bytes_per_batch=1)
    for _ in range(2):
        for _ in range(3):
            rig.send(make_payload(is_fraud="Yes"))
        folders = (rig.output, rig.checkpoint, compacted_dir)
        fraud_feed.run_fraud_feed(
            spark, rig.topic, *folders, trigger=AVAILABLE_NOW, start=EARLIEST
        )
        for path in list_data_files(rig.output):
            path.write_text("made up for the test, and never to be read")
    assert len(list_data_files(compacted_dir)) == 2
    assert count_by(
        fraud_feed.read_compacted_feed(spark, compacted_dir), "is_fraud"
    ) == {"Yes": 6}


@pytest.mark.parametrize(
    "start_job, milliseconds",
    [
        (start_clean_transactions, 5000),
        (fraud_feed.start_fraud_feed, 1000),
        (partial(archive.start_archive, trigger="7 seconds"), 7000),
    ],
    ids=["clean", "fraud feed", "chosen"],
)
def test_trigger_interval_is_passed_to_spark(spark, rig, start_job, milliseconds):
    query = start_job(spark, rig.topic, rig.output, rig.checkpoint)
    query.stop()
    assert query._jsq.streamingQuery().trigger().intervalMs() == milliseconds


def test_compaction_interval_defaults_to_five_minutes(
    spark, rig, tmp_path, monkeypatch
):
    query = Mock()
    monkeypatch.setattr(fraud_feed, "start_fraud_feed", Mock(return_value=query))
    monkeypatch.setattr(fraud_feed, "compact_fraud_feed", Mock())
    fraud_feed.run_fraud_feed(
        spark, rig.topic, rig.output, rig.checkpoint, str(tmp_path / "compacted")
    )
    query.awaitTermination.assert_called_once_with(300)


def test_archive_echoes_all_payloads_and_resumes_with_echo_disabled(spark, rig, capsys):
    rig.send(*(b"payload %d" % i for i in range(50)))
    rig.run(archive.start_archive, echo=True)
    rig.send(b"payload in silence")
    rig.run(archive.start_archive)
    assert capsys.readouterr().out.count("payload") == 50
    assert archive.read_archive(spark, rig.output).count() == 51


@pytest.mark.parametrize(
    "new_messages", [1, 5], ids=["offsets fell", "offsets caught up"]
)
def test_recreated_topic_is_read_from_earliest_offset(spark, rig, new_messages):
    rig.send(make_payload(), make_payload())
    rig.run(topic_reset.start_clean_across_resets)
    rig.send(make_payload())
    rig.run(topic_reset.start_clean_across_resets)
    rig.recreate_topic()
    rig.send(*[make_payload()] * new_messages, sent=SENT_AT.replace(year=2023))
    rig.run(topic_reset.start_clean_across_resets)
    rig.run(topic_reset.start_clean_across_resets)
    assert count_by(
        topic_reset.read_report_across_generations(spark, rig.output), "topic_life"
    ) == {1: 3, 2: new_messages}
    assert ReportFolder(spark, rig.output).rows().count() == 3 + new_messages


def test_backfill_overwrites_year_partition_for_all_readers(spark, rig, tmp_path):
    rig.send(
        *(
            make_payload(txn_year=year, is_fraud=flag)
            for year in ("2021", "2022")
            for flag in ("No", None)
        ),
        b"text",
    )
    raw_dir = str(tmp_path / "archive")
    archive.start_archive(
        spark,
        rig.topic,
        raw_dir,
        str(tmp_path / "archive-checkpoint"),
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    run_report = partial(
        rig.run,
        start_clean_transactions,
        layout=layouts.REPORT_BY_MONTH,
        rebuildable=True,
    )
    run_report()
    other_year_files = read_file_contents(Path(rig.output, "Year=2021"))

    for _ in range(2):
        assert (
            backfill.rebuild_year(
                spark, raw_dir, rig.output, "2022", keep_unlabelled=True
            )
            == 1
        )
    rig.send(make_payload())
    run_report()
    expected = {(2021, "No"): 1, (2022, "No"): 2, (2022, None): 1}
    assert (
        count_by(spark.read.csv(rig.output, header=True), "Year", "Is_Fraud?")
        == expected
    )
    assert ReportFolder(spark, rig.output).rows().count() == 4
    assert read_file_contents(Path(rig.output, "Year=2021")) == other_year_files


def test_backfill_rejects_report_with_manifest(spark, rig):
    rig.send(make_payload())
    rig.run(start_clean_transactions, layout=layouts.REPORT_BY_MONTH)
    with pytest.raises(ValueError, match="manifest"):
        backfill.rebuild_year(spark, "unused", rig.output, "2022")


def test_progress_log_records_input_rows_for_any_job(spark, rig, tmp_path):
    rig.send(b"one", b"two")
    with progress.logged(
        spark, str(tmp_path / "log"), partial(rig.run, archive.start_archive)
    ) as query:
        query.awaitTermination()
    assert count_by(
        progress.read_progress(spark, str(tmp_path / "log")), "input_rows"
    ) == {2: 1}


def test_progress_log_records_input_and_output_rows_per_batch(spark, rig, tmp_path):
    log_dir = str(tmp_path / "log")
    for batch in (
        [make_payload(), make_payload(is_fraud="Yes"), None],
        [make_payload(), make_payload()],
    ):
        rig.send(*batch)
        with progress.logged(
            spark, log_dir, partial(rig.run, start_clean_transactions)
        ) as query:
            query.awaitTermination()
    progress_df = progress.with_backlog(
        progress.read_progress(spark, log_dir), topic_messages=6
    )
    columns = [
        "batch_id",
        "lowest_offset",
        "highest_offset",
        "input_rows",
        "output_rows",
        "backlog_rows",
    ]
    assert set(count_by(progress_df, *columns)) == {
        (0, 0, 2, 3, 1, 3),
        (1, 3, 4, 2, 2, 1),
    }
    assert all(
        row.duration_ms > 0 and row.end_position and row.started_at
        for row in progress_df.collect()
    )


def test_progress_log_is_complete_despite_low_progress_retention(
    spark, odd_tables, configure
):
    configure({"spark.sql.streaming.numRecentProgressUpdates": "2"})
    configure({"spark.sql.streaming.noDataProgressEventInterval": "50"})
    batches = stream_progress_log(spark, odd_tables).orderBy("batch_id").collect()
    assert [row.batch_id for row in batches] == [0, 1, 2] and batches[
        -1
    ].backlog_rows == 0
