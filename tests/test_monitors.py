"""Monitors must produce the same results regardless of message order, batch boundaries and restarts."""

import random
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_df,
    make_payload,
    count_by,
    make_transactions_df,
    make_txn,
)
from tests.compare import assert_matches_sql
from tillstream.monitors import (
    after_fraud,
    alerts,
    expected_sql,
    heavy_merchants,
    lost_offsets,
    new_merchants,
    totals,
)
from tillstream.sinks.folders import VersionedFolder
from tillstream.sources.files import read_folder
from tillstream.streaming.history import History
from tillstream.streaming.upsert import UpsertTable
from tillstream.streaming.writers import CheckpointMismatch

RUNNING_TABLES = {
    "daily totals": (totals.DAILY_TOTALS, expected_sql.DAILY_TOTALS_SQL),
    "card latest": (totals.CARD_LATEST, expected_sql.LATEST_PER_CARD_SQL),
    "arrival delays": (totals.ARRIVAL_DELAYS, expected_sql.ARRIVAL_DELAYS_SQL),
    "reopened periods": (totals.REOPENED_PERIODS, expected_sql.REOPENED_PERIODS_SQL),
    "card bursts": (alerts.CARD_BURSTS, expected_sql.CARD_BURSTS_SQL),
    "fraud episodes": (alerts.FRAUD_EPISODES, expected_sql.FRAUD_EPISODES_SQL),
}
MONITORS = {
    **{
        name: (table.start, table.read, sql)
        for name, (table, sql) in RUNNING_TABLES.items()
    },
    "after fraud": (
        after_fraud.start_charges_after_fraud,
        after_fraud.read_suspects,
        expected_sql.CHARGES_AFTER_FRAUD_SQL,
    ),
    "lost offsets": (
        lost_offsets.start_offset_audit,
        lost_offsets.read_gaps,
        expected_sql.OFFSET_GAPS_SQL,
    ),
}


@pytest.mark.parametrize("start_job, read, sql", MONITORS.values(), ids=MONITORS)
def test_output_is_independent_of_ordering_batching_and_crashes(
    spark, rig, odd_tables, start_job, read, sql
):
    messages = pq.read_table(f"{odd_tables}/txn_messages.parquet")
    shuffled_indices = random.Random(0).sample(
        range(messages.num_rows), messages.num_rows
    )
    for batch_index in range(3):
        rig.deliver(messages.take(shuffled_indices[batch_index::3]))
        rig.run(start_job)
        if batch_index == 1:
            rig.forget_last_commit()
            rig.run(start_job)
    assert_matches_sql(read(spark, rig.output), sql, odd_tables)

    rig.checkpoint += "-new"
    with pytest.raises(CheckpointMismatch):
        rig.run(start_job)


def test_each_first_visit_message_is_flagged_exactly_once(spark, rig):
    history_df = make_transactions_df(
        spark, [make_txn(), make_txn(merchant_name="Mart", is_fraud="Yes")]
    )
    for _ in range(2):
        rig.send(
            make_payload(),
            make_payload(merchant_name="Mart"),
            make_payload(user_id="stranger"),
        )
        rig.run(new_merchants.start_first_visits, history=history_df)
    rig.forget_last_commit()
    rig.run(new_merchants.start_first_visits, history=history_df)
    flagged_df = read_folder(spark, rig.output, new_merchants.FIRST_VISITS_LAYOUT)
    assert count_by(flagged_df, "msg_offset", "history_rows", "merchant_known") == {
        (1, 1, False): 1,
        (4, 1, False): 1,
    }


def test_state_store_config_does_not_leak_into_session(spark, rig):
    rig.send(make_payload())
    query = rig.run(totals.DAILY_TOTALS.start)
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_upserts_are_compacted_to_limit_read_amplification(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], fold_every=2)
    expected = {}
    for batch_id in range(8):
        updates = {batch_id % 3: batch_id, 100 + batch_id: batch_id}
        table.upsert(make_df(spark, updates.items(), "key int, value int"), batch_id)
        expected |= updates
    table.upsert(make_df(spark, [(0, -1)], "key int, value int"), 7)
    current_df = UpsertTable(spark, str(tmp_path), ["key"]).read()
    assert count_by(current_df) == Counter(expected.items())
    assert len({path.rpartition("/")[0] for path in current_df.inputFiles()}) <= 2
    assert len(VersionedFolder(spark, str(tmp_path / "changes")).numbers()) < 8


def test_history_compaction_keeps_file_count_logarithmic(spark, tmp_path):
    history = History(spark, str(tmp_path), "batch int, part int", "part")
    for batch_id in range(12):
        history.add(
            make_df(spark, [(batch_id, 0), (batch_id, -1)], "batch int, part int"),
            batch_id,
        )
        assert len(history.read([-1, 7]).inputFiles()) == (batch_id + 1).bit_count()
    history.add(make_df(spark, [(99, 0)], "batch int, part int"), 11)
    assert count_by(history.read(), "batch") == dict.fromkeys(range(12), 2)
    assert len(VersionedFolder(spark, str(tmp_path)).numbers()) == 4


def test_small_batch_prunes_known_visit_buckets(spark):
    history_df = make_transactions_df(
        spark, [make_txn(user_id=str(user_id)) for user_id in range(100)]
    )
    known_visits = new_merchants.KnownVisits.from_history(
        history_df, visits_per_bucket=5
    )
    batch_df = make_transactions_df(spark, [make_txn(), make_txn(merchant_name="Mart")])
    assert known_visits.visits_near(batch_df).count() < 25
    assert count_by(known_visits.first_visits(batch_df), "merchant_name") == {"Mart": 1}


def test_offset_gap_between_batches_fails_job_unless_loss_is_tolerated(spark, rig):
    rig.next_offset = 40
    rig.send(make_payload(), None)
    rig.run(lost_offsets.start_offset_audit, tolerate_loss=False)
    rig.next_offset += 3
    rig.send(make_payload())
    with pytest.raises(StreamingQueryException, match="lacks offsets 42 to 44"):
        rig.run(lost_offsets.start_offset_audit, tolerate_loss=False)
    assert lost_offsets.read_consumed_messages(spark, rig.output).count() == 2

    rig.run(lost_offsets.start_offset_audit)
    assert set(
        count_by(lost_offsets.read_consumed_messages(spark, rig.output), "msg_offset")
    ) == {40, 41, 45}


def test_heavy_merchant_summary_respects_size_and_error_bounds(spark, rig):
    num_counters = 10
    batches = [
        ["steady"] * 12 + [f"rare {batch} {n % 15}" for n in range(30)]
        for batch in range(4)
    ] + [["late"] * 60]
    rig.topic = replace(rig.topic, max_bytes_per_batch=1)
    for batch_index, names in enumerate(batches):
        rig.send(None, *(make_payload(merchant_name=name) for name in names))
        if batch_index in (1, 4):
            rig.run(heavy_merchants.start_heavy_merchants, counters=num_counters)
            rig.forget_last_commit()
            rig.run(heavy_merchants.start_heavy_merchants, counters=num_counters)

    exact_counts = Counter(name for names in batches for name in names)
    summary = heavy_merchants.read_heavy_merchants(spark, rig.output, share=0).collect()
    assert len(summary) <= num_counters and {"steady", "late"} <= {
        row.merchant_name for row in summary
    }
    for name, estimate, total in summary:
        assert total == exact_counts.total()
        assert 0 <= exact_counts[name] - estimate <= total / (num_counters + 1)
