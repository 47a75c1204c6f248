"""Compare the block-wise operators with plain Python reference implementations."""

import random
import statistics
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import make_df
from tillstream.operators import components, ordered
from tillstream.operators.medians import compute_doubled_medians


def test_running_totals_and_lag_carry_across_empty_blocks(spark):
    positions = sorted(random.Random(0).sample(range(-500, 500), 120))
    df = make_df(
        spark,
        [("k", pos // 10, pos) for pos in positions],
        "key string, block bigint, at bigint",
    )
    totals_df = ordered.with_running_totals(df, ["key"], "at", total=col("at"))
    rows = (
        ordered.with_previous(totals_df, ["key"], "at", "previous")
        .orderBy("at")
        .collect()
    )
    assert [row.total for row in rows] == list(accumulate(positions))
    assert [row.previous for row in rows] == [None, *positions[:-1]]


def test_merge_spans_treats_max_gap_as_inclusive(spark):
    spans_df = make_df(
        spark,
        [("k", 0, 2), ("k", 5, 5), ("k", 9, 12), ("j", 6, 7)],
        "key string, first int, last int",
    )
    merged_df = ordered.merge_spans(spans_df, ["key"], 3, parts=F.count("*"))
    assert set(merged_df.collect()) == {("k", 0, 5, 2), ("k", 9, 12, 1), ("j", 6, 7, 1)}


def test_recent_events_summary_matches_range_join(spark):
    rng, lookback = random.Random(1), 7
    events = [(rng.choice("ab"), rng.randrange(-60, 60)) for _ in range(50)]
    probes = [(key, minute) for key in "abc" for minute in range(-70, 70)]
    expected = set()
    for key, minute in probes:
        matches = [
            ts
            for event_key, ts in events
            if event_key == key and minute - lookback <= ts <= minute
        ]
        expected.add((key, minute, len(matches), max(matches, default=None)))

    schema = "key string, minute bigint"
    result_df = ordered.summarise_recent_events(
        make_df(spark, probes * 2, schema),
        make_df(spark, events, schema),
        ["key"],
        lookback,
    )
    assert set(result_df.collect()) == expected


def test_medians_are_exact_across_bucket_boundaries(spark):
    rng = random.Random(2)
    groups = {
        key: [
            (int(10 ** rng.uniform(0, 11)) - 1, rng.randint(1, 3))
            for _ in range(1 + key % 9)
        ]
        for key in range(80)
    }
    groups[80] = [(5, 1), (5, 2), (6, 3)]
    histogram_df = make_df(
        spark,
        [(key, *entry) for key in groups for entry in groups[key]],
        "key int, value long, weight long",
    )
    for key, weight, doubled_median in compute_doubled_medians(
        histogram_df, ["key"]
    ).collect():
        values = [value for value, count in groups.pop(key) for _ in range(count)]
        assert (weight, doubled_median) == (len(values), 2 * statistics.median(values))
    assert not groups


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    chain_edges = [(node, node + 1) for node in range(999)]
    star_edges = [(1000, node) for node in range(1001, 2000)]
    calls = []
    contract_edges = components._edges_between_leaders
    monkeypatch.setattr(
        components,
        "_edges_between_leaders",
        lambda *args: calls.append(1) or contract_edges(*args),
    )

    edges_df = make_df(
        spark, [*chain_edges, *star_edges, (2000, 2000)], "a bigint, b bigint"
    )
    labels = dict(components.connected_components(edges_df).collect())
    assert len(labels) == 2001 and len(set(labels.values())) == 3
    assert all(node // 1000 == component // 1000 for node, component in labels.items())
    assert len(calls) < 20
