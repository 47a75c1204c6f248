"""Tests for the URL filter. All hosts and list entries are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from urllib.parse import urlsplit

import pytest

from tests.builders import count_by
from tests.llm.corpora import with_clashing_columns
from tillstream.llm.url_filter import (
    ACTIONS,
    VERDICT_COLUMNS,
    judge_captures,
    build_validity_intervals,
)

pytestmark = pytest.mark.usefixtures("native_steps")
START_DATE = date(2022, 1, 1)


def day(offset_days):
    return START_DATE + timedelta(offset_days)


def make_timestamp(offset_days, seconds=0):
    return datetime(2022, 1, 1, tzinfo=UTC) + timedelta(offset_days, seconds)


def make_entries_df(spark, rows):
    schema = "list_name string, pattern string, action string, entry_date date, expiry_date date"
    return spark.createDataFrame(rows, schema)


def make_captures_df(spark, rows):
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "id long, url string, fetched_at timestamp",
    )


def brute_force_url_match(url, fetched_at, entries):
    parts, latest = urlsplit(url), {}
    for list_name, pattern, action, entry_date, expiry_date in entries:
        host, _, path = pattern.partition("/")
        is_match = f".{parts.hostname}".endswith(
            f".{host}"
        ) and f"{parts.path}/".startswith(f"/{path}".rstrip("/") + "/")
        if is_match and entry_date <= fetched_at.date():
            entry = (entry_date, ACTIONS.index(action), expiry_date or date.max)
            latest[list_name, host, pattern] = max(
                latest.get((list_name, host, pattern), entry), entry
            )
    active_rules = [
        (
            len(host),
            len(pattern),
            ACTIONS[priority] == "block",
            list_name,
            pattern,
            entry_date,
        )
        for (list_name, host, pattern), (
            entry_date,
            priority,
            expiry_date,
        ) in latest.items()
        if priority and fetched_at.date() < expiry_date
    ]
    return max(active_rules)[2:] if active_rules else (False, None, None, None)


def test_builds_validity_intervals_from_entries(spark):
    rows = [
        ("spam", "Bad.example", "block", day(0), None),
        ("spam", "bad.example.", "remove", day(10), None),
        ("spam", "https://bad.example/", "block", day(20), day(25)),
        ("spam", "bad.example", "remove", day(20), None),
        ("spam", "bad.example", "allow", day(30), day(30)),
        (None, "bad.example", "block", day(1), None),
        ("spam", None, "block", day(1), None),
        ("spam", "", "block", day(1), None),
        ("spam", "bad.example", "ponder", day(2), None),
        ("spam", "bad.example", None, day(3), None),
        ("spam", "bad.example", "remove", None, None),
    ]
    intervals_df = build_validity_intervals(make_entries_df(spark, rows * 2)).select(
        "rule", "valid_from", "valid_to"
    )
    expected = [("bad.example", day(0), day(10)), ("bad.example", day(20), day(25))]
    assert sorted(map(tuple, intervals_df.collect())) == expected


def test_verdicts_match_brute_force_on_random_lists(spark):
    rng = random.Random(1)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "aa.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = []
    for _ in range(150):
        entry_day = rng.randrange(200)
        expiry_date = rng.choice([None, day(entry_day + rng.randrange(60))])
        pattern = rng.choice(hosts) + rng.choice(paths)
        entries.append(
            (
                rng.choice("AB"),
                pattern,
                rng.choice(ACTIONS),
                day(entry_day),
                expiry_date,
            )
        )
    captures = [
        (
            f"https://{rng.choice(['', 'me:pw@'])}{rng.choice(hosts).upper()}:80"
            f"{rng.choice(paths)}?to=a.example/p",
            make_timestamp(rng.randrange(-5, 300), rng.choice([0, -1, 40_000])),
        )
        for _ in range(500)
    ]
    verdicts_df = (
        judge_captures(
            make_captures_df(spark, captures), make_entries_df(spark, entries)
        )
        .orderBy("id")
        .select(*VERDICT_COLUMNS)
    )
    assert list(map(tuple, verdicts_df.collect())) == [
        brute_force_url_match(*capture, entries) for capture in captures
    ]


def test_returns_one_row_per_edge_case_capture(spark):
    urls = [
        None,
        "",
        "not a url",
        "http://[::1]:8/",
        "bad.example/x",
        "//" + "a." * 5000 + "bad.example" + "/b" * 5000,
    ]
    captures_df = make_captures_df(
        spark, [*((url, make_timestamp(1)) for url in urls), ("bad.example", None)]
    )
    captures_df = with_clashing_columns(
        captures_df.union(captures_df), "Rule", "day", "capture"
    )
    entries_df = make_entries_df(
        spark, [("spam", "bad.example", "block", day(0), None)]
    )
    verdicts_df = judge_captures(captures_df, entries_df.drop("expiry_date"))
    assert verdicts_df.columns == [
        "id",
        "url",
        "fetched_at",
        "day",
        "capture",
        "count",
        "a.b",
        *VERDICT_COLUMNS,
    ]
    assert count_by(verdicts_df, "id", "blocked") == {
        (capture_id, capture_id in (4, 5)): 2 for capture_id in range(7)
    }


def test_empty_inputs_block_nothing(spark):
    entries_df = make_entries_df(
        spark, [("spam", "bad.example", "block", day(0), None)]
    )
    assert judge_captures(make_captures_df(spark, []), entries_df).isEmpty()
    assert (
        not judge_captures(
            make_captures_df(spark, [("bad.example", make_timestamp(1))]),
            entries_df.limit(0),
        )
        .first()
        .blocked
    )
