import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_texts_by_id,
    with_clashing_columns,
)
from tillstream.llm.induced_sort import PADDING_BYTES, SuffixArrayBuilder
from tillstream.llm.queries import repeated_bytes
from tillstream.llm.spill import PriorityQueue, SpillWorkspace
from tillstream.llm.substring_dedup import remove_repeats


def brute_force_substring_dedup(texts, window):
    """Map each id to its byte length, the duplicate spans to remove and the remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(data[pos : pos + window])
        for data in encoded.values()
        for pos in range(len(data) - window + 1)
    )
    expected = {}
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if counts[hash(data[pos : pos + window])] > 1:
                removal_mask[pos : pos + window] = b"\1" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        expected[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
        )
    return expected


def make_suffix_sorter(text, max_lcp, memory_bytes):
    return SuffixArrayBuilder(
        np.frombuffer(text + bytes(PADDING_BYTES), np.uint8),
        max_lcp,
        SpillWorkspace(memory_bytes),
    )


@settings(max_examples=120, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from(b"\0ab\xff"), max_size=12), st.integers(1, 12)
        ),
        max_size=6,
    ),
    st.sampled_from([3, 200, 1000]),
    st.sampled_from([256, 4096, 1 << 24]),
)
def test_suffix_array_and_lcp_match_brute_force(parts, max_lcp, memory_bytes):
    text = b"".join(bytes(part) * n_repeats for part, n_repeats in parts)
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    lcp_array = [
        len(os.path.commonprefix([text[pos:], text[prev:]]))
        for pos, prev in zip(suffix_array, [len(text), *suffix_array])
    ]
    actual = [
        tuple(row)
        for rows in make_suffix_sorter(text, max_lcp, memory_bytes).descending()
        for row in rows.tolist()
    ]
    assert actual == [
        (pos, min(lcp, max_lcp)) for pos, lcp in zip(suffix_array, lcp_array)
    ]


def test_suffix_sort_peak_memory_stays_below_shard_size():
    text = (random_text(1, 350_000) * 2).encode()
    sorter = make_suffix_sorter(text, 200, 1 << 19)
    tracemalloc.start()
    try:
        n_suffixes = sum(map(len, sorter.descending()))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_suffixes == len(text) and peak_bytes < len(text)


def test_priority_queue_is_stable_across_spills():
    rows = np.column_stack(
        [np.random.default_rng(1).zipf(1.5, 5000) % 97, np.arange(5000)]
    )
    queue = PriorityQueue(SpillWorkspace(4096), rows[:, 0])
    for batch in np.array_split(rows, 40):
        queue.push(batch[np.argsort(batch[:, 0], kind="stable")])
    assert np.concatenate([block for block, _ in queue.drain()]).tolist() == sorted(
        rows.tolist()
    )


@pytest.mark.parametrize(
    ("window", "settings"), [(200, {"memory_bytes": 1 << 15}), (13, {"crowd": 3})]
)
def test_edge_case_texts_match_brute_force(spark, window, settings):
    passage = random_text("passage", 90)
    boundary = random_text("boundary", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(seed, 30)} {passage} é{random_text(-seed, 30)}"
            for seed in range(1, 12)
        ),
        *(f"{delimiter}{boundary[:window]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{boundary[-window + 1 :]}{delimiter}" for delimiter in "()"),
        random_text("twice", 80) * 2,
        "ab" * 150,
        "é" * (window // 2 + 1),
        random_text("long", 20_000) + passage,
    ]
    result_df = remove_repeats(
        with_clashing_columns(documents(spark, texts), "spans", "anchor"),
        window,
        **settings,
    )
    assert collect_by_id(
        result_df, "n_bytes", "spans", "kept"
    ) == brute_force_substring_dedup(dict(enumerate(texts)), window)


def test_deduplicates_ids_and_drops_null_ids(spark):
    text = random_text(1, 100)
    rows = [(1, text), (1, text), (1, None), (None, text), (-(2**63), None)]
    assert collect_by_id(remove_repeats(documents(spark, rows)), "kept") == {
        1: text.encode(),
        -(2**63): b"",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, tables):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in brute_force_substring_dedup(
            read_texts_by_id(tables), 200
        ).items()
    }
    assert (
        collect_by_id(
            repeated_bytes(spark, tables),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
