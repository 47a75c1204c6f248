import random
from itertools import combinations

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
from tillstream.llm import jaccard_join
from tillstream.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tillstream.llm.parity import generate_block_keys, build_folded_sketches
from tillstream.llm.queries import near_duplicates


def shingles_of(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(texts, width=5, percent=80):
    """Compare all pairs and map each id to its shingle count and the lowest id in its connected component."""
    shingle_sets = {doc_id: shingles_of(text, width) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
            if 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b)):
                low, high = sorted((component_ids[id_a], component_ids[id_b]))
                component_ids = {
                    doc_id: low if label == high else label
                    for doc_id, label in component_ids.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(0, len(words), 10)] = "changed"
    return " ".join(words)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.integers(0, 1000),
)
def test_pair_at_threshold_shares_block_key_after_prefix_filtering(
    n_common, split_ratio, percent, seed
):
    n_different = n_common * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        2**64, size=n_common + n_different, dtype=np.uint64
    )
    n_left_only = int(split_ratio * n_different)
    pair = [np.sort(hashes[: n_common + n_left_only]), np.sort(hashes[n_left_only:])]
    left, right = (
        {
            band: (set(keys), slack)
            for band, keys, slack in generate_block_keys(x, percent)
        }
        for x in pair
    )
    shared_bands = left.keys() & right.keys()
    assert any(
        len(left[band][0] & right[band][0]) > max(left[band][1], right[band][1])
        for band in shared_bands
    )
    assert (
        np.bitwise_count(np.bitwise_xor(*build_folded_sketches(pair))).sum()
        <= n_different
    )


@pytest.mark.parametrize(("width", "percent", "tile_docs"), [(5, 80, 4), (2, 50, 256)])
def test_edge_case_texts_and_mixed_clusters_match_brute_force(
    spark, width, percent, tile_docs
):
    words = [f"u{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            apply_random_edits(random_text("family", 150), 2 + seed % 4, seed)
            for seed in range(60)
        ),
        *(" ".join(words[start : start + 60]) for start in range(0, 100, 5)),
        *(" ".join(words[200:end]) for end in (208, 209)),
        *(" ".join(words[250:end]) for end in (333, 354)),
        *(
            apply_random_edits(random_text("long", 30_000), 300, seed)
            for seed in (1, 2)
        ),
    ]
    random.Random(0).shuffle(texts)
    docs = with_clashing_columns(
        documents(spark, texts), "component_id", "key", "group"
    )
    result_df = near_duplicate_groups(docs, width, percent, tile_docs)
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_components(dict(enumerate(texts)), width, percent)


def test_compares_one_representative_per_large_duplicate_group_near_threshold(
    spark, monkeypatch
):
    words = [f"u{i}" for i in range(120)]
    distinct_texts = [" ".join(words[start : start + 100]) for start in (0, 1, 13)]
    compared_ids = set()
    original_verify = jaccard_join._verified

    def verify_spy(tiles_df, *args):
        compared_ids.update(row.doc_id for row in tiles_df.collect())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    texts = [*distinct_texts, *map(str.upper, distinct_texts)] * 200
    actual = collect_by_id(
        near_duplicate_groups(documents(spark, texts), tile_docs=8), "component_id"
    )
    assert actual == {doc_id: (0, 0, 2)[doc_id % 3] for doc_id in range(len(texts))}
    assert compared_ids == {0, 1, 2}


def test_similar_pairs_lists_all_distinct_matches_and_each_exact_duplicate_once(spark):
    distinct_texts = list(
        dict.fromkeys(
            [
                *EDGE_CASE_TEXTS,
                *(
                    apply_random_edits(random_text("family", 150), seed % 5, seed)
                    for seed in range(50)
                ),
            ]
        )
    )
    shingle_sets = list(enumerate(map(shingles_of, distinct_texts)))
    pairs = [
        (id_b, id_a, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if a
    ]
    duplicate_pairs = [
        (i + repeat * len(distinct_texts), i, 1.0)
        for i, a in shingle_sets
        if a
        for repeat in (1, 2)
    ]
    result_df = similar_pairs(documents(spark, distinct_texts * 3), tile_docs=8)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        pair for pair in pairs + duplicate_pairs if pair[2] >= 0.8
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (-3, "A  b c"),
        (None, "d"),
        (2**62, None),
        (4, None),
    ]
    docs = with_clashing_columns(documents(spark, rows), "component_id").select(
        "count", "text", "doc_id", "`a.b`"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_by_id(deduped_df, "text") == {
        -3: "A  b c",
        2**62: None,
        4: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, tables):
    assert collect_by_id(
        near_duplicates(spark, tables), "n_shingles", "component_id"
    ) == brute_force_components(read_texts_by_id(tables))
