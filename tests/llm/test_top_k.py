import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql
from tests.llm.corpora import with_clashing_columns
from tillstream.llm.bit_slices import (
    read_values,
    slice_columns,
    weighted_sums,
    with_complements,
)
from tillstream.llm.expected_sql import NEAREST_EMBEDDINGS_SQL
from tillstream.llm.queries import nearest_embeddings
from tillstream.llm.top_k import build_index, quantise, search


def make_vectors_df(spark, rows):
    return quantise(
        with_clashing_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "score"
        )
    )


def brute_force_top_k(rows, k):
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id, query in quantised.items():
        scores = [
            (-sum(a * b for a, b in zip(query, x)), vec_id)
            for vec_id, x in quantised.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(expected)


@settings(max_examples=100, deadline=None)
@given(
    st.integers(1, 150),
    st.integers(1, 9),
    st.sampled_from([1, 2, 300, 2**28]),
    st.integers(0, 1000),
)
def test_bit_sliced_weighted_sums_match_matrix_product(
    num_rows, num_columns, bound, seed
):
    rng = np.random.default_rng(seed)
    values = rng.integers(bound, size=(num_rows, num_columns))
    weights = rng.integers(1 - bound, bound, size=(3, num_columns))
    sums, bias = weighted_sums(with_complements(slice_columns(values)), weights)
    actual = (
        read_values(sums, *np.indices((3, num_rows)).reshape(2, -1)).reshape(
            3, num_rows
        )
        - bias[:, None]
    )
    assert (actual == weights @ values.T).all()


def test_multi_block_search_matches_brute_force_on_ties_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (i - 50, [rng.choice([-1, -0.001, 0, 0.5]) for _ in range(3)])
        for i in range(200)
    ]
    rows += [
        (300, []),
        (301, [0.0] * 3),
        (302, [1.0] * 7),
        (303, [-1e6, 3e6, 0.25]),
        (304, [1e6, 3e6, 1.0]),
    ]
    rows = [(vec_id, list(map(float, vector))) for vec_id, vector in rows]
    invalid_rows = [
        (400, None),
        (401, [1.0, None]),
        (402, [math.nan]),
        (403, [-math.inf]),
        (404, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, *rows[:5], *invalid_rows])
    result_df = search(
        build_index(vectors_df, block_rows=10), vectors_df, 5, query_rows=70
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(rows, 5)


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0]), (2, [-1.0])])
    index = build_index(vectors_df)
    assert sorted(map(tuple, search(index, vectors_df, 5).collect())) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]
    assert search(index, vectors_df, 5, skip_own=False).count() == 4
    assert (
        search(index, vectors_df.limit(0), 5).isEmpty()
        and search(build_index(vectors_df.limit(0)), vectors_df, 5).isEmpty()
    )


def test_nearest_embeddings_matches_reference_sql(spark, tables):
    assert_matches_sql(
        nearest_embeddings(spark, tables), NEAREST_EMBEDDINGS_SQL, tables
    )
