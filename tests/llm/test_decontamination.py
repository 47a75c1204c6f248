import re

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tillstream.llm.decontamination import drop_contaminated, find_contamination
from tillstream.llm.expected_sql import BENCHMARK_OVERLAP_SQL
from tillstream.llm.queries import benchmark_overlap

pytestmark = pytest.mark.usefixtures("native_steps")


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        documents(spark, rows).withColumnRenamed("doc_id", "item_id"), "doc_id", "words"
    )


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_overlap(text, items):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if item_id is not None
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[pos : pos + ngram_size]
            for pos in range(len(item_words) - ngram_size + 1)
        } - {()}
        for pos in (
            pos for pos in range(len(words)) if words[pos : pos + ngram_size] in ngrams
        ):
            hit_positions.update(range(pos, pos + ngram_size))
            matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("short_items", "broadcast_rows"), [((), 1000), ((1, 3, 6, 9), 0)]
)
def test_edge_case_texts_and_items_match_brute_force(
    spark, configure, short_items, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    question = random_text("question", 30).split()
    items = [
        (1, " ".join(question)),
        (20, " ".join(question[5:18])),
        (20, "ha " * 12),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, random_text("nameless", 12)), (5, random_text("few words", 40, 3))]
    items += [
        (100 + n_words, random_text(n_words, n_words, 4)) for n_words in short_items
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(["before"] * (start % 3) + question[start : start + 10])
            for start in range(21)
        ),
        " ".join(question[:9] + ["gap"] + question[10:19]),
        ",\n".join(question).upper(),
        "Ha! " * 30,
        random_text("nameless", 12),
        *(random_text(seed, 300, 3 + seed % 2) for seed in range(6)),
        random_text("long", 40_000) + " " + " ".join(question),
    ]
    docs = with_clashing_columns(documents(spark, texts), "words", "item_ids")
    result_df = find_contamination(
        docs, make_benchmark_df(spark, items), broadcast_rows=broadcast_rows
    )
    assert collect_by_id(result_df, "n_words", "hit_words", "item_ids") == {
        i: brute_force_overlap(text, items) for i, text in enumerate(texts)
    }


def test_keeps_one_row_per_clean_document_and_preserves_columns(spark):
    rows = [(1, "a leak"), (2, "b"), (2, "b"), (3, None), (None, "c")]
    docs = with_clashing_columns(documents(spark, rows), "n_words")
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, ["LEAK"]))
    assert clean_df.columns == docs.columns and collect_by_id(clean_df, "text") == {
        2: "b",
        3: None,
    }


def test_empty_inputs_produce_no_matches(spark):
    assert collect_by_id(
        find_contamination(documents(spark, ["a b"]), make_benchmark_df(spark, [])),
        "hit_words",
    ) == {0: []}
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, ["a b"])
    ).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, tables):
    assert_matches_sql(benchmark_overlap(spark, tables), BENCHMARK_OVERLAP_SQL, tables)
