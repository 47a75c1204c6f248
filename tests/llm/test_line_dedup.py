import os
import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_texts_by_id,
    with_clashing_columns,
)
from tillstream.llm.line_dedup import dedup_lines, drop_repeated_lines
from tillstream.llm.queries import deduplicated_lines

pytestmark = pytest.mark.usefixtures("native_steps")


def is_within_one_edit(left, right):
    prefix_len = len(os.path.commonprefix([left, right]))
    return any(
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_line_dedup(texts, max_edits=1, min_chars=20):
    seen_by_size, expected = defaultdict(set), {}
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            size = len(line)
            candidates = (
                other
                for n in (size - 1, size, size + 1)
                if min(n, size) >= min_chars
                for other in seen_by_size[n]
            )
            is_duplicate = (
                line in seen_by_size[size]
                or max_edits
                and any(is_within_one_edit(line, other) for other in candidates)
            )
            if not line.encode().strip():
                kept_lines.append(line)
                continue
            kept_lines += [] if is_duplicate else [line]
            seen_by_size[size].add(line)
        expected[doc_id] = (
            None if text is None else "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return expected


def mutate_line(line, rng):
    for _ in range(rng.choice([0, 1, 1, 2])):
        pos = rng.choice(
            [0, len(line) // 2, len(line) - 1, len(line), rng.randint(0, len(line))]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(("max_edits", "min_chars"), [(1, 20), (1, 1), (0, 20)])
def test_edits_across_positions_and_line_lengths_match_brute_force(
    spark, max_edits, min_chars
):
    rng = random.Random(min_chars)
    base_lines = [
        "".join(rng.choices("abé ", k=size))
        for size in (*range(1, 70), 255, 256, 1000, 40_000)
    ]
    lines = [
        mutate_line(base_line, rng) for base_line in base_lines for _ in range(6)
    ] + ["", " "] * 5
    lines += ["neighbours swapped: ab", "neighbours swapped: ba"]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
    ]
    result_df = dedup_lines(
        with_clashing_columns(documents(spark, texts), "line", "row"),
        max_edits,
        min_chars,
    )
    assert collect_by_id(
        result_df, "text", "n_lines", "n_removed"
    ) == brute_force_line_dedup(dict(enumerate(texts)), max_edits, min_chars)


def test_drops_fully_duplicated_documents_and_preserves_columns(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "b\n\na"),
        (3, "b\nc"),
        (4, None),
        (5, ""),
        (None, "c"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "n_removed", "originals", "row"
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert collect_by_id(deduped_df, "text", "n_removed") == {
        doc_id: (text, "extra")
        for doc_id, text in {1: "a\nb", 3: "c", 4: None, 5: ""}.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, tables):
    assert collect_by_id(
        deduplicated_lines(spark, tables), "text", "n_lines", "n_removed"
    ) == brute_force_line_dedup(read_texts_by_id(tables))
