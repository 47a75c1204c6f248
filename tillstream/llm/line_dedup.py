"""Removing repeated and nearly repeated lines by a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007).

Two lines are one edit apart only if they have a variant in common: the line itself, or the line less
one character. Variants are joined as hashed keys, and the edit distance of each match is verified.

A line has as many variants as characters, and nearly all match nothing. So the deletion is first made
in coarse steps: a half of the line is deleted, then a block of that half. What remains is the
`context`, and what was deleted the `gap`. One edit lies in one gap and leaves that context equal, so a
context that no other line has is dropped with all its variants, and no match is lost. Only built-in
functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.corpus import (
    bind,
    column_named,
    fingerprint,
    indices,
    join_by_id,
    deduplicate_by_id,
    select_texts,
)
from tillstream.llm.working import stored_result, keep_duplicate_keys
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import join_lookup

# Lengths are rounded down to a multiple of this, so that lines one character apart are cut alike.
_LENGTH_STEP = 8
_NO_DELETION = -1


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 20) -> DataFrame:
    """Per document: its `text` without repeated lines, `n_lines` before and `n_removed`.

    A line goes if an earlier line of the input, by `doc_id` and then position, equals it, or if both
    have at least `min_chars` characters and are within `max_edits` (0 or 1) insertions, deletions or
    substitutions. In shorter lines one character is too much of the meaning. Lines end at a line
    feed, and blank ones always stay.

    A null text stays null and has no lines, an empty one is one blank line, and long texts and lines
    are compared whole. Rows without an id are left out, and of rows that share one the greatest text
    counts. An empty table gives no rows. Other columns are ignored.
    """
    cleaned = _remove_duplicate_lines(
        docs.select("doc_id", "text"), max_edits, min_chars
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """The documents with all their columns and the text of `dedup_lines`, less those that it leaves blank."""
    kept = _remove_duplicate_lines(docs, max_edits, min_chars).filter(
        (col("n_removed") == 0) | _has_content(col("text"))
    )
    return kept.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _split_lines(text: str = "text") -> Column:
    return split(text, "\n")


def _has_content(line: Column) -> Column:
    return line.rlike(r"\S")


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Each document as `row`, beside the columns of `dedup_lines`."""
    if max_edits not in (0, 1):
        raise ValueError("the edit bound must be 0 or 1")
    docs = deduplicate_by_id(docs)
    originals = _original_lines(select_texts(docs), max_edits, min_chars)

    def rebuilt(lines: Column) -> Column:
        blank = F.filter(
            indices(size(lines)), lambda number: ~_has_content(lines[number])
        )
        numbers = sort_array(concat(coalesce("originals", array()), blank))
        n_lines = coalesce(array_size(lines), lit(0)).cast("long")
        return transform(
            array(transform(numbers, lambda number: lines[number])),
            lambda kept: struct(
                when(lines.isNotNull(), concat_ws("\n", kept)).alias("text"),
                n_lines.alias("n_lines"),
                (n_lines - size(kept)).alias("n_removed"),
            ),
        )

    rows = docs.select("doc_id", struct(*map(column_named, docs.columns)).alias("row"))
    return join_by_id(rows, originals, "left").select(
        "doc_id", "row", inline(bind(_split_lines("row.text"), rebuilt))
    )


@stored_result
def _original_lines(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Per document, `originals`: the numbers of its lines with content that repeat no earlier line."""
    line = col("line")
    lines = texts.select(
        "doc_id", posexplode(_split_lines()).alias("line_no", "line")
    ).filter(_has_content(line))
    halves = when(
        F.length(line) >= min_chars,
        _block_deletion_variants(lit(0), line, lambda _: lit(2)),
    )
    hashed = lines.select(
        *fingerprint(line),
        struct("doc_id", "line_no", halves.alias("halves")).alias("line")
    )
    earliest = hashed.groupBy("hash_high", "hash_low").agg(F.min("line").alias("line"))
    distinct = materialize(earliest.select("line.*"), "lines")
    if max_edits:
        near = _find_near_duplicate_lines(_find_candidate_gaps(texts, distinct))
        distinct = distinct.join(near, ["doc_id", "line_no"], "left_anti")
    return distinct.groupBy("doc_id").agg(collect_list("line_no").alias("originals"))


def _block_deletion_variants(
    context: Column, text: Column, block_count: Callable[[Column], Column]
) -> Column:
    """For each block of the text, its `start` and `length` and the `context` that is left without it.

    What precedes a block is measured from the start and what follows it from the end, so an insertion
    in the block moves neither.
    """

    def blocks(length: Column, frame: Column) -> Column:
        count = block_count(frame)

        def block(number: Column) -> Column:
            head = floor(number * frame / count).cast("int")
            tail = (frame - floor((number + 1) * frame / count)).cast("int")
            rest = xxhash64(
                context,
                frame,
                number,
                left(text, head),
                substr(text, length - tail + 1, tail),
            )
            return struct(
                rest.alias("context"),
                (head + 1).alias("start"),
                (length - head - tail).alias("length"),
            )

        return transform(indices(count), block)

    def in_frames(length: Column) -> Column:
        frames = (
            floor(greatest(length - less, lit(0)) / _LENGTH_STEP) * _LENGTH_STEP
            for less in (0, 1)
        )
        return flatten(
            transform(
                array_distinct(array(*frames)), lambda frame: blocks(length, frame)
            )
        )

    return bind(F.length(text), in_frames)


def _find_candidate_gaps(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """The `place` of a line and a short `gap` in it, for each `context` that several distinct lines have."""
    halves = keep_duplicate_keys(
        distinct.select("doc_id", "line_no", inline("halves")), "context"
    )
    wanted = halves.groupBy("doc_id").agg(
        collect_list(struct("line_no", "context", "start", "length")).alias("at")
    )

    def with_text(lines: Column) -> Column:
        return transform(
            "at",
            lambda at: at.withField(
                "half", substr(lines[at.line_no], at.start, at.length)
            ),
        )

    fetched = join_by_id(texts, wanted).select(
        "doc_id", inline(bind(_split_lines(), with_text))
    )
    blocks = _block_deletion_variants(
        col("context"), col("half"), lambda frame: floor(sqrt(frame)) + 1
    )
    cut = fetched.select(
        struct("doc_id", "line_no").alias("place"), "half", inline(blocks)
    )
    gaps = materialize(
        cut.select("place", "context", substr("half", "start", "length").alias("gap")),
        "gaps",
    )
    return materialize(keep_duplicate_keys(gaps, "context"), "shared-gaps")


def _find_near_duplicate_lines(gaps: DataFrame) -> DataFrame:
    """The `doc_id` and `line_no` of lines that are one edit from an earlier line.

    Lines that give a variant by the same deletion are all within one edit of each other. The earliest
    therefore stands for them in the join, and no group is paired with itself.
    """
    gap, deleted = col("gap"), col("deleted")
    shortened = concat(left(gap, deleted), substr(gap, deleted + 2))
    each = gaps.select(
        "*", explode(sequence(lit(_NO_DELETION), F.length(gap) - 1)).alias("deleted")
    )
    variants = each.select(
        "place", "gap", "deleted", xxhash64("context", shortened).alias("variant")
    )
    matched = materialize(keep_duplicate_keys(variants, "variant"), "variants")

    earliest = matched.groupBy("variant", deleted.alias("other_deleted")).agg(
        F.min(struct("place", "gap")).alias("other")
    )
    pairs = join_lookup(matched, earliest, ["variant"]).filter(
        col("other.place") < col("place")
    )
    return pairs.filter(levenshtein("gap", "other.gap", 1) >= 0).select("place.*")
