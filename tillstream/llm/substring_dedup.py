"""Exact substring deduplication using sharded suffix arrays (Lee et al., 2022).

A *window* is a byte string of the minimum match length. Its *anchor* (minimizer) is the minimum hash of
its n-grams, where n is a third of the window length. Equal windows have equal anchors, so sharding by
anchor never misses a match. Consecutive windows with the same anchor form a *segment*. Segments are
deduplicated before their text is shuffled, and anchors with only one distinct segment skip the sort.
Each shard's suffix array is built on disk (see `induced_sort`), and adjacent suffixes whose common
prefix covers a full window are duplicates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from tillstream.llm.batches import (
    Batches,
    lengths_to_offsets,
    flatten_texts,
    run_starts,
    mix64,
    slice_text_batches,
)
from tillstream.llm.corpus import bind, select_deduplicated_texts, join_by_id
from tillstream.llm.induced_sort import PADDING_BYTES, SuffixArrayBuilder
from tillstream.llm.spill import SpillWorkspace
from tillstream.llm.working import partition_count, stored_result, keep_duplicate_keys
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import join_lookup

_SEGMENT_KEYS = ["anchor", "digest"]
_WINDOWS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_NO_WINDOW, _ONCE, _REPEATED = 0, 1, 2


@dataclass(frozen=True)
class _SearchConfig:
    window: int
    shard_bytes: int
    space: SpillWorkspace
    crowd: int


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 64 << 20,
    memory_bytes: int = 16 << 20,
    crowd: int = 512,
) -> DataFrame:
    """Remove duplicate substrings, returning each document's `n_bytes`, removed `spans` and `kept` bytes.

    Spans have a zero-based `start` and an exclusive `end`. A byte of the UTF-8 text is removed if it is
    part of a substring of length `min_bytes` that also occurs at another position in any document. All
    occurrences are removed, and `kept` may contain partial characters.

    `memory_bytes` limits each array and queue in a task, regardless of `shard_bytes`. Anchors with more
    than `crowd` distinct segments are split using longer n-grams. These three settings do not affect the
    result.

    Null text is treated as empty, and long texts are not truncated. Rows with a null id are dropped, and
    the maximum text is used for duplicate ids. Empty input returns no rows. Other columns are ignored.
    """
    if min_bytes < 2:
        raise ValueError("a repeat must have at least two bytes")
    texts = select_deduplicated_texts(docs).withColumn(
        "text", col("text").cast("binary")
    )
    search = _SearchConfig(min_bytes, shard_bytes, SpillWorkspace(memory_bytes), crowd)
    duplicate_spans = _repeated_spans(
        texts, search, [max(min_bytes // 3, 1), min_bytes]
    )
    joined = join_by_id(texts, duplicate_spans, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", length("text"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substr("text", start + 1, end - start).cast("string"),
    )
    kept_bytes = concat_ws("", gaps).cast("binary")
    return joined.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept"),
    )


@stored_result
def _repeated_spans(
    texts: DataFrame, search: _SearchConfig, grams: Sequence[int]
) -> DataFrame:
    """Return the duplicate `spans` of each text that has any.

    Sharding uses the first n-gram length in `grams`. The remaining lengths are used to split skewed anchors.
    """
    gram, *longer_grams = grams
    occurrences = _segments_with_shared_anchor(texts, search.window, gram)
    segments = materialize(_deduplicate_segments(texts, occurrences), "segments")
    is_skewed = ((count("*") > search.crowd) & lit(bool(longer_grams))).alias(
        "is_crowded"
    )
    anchors = segments.groupBy("anchor").agg(
        is_skewed, count("*").alias("variants"), F.sum("length").alias("bytes")
    )
    candidates = materialize(anchors.filter("variants > 1"), "compared")
    bytes_by_skew = dict(candidates.groupBy("is_crowded").sum("bytes").collect())

    exact_matches = segments.filter("copies > 1").join(
        candidates.filter("NOT is_crowded"), "anchor", "left_anti"
    )
    full_span = array(struct(lit(0).alias("start"), col("length").alias("end")))
    duplicates = exact_matches.select(*_SEGMENT_KEYS, full_span.alias("spans"))
    if False in bytes_by_skew:
        num_shards = partition_count(
            texts.sparkSession, bytes_by_skew[False], search.shard_bytes
        )
        unskewed = segments.join(
            candidates.filter("NOT is_crowded").hint("merge"), "anchor", "left_semi"
        )
        ranges = unskewed.repartition(num_shards, xxhash64("anchor")).mapInArrow(
            partial(_search_shard, search.window, search.space),
            "anchor long, digest long, start int, end int",
        )
        duplicates = duplicates.union(
            ranges.groupBy(*_SEGMENT_KEYS).agg(_merged_spans())
        )
    if True in bytes_by_skew:
        # A hot anchor, such as the boundary of a passage quoted by a third of the corpus, would overload
        # a shard. Search its segments recursively as a separate corpus, where longer n-grams split them up.
        skewed = segments.join(candidates.filter("is_crowded"), "anchor", "left_semi")
        subcorpus = materialize(
            skewed.withColumn("doc_id", monotonically_increasing_id()), "crowded"
        )
        subcorpus_spans = _repeated_spans(
            subcorpus.select("doc_id", "text"), search, longer_grams
        )
        skewed_matches = subcorpus.filter("copies = 1").join(subcorpus_spans, "doc_id")
        duplicates = duplicates.union(skewed_matches.select(*_SEGMENT_KEYS, "spans"))

    segment_spans = join_lookup(occurrences, duplicates, _SEGMENT_KEYS).select(
        "doc_id", "offset", inline("spans")
    )
    doc_spans = segment_spans.withColumns(
        {name: col(name) + col("offset") for name in ("start", "end")}
    )
    return doc_spans.groupBy("doc_id").agg(_merged_spans())


def _merged_spans() -> Column:
    """Return an aggregate that merges overlapping or adjacent [`start`, `end`) intervals into `spans`.

    Assumes that no input interval is nested inside another.
    """

    def merge_intervals(ranges: Column) -> Column:
        firsts = F.filter(
            ranges,
            lambda span, i: coalesce(span.start > get(ranges, i - 1).end, lit(True)),
        )
        lasts = F.filter(
            ranges,
            lambda span, i: coalesce(span.end < get(ranges, i + 1).start, lit(True)),
        )
        return zip_with(
            firsts, lasts, lambda first, last: first.withField("end", last.end)
        )

    return bind(
        sort_array(collect_list(struct("start", "end"))), merge_intervals
    ).alias("spans")


def split_segments(text: bytes, window: int, gram: int) -> Iterator[np.ndarray]:
    """Split a text into segments, yielding blocks of (anchor, digest, offset, length) rows.

    Each window belongs to exactly one segment. Windows within a segment are distinct, because each has
    the anchor at a different offset.
    """
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_BATCH):
        chunk = text[offset : offset + _WINDOWS_PER_BATCH + window - 1]
        width = 8 if gram >= 8 else 1
        hashes = mix64(
            np.ndarray(len(chunk) - width + 1, f"<u{width}", chunk, strides=1).astype(
                np.uint64
            )
        )
        while width < gram:
            step = min(width, gram - width)
            hashes = (
                hashes[:-step] * np.uint64(_HASH_MULTIPLIER + 2 * width) + hashes[step:]
            )
            width = width + step
        anchors = hashes
        while width < window:
            step = min(width - gram + 1, window - width)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            width = width + step
        is_start = run_starts(anchors)
        is_start[1:] |= anchors[:-1] == hashes[: len(anchors) - 1]
        starts = np.flatnonzero(is_start)
        ends = np.append(starts[1:], len(anchors)) + window - 1
        digests = [
            xxhash.xxh3_64_intdigest(chunk[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        segment_keys = np.array([anchors[starts], digests], np.uint64).view(np.int64)
        yield np.vstack([segment_keys, starts + offset, ends - starts]).T


@stored_result
def _segments_with_shared_anchor(texts: DataFrame, window: int, gram: int) -> DataFrame:
    def extract_segments(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            docs = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            if doc_blocks := [
                (doc_id, rows)
                for doc_id, text in docs
                for rows in split_segments(text, window, gram)
            ]:
                doc_ids, blocks = zip(*doc_blocks)
                anchor, digest, *offset_and_length = np.concatenate(blocks).T.copy()
                columns = [
                    np.repeat(doc_ids, list(map(len, blocks))),
                    anchor,
                    digest,
                    *np.int32(offset_and_length),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", *_SEGMENT_KEYS, "offset", "length"]
                )

    segments = texts.mapInArrow(
        extract_segments,
        "doc_id long, anchor long, digest long, offset int, length int",
    )
    return keep_duplicate_keys(materialize(segments, "anchors"), "anchor")


def _deduplicate_segments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct segment with its `text` and occurrence count (`copies`)."""
    first = F.min(struct("doc_id", "offset", "length")).alias("first")
    distinct = (
        occurrences.groupBy(*_SEGMENT_KEYS)
        .agg(count("*").alias("copies"), first)
        .select("*", "first.*")
    )
    segments = sort_array(
        collect_list(struct("offset", "length", *_SEGMENT_KEYS, "copies"))
    )
    doc_segments = join_by_id(
        texts, distinct.groupBy("doc_id").agg(segments.alias("wanted"))
    )
    with_text = transform(
        "wanted",
        lambda seg: seg.withField("text", substr("text", seg.offset + 1, seg.length)),
    )
    return doc_segments.select(inline(with_text)).drop("offset")


def _search_shard(window: int, space: SpillWorkspace, batches: Batches) -> Batches:
    """Yield the byte ranges covered by duplicate windows in a shard's segments."""
    with space.file() as metadata_file:

        def read_texts() -> Iterator[np.ndarray]:
            for batch in batches:
                columns = [
                    batch[name].to_numpy()
                    for name in (*_SEGMENT_KEYS, "copies", "length")
                ]
                metadata_file.write(np.column_stack(columns).tobytes())
                yield flatten_texts(batch["text"])[0]

        padded = space.concatenate(
            chain(read_texts(), [np.zeros(PADDING_BYTES, np.uint8)])
        )
        if len(padded) == PADDING_BYTES:
            return
        metadata_file.flush()
        segments = np.memmap(metadata_file, np.int64, "r").reshape(-1, 4)
    blocks = [
        segments[block]
        for block in SpillWorkspace(space.memory_bytes // 8).blocks(len(segments))
    ]

    def build_initial_states(rows: np.ndarray) -> np.ndarray:
        states = np.column_stack(
            [np.minimum(rows[:, 2], _REPEATED), np.full(len(rows), _NO_WINDOW)]
        )
        lengths = np.column_stack(
            [rows[:, 3] - window + 1, np.full(len(rows), window - 1)]
        )
        return np.repeat(states.astype(np.uint8), lengths.ravel())

    states = space.concatenate(map(build_initial_states, blocks))
    _mark_duplicate_windows(SuffixArrayBuilder(padded, window, space), window, states)

    offset = 0
    for rows in blocks:
        bounds = lengths_to_offsets(rows[:, 3])
        edges = np.flatnonzero(
            np.diff(states[offset : offset + bounds[-1]] == _REPEATED, prepend=False)
        )
        segment_indices = np.searchsorted(bounds, edges[::2], "right") - 1
        starts = edges[::2] - bounds[segment_indices]
        ends = edges[1::2] - bounds[segment_indices] + window - 1
        columns = [
            rows[segment_indices, 0],
            rows[segment_indices, 1],
            np.int32(starts),
            np.int32(ends),
        ]
        yield pa.record_batch(columns, names=[*_SEGMENT_KEYS, "start", "end"])
        offset += bounds[-1]


def _mark_duplicate_windows(
    builder: SuffixArrayBuilder, window: int, states: np.ndarray
) -> None:
    """Mark windows as repeated if they share a suffix array run with common prefixes of at least `window` bytes."""
    run_id, last_position, last_run_id = 0, 0, -1
    for rows in builder.descending():
        run_ids = run_id + np.cumsum(rows[:, 1] < window)
        run_id = run_ids[-1]
        is_window = states.take(rows[:, 0]) != _NO_WINDOW
        positions = np.append(last_position, rows[is_window, 0])
        run_ids = np.append(last_run_id, run_ids[is_window])
        is_same_run = run_ids[1:] == run_ids[:-1]
        states[positions[1:][is_same_run]] = states[positions[:-1][is_same_run]] = (
            _REPEATED
        )
        last_position = positions[-1]
        last_run_id = run_ids[-1]
