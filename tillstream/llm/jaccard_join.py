"""Near-duplicate document grouping using an exact Jaccard similarity join on parity sketches.

1. Sketches are split into blocks and joined on equal blocks within a size band. By the pigeonhole
   principle every similar pair shares one of its rarest blocks (see `parity.generate_block_keys`).
2. Documents that share such a block form a candidate group, which is split into tiles of bounded size.
3. Within a tile, sketch distances prune most pairs and the rest are verified against their shingle sets.

Grouping does not enumerate pairs, and documents with identical sets are represented by their lowest `doc_id`.
Overlapping tiles connect a cluster of near-duplicates in time linear in its size. Only documents that then
remain outside their group's largest component are compared with every other member of the group.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstream.llm.batches import Batches, lengths_to_offsets, slice_text_batches
from tillstream.llm.corpus import (
    select_deduplicated_texts,
    fingerprint,
    indices,
    join_by_id,
    exclude_ids,
)
from tillstream.llm.parity import Tile, generate_block_keys, build_shingle_sets
from tillstream.llm.working import partition_count, stored_result
from tillstream.operators.components import connected_components
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import join_lookup

_POSTING_COLUMNS = {"key": "long", "doc_id": "long", "band": "byte", "spare": "int"}
_SHINGLES_PER_PARTITION = 2_000_000
_SHINGLES_PER_TILE_SIDE = 500_000
_ROWS_PER_BATCH = 10_000

_TileEmitter = Callable[[Tile, Sequence[int], Sequence[int]], Iterable[tuple]]


@dataclass(frozen=True)
class _SimilarityConfig:
    width: int
    percent: int

    def __post_init__(self):
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )


@stored_result
def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_docs: int = 256
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the lowest `doc_id` in its connected component.

    Text is tokenised on ASCII whitespace, ignoring ASCII case. Two documents are connected if their sets
    of `width`-word shingles have a Jaccard similarity of at least `percent`; a shorter text forms a single
    shingle. Shingles are identified by 64-bit hashes. `tile_docs` does not affect the result.

    Null and blank texts have no shingles and match nothing. Long texts are not truncated. Rows with a
    null id are dropped, and duplicate ids keep the lexicographically greatest text. Empty input returns
    no rows. Other columns are ignored.
    """
    measure = _SimilarityConfig(width, percent)
    texts = select_deduplicated_texts(docs)
    labels = _group_identical_sets(
        materialize(_summarise_shingle_sets(texts, width), "sets")
    )
    members = _candidate_groups(
        texts,
        labels.filter("component_id = doc_id"),
        _estimate_partitions(labels),
        measure,
    )
    candidates = materialize(join_by_id(texts, members, "left_semi"), "candidates")

    for build_tiles in (_build_overlapping_tiles, _build_cross_component_tiles):
        labelled = materialize(members.join(labels, "doc_id"), "members")
        tiles = materialize(build_tiles(labelled, tile_docs), "tiles")
        if not tiles.isEmpty():
            labels = _merge_components(
                labels,
                _verified(
                    tiles, candidates, measure, _emit_spanning_edges, "a long, b long"
                ),
            )
    return labels.select("doc_id", "n_shingles", "component_id")


@stored_result
def similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_docs: int = 256
) -> DataFrame:
    """Return the pairs that match under `near_duplicate_groups`: `doc_id`, the lower `other_id`, and `similarity`.

    An exact duplicate is paired only with its representative, the lowest `doc_id` with the same text. All matches
    between different texts are reported between representatives. The pair count is quadratic in cluster size.
    """
    measure = _SimilarityConfig(width, percent)
    texts = select_deduplicated_texts(docs).filter(col("text").rlike(r"\S"))
    hashed = materialize(texts.select("doc_id", *fingerprint(col("text"))), "hashes")
    keys = hashed.columns[1:]
    exact_matches = join_lookup(
        hashed, hashed.groupBy(*keys).agg(F.min("doc_id").alias("other_id")), keys
    ).drop(*keys)
    distinct_texts = materialize(
        join_by_id(texts, exact_matches.filter("doc_id = other_id"), "left_semi"),
        "distinct",
    )

    sizes = materialize(
        _summarise_shingle_sets(distinct_texts, width).drop("digest"), "sizes"
    )
    groups = _candidate_groups(
        distinct_texts, sizes, _estimate_partitions(sizes), measure
    )
    members = materialize(groups.join(sizes, "doc_id"), "members")
    tiles = materialize(_build_all_pairs_tiles(members, tile_docs), "tiles")
    pairs = _verified(
        tiles,
        distinct_texts,
        measure,
        _emit_similar_pairs,
        "doc_id long, other_id long, similarity double",
    )
    return pairs.distinct().union(
        exact_matches.filter("doc_id <> other_id").withColumn("similarity", lit(1.0))
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each of the `near_duplicate_groups`, with all its columns."""
    return exclude_ids(
        docs,
        near_duplicate_groups(docs, width, percent).filter("component_id <> doc_id"),
    )


def _summarise_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's `n_shingles` and a 128-bit `digest` of its shingle set."""

    def summarise(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, sets)),
                    "digest": digests,
                }
            )

    return texts.mapInArrow(summarise, "doc_id long, n_shingles long, digest binary")


def _group_identical_sets(summaries: DataFrame) -> DataFrame:
    """Return `n_shingles` and `component_id`, the lowest `doc_id` with the same set. Empty sets are not grouped."""
    by_digest = summaries.filter("n_shingles > 0").groupBy("digest")
    groups = by_digest.agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
    labelled = join_lookup(summaries, groups.filter("copies > 1"), ["digest"], "left")
    labels = labelled.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("component_id")
    )
    return materialize(labels, "labels")


def _estimate_partitions(sizes: DataFrame) -> int:
    return partition_count(
        sizes.sparkSession,
        sizes.agg(F.sum("n_shingles")).first()[0],
        _SHINGLES_PER_PARTITION,
    )


def _build_postings(
    batch: pa.RecordBatch, measure: _SimilarityConfig
) -> pa.RecordBatch | None:
    """Return one posting per block key of each document, or None if there are none."""
    documents = zip(
        batch["doc_id"].to_pylist(), build_shingle_sets(batch["text"], measure.width)
    )
    sketches = [
        (doc_id, *sketch)
        for doc_id, shingles in documents
        for sketch in generate_block_keys(shingles, measure.percent)
    ]
    if not sketches:
        return None
    doc_ids, bands, keys, spares = zip(*sketches)
    counts = [len(block_keys) for block_keys in keys]
    repeated = [
        np.repeat(values, counts)
        for values in (np.int64(doc_ids), np.int8(bands), np.int32(spares))
    ]
    return pa.record_batch(
        [np.concatenate(keys), *repeated], names=list(_POSTING_COLUMNS)
    )


def _flag_duplicate_keys(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each key is duplicated, and whether it is the first occurrence."""
    codes = keys.dictionary_encode().indices.to_numpy()
    return (
        np.bincount(codes)[codes] > 1,
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
    )


def _find_shared_postings(
    texts: DataFrame, partitions: int, measure: _SimilarityConfig
) -> DataFrame:
    """Return the postings whose key occurs more than once.

    Nearly all keys are unique, so postings are shuffled as arrays rather than rows. To avoid skew, only a key's
    first posting in each batch goes to that key's partition; the rest are spread evenly across partitions.
    """

    def pack_postings(batches: Batches) -> Batches:
        for postings in filter(
            None,
            (_build_postings(batch, measure) for batch in slice_text_batches(batches)),
        ):
            is_shared, is_first = _flag_duplicate_keys(postings["key"])
            target = (
                postings["key"].to_numpy()
                + np.where(is_first, 0, np.arange(len(postings)))
            ) % partitions
            order = np.argsort(
                target.astype(np.min_scalar_type(partitions)), kind="stable"
            )
            ordered = postings.append_column("is_shared", pa.array(is_shared)).take(
                order
            )
            targets, counts = np.unique(target, return_counts=True)
            lists = [
                pa.ListArray.from_arrays(lengths_to_offsets(counts), column)
                for column in ordered.columns
            ]
            yield pa.record_batch(
                [targets.astype(np.int32), *lists],
                names=["target", *ordered.schema.names],
            )

    def filter_shared(batches: Batches) -> Batches:
        unmatched = []
        shared_keys = pa.array([], pa.int64())
        for batch in batches:
            incoming = pa.record_batch(
                {
                    name: batch[name].flatten()
                    for name in (*_POSTING_COLUMNS, "is_shared")
                }
            )
            pending = pa.concat_batches([*unmatched, incoming])
            flagged = pc.or_(
                pending["is_shared"], pc.is_in(pending["key"], shared_keys)
            ).to_numpy(zero_copy_only=False)
            is_shared = flagged | _flag_duplicate_keys(pending["key"])[0]
            shared = pending.filter(is_shared)
            unmatched = [pending.filter(~is_shared)]
            shared_keys = pa.concat_arrays([shared_keys, shared["key"]]).unique()
            yield shared.select(list(_POSTING_COLUMNS))

    array_ddl = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _POSTING_COLUMNS.items()
    )
    # Sort so that partition assignment stays deterministic when a lost task is retried.
    packed = texts.sortWithinPartitions("doc_id").mapInArrow(
        pack_postings, f"target int, {array_ddl}, is_shared array<boolean>"
    )
    return packed.repartitionById(partitions, "target").mapInArrow(
        filter_shared, ", ".join(map(" ".join, _POSTING_COLUMNS.items()))
    )


@stored_result
def _candidate_groups(
    texts: DataFrame, wanted: DataFrame, partitions: int, measure: _SimilarityConfig
) -> DataFrame:
    """Return (`group`, `doc_id`) rows such that every similar pair of `wanted` documents shares at least one group."""
    shared = materialize(_find_shared_postings(texts, partitions, measure), "postings")
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("count"), "key"
    )
    with_counts = join_by_id(
        join_lookup(shared, shared.groupBy("key").count(), ["key"]), wanted, "left_semi"
    )
    ranked = with_counts.withColumn("rank", row_number().over(frequency_window))
    rarest = materialize(
        ranked.filter("rank > spare").select("key", "doc_id"), "rarest"
    )

    # Duplicates share hundreds of blocks. Keying each block by its lowest doc_id collapses them into one group.
    pivots = rarest.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("documents")
    )
    with_pivot = join_lookup(rarest, pivots.filter("documents > 1"), ["key"])
    pivot_edges = materialize(with_pivot.select("pivot", "doc_id").distinct(), "stars")
    min_pivots = pivot_edges.groupBy("doc_id").agg(F.min("pivot").alias("lowest"))
    pivot_groups = (
        pivot_edges.join(min_pivots, "doc_id")
        .groupBy("pivot")
        .agg(F.min("lowest").alias("group"))
    )
    return (
        join_lookup(pivot_edges, pivot_groups, ["pivot"])
        .select("group", "doc_id")
        .distinct()
    )


def _part_count(tile_docs: int) -> Column:
    """Return an aggregate expression for the number of parts to split a set of documents into."""
    return ceil(
        greatest(count("*") / tile_docs, F.sum("n_shingles") / _SHINGLES_PER_TILE_SIDE)
    )


def _hash_part(parts: str, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), parts).cast("int")


def _assign_to_tiles(members: DataFrame, rows: Column, columns: Column) -> DataFrame:
    """Assign each member to the tiles at the given rows and columns of its group's grid."""
    grid = members.withColumn("row", explode(rows)).withColumn(
        "column", explode(columns)
    )
    return grid.select(
        xxhash64("group", "row", "column").alias("tile"),
        "doc_id",
        "component_id",
        "n_shingles",
    )


def _build_overlapping_tiles(members: DataFrame, tile_docs: int) -> DataFrame:
    """Assign each member to up to two of its group's tiles, and the lowest id to all. A small group is one tile."""
    groups = members.groupBy("group").agg(
        _part_count(tile_docs).alias("parts"), F.min("doc_id").alias("first")
    )
    hashed_parts = array_distinct(array(_hash_part("parts", 1), _hash_part("parts", 2)))
    rows = when(col("doc_id") == col("first"), indices(col("parts"))).otherwise(
        hashed_parts
    )
    return _assign_to_tiles(
        join_lookup(members, groups, ["group"]), rows, array(lit(0))
    )


def _build_cross_component_tiles(members: DataFrame, tile_docs: int) -> DataFrame:
    """For multi-tile groups, build tiles that pair each member outside the largest component with every member."""
    groups = (
        members.groupBy("group")
        .agg(_part_count(tile_docs).alias("parts"))
        .filter("parts > 1")
    )
    components = members.groupBy("group", "component_id").count()
    largest = components.groupBy("group").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("largest")
    )
    multi_tile_members = join_lookup(members, groups.join(largest, "group"), ["group"])
    outside_largest = col("component_id") != col("largest")
    outside_parts = (
        multi_tile_members.filter(outside_largest)
        .groupBy("group")
        .agg(_part_count(tile_docs).alias("outsider_parts"))
    )
    unresolved = join_lookup(
        members, groups.join(largest, "group").join(outside_parts, "group"), ["group"]
    )
    by_row = _assign_to_tiles(
        unresolved.filter(outside_largest),
        array(_hash_part("outsider_parts")),
        indices(col("parts")),
    )
    return by_row.union(
        _assign_to_tiles(
            unresolved, indices(col("outsider_parts")), array(_hash_part("parts"))
        )
    ).distinct()


def _build_all_pairs_tiles(members: DataFrame, tile_docs: int) -> DataFrame:
    """Build a tile for each pair of parts in a group, labelled so each pair of members is compared in only one."""
    groups = members.groupBy("group").agg(_part_count(tile_docs).alias("parts"))
    part = _hash_part("parts")
    other_part = col("other_part")
    grid = join_lookup(members, groups, ["group"]).withColumn(
        "other_part", explode(indices(col("parts")))
    )
    tile = xxhash64("group", least(part, other_part), greatest(part, other_part)).alias(
        "tile"
    )
    label = (
        when(part == other_part, col("doc_id")).otherwise(part).alias("component_id")
    )
    return grid.select(tile, "doc_id", label, "n_shingles")


def _verified(
    tiles: DataFrame,
    texts: DataFrame,
    measure: _SimilarityConfig,
    report: _TileEmitter,
    schema: str,
) -> DataFrame:
    """Call `report(tile, doc_ids, labels)` on each tile and return the rows it emits."""
    column_names = StructType.fromDDL(schema).names

    def iter_documents(batches: Batches) -> Iterator[tuple]:
        for batch in slice_text_batches(batches):
            keys = (
                batch[name].to_pylist() for name in ("tile", "doc_id", "component_id")
            )
            yield from zip(*keys, build_shingle_sets(batch["text"], measure.width))

    def iter_results(batches: Batches) -> Iterator[tuple]:
        for _, members in groupby(iter_documents(batches), itemgetter(0)):
            _, doc_ids, labels, sets = zip(*members)
            yield from report(Tile(sets, labels, measure.percent), doc_ids, labels)

    def verify(batches: Batches) -> Batches:
        for rows in batched(iter_results(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), names=column_names)

    partitions = _estimate_partitions(tiles)
    tiled_texts = (
        join_by_id(texts, tiles)
        .repartition(partitions, "tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return materialize(tiled_texts.mapInArrow(verify, schema), "verified")


def _emit_spanning_edges(
    tile: Tile, doc_ids: Sequence[int], labels: Sequence[int]
) -> Iterable[tuple]:
    """Return an (old label, new label) edge for each component that the tile merges into one with a lower id."""
    return {(old, new) for old, new in zip(labels, tile.merged_labels()) if old != new}


def _emit_similar_pairs(
    tile: Tile, doc_ids: Sequence[int], labels: Sequence[int]
) -> Iterable[tuple]:
    return (
        (doc_ids[idx], doc_ids[other_idx], similarity)
        for other_idx, idx, similarity in tile.similar_pairs()
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges`, relabelling them with their lowest id."""
    components = materialize(connected_components(edges), "components")
    min_ids = join_lookup(
        components,
        components.groupBy("component").agg(F.min("node").alias("lowest")),
        ["component"],
    )
    with_min_id = join_lookup(
        labels,
        min_ids.select(col("node").alias("component_id"), "lowest"),
        ["component_id"],
        "left",
    )
    return with_min_id.select(
        "doc_id", "n_shingles", coalesce("lowest", "component_id").alias("component_id")
    )
