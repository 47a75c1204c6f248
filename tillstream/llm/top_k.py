"""Exact top-k search by integer inner product, on a bit-sliced index.

The index is a table of row blocks, each stored as bitmaps. Each task scores one block of queries against
a few index blocks, so neither side is broadcast and task size does not grow with the data.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from tillstream.llm.batches import Batches
from tillstream.llm.bit_slices import (
    top_k_rows,
    read_values,
    slice_columns,
    to_bitmaps,
    weighted_sums,
    with_complements,
)
from tillstream.llm.corpus import indices, deduplicate_by_id
from tillstream.llm.working import stored_result

_INDEX_SCHEMA = "first_id long, vec_ids array<long>, floors array<long>, slices binary"
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_BLOCKS_PER_TASK = 2
# Queries are batched up to this many bitmap words, so that each batch fits in the CPU cache.
_WORDS_PER_BATCH = 1024


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each `embedding` as floor(scale * x), returning `vec_id` and integer `components`.

    Drops rows with a null id, null vectors, vectors with a null or non-finite component, and vectors
    whose norm could overflow a 64-bit score. The maximum vector is used for duplicate ids. Other
    columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    deduplicated = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    valid = deduplicated.filter(squared_norm_bound < 2.0**63)
    return valid.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("components"),
    )


@stored_result
def build_index(quantised: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build a bit-sliced index. Each block stores sorted ids, column minimums and bit slices of the residuals."""

    def encode_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                block = batch.slice(start, block_rows).sort_by("vec_id")
                ids = block["vec_id"].to_numpy()
                values = _to_padded_matrix(block["components"])
                mins = values.min(axis=0)
                slices = slice_columns(values - mins).tobytes()
                yield pa.record_batch(
                    {
                        "first_id": ids[:1],
                        "vec_ids": [ids],
                        "floors": [mins],
                        "slices": [slices],
                    }
                )

    return quantised.mapInArrow(encode_blocks, _INDEX_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    query_rows: int = 1024,
) -> DataFrame:
    """Return the top `k` matches by inner product for each quantised query.

    The output has `query_id`, `rank` (one-based), `vec_id` and `score`. Ties are broken by ascending
    `vec_id`. `skip_own` excludes the row with the query's own id. Queries with fewer than `k` candidates
    return all of them, and an empty index or query set returns no rows. Shorter or empty vectors are
    zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    grid = {
        "lane": index.count() / _BLOCKS_PER_TASK,
        "group": queries.count() / query_rows,
    }
    num_buckets = {axis: lit(max(math.ceil(size), 1)) for axis, size in grid.items()}

    def bucket_and_replicate(
        df: DataFrame, key: str, bucket_axis: str, replica_axis: str
    ) -> GroupedData:
        bucketed = df.withColumn(
            bucket_axis, pmod(xxhash64(key), num_buckets[bucket_axis]).cast("int")
        )
        return bucketed.withColumn(
            replica_axis, explode(indices(num_buckets[replica_axis]))
        ).groupBy(*grid)

    def search_cogroup(blocks: pa.Table, query_group: pa.Table) -> pa.Table:
        results = [
            batch
            for block in blocks.to_batches(1)
            for batch in _search_block(block, query_group, k, skip_own)
        ]
        return pa.Table.from_batches(results, _MATCH_SCHEMA)

    index_side = bucket_and_replicate(
        index, "first_id", bucket_axis="lane", replica_axis="group"
    )
    query_side = bucket_and_replicate(
        queries, "vec_id", bucket_axis="group", replica_axis="lane"
    )
    matches = index_side.cogroup(query_side).applyInArrow(
        search_cogroup, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_padded_matrix(vectors: pa.ListArray, min_columns: int = 1) -> np.ndarray:
    """Stack the vectors as rows of a matrix, zero-padded to at least `min_columns` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_columns)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _search_block(
    block: pa.RecordBatch, queries: pa.Table, k: int, skip_own: bool
) -> Batches:
    """Yield each query's top `k` matches within one index block."""
    if not block.num_rows or not queries.num_rows:
        return
    ids, mins = (block[name][0].values.to_numpy() for name in ("vec_ids", "floors"))
    num_words = -(-len(ids) // 64)
    addends = with_complements(
        np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(
            -1, len(mins), num_words
        )
    )
    all_weights = _to_padded_matrix(queries["components"].combine_chunks(), len(mins))[
        :, : len(mins)
    ]
    all_query_ids = queries["vec_id"].to_numpy()
    batch_size = max(_WORDS_PER_BATCH // num_words, 1)
    for start in range(0, len(all_query_ids), batch_size):
        query_ids = all_query_ids[start : start + batch_size]
        weights = all_weights[start : start + batch_size]
        sums, bias = weighted_sums(addends, weights)
        query_indices, row_indices = top_k_rows(
            sums, to_bitmaps((ids != query_ids[:, None]) | (not skip_own)), k
        )
        scores = (
            read_values(sums, query_indices, row_indices)
            + (weights @ mins - bias)[query_indices]
        )
        yield pa.record_batch(
            [query_ids[query_indices], ids[row_indices], scores], schema=_MATCH_SCHEMA
        )
