"""Exact, shuffle-free token counting using pre-token length lookups.

Tokens never cross pre-token boundaries (see `pre_tokens`), so a text's token count is the sum of its
pre-tokens' lengths in tokens. Lookups use two tiers: a broadcast table of the most frequent pre-tokens,
and a per-worker cache that the tokenizer populates on a miss. Both have a fixed size, and neither
affects the result.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillstream.llm.batches import Batches, lengths_to_offsets, slice_text_batches
from tillstream.llm.corpus import select_texts
from tillstream.llm.pre_tokens import TokenCounter, get_counter_class
from tillstream.llm.vocabularies import read_vocabulary
from tillstream.llm.working import working_steps
from tillstream.plans.scratch import materialize

_SUMMARY_SCHEMA = "pre_token binary, occurrences long"
_SUMMARIES_PER_MERGE = 32
_SLOT_DTYPE = np.dtype([("check", "<u8"), ("length", "<u4")])


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = 1 << 18,
    cache_slots: int = 1 << 22,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, using a `tokenizers` JSON file or SentencePiece `.model`.

    No special tokens, truncation or padding are applied, so long texts are counted in full. Null or
    empty text has zero bytes and tokens. Rows are counted independently, including duplicates and rows
    with null ids. Empty input returns no rows. Other columns are ignored. Tokenizers whose tokens span
    spaces are rejected.
    """
    sc = docs.sparkSession.sparkContext
    counter_cls = get_counter_class(tokenizer_path)
    vocab = sc.broadcast(read_vocabulary(tokenizer_path))
    counter_cls(vocab.value).require_separate_words()
    texts = select_texts(docs)
    broadcast_state = sc.broadcast(
        {"table": _build_length_table(texts, counter_cls, vocab, table_entries)}
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        # Workers reuse broadcast values across tasks, so a cache stored in one is reused too.
        state = broadcast_state.value
        if "cache" not in state:
            state.update(
                counter=counter_cls(vocab.value),
                cache=np.zeros(cache_slots, _SLOT_DTYPE),
            )
        for batch in slice_text_batches(batches):
            distinct, codes, offsets = state["counter"].cut(batch["text"])
            lengths = _look_up_lengths(
                distinct, state["table"], state["cache"], state["counter"]
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = np.diff(lengths_to_offsets(lengths[codes])[offsets])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return texts.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _hash_pre_tokens(pre_tokens: pa.Array) -> np.ndarray:
    """Return two 64-bit hashes per pre-token: one to select its slot, and a fingerprint to detect collisions."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, pre_tokens.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _store_lengths(table: np.ndarray, digests: np.ndarray, lengths: np.ndarray) -> None:
    """Write lengths to their hash table slots, overwriting existing entries."""
    table[digests[:, 0] % len(table)] = np.rec.fromarrays(
        [digests[:, 1], lengths], dtype=_SLOT_DTYPE
    )


def _look_up_lengths(
    pre_tokens: pa.Array, table: np.ndarray, cache: np.ndarray, counter: TokenCounter
) -> np.ndarray:
    """Look up each pre-token's length in the table, then the cache. Tokenize and cache any misses."""
    digests = _hash_pre_tokens(pre_tokens)
    lengths = np.zeros(len(digests), np.int64)
    missing = np.arange(len(digests))
    for tier in (table, cache):
        slots = tier.take((digests[missing, 0] % len(tier)).astype(np.int64))
        lengths[missing] = slots["length"]
        missing = missing[slots["check"] != digests[missing, 1]]
    lengths[missing] = counter.lengths(pre_tokens.take(missing))
    _store_lengths(cache, digests[missing], lengths[missing])
    return lengths


def _build_length_table(
    texts: DataFrame, counter_cls: type[TokenCounter], vocab: Broadcast, top_k: int
) -> np.ndarray:
    """Build a hash table of lengths for up to `top_k` frequent pre-tokens by tree-aggregating per-task summaries."""

    def count_pre_tokens(batches: Batches) -> Batches:
        counter = counter_cls(vocab.value)
        for batch in slice_text_batches(batches):
            distinct, codes, _ = counter.cut(batch["text"])
            yield pa.record_batch(
                {
                    "pre_token": distinct.cast(pa.binary()),
                    "occurrences": np.bincount(codes),
                }
            )

    with working_steps(texts.sparkSession):
        summaries = materialize(
            texts.mapInArrow(
                lambda batches: _summarise_frequent_pre_tokens(
                    count_pre_tokens(batches), top_k
                ),
                _SUMMARY_SCHEMA,
            ),
            "words",
        )
        while (num_rows := summaries.count()) > top_k:
            coalesced = summaries.coalesce(
                math.ceil(num_rows / top_k / _SUMMARIES_PER_MERGE)
            )
            summaries = materialize(
                coalesced.mapInArrow(
                    lambda batches: _summarise_frequent_pre_tokens(batches, top_k),
                    _SUMMARY_SCHEMA,
                ),
                "words",
            )
        rarest_first = (
            summaries.toArrow().sort_by("occurrences")["pre_token"].combine_chunks()
        )
    table = np.zeros(4 * top_k, _SLOT_DTYPE)
    _store_lengths(
        table,
        _hash_pre_tokens(rarest_first),
        counter_cls(vocab.value).lengths(rarest_first),
    )
    return table


def _summarise_frequent_pre_tokens(
    counts: Iterable[pa.RecordBatch], top_k: int, max_bytes: int = 64
) -> Batches:
    """Yield the approximate `top_k` most frequent pre-tokens, using O(`top_k`) memory.

    Pre-tokens that are longer than `max_bytes` or occur only once are dropped.
    """

    def merge_counts(batches: list[pa.RecordBatch]) -> pa.Table:
        groups = pa.Table.from_batches(batches).group_by("pre_token", use_threads=False)
        totals = groups.aggregate([("occurrences", "sum")]).rename_columns(
            ["pre_token", "occurrences"]
        )
        return totals.take(np.argsort(-totals["occurrences"].to_numpy())[:top_k])

    buffer = []
    for batch in counts:
        buffer.append(
            batch.filter(pc.less_equal(pc.binary_length(batch["pre_token"]), max_bytes))
        )
        if sum(map(len, buffer)) > 2 * top_k:
            buffer = merge_counts(buffer).to_batches()
    if buffer:
        yield from merge_counts(buffer).filter(pc.field("occurrences") > 1).to_batches()
