"""Shingle sets and their parity sketches.

Each shingle flips one sketch bit, selected by its hash. Shared shingles cancel when two
sketches are XORed, so their Hamming distance is at most the size of the sets' symmetric difference.
Similarity thresholds are integer percentages, so all comparisons use integer arithmetic.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.batches import hash_strings, run_starts, mix64, split_words

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = [math.ceil(2 * 1.5**band) for band in range(56)]
# Blocks per allowed difference. The extra blocks let a document skip its most frequent ones.
_BLOCK_REDUNDANCY_FACTOR = 1.4
_SHINGLES_PER_SKETCH_WORD = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted 64-bit hashes of each text's distinct `width`-word shingles. Fewer words form a single shingle."""
    words, codes, text_offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(text_offsets)
    padding = np.arange(len(word_counts)) * width
    padded = np.zeros(len(codes) + (len(word_counts) + 1) * width, np.uint64)
    padded[np.arange(len(codes)) + np.repeat(padding, word_counts)] = hash_strings(
        words
    )[codes]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
    hashes = mix64(hashes)
    shingle_sets = []
    for start, n_words in zip(
        (text_offsets[:-1] + padding).tolist(), word_counts.tolist()
    ):
        shingles = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        shingle_sets.append(shingles[run_starts(shingles)])
    return shingle_sets


def generate_block_keys(
    shingles: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield (band, sketch block keys, number of redundant keys) for each size band in which the set can match.

    A pair is matched in the band of its smaller set. If the sets differ in at most `d` shingles, their
    sketches differ in at most `d` blocks, so their first `d + 1` blocks overlap under any common ordering
    (prefix filtering). The remaining keys are redundant. Here a sketch has one bit per hash value, and a
    block's key is the XOR of its set bits' indices. Empty blocks sort last and are emitted only if needed.
    """
    size = len(shingles)
    if not size:
        return
    for band in range(
        bisect_left(_BAND_UPPER_BOUNDS, -(-size * threshold_pct // 100)),
        bisect_left(_BAND_UPPER_BOUNDS, size) + 1,
    ):
        upper_bound = _BAND_UPPER_BOUNDS[band]
        max_match_size = (
            size * 100 // threshold_pct if size <= upper_bound else upper_bound
        )
        prefix_len = (size + max_match_size) * (100 - threshold_pct) // (
            100 + threshold_pct
        ) + 1
        n_blocks = (
            math.ceil(
                _BLOCK_REDUNDANCY_FACTOR
                * upper_bound
                * (100 - threshold_pct)
                / threshold_pct
            )
            + 1
        )
        block_ids = (shingles >> 32) * n_blocks >> 32
        starts = np.flatnonzero(run_starts(block_ids))
        blocks = block_ids[starts]
        parities = np.bitwise_xor.reduceat(shingles, starts)
        if len(blocks) < prefix_len:
            empty_blocks = np.setdiff1d(np.arange(n_blocks, dtype=np.uint64), blocks)[
                : prefix_len - len(blocks)
            ]
            blocks = np.append(blocks, empty_blocks)
            parities = np.append(parities, np.zeros_like(empty_blocks))
        yield band, (parities + (blocks + (band << 32)) * _HASH_MULTIPLIER).view(
            np.int64
        ), len(blocks) - prefix_len


def build_folded_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a [set, word] array of sketches, folded to a width that keeps bit collisions rare for the largest set."""
    sizes = [len(shingles) for shingles in shingle_sets]
    n_words = max(sizes) // _SHINGLES_PER_SKETCH_WORD + 1
    hashes = np.concatenate(shingle_sets)
    word_indices = np.repeat(np.arange(len(shingle_sets)) * n_words, sizes) + (
        (hashes >> 6) % n_words
    ).astype(np.int64)
    sketches = np.zeros(len(shingle_sets) * n_words, np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & 63))
    return sketches.reshape(len(shingle_sets), n_words)


class Tile:
    """A group of shingle sets compared within one task. Sets with the same label are never compared."""

    def __init__(
        self,
        shingle_sets: Sequence[np.ndarray],
        labels: Sequence[int],
        threshold_pct: int,
    ):
        self._sets = shingle_sets
        self._labels = np.array(labels)
        self._percent = threshold_pct
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._sketches = build_folded_sketches(shingle_sets)

    def similar_pairs(self) -> Iterator[tuple[int, int, float]]:
        """Yield (lower index, higher index, similarity) for each pair of sets that meets the threshold."""
        for index in range(len(self._sets)):
            for candidate in self._close_before(index, self._labels):
                if similarity := self._similarity(index, candidate):
                    yield candidate, index, similarity

    def merged_labels(self) -> list[int]:
        """Return the labels after propagating the minimum label through each connected component of similar sets."""
        labels = self._labels.copy()
        for index in range(1, len(self._sets)):
            candidates = self._close_before(index, labels)
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._similarity(index, candidate):
                    min_label, max_label = sorted((labels[index], labels[candidate]))
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return labels.tolist()

    def _close_before(self, index: int, labels: np.ndarray) -> np.ndarray:
        """Return the indices of earlier sets that have a different label and pass the Hamming distance filter."""
        candidates = np.flatnonzero(labels[:index] != labels[index])
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[index]
        ).sum(axis=1, dtype=np.int64)
        total_sizes = self._sizes[candidates] + self._sizes[index]
        return candidates[
            distances * (100 + self._percent) <= total_sizes * (100 - self._percent)
        ]

    def _similarity(self, left: int, right: int) -> float:
        """Return the exact Jaccard similarity, or 0 if it is below the threshold."""
        intersection_size = len(
            np.intersect1d(self._sets[left], self._sets[right], assume_unique=True)
        )
        union_size = self._sizes[left] + self._sizes[right] - intersection_size
        return (
            intersection_size / union_size
            if 100 * intersection_size >= self._percent * union_size
            else 0.0
        )
