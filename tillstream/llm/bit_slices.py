"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, 2001).

A bitmap has one bit per row, packed into 64-bit words. Slice `b` of a column holds bit `b` of each value.
"""

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis (one boolean per row) into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the output of `to_bitmaps` into booleans, including the padding."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def slice_columns(values: np.ndarray) -> np.ndarray:
    """Convert non-negative values [row, column] to bit slices [bit, column, word]."""
    bit_depth = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack(
        [to_bitmaps((values.T >> bit & 1).astype(bool)) for bit in range(bit_depth)]
    )


def with_complements(slices: np.ndarray) -> np.ndarray:
    """Append the column complements and a zero column to form the addends for `weighted_sums`."""
    return np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)


def weighted_sums(
    addends: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's inner product with each weight vector [query, column] by shifting and adding bitmaps.

    A negative weight adds its column's complement, which keeps all sums unsigned. Returns the bit-sliced
    sums [bit, query, word] and the per-query bias that the complements add to every row.
    """
    bit_depth, _, num_words = addends.shape
    num_queries, num_columns = weights.shape
    addend_indices = np.arange(num_columns) + num_columns * (weights < 0)
    by_shift = []
    for shift in range(int(np.abs(weights).max(initial=0)).bit_length()):
        is_set = (np.abs(weights) >> shift & 1).astype(bool)
        by_shift.append(
            np.sort(np.where(is_set, addend_indices, 2 * num_columns))[
                :, : is_set.sum(axis=1).max()
            ].T
        )

    sums = []
    carries = np.zeros((0, num_queries, num_words), np.uint64)
    while len(carries) or len(sums) < bit_depth + len(by_shift):
        bit = len(sums)
        shifted = [
            addends[bit - shift][indices]
            for shift, indices in enumerate(by_shift)
            if 0 <= bit - shift < bit_depth
        ]
        sum_slice, carries = _carry_save_add(np.concatenate([carries, *shifted]))
        sums.append(sum_slice)
    return np.stack(sums), np.maximum(-weights, 0).sum(axis=1) * ((1 << bit_depth) - 1)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce bitmaps of equal significance to a sum slice and carries using full adders. Mutates the input."""
    remaining = len(bitmaps)
    carries = np.empty((remaining // 2, *bitmaps.shape[1:]), np.uint64)
    num_carries = 0
    while remaining > 2:
        num_adders = remaining // 3
        a, b, c = (
            bitmaps[remaining - (n + 1) * num_adders : remaining - n * num_adders]
            for n in (2, 1, 0)
        )
        carry = np.bitwise_and(
            a, b, out=carries[num_carries : num_carries + num_adders]
        )
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        a ^= c
        num_carries, remaining = num_carries + num_adders, remaining - 2 * num_adders
    if remaining == 2:
        carries[num_carries] = bitmaps[0] & bitmaps[1]
    return np.bitwise_xor.reduce(bitmaps[:remaining], axis=0), carries


def top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's `k` highest sums among its eligible rows.

    Scans from the most significant slice down, tracking rows already selected and rows tied at the cutoff.
    Rows still tied after the last slice have equal sums and fill the remaining slots in row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bits in sums[::-1]:
        candidates = selected | (tied & bits)
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, candidates, selected)
        tied = tied & np.where(within_k, ~bits, bits)
    open_slots = k - np.bitwise_count(selected).sum(
        axis=1, keepdims=True, dtype=np.int64
    )
    is_tied = to_flags(tied)
    return np.nonzero(
        to_flags(selected)
        | (is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= open_slots))
    )


def read_values(
    sums: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return the low 64 bits of the sums for the given (query, row) pairs."""
    bits = sums[:64, query_indices, row_indices // 64] >> (row_indices % 64).astype(
        np.uint64
    ) & np.uint64(1)
    return (
        (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
        .sum(axis=0)
        .view(np.int64)
    )
