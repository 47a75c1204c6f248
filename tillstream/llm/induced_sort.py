"""Suffix sorting of one shard by external induced sorting, after Bingmann, Fischer and Osipov (2013).

A suffix is *S-type* if it is smaller than the suffix starting one symbol later, and *L-type* otherwise. An
*LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one. The sorted LMS suffixes induce
the order of the L-type suffixes in one ascending pass through a priority queue, and those induce the full
order in a descending pass. The LMS suffixes are sorted by recursing on the ranks of the LMS substrings.

Queue entries are (priority, position, lcp), where `lcp` is the length in bytes of the longest common prefix
(LCP) with the previous entry. For two suffixes induced consecutively into the same bucket, the LCP is the
length of their first symbol plus the minimum LCP between the suffixes that induced them. Bytes are only
compared directly when no LCP can be propagated this way.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from tillstream.llm.batches import run_starts
from tillstream.llm.spill import PriorityQueue, SpillWorkspace, stable_argsort

# Blocks of (position, lcp) rows.
Suffixes = Iterator[np.ndarray]

PADDING_BYTES = 8
MAX_TEXT_BYTES = (1 << 30) - 1
_UNKNOWN = -1
_ASCENDING, _DESCENDING = 1, -1
_KEY_BITS = 62


@dataclass(frozen=True)
class _Level:
    """The string at one recursion level. `kinds` is 2 * symbol, plus 1 if S-type; `origins` are byte offsets."""

    kinds: np.ndarray
    origins: np.ndarray | None

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.origins is None else self.origins.take(positions)

    def tuples(
        self, positions: np.ndarray, lcp: np.ndarray | int, sign: int
    ) -> np.ndarray:
        rows = np.empty((len(positions), 3), np.int32)
        rows[:, 0], rows[:, 1], rows[:, 2] = (
            sign * self.kinds.take(positions),
            positions,
            lcp,
        )
        return rows

    def inducers(
        self, positions: np.ndarray, sign: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes whose predecessors this pass induces, and the predecessors' priorities."""
        prev_kinds = self.kinds.take(positions - 1)
        inducer_idx = np.flatnonzero(
            ((prev_kinds & 1) == (sign == _DESCENDING)) & (positions > 0)
        )
        return inducer_idx, sign * prev_kinds[inducer_idx]


class SuffixArrayBuilder:
    """Sorts the suffixes of a byte array padded with `PADDING_BYTES` trailing bytes. LCPs are capped at `max_lcp`."""

    def __init__(self, padded: np.ndarray, max_lcp: int, workspace: SpillWorkspace):
        self._length = len(padded) - PADDING_BYTES
        self._longest = max_lcp
        self._space = workspace
        if self._length > MAX_TEXT_BYTES:
            raise ValueError(
                f"a shard can hold {MAX_TEXT_BYTES} bytes, not {self._length}"
            )
        self._text = padded[: self._length]
        self._words = np.ndarray(self._length + 1, "<u8", padded, strides=1)

    def descending(self) -> Suffixes:
        """Return all suffixes in descending order, each with its LCP with the previous suffix."""
        return self._sort(self._text, 256, None) if self._length else iter(())

    def _sort(
        self, symbols: np.ndarray, alphabet_size: int, origins: np.ndarray | None
    ) -> Suffixes:
        level = _Level(self._space.zeros(len(symbols), np.int32), origins)
        lms = self._space.concatenate(self._classify(symbols, level.kinds))[::-1]
        last_suffix = np.int32([[len(symbols) - 1, _UNKNOWN]])
        seeds = chain([last_suffix], self._sorted_valleys(level, lms, alphabet_size))
        l_suffixes = (
            rows[level.kinds.take(rows[:, 0]) & 1 == 0]
            for rows in self._induce(level, seeds, _ASCENDING)
        )
        return self._induce(level, self._reversed(l_suffixes), _DESCENDING)

    def _classify(self, symbols: np.ndarray, kinds: np.ndarray) -> Iterator[np.ndarray]:
        """Fill `kinds` right to left, yielding each LMS position and the end of the lookahead that sets its type."""
        length = len(symbols)
        yield np.int32([[length, length + 1]])
        run_end = length
        for block in reversed(self._space.blocks(length)):
            positions = np.arange(block.stop - 1, block.start - 1, -1, dtype=np.int32)
            current = symbols[block][::-1].astype(np.int32)
            is_run_end = current != symbols.take(positions + 1, mode="clip")
            run_ends = np.minimum.accumulate(
                np.where(is_run_end, positions + 1, run_end)
            )
            run_end = run_ends[-1]
            is_s_type = symbols.take(run_ends, mode="clip") > current
            kinds[block] = (2 * current + is_s_type)[::-1]
            lms_idx = np.flatnonzero(
                is_s_type & (symbols.take(positions - 1, mode="clip") > current)
            )
            yield np.column_stack([positions[lms_idx], run_ends[lms_idx] + 1])

    def _sorted_valleys(
        self, level: _Level, lms: np.ndarray, alphabet_size: int
    ) -> Suffixes:
        """Yield the LMS suffixes in ascending order. The last row of `lms` is an end-of-string sentinel."""
        workspace, count = self._space, len(lms) - 1
        if not count:
            return
        ranks, n_distinct = self._dense(
            self._substring_ranks(level.kinds, lms, alphabet_size)
        )
        if n_distinct == count:
            order = workspace.zeros(count, np.int32)
            for block in workspace.blocks(count):
                order[ranks[block]] = np.arange(block.start, block.stop)
            blocks = (order[block] for block in workspace.blocks(count))
            ascending = (
                np.column_stack([lms_idx, np.full_like(lms_idx, _UNKNOWN)])
                for lms_idx in blocks
            )
        else:
            origins = workspace.concatenate(
                level.offsets(lms[block, 0]) for block in workspace.blocks(count + 1)
            )
            ascending = self._reversed(self._sort(ranks, n_distinct, origins))
        for rows in ascending:
            yield np.column_stack([lms[rows[:, 0], 0], rows[:, 1]])

    def _substring_ranks(
        self, kinds: np.ndarray, lms: np.ndarray, alphabet_size: int
    ) -> np.ndarray:
        """Rank each LMS substring by the number of smaller ones.

        Each substring runs from an LMS position through the lookahead of the next, so none is a prefix of
        another. They are sorted a few symbols at a time, and only ties are carried into the next round.
        """
        workspace = self._space
        count = len(lms) - 1
        bits = alphabet_size.bit_length()
        ranks = workspace.zeros(count, np.int32)

        def build_keys(lms_idx: np.ndarray, offsets: range) -> np.ndarray:
            keys = ranks[lms_idx].astype(np.int64)
            starts = lms[lms_idx, 0]
            ends = lms[lms_idx + 1, 1]
            ends = np.minimum(ends, len(kinds))
            for offset in offsets:
                keys = keys << bits | (
                    (kinds.take(starts + offset, mode="clip") >> 1) + 1
                ) * (starts + offset < ends)
            return np.column_stack([keys, lms_idx]).take(np.argsort(keys), axis=0)

        def refine_ranks(rows: np.ndarray, offsets: range) -> Iterator[np.ndarray]:
            queue = PriorityQueue(workspace, rows[:, 0])
            for block in workspace.blocks(len(rows)):
                queue.push(rows[block])
            last_key = -1
            seen = 0
            tie_start = 0
            group_start = 0
            for block, _ in queue.drain():
                keys, lms_idx = block.T
                sorted_idx = np.arange(seen, seen + len(keys))
                prev_keys = np.append(last_key, keys[:-1])
                groups = keys >> bits * len(offsets)
                is_new_key = keys != prev_keys
                tie_starts = np.maximum.accumulate(
                    np.where(is_new_key, sorted_idx, tie_start)
                )
                is_new_group = groups != prev_keys >> bits * len(offsets)
                group_starts = np.maximum.accumulate(
                    np.where(is_new_group, sorted_idx, group_start)
                )
                ranks[lms_idx] = groups + tie_starts - group_starts
                last_key = keys[-1]
                seen = seen + len(keys)
                tie_start = tie_starts[-1]
                group_start = group_starts[-1]
                tied = lms_idx[~(is_new_key & np.append(is_new_key[1:], True))]
                yield tied[lms[tied, 0] + offsets.stop < lms[tied + 1, 1]]

        pending = workspace.concatenate(
            np.arange(block.start, block.stop) for block in workspace.blocks(count)
        )
        offsets = range(_KEY_BITS // bits)
        while len(pending):
            rows = workspace.concatenate(
                build_keys(pending[block], offsets)
                for block in workspace.blocks(len(pending))
            )
            pending = workspace.concatenate(refine_ranks(rows, offsets))
            offsets = range(
                offsets.stop, offsets.stop + (_KEY_BITS - count.bit_length()) // bits
            )
        return ranks

    def _dense(self, ranks: np.ndarray) -> tuple[np.ndarray, int]:
        """Convert `ranks` to dense ranks in place and return them with the distinct count."""
        blocks = self._space.blocks(len(ranks))
        n_distinct = 0
        rank_map = self._space.zeros(len(ranks), np.int32)
        for block in blocks:
            rank_map[ranks[block]] = 1
        for block in blocks:
            rank_map[block] = np.cumsum(rank_map[block]) + n_distinct
            n_distinct = int(rank_map[block.stop - 1])
        for block in blocks:
            ranks[block] = rank_map.take(ranks[block]) - 1
        return ranks, n_distinct

    def _reversed(self, suffixes: Suffixes) -> Suffixes:
        """Yield the suffixes in reverse order, shifting each LCP to the other suffix of its pair."""
        rows = self._space.concatenate(suffixes)[::-1]
        for block in self._space.blocks(len(rows)):
            yield np.column_stack(
                [rows[block, 0], np.append(np.int32(_UNKNOWN), rows[block, 1][:-1])]
            )

    def _induce(
        self, level: _Level, seeds: Iterable[np.ndarray], sign: int
    ) -> Suffixes:
        """Run one induction pass, yielding the sorted seeds merged with all suffixes they induce."""
        queue = PriorityQueue(self._space, level.kinds, sign)
        for rows in seeds:
            queue.push(level.tuples(rows[:, 0], rows[:, 1], sign))
        last_position = len(level.kinds)
        for rows, limit in queue.drain():
            priorities, positions, lcp = _add_induced_suffixes(
                level, rows, limit, sign
            ).T.copy()
            unknown_idx = np.flatnonzero(run_starts(priorities) | (lcp == _UNKNOWN))
            prev_positions = np.append(last_position, positions[unknown_idx[1:] - 1])
            lcp[unknown_idx] = self._compare(
                level.offsets(prev_positions), level.offsets(positions[unknown_idx])
            )
            last_position = positions[-1]

            inducer_idx, induced_priorities = level.inducers(positions, sign)
            order = stable_argsort(induced_priorities)[
                np.count_nonzero(induced_priorities < limit) :
            ]
            inducer_idx = inducer_idx[order]
            is_first = run_starts(induced_priorities[order])
            starts = positions[inducer_idx]
            min_lcp = _range_minima(
                lcp,
                np.where(is_first, inducer_idx, np.roll(inducer_idx, 1) + 1),
                inducer_idx,
            )
            induced_lcp = np.minimum(
                level.offsets(starts) - level.offsets(starts - 1) + min_lcp,
                self._longest,
            )
            queue.push(
                level.tuples(
                    starts - 1, np.where(is_first, _UNKNOWN, induced_lcp), sign
                )
            )
            yield np.column_stack([positions, lcp])

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP of the suffixes at each pair of byte offsets, comparing eight bytes at a time."""
        max_lcp = np.minimum(self._length - np.maximum(left, right), self._longest)
        lcp = np.zeros(len(left), np.int64)
        active, offset = np.arange(len(left)), 0
        while len(active):
            difference = (
                self._words[left[active] + offset] ^ self._words[right[active] + offset]
            )
            lcp[active] += (
                np.bitwise_count((difference - np.uint64(1)) & ~difference) >> 3
            )
            offset += 8
            active = active[(difference == 0) & (max_lcp[active] > offset)]
        return np.minimum(lcp, max_lcp)


def _add_induced_suffixes(
    level: _Level, rows: np.ndarray, limit: int, sign: int
) -> np.ndarray:
    """Merge into a sorted block the suffixes it induces with priority below `limit`, which sort within it."""
    generations, parents, count = [rows], [], 0
    while True:
        positions = generations[-1][:, 1]
        inducer_idx, induced_priorities = level.inducers(
            positions if limit > rows[0, 0] else positions[:0], sign
        )
        inducer_idx = inducer_idx[induced_priorities < limit]
        if not len(inducer_idx):
            break
        parents.append(count + inducer_idx)
        count += len(positions)
        generations.append(level.tuples(positions[inducer_idx] - 1, _UNKNOWN, sign))
    if not parents:
        return rows
    merged = np.concatenate(generations)
    parent_idx = np.concatenate(parents)
    ranks = np.empty(len(merged), np.int64)
    ranks[stable_argsort(merged[:, 0])] = np.arange(len(merged))
    free_slots = np.sort(ranks[len(rows) :])
    priorities = merged[len(rows) :, 0].astype(np.int64) << 32
    # Suffixes with equal priority are ordered by their inducers; each iteration resolves one generation.
    for _ in parents:
        ranks[len(rows) + np.argsort(priorities | ranks[parent_idx])] = free_slots
    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(merged))
    return merged.take(order, axis=0)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start : end + 1]` for each range, using a sparse table."""
    heights = np.frexp(ends - starts + 1)[1] - 1
    table = np.empty(
        (heights.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for height in range(1, len(table)):
        half = 1 << (height - 1)
        np.minimum(
            table[height - 1, :-half],
            table[height - 1, half:],
            out=table[height, :-half],
        )
    row_offsets = heights.astype(np.int64) * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << heights)),
    )
