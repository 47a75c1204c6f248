"""Task-local arrays and priority queues that spill to disk when they exceed their memory budget.

Spill files are anonymous temporary files in Spark's local directory and are deleted along with the objects
that own them. No state outlives the task, so a retry on another executor starts from scratch.
"""

import math
import os
import struct
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import IO

import numpy as np

from tillstream.llm.batches import run_starts

_MIN_SPLITTERS = 16
_SAMPLES_PER_SPLITTER = 8
_ARRAY_OVERHEAD = 256
# A spilled block's header holds the offset of the next block in its bucket, then its own payload size.
_BLOCK_LINK, _BLOCK_HEADER = "<q", "<qq"
_HEADER_BYTES = struct.calcsize(_BLOCK_HEADER)
_NO_BLOCK = -1


@dataclass(frozen=True)
class SpillWorkspace:
    """Factory for spillable data structures that each keep at most `memory_bytes` in memory."""

    memory_bytes: int

    @property
    def block_rows(self) -> int:
        """Number of rows to process per block."""
        return max(self.memory_bytes // 512, 2)

    def blocks(self, length: int) -> list[slice]:
        """Split `length` rows into consecutive slices of at most `block_rows` rows."""
        return [
            slice(start, min(start + self.block_rows, length))
            for start in range(0, length, self.block_rows)
        ]

    def file(self) -> IO[bytes]:
        """Create an anonymous temporary file."""
        return tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory budget."""
        if length * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def concatenate(self, arrays: Iterator[np.ndarray]) -> np.ndarray:
        """Concatenate one or more arrays along axis 0, memory-mapping the result if it exceeds the memory budget."""
        buffered, buffered_bytes = [], 0
        for array in arrays:
            buffered.append(array)
            buffered_bytes += array.nbytes
            if buffered_bytes > self.memory_bytes:
                break
        else:
            return np.concatenate(buffered)
        with self.file() as file:
            file.writelines(
                array.tobytes() for source in (buffered, arrays) for array in source
            )
            file.flush()
            return np.asarray(np.memmap(file, buffered[0].dtype, "r+")).reshape(
                -1, *buffered[0].shape[1:]
            )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices. Keys of up to 32 bits are packed with their indices, which sorts several times faster."""
    if keys.itemsize > 4:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


class PriorityQueue:
    """A monotone priority queue of rows keyed by their first column, with ties in FIFO order.

    Rows are range-partitioned into buckets bounded by quantiles of the `expected` priorities. A bucket
    covers either a range that fits in memory or a single priority, which is read in batches. On disk,
    each bucket is a linked list of blocks, and only its head and tail offsets are kept in memory.
    """

    def __init__(self, workspace: SpillWorkspace, expected: np.ndarray, sign: int = 1):
        n_splitters = max(len(expected) // workspace.block_rows, _MIN_SPLITTERS)
        sample_indices = np.sort(
            np.random.default_rng(0).integers(
                len(expected), size=n_splitters * _SAMPLES_PER_SPLITTER
            )
        )
        splitters = np.sort(sign * expected[sample_indices].astype(np.int64))[
            ::_SAMPLES_PER_SPLITTER
        ]
        bounds = np.sort(
            np.concatenate([splitters, splitters + 1, [-(1 << 62), 1 << 62]])
        )
        self._bounds = bounds[run_starts(bounds)]
        self._first_block, self._last_block = np.full((2, len(self._bounds)), _NO_BLOCK)
        self._held: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._space = workspace
        self._file = None
        self._row_type = None
        self._held_bytes = 0

    def push(self, rows: np.ndarray) -> None:
        """Enqueue rows, which must already be sorted by priority."""
        offsets = np.searchsorted(rows[:, 0], self._bounds)
        buckets = np.flatnonzero(np.diff(offsets)).tolist()
        for bucket in buckets:
            self._held[bucket].append(
                rows[offsets[bucket] : offsets[bucket + 1]].copy()
            )
        self._row_type = np.dtype((rows.dtype, rows.shape[1]))
        self._held_bytes += rows.nbytes + _ARRAY_OVERHEAD * len(buckets)
        if self._held_bytes > self._space.memory_bytes:
            self._spill()

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Dequeue all rows in sorted blocks, yielding each with the minimum priority that may still be pushed."""
        for bucket, (low, high) in enumerate(pairwise(self._bounds)):
            if high == low + 1:
                while arrays := self._take(bucket, self._space.block_rows):
                    yield np.concatenate(arrays), low
            elif arrays := self._take(bucket, math.inf):
                rows = np.concatenate(arrays)
                yield rows.take(stable_argsort(rows[:, 0]), axis=0), high
        if self._file:
            self._file.close()

    def _take(self, bucket: int, rows_needed: float) -> list[np.ndarray]:
        """Pop a bucket's oldest arrays until at least `rows_needed` rows are collected or the bucket is empty."""
        arrays = []
        buffered = self._held.pop(bucket, None)
        while rows_needed > 0 and (buffered or self._first_block[bucket] != _NO_BLOCK):
            if self._first_block[bucket] == _NO_BLOCK:
                arrays.append(buffered.popleft())
                self._held_bytes -= arrays[-1].nbytes + _ARRAY_OVERHEAD
            else:
                arrays.append(self._read_block(bucket))
            rows_needed -= len(arrays[-1])
        if buffered:
            self._held[bucket] = buffered
        return arrays

    def _read_block(self, bucket: int) -> np.ndarray:
        fd = self._file.fileno()
        offset = self._first_block[bucket]
        self._first_block[bucket], size = struct.unpack(
            _BLOCK_HEADER, os.pread(fd, _HEADER_BYTES, offset)
        )
        return np.frombuffer(os.pread(fd, size, offset + _HEADER_BYTES), self._row_type)

    def _spill(self) -> None:
        self._file = self._file or self._space.file()
        fd = self._file.fileno()
        write_offset = os.fstat(self._file.fileno()).st_size
        while self._held:
            bucket, arrays = self._held.popitem()
            rows = np.concatenate(arrays)
            for block in self._space.blocks(len(rows)):
                if self._first_block[bucket] == _NO_BLOCK:
                    self._first_block[bucket] = write_offset
                else:
                    os.pwrite(
                        fd,
                        struct.pack(_BLOCK_LINK, write_offset),
                        self._last_block[bucket],
                    )
                self._last_block[bucket] = write_offset
                data = (
                    struct.pack(_BLOCK_HEADER, _NO_BLOCK, rows[block].nbytes)
                    + rows[block].tobytes()
                )
                if os.pwrite(fd, data, write_offset) < len(data):
                    raise OSError("the disk took only part of a spilled block")
                write_offset += len(data)
        self._held_bytes = 0
