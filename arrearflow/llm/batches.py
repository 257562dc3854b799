"""Helpers for converting between Arrow and NumPy and limiting batch sizes within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text to process at a time. The derived arrays are roughly 20 times as large.
TEXT_BYTES_PER_SLICE = 4 * 1024**2


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, which must not contain nulls."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def from_bytes(
        cls, strings: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """Build from a null-free Arrow string or binary array, viewing its bytes as `dtype`."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row in double precision."""
        totals = np.zeros(len(self.offsets) - 1)
        non_empty = self.lengths() > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of about `TEXT_BYTES_PER_SLICE`, splitting only between rows."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        starts = np.flatnonzero(
            np.diff(byte_offsets // TEXT_BYTES_PER_SLICE, prepend=-1)
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)
    # The worker outlives the task, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def slice_by_row_count(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)
