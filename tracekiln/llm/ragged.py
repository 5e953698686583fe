"""Variable-length rows stored as flat NumPy arrays, for vectorized processing of many texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row `i` is `values[offsets[i]:offsets[i + 1]]`, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(
        cls, rows: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
    ) -> RaggedArray:
        """Build a ragged array by reinterpreting each row's bytes as `dtype` values."""
        rows = rows.cast(pa.large_binary())
        rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
        _, offsets_buffer, data_buffer = rows.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(rows) + 1, 8 * rows.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray.from_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row to an integer, such as its sum with `np.add`. Empty rows yield 0."""
        non_empty = self.lengths > 0
        result = np.zeros(len(self), np.int64)
        result[non_empty] = ufunc.reduceat(
            self.values, self.starts[non_empty], dtype=np.int64
        )
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sums of `lengths`, with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its prior value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each group. Starts and ends must be non-decreasing."""
    is_span_start = changes(group_ids) | (starts > np.roll(ends, 1))
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 generator's output function, a bijective 64-bit hash."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
