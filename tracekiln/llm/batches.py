"""Helpers for passing Arrow batches to NumPy code in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracekiln.llm.ragged import changes, lengths_to_offsets

# Intermediate arrays use a few dozen times as much memory as the input text.
CHUNK_BYTES = 1 << 20


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices of roughly `chunk_bytes` bytes each. A text is never split."""
    return chunk_slices_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def chunk_slices_by_size(
    row_sizes: np.ndarray, target_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices whose `row_sizes` sum to roughly `target_size`."""
    starts = np.flatnonzero(
        changes(lengths_to_offsets(row_sizes)[:-1] // target_size)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(row_sizes)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size_col: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row where the `size_col` sum reaches `target_size`."""
    pending, remaining = [], target_size
    for batch in batches:
        offsets = lengths_to_offsets(batch[size_col].to_numpy())
        start = 0
        while (end := int(np.searchsorted(offsets, offsets[start] + remaining))) <= len(
            batch
        ):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, remaining, start = [], target_size, end
        if start < len(batch):
            pending.append(batch[start:])
            remaining -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def single_row_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into one batch per row. Intended for large rows."""
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def chunked_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to chunks of a non-null binary column."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                yield func(texts[chunk])

    return F.arrow_udf(process_chunks, return_type)


def make_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array from fields of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_single_row_list(values: pa.Array) -> pa.ListArray:
    """Wrap all values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal numeric `keys`, across input batch boundaries."""
    pending, pending_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(changes(*columns)).tolist(), len(batch)]
        ):
            key = [column[start] for column in columns]
            if pending and key != pending_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:end])
            pending_key = key
    if pending:
        yield pa.concat_batches(pending)
