"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) arrays for string collections.

Implements the column-wise method of Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP
construction for very large collections of strings" (2016). Each index row represents a suffix and
stores its preceding symbol and its LCP with the previous row. Each round extends the most recent
suffix of every string by one symbol:

* The extended suffix's rank among those starting with that symbol equals the number of occurrences
  of the symbol before the shorter suffix's row (LF mapping).
* Its LCP with the previous row is one plus the minimum LCP since the symbol's previous occurrence.
  The next row's LCP is updated in the same way.

A round reads the previous file sequentially, merges in the new rows and writes the next file. Only
one window of rows and a few integers per string are held in memory. Total work is the symbol count
times the string length, so strings should be short. Multiple collections can share each round's
file, stored consecutively, to keep the file count low.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tracekiln.llm.ragged import RaggedArray, lengths_to_offsets

WINDOW_ROWS = 1 << 17
_INITIAL_KEYS = np.arange(256, dtype=np.uint32) << 24
_FLOOR_LOG2 = np.array([value.bit_length() - 1 for value in range(256)])


class SuffixIndex(NamedTuple):
    """The suffix array (`starts`) and LCP array (`common`) of all non-empty suffixes.

    `starts` are offsets into the concatenated strings. Each LCP is relative to the previous suffix
    and never crosses a string boundary.
    """

    starts: np.ndarray
    common: np.ndarray


class _RoundUpdates(NamedTuple):
    """A round's LCP updates for `rows`, in ascending order. New rows are suffixes at `starts`."""

    rows: np.ndarray
    common: np.ndarray
    is_new: np.ndarray
    starts: np.ndarray


class RoundFiles:
    """Manages the temporary file for each round, in a unique directory under `uri`."""

    def __init__(self, uri: str) -> None:
        self._system, parent = FileSystem.from_uri(uri)
        self._folder = f"{parent}/{uuid.uuid4().hex}"
        self._rounds = 0

    def __enter__(self) -> RoundFiles:
        self._system.create_dir(self._folder)
        self._system.open_output_stream(self._path(0)).close()
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete_dir(self._folder)

    def latest(self) -> pa.NativeFile:
        return self._system.open_input_stream(self._path(self._rounds))

    @contextmanager
    def next_round(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        """Yield a reader for the latest file and a writer for the file that replaces it."""
        next_path = self._path(self._rounds + 1)
        with self.latest() as reader, self._system.open_output_stream(
            next_path
        ) as writer:
            yield reader, writer
        self._system.delete_file(self._path(self._rounds))
        self._rounds += 1

    def _path(self, round_number: int) -> str:
        return f"{self._folder}/round-{round_number}"


def build_suffix_indexes(
    collections: Sequence[RaggedArray], files: RoundFiles, window: int = WINDOW_ROWS
) -> Iterator[SuffixIndex]:
    """Build a suffix index for each non-empty collection of byte strings."""
    states = [_BuildState(strings, window) for strings in collections]
    for column in range(max(s.longest for s in states), -1, -1):
        with files.next_round() as (reader, writer):
            for state in states:
                if column <= state.longest:
                    state.insert(column, reader, writer)
    with files.latest() as final_reader:
        for state in states:
            yield state.finish(final_reader)


class _BuildState:
    """In-memory state kept between rounds for one collection."""

    def __init__(self, strings: RaggedArray, window: int) -> None:
        self._strings = strings
        self._window = window
        self.longest = int(strings.lengths.max())
        # Each row is packed into one integer: the symbol in the low 8 bits, the LCP in the rest.
        self._row_type = np.dtype(np.uint16 if self.longest < 256 else np.uint32)
        empty = np.zeros(0, np.int64)
        self._pending = _RoundUpdates(
            empty, empty.astype(self._row_type), empty.astype(bool), empty
        )
        self._counts = np.zeros(256, np.int64)
        self._begun = 0
        self._size = 0

    def insert(self, column: int, reader: pa.NativeFile, writer: pa.NativeFile) -> None:
        """Insert each string's suffix starting at offset `column`."""
        ends = self._strings.ends[self._strings.lengths == column]
        updates = _add_empty_suffixes(self._pending, ends, self._begun)
        symbols = self._strings.values[updates.starts - 1]
        self._counts += np.bincount(symbols, minlength=256)
        self._begun, self._size = self._begun + len(ends), self._size + len(symbols)
        builder = _RoundUpdateBuilder(
            lengths_to_offsets(self._counts)[:-1], self._row_type
        )
        for rows, is_new, starts in _merge_updates(
            reader, updates, symbols, self._size, self._window
        ):
            writer.write(rows)
            if column:
                builder.scan(rows, is_new, starts)
        self._pending = builder.changes() if column else updates

    def finish(self, reader: pa.NativeFile) -> SuffixIndex:
        rows = np.frombuffer(
            reader.read(self._size * self._row_type.itemsize), self._row_type
        )
        starts = _invert_bwt(rows, self._pending, self._begun)
        return SuffixIndex(starts[self._begun :], rows[self._begun :] >> 8)


def _add_empty_suffixes(
    updates: _RoundUpdates, ends: np.ndarray, num_started: int
) -> _RoundUpdates:
    """Add an empty suffix for each string ending at `ends`. Empty suffixes sort first."""
    return _RoundUpdates(
        np.append(
            num_started + np.arange(len(ends)), updates.rows + (num_started + len(ends))
        ),
        np.append(np.zeros(len(ends), updates.common.dtype), updates.common),
        np.append(np.ones(len(ends), bool), updates.is_new),
        np.append(ends, updates.starts),
    )


def _merge_updates(
    reader: pa.NativeFile,
    updates: _RoundUpdates,
    symbols: np.ndarray,
    num_rows: int,
    window: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each window of merged rows, its new-row mask and suffix starts (new rows only)."""
    row_type = updates.common.dtype
    new_rows = updates.rows.compress(updates.is_new)
    for offset in range(0, num_rows, window):
        rows = np.empty(min(window, num_rows - offset), row_type)
        inserted = slice(*np.searchsorted(new_rows, [offset, offset + window]))
        updated = slice(*np.searchsorted(updates.rows, [offset, offset + window]))
        is_new = np.zeros(len(rows), bool)
        starts = np.empty(len(rows), np.int32)
        idx = new_rows[inserted] - offset
        is_new[idx], starts[idx], rows[idx] = (
            True,
            updates.starts[inserted],
            symbols[inserted],
        )
        existing_bytes = reader.read((len(rows) - len(idx)) * row_type.itemsize)
        rows[~is_new] = np.frombuffer(existing_bytes, row_type)
        idx = updates.rows[updated] - offset
        rows[idx] = rows[idx] & 0xFF | updates.common[updated] << 8
        yield rows, is_new, starts


class _RoundUpdateBuilder:
    """Computes the next round's updates while streaming the current round's rows."""

    def __init__(self, symbol_offsets: np.ndarray, row_type: np.dtype) -> None:
        self._next_rows = symbol_offsets
        # The only state needed from earlier windows is the last row for each symbol. Each of
        # these rows stores the minimum LCP since the previous retained row.
        self._past = np.zeros(0, row_type)
        self._past_is_new = np.zeros(0, bool)
        self._found: list[tuple[np.ndarray, ...]] = []

    def scan(self, window: np.ndarray, is_new: np.ndarray, starts: np.ndarray) -> None:
        num_retained = len(self._past)
        rows = np.append(self._past, window)
        is_new = np.append(self._past_is_new, is_new)
        range_min = _RangeMinTable((rows >> 8).astype(f"u{rows.itemsize // 2}"))
        # Pack each row's symbol, position and new-row flag into one integer for the fastest sort.
        keys = rows.astype(np.uint32) << 24
        keys |= np.arange(0, 2 * len(rows), 2, dtype=np.uint32)
        keys |= is_new
        keys.sort()
        run_starts = np.searchsorted(keys, _INITIAL_KEYS)
        run_ends = np.append(run_starts[1:], len(rows))
        self._next_rows[self._past & 0xFF] -= 1

        # A new row affects its own LF-mapped row and that of the next row with the same symbol.
        new_flags = (keys.astype(np.uint8) & 1).view(bool)
        is_affected = new_flags.copy()
        is_affected[1:] |= new_flags[:-1]
        is_affected[run_starts[self._past & 0xFF]] = False
        ranks = np.flatnonzero(is_affected)
        (symbol, pos), (prev_symbol, prev_pos) = _unpack_keys(
            keys[ranks]
        ), _unpack_keys(keys[ranks - 1])
        has_prev = (symbol == prev_symbol) & (prev_pos < pos)
        lcp = (
            range_min.between(np.where(has_prev, prev_pos + 1, pos), pos) + 1
        ) * has_prev
        lf_rows = (self._next_rows - run_starts).take(symbol) + ranks
        self._found.append(
            (symbol, lf_rows, lcp, new_flags[ranks], starts[pos - num_retained] - 1)
        )

        self._next_rows += run_ends - run_starts
        last_rows = np.sort(_unpack_keys(keys[run_ends[run_ends > run_starts] - 1])[1])
        min_lcp = range_min.between(np.append(0, last_rows[:-1] + 1), last_rows).astype(
            rows.dtype
        )
        self._past, self._past_is_new = (
            min_lcp << 8 | rows[last_rows] & 0xFF,
            is_new[last_rows],
        )

    def changes(self) -> _RoundUpdates:
        symbols, *columns = map(np.concatenate, zip(*self._found, strict=True))
        order = np.argsort(symbols, kind="stable")
        rows, lcp, is_new, starts = (column.take(order) for column in columns)
        return _RoundUpdates(
            rows, lcp.astype(self._past.dtype), is_new, starts.compress(is_new)
        )


class _RangeMinTable:
    """A sparse table for range minimum queries. Level `k` covers windows of `2 ** k` values.

    Most ranges are short, so levels are only built up to one stride. Longer ranges look up their
    full strides in a separate table.
    """

    _TOP = 6
    _STRIDE = 1 << _TOP

    def __init__(self, values: np.ndarray) -> None:
        self._levels = np.empty((self._TOP + 1, len(values)), values.dtype)
        self._levels[0] = values
        for level, minima in enumerate(self._levels[:-1]):
            half = 1 << level
            np.minimum(
                minima[:-half], minima[half:], out=self._levels[level + 1, :-half]
            )

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = right - left + 1
        table = self._levels.reshape(-1)
        level = _FLOOR_LOG2[: self._STRIDE + 1].take(lengths, mode="clip")
        base = level * self._levels.shape[1]
        minima = np.minimum(
            table.take(base + left), table.take(base + right + 1 - (1 << level))
        )
        if len(long_idx := np.flatnonzero(lengths > 2 * self._STRIDE)):
            strides = _RangeMinTable(self._levels[-1, :: self._STRIDE])
            inner = strides.between(
                (left[long_idx] >> self._TOP) + 1, (right[long_idx] >> self._TOP) - 1
            )
            minima[long_idx] = np.minimum(minima[long_idx], inner)
        return minima


def _unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 24).astype(np.uint8), (keys << 8 >> 9).astype(np.intp)


def _invert_bwt(
    rows: np.ndarray, last_round: _RoundUpdates, num_empty_suffixes: int
) -> np.ndarray:
    """Recover each row's suffix offset by traversing the BWT from each full-length suffix."""
    current = last_round.rows[last_round.is_new]
    positions = last_round.starts
    has_symbol = np.ones(len(rows), bool)
    has_symbol[current] = False
    order = np.argsort(rows[has_symbol].astype(np.uint8), kind="stable")
    inverse_lf = np.flatnonzero(has_symbol)[order]
    starts = np.empty(len(rows), np.int64)
    while len(current):
        starts[current] = positions
        has_next = current >= num_empty_suffixes
        current = inverse_lf[current[has_next] - num_empty_suffixes]
        positions = positions[has_next] + 1
    return starts
