"""Split texts into short passages so that identical byte windows get the same routing key.

A window's anchor is its minimizer: the minimum hash of its byte n-grams. Identical windows have the
same anchor, and adjacent windows usually share one. A window whose anchor appears in no other text
cannot be a duplicate. All other windows are routed by their anchor's first occurrence in the
corpus. The anchors of a duplicated span first occur close together, so one passage can cover many
windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tracekiln.llm.blocks import get_block_texts
from tracekiln.llm.census import UNSHARED, KeyCounter, BlockKeys, SharedKeys
from tracekiln.llm.ragged import RaggedArray, changes, concat_ranges, splitmix64
from tracekiln.llm.words import sliding_uint64

MIN_WINDOW = 16

_HOT_ANCHOR = 1
_BYTES_PER_ROUTE = 64
_MAX_WINDOWS_PER_PASSAGE = 96
# Number of windows per chunk, sized so that their hashes fit in the CPU cache.
_STRIDE = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowRouter:
    """Assigns routing keys to sliding windows of `window` bytes.

    An anchor that occurs more than `crowd` times is a hot key and may belong to any number of
    distinct windows. To avoid skew, those windows are routed individually by their own hash.
    """

    window: int
    crowd: int
    census: KeyCounter

    def anchors(self, block: pa.Table) -> BlockKeys:
        texts = RaggedArray.from_binary(get_block_texts(block))
        starts, _, anchors = self._runs(block, texts)
        return BlockKeys(anchors, texts.row_of(starts), starts // _BYTES_PER_ROUTE)

    def route(self, shared: SharedKeys) -> np.ndarray:
        first_occurrences = (
            shared.first_blocks.astype(np.uint64) << 32 | shared.first_places
        )
        routes = np.maximum(splitmix64(first_occurrences) >> 32, _HOT_ANCHOR + 1)
        return np.where(shared.totals > self.crowd, _HOT_ANCHOR, routes)

    def passages(self, block: pa.Table, route_lookup: pa.Table) -> pa.Table:
        """Return each `passage` in a block with its `route`, `doc_id`, `start` and window count."""
        texts = RaggedArray.from_binary(get_block_texts(block))
        starts, counts, anchors = self._runs(block, texts)
        routes = self.census.look_up(route_lookup, anchors)
        is_shared = routes != UNSHARED
        starts, counts, routes = _merge_adjacent_runs(
            starts[is_shared], counts[is_shared], routes[is_shared]
        )
        return pa.table(
            {
                "route": routes.astype(np.int32),
                "passage": _extract_slices(
                    texts.values, starts, counts + (self.window - 1)
                ),
                "doc_id": block["doc_id"].take(texts.row_of(starts)),
                "block": pa.repeat(block["block"][0], len(starts)),
                "start": starts.astype(np.int32),
                "windows": counts.astype(np.int32),
            }
        )

    def spread_crowds(self, passages: pa.Table) -> pa.Table:
        """Split passages with hot anchors into single windows, leaving the others unchanged."""
        is_hot = passages["route"].to_numpy() == _HOT_ANCHOR
        hot_passages = passages.filter(is_hot)
        texts = RaggedArray.from_binary(hot_passages["passage"])
        counts = hot_passages["windows"].to_numpy()
        starts = concat_ranges(texts.starts, counts)
        row_indices = np.repeat(np.arange(len(counts)), counts)
        hashes = _hash_substrings(sliding_uint64(texts.values), starts, self.window)
        single_windows = {
            "route": (hashes >> 32).astype(np.int32),
            "passage": _extract_slices(texts.values, starts, self.window),
            "doc_id": hot_passages["doc_id"].take(row_indices),
            "block": hot_passages["block"].take(row_indices),
            "start": concat_ranges(hot_passages["start"].to_numpy(), counts).astype(
                np.int32
            ),
            "windows": np.ones(len(starts), np.int32),
        }
        return pa.concat_tables([passages.filter(~is_hot), pa.table(single_windows)])

    def _runs(
        self, block: pa.Table, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows sharing an anchor."""
        ngram_size = self.window * 9 // 16
        limbs = sliding_uint64(texts.values)
        n_windows = max(len(texts.values) - self.window + 1, 0)
        # A run also ends where its windows would cross a text boundary.
        limits = np.maximum(texts.ends - self.window + 1, texts.starts)
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.starts] = is_boundary[limits] = True

        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, n_windows, _STRIDE):
            end = min(start + _STRIDE, n_windows)
            chunk = limbs[start : end + self.window].copy()
            hashes = _hash_substrings(
                chunk, slice(end - start + self.window - ngram_size), ngram_size
            )
            minimizers = _sliding_minimum(hashes, self.window - ngram_size + 1)
            run_offsets = np.flatnonzero(changes(minimizers) | is_boundary[start:end])
            starts.append(start + run_offsets)
            anchors.append(splitmix64(minimizers[run_offsets]))

        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        row_indices = texts.row_of(starts)
        is_valid = (starts < limits[row_indices]) & block[
            "doc_id"
        ].is_valid().to_numpy()[row_indices]
        return (
            starts[is_valid],
            np.diff(starts, append=n_windows)[is_valid],
            anchors[is_valid],
        )


def _hash_substrings(
    limbs: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the `length` bytes at each offset in `starts`. `length` must be at least 8."""
    hashes = limbs[length - 8 :][starts] * _HASH_MULTIPLIER
    for offset in range(0, length - 8, 8):
        hashes ^= hashes >> 32
        hashes += limbs[offset:][starts]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    content = values.tobytes()
    spans = zip(starts, starts + lengths, strict=True)
    return pa.array(
        (content[start:end] for start, end in spans), pa.binary(), size=len(starts)
    )


def _merge_adjacent_runs(
    starts: np.ndarray, counts: np.ndarray, routes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent runs with the same route, then split any that exceed the passage limit."""
    is_start = (
        changes(routes)
        | (routes == _HOT_ANCHOR)
        | (starts != np.roll(starts + counts, 1))
    )
    ends = (starts + counts)[np.roll(is_start, -1)]
    n_passages = -((starts[is_start] - ends) // _MAX_WINDOWS_PER_PASSAGE)
    offsets = (
        concat_ranges(np.zeros_like(n_passages), n_passages) * _MAX_WINDOWS_PER_PASSAGE
    )
    starts = np.repeat(starts[is_start], n_passages) + offsets
    counts = np.minimum(np.repeat(ends, n_passages) - starts, _MAX_WINDOWS_PER_PASSAGE)
    return starts, counts, np.repeat(routes[is_start], n_passages)
