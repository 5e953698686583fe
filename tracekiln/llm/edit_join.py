"""Exact similarity self-join of texts on edit distance.

Each text is split into non-overlapping segments. An edit changes at most one segment, so a text
within `k` edits contains all but at most `k` of them, each shifted by at most `k` characters. Few
other texts pass this filter, and an exact edit distance check removes those that do. Hash
collisions only add candidates.

A pair is compared in the size band of its shorter text. Each band is split into chunks of bounded
size, and a task looks up the segments of one chunk (the probe side, `is_guest`) in the texts of
another (the build side, `is_host`). A band of `c` chunks takes `c` rounds, so memory and disk usage
stay bounded while run time is quadratic in `c`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.llm.batches import chunk_slices, iter_group_batches
from tracekiln.llm.edit_embedding import code_points
from tracekiln.llm.edit_pairs import merge_close_labels
from tracekiln.llm.ragged import RaggedArray, changes, concat_ranges
from tracekiln.operators.joins import union_all
from tracekiln.storage.workspace import materialize

CHUNK_BYTES = 32 << 20

_BANDS_PER_DOUBLING = 8
_MAX_SEGMENT_CHARS = 12
_MAX_SHIFT = 512
_CHARS_PER_BATCH = 1 << 20
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def find_edit_distance_edges(texts: DataFrame, max_edit_percent: int) -> DataFrame:
    """Return edges (`one`, `other`) between the ids of near-duplicate texts.

    `texts` must be materialized, with a unique `id` and `text` per row. The edges connect, directly
    or transitively, every pair whose edit distance is at most `max_edit_percent` of the longer
    text's length.
    """
    size, limit = F.col("size"), F.col("limit")
    members = (
        texts.select("id", "text", F.length("text").cast("long").alias("size"))
        .withColumn("limit", F.floor(size * max_edit_percent / 100))
        .withColumn(
            "band", F.explode(F.sequence(_size_band(size - limit), _size_band(size)))
        )
    )
    num_chunks = F.floor(F.sum(F.octet_length("text")) / CHUNK_BYTES) + 1
    bands = materialize(members.groupBy("band").agg(num_chunks.alias("chunks")))
    num_rounds, num_tiles = bands.agg(F.max("chunks"), F.sum("chunks")).first()
    chunked = members.join(F.broadcast(bands), "band")
    edges = (
        materialize(_assign_round_tiles(chunked, i, num_tiles or 1))
        for i in range(num_rounds or 1)
    )
    return union_all(edges)


def within_edits(
    query: np.ndarray, candidates: list[np.ndarray], limit: int
) -> np.ndarray:
    """Return a mask of the `candidates` within `limit` edits of `query`, all given as code points.

    This is a batched `edit_distance` that prunes diagonals which can no longer reach a target.
    """
    texts = np.full(
        (len(candidates) + 1, len(query) + 2 * limit + _MAX_SHIFT + 1), -1, np.int32
    )
    texts[0] = -2
    for row, text in zip(texts, (query, *candidates), strict=True):
        row[: len(text)] = text[: len(row)]
    points = texts.ravel()
    starts = np.arange(1, len(texts))[:, None] * texts.shape[1]
    lookahead = sliding_window_view(points, _MAX_SHIFT)
    target_diagonals = np.array(
        [len(candidate) - len(query) for candidate in candidates]
    )
    min_target = int(target_diagonals.min())
    max_target = int(target_diagonals.max())
    if min_target > limit or max_target < -limit:
        return np.zeros(len(candidates), bool)

    frontier = np.zeros((len(candidates), 1), np.int64)
    low = 0
    high = 0
    for edits_left in range(limit, -1, -1):
        diagonals = np.arange(low, high + 1)
        rows = frontier.ravel()
        shifts = (starts + diagonals).ravel()
        active = np.flatnonzero(points[rows] == points[rows + shifts])
        width = 8
        while len(active):
            positions = rows[active]
            mismatches = (
                lookahead[positions, :width]
                != lookahead[positions + shifts[active], :width]
            )
            mismatches[:, -1] = True
            steps = mismatches.argmax(axis=1)
            rows[active] = positions + steps
            active = active[steps == width - 1]
            width = min(
                8 * width, _MAX_SHIFT, 8 + _CHARS_PER_BATCH // (len(active) + 1)
            )
        if not edits_left or rows.max() >= len(query):
            is_match = (
                (frontier >= len(query)) & (diagonals == target_diagonals[:, None])
            ).any(axis=1)
            if not edits_left or is_match.all():
                break
        padded = np.full((len(candidates), len(diagonals) + 4), -2)
        padded[:, 2:-2] = frontier
        low = max(low - 1, min_target - edits_left + 1)
        high = min(high + 1, max_target + edits_left - 1)
        padded = padded[:, low - diagonals[0] + 1 : high - diagonals[0] + 4]
        frontier = np.maximum(
            np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2]
        )
    return is_match


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(F.greatest(size, F.lit(1))) * _BANDS_PER_DOUBLING)


def _assign_round_tiles(
    members: DataFrame, round_idx: int, num_partitions: int
) -> DataFrame:
    """Assign rows to tiles for one round and return the edges found in them.

    Each chunk is the build side of one tile, probed by the chunk `round_idx` positions before it.
    """
    build_tile = F.pmod(F.xxhash64("id"), "chunks")
    tile = F.col("tile")
    probe_tile = F.pmod(build_tile + round_idx, "chunks")
    is_build_side = (tile == build_tile) & (F.col("band") == _size_band(F.col("size")))
    return (
        members.where(F.col("chunks") > round_idx)
        .withColumn(
            "tile", F.explode(F.array_distinct(F.array(build_tile, probe_tile)))
        )
        .withColumns(
            {
                "is_host": is_build_side,
                "is_guest": (tile == probe_tile) & (F.col("limit") > 0),
            }
        )
        .where(F.col("is_host") | F.col("is_guest"))
        .repartition(num_partitions, "band", "tile")
        .sortWithinPartitions("band", "tile")
        .mapInArrow(_search_tiles, "one long, other long")
    )


def _search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in iter_group_batches(batches, "band", "tile"):
        if tile["is_host"].true_count and tile["is_guest"].true_count:
            yield _find_spanning_edges(tile)


def _find_spanning_edges(tile: pa.RecordBatch) -> pa.RecordBatch:
    """Link each id to the minimum id in its component, skipping pairs already connected."""
    ids, sizes, limits = (tile[name].to_numpy() for name in ("id", "size", "limit"))
    index = _SegmentIndex(tile)
    texts = RaggedArray.from_binary(tile["text"])
    labels = ids.copy()
    has_more = np.zeros(len(tile), bool)

    def verify(query: int, candidates: np.ndarray) -> np.ndarray:
        query_points, *candidate_points = (
            code_points(texts[row].tobytes()) for row in (query, *candidates)
        )
        return within_edits(query_points, candidate_points, limits[query])

    def iter_top_candidates() -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's top candidate. One comparison per text connects most of a cluster."""
        for query, candidates in index.candidates(
            tile["is_guest"].to_numpy(zero_copy_only=False)
        ):
            has_more[query] = len(candidates) > 1
            yield query, candidates[:1]

    def iter_remaining_candidates() -> Iterator[tuple[int, np.ndarray]]:
        for query, candidates in index.candidates(has_more):
            is_same_size = sizes[candidates] == sizes[query]
            precedes_query = np.where(
                is_same_size,
                ids[candidates] < ids[query],
                sizes[candidates] < sizes[query],
            )
            yield query, candidates[1:][precedes_query[1:]]

    for iter_candidates in (iter_top_candidates, iter_remaining_candidates):
        merge_close_labels(labels, texts, limits, iter_candidates(), verify)
    is_relabelled = labels != ids
    return pa.record_batch(
        [labels[is_relabelled], ids[is_relabelled]], names=["one", "other"]
    )


class _SegmentIndex:
    """Inverted index of where probe-side segments occur in a tile's build-side texts.

    Each entry packs, from high to low bits, a hash, a position bucket and the build-side row.
    """

    def __init__(self, tile: pa.RecordBatch) -> None:
        self._texts = tile["text"]
        self._sizes, self._limits, self._is_host, self._is_guest = (
            tile[name].to_numpy(zero_copy_only=False)
            for name in ("size", "limit", "is_host", "is_guest")
        )
        # Keep segments short enough that a third of them are unaffected by the edits.
        max_width = int((self._sizes // (self._limits + 1))[self._is_guest].min())
        self._width = min(max(2 * max_width // 3, 1), _MAX_SEGMENT_CHARS)
        self._zone_chars = int(self._limits.max())
        self._row_bits = len(tile).bit_length()
        num_buckets = int(self._sizes.max()) // self._zone_chars + 2
        self._low_bits = self._row_bits + num_buckets.bit_length()
        self._entries = np.concatenate(list(self._wanted_entries()))
        self._entries.sort()

    def candidates(self, row_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield selected probe rows with the build rows that match enough segments, best first."""
        for rows, characters in self._portions(row_mask):
            hashes, positions = self._pieces(characters)
            max_shifts = np.repeat(self._limits[rows], positions.lengths)
            start_buckets = (
                np.maximum(positions.values - max_shifts, 0) // self._zone_chars
            )
            end_buckets = (positions.values + max_shifts) // self._zone_chars + 1
            order, (starts, ends) = np.argsort(hashes), np.empty(
                (2, len(hashes)), np.int64
            )
            for bounds, buckets in ((starts, start_buckets), (ends, end_buckets)):
                bounds[order] = np.searchsorted(
                    self._entries, self._entry(hashes, buckets, 0)[order]
                )

            # Discount self-matches: a row on both sides matches all of its own segments.
            has_other_match = ends - starts > np.repeat(
                self._is_host[rows], positions.lengths
            )
            min_matches = positions.lengths - self._limits[rows]
            for probe_idx in np.flatnonzero(
                positions.count(has_other_match) >= min_matches
            ):
                segments = slice(*positions.offsets[probe_idx : probe_idx + 2])
                if len(
                    build_rows := self._holders(
                        rows[probe_idx], starts[segments], ends[segments]
                    )
                ):
                    yield rows[probe_idx], build_rows

    def _holders(
        self, probe_row: int, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the other build rows of compatible size that occur in enough entry ranges."""
        size = self._sizes[probe_row]
        limit = self._limits[probe_row]
        counts = ends - starts
        hit_rows = (
            self._entries[concat_ranges(starts, counts)].view(np.int64)
            & (1 << self._row_bits) - 1
        )
        hit_counts = np.bincount(hit_rows, minlength=len(self._sizes))
        rows = np.flatnonzero(hit_counts >= len(starts) - limit)
        is_eligible = (
            self._is_host[rows]
            & (rows != probe_row)
            & (abs(self._sizes[rows] - size) <= limit)
        )
        rows = rows[is_eligible]

        # Count a segment once per row, even across buckets. The last slot collects all other rows.
        slots = np.full(len(self._sizes), -1)
        has_segment = np.zeros((len(rows) + 1, len(starts)), bool)
        slots[rows] = np.arange(len(rows))
        has_segment[slots[hit_rows], np.repeat(np.arange(len(starts)), counts)] = True
        num_missing = len(starts) - np.count_nonzero(has_segment[:-1], axis=1)
        return rows[
            np.argsort(num_missing, kind="stable")[
                : np.count_nonzero(num_missing <= limit)
            ]
        ]

    def _wanted_entries(self) -> Iterator[np.ndarray]:
        """Yield distinct entries for the build-side positions where a probe segment may start."""
        bits = int(self._sizes.sum()).bit_length()
        probe_filter = np.zeros(1 << bits, bool)
        for _, characters in self._portions(self._is_guest):
            probe_filter[self._pieces(characters)[0] >> 64 - bits] = True
        for rows, characters in self._portions(self._is_host):
            hashes = _hash_substrings(
                characters.values, slice(len(characters.values)), self._width
            )
            hits = np.flatnonzero(
                probe_filter.take((hashes >> 64 - bits).view(np.int64))
            )
            hit_rows = characters.row_of(hits)
            buckets = (hits - characters.starts[hit_rows]) // self._zone_chars
            entries = np.sort(self._entry(hashes[hits], buckets, rows[hit_rows]))
            yield entries[changes(entries)]

    def _portions(
        self, row_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, RaggedArray]]:
        """Yield the selected rows in chunks, along with the low byte of each code point."""
        for chunk in chunk_slices(self._texts):
            if len(rows := chunk.start + np.flatnonzero(row_mask[chunk])):
                points = code_points(
                    RaggedArray.from_binary(self._texts.take(rows)).values.tobytes()
                )
                yield rows, RaggedArray.from_lengths(
                    points.astype(np.uint8), self._sizes[rows]
                )

    def _pieces(self, characters: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return all segment hashes and each text's segment start positions."""
        counts = characters.lengths // self._width
        positions = concat_ranges(np.zeros_like(counts), counts) * self._width
        starts = np.repeat(characters.starts, counts) + positions
        return _hash_substrings(
            characters.values, starts, self._width
        ), RaggedArray.from_lengths(positions, counts)

    def _entry(
        self, hashes: np.ndarray, buckets: np.ndarray, rows: np.ndarray | int
    ) -> np.ndarray:
        low = (buckets << self._row_bits | rows).astype(np.uint64)
        return hashes >> self._low_bits << self._low_bits | low


def _hash_substrings(
    characters: np.ndarray, starts: np.ndarray | slice, width: int
) -> np.ndarray:
    """Hash `width` bytes (at most 16) from each start. Only the high bits are well mixed."""
    padded = np.append(characters, np.zeros(16, np.uint8))
    words = np.ndarray(len(characters) + 8, "<u8", padded, strides=(1,))
    if width <= 8:
        return (words[starts] & (1 << 8 * width) - 1) * _HASH_MULTIPLIERS[0]
    return (
        words[starts] * _HASH_MULTIPLIERS[0]
        + words[width - 8 :][starts] * _HASH_MULTIPLIERS[1]
    )
