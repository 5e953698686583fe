"""LSH band keys for near-duplicate detection, and edit distance verification of candidate pairs.

Random walks that start at the first character need roughly shift^2 steps to realign, so an added
prefix changes every band of the fingerprint. To handle this, extra walks cover short windows that
start at content-defined anchors. Anchors are chosen by a four-byte hash, so they fall on the same
words in every duplicate. Each text keeps its smallest window band hashes, most of which
near-duplicates share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tracekiln.llm.batches import chunk_slices, make_struct_array
from tracekiln.llm.edit_embedding import EditEmbedding, code_points, edit_distance
from tracekiln.llm.edit_join import within_edits
from tracekiln.llm.edit_pairs import merge_close_labels, edit_distance_upper_bound
from tracekiln.llm.ragged import RaggedArray, changes, concat_ranges, splitmix64
from tracekiln.llm.shingles import bitmap, fold_bitmaps
from tracekiln.llm.words import sliding_uint64

BANDS_SCHEMA = "keys array<long>, grams binary"

_WINDOW_BYTES = 48
_BYTES_PER_WINDOW = 24
_MIN_WINDOW_DISTANCE = 8
_MAX_WINDOW_BANDS = 48
_GRAM_CHARS = 3
_SHORT_SEGMENT_LENGTH = 6


def describe(embedding: EditEmbedding, texts: pa.Array) -> pa.StructArray:
    """Return each text's band hashes (`keys`) and character n-gram bitmap (`grams`)."""
    full_text_bands = _hash_bands(embedding, texts)
    chunks = (
        _hash_window_bands(RaggedArray.from_binary(texts[rows]), embedding.seed)
        for rows in chunk_slices(texts)
    )
    window_bands = (
        np.unique(bands)[:_MAX_WINDOW_BANDS] for chunk in chunks for bands in chunk
    )
    keys = [
        np.append(*bands).view(np.int64)
        for bands in zip(full_text_bands, window_bands, strict=True)
    ]
    grams = [
        bitmap(_grams(code_points(text.tobytes())))
        for text in RaggedArray.from_binary(texts)
    ]
    return make_struct_array(
        keys=pa.array(keys, pa.list_(pa.int64())), grams=pa.array(grams, pa.binary())
    )


class EditMatcher:
    """Matches the texts in a tile by edit distance. `signature` must follow `BANDS_SCHEMA`.

    One edit removes at most `_GRAM_CHARS` n-grams and adds at most as many, and each flips one bit
    of the bitmap. Filtering on the bitmaps' Hamming distance therefore has no false negatives.
    """

    def __init__(self, max_edit_percent: int, tile: pa.RecordBatch) -> None:
        self._tile = tile
        self._sizes = tile["size"].to_numpy()
        self._limits = self._sizes * max_edit_percent // 100
        keys, grams = tile["signature"].flatten()
        self._grams = fold_bitmaps(grams)
        _, bands, counts = np.unique(
            keys.flatten(), return_inverse=True, return_counts=True
        )
        is_shared = counts[bands] > 1
        key_rows = np.repeat(np.arange(len(tile)), keys.value_lengths())
        membership = np.zeros((len(tile), np.count_nonzero(counts > 1)), np.float32)
        membership[key_rows[is_shared], np.cumsum(counts > 1)[bands[is_shared]] - 1] = 1
        self._share_a_band = membership @ membership.T > 0

    def shortlist(self, query: int, candidates: np.ndarray) -> np.ndarray:
        limits = np.maximum(self._limits[query], self._limits[candidates])
        length_diffs = abs(self._sizes[candidates] - self._sizes[query])
        is_eligible = self._share_a_band[query, candidates] & (length_diffs <= limits)
        candidates = candidates[is_eligible]
        limits = limits[is_eligible]
        hamming = np.bitwise_count(self._grams[candidates] ^ self._grams[query]).sum(
            1, np.int64
        )
        within_bound = hamming <= 2 * _GRAM_CHARS * limits
        return candidates[within_bound][np.argsort(hamming[within_bound])]

    def confirm(self, query: int, candidate: int) -> bool:
        return self._are_close(query, np.array([candidate]))[0]

    def join(
        self, labels: np.ndarray, candidate_lists: Iterator[tuple[int, np.ndarray]]
    ) -> None:
        texts = RaggedArray.from_binary(self._tile["payload"])
        merge_close_labels(
            labels, texts, self._limits, candidate_lists, self._are_close
        )

    def _are_close(self, query: int, candidates: np.ndarray) -> np.ndarray:
        results = dict(self._judge(query, candidates.tolist()))
        return np.array([results[candidate] for candidate in candidates.tolist()], bool)

    def _judge(self, query: int, candidates: list[int]) -> Iterator[tuple[int, bool]]:
        """Yield `(candidate, is_match)`, trying cheap bounds before the quadratic exact check."""
        texts = {
            row: self._tile["payload"][row].as_py() for row in (query, *candidates)
        }
        query_text, unresolved = texts[query].decode(), {}
        for candidate in candidates:
            candidate_text = texts[candidate].decode()
            limit = int(self._limits[[query, candidate]].max())
            if edit_distance_lower_bound(query_text, candidate_text, limit) > limit:
                yield candidate, False
            elif (
                len(candidates) == 1
                and edit_distance_upper_bound(query_text, candidate_text, limit)
                <= limit
            ):
                yield candidate, True
            else:
                unresolved[candidate] = limit
        if unresolved:
            points = {row: code_points(texts[row]) for row in texts}
            max_limit = max(unresolved.values())
            matches = within_edits(
                points[query],
                [points[candidate] for candidate in unresolved],
                max_limit,
            )
            for (candidate, limit), is_match in zip(
                unresolved.items(), matches.tolist(), strict=True
            ):
                if is_match and limit < max_limit:
                    is_match = (
                        edit_distance(points[query], points[candidate], limit)
                        is not None
                    )
                yield candidate, is_match


def edit_distance_lower_bound(left: str, right: str, limit: int) -> int:
    """Count the segments of `left` that do not occur in `right` within `limit` positions.

    The count is a lower bound on any edit distance up to `limit`. Counting stops past `limit`.
    """
    num_missing = 0
    for start in range(0, len(left) - _SHORT_SEGMENT_LENGTH + 1, _SHORT_SEGMENT_LENGTH):
        end = start + _SHORT_SEGMENT_LENGTH
        num_missing += (
            right.find(
                left[start:end], start - limit if start > limit else 0, end + limit
            )
            < 0
        )
        if num_missing > limit:
            break
    return num_missing


def _hash_bands(embedding: EditEmbedding, texts: pa.Array) -> np.ndarray:
    """Hash each band's index and samples, returning one row of hashes per text."""
    samples = RaggedArray.from_binary(embedding.fingerprints(texts)).values
    samples = samples.reshape(len(texts), embedding.bands, embedding.band_samples)
    hashes = splitmix64(np.arange(embedding.bands))
    for sample_idx in range(embedding.band_samples):
        hashes = splitmix64(hashes + samples[:, :, sample_idx])
    return hashes


def _hash_window_bands(texts: RaggedArray, seed: int) -> RaggedArray:
    """Hash the bands of each text's windows, treating each byte's low seven bits as a character."""
    anchor_hashes = splitmix64(sliding_uint64(texts.values) << 32 | np.uint32(seed))
    starts = np.flatnonzero(anchor_hashes < 2**64 // _BYTES_PER_WINDOW)
    anchor_rows = texts.row_of(starts)
    has_min_gap = (np.diff(starts, prepend=0) >= _MIN_WINDOW_DISTANCE) | changes(
        anchor_rows
    )
    starts = starts[has_min_gap & (starts + _WINDOW_BYTES <= texts.ends[anchor_rows])]
    lengths = np.full(len(starts), _WINDOW_BYTES)
    windows = RaggedArray.from_lengths(
        texts.values[concat_ranges(starts, lengths)] & 0x7F, lengths
    )
    embedding = EditEmbedding(walks=2, bands_per_walk=1, band_samples=8, seed=seed + 1)
    hashes = _hash_bands(embedding, windows.to_binary())
    return RaggedArray(
        hashes.ravel(), np.searchsorted(starts, texts.offsets) * embedding.bands
    )


def _grams(points: np.ndarray) -> np.ndarray:
    grams = np.zeros(max(len(points) - _GRAM_CHARS + 1, 0), np.int64)
    for offset in range(_GRAM_CHARS):
        grams = grams << 21 | points[offset : offset + len(grams)]
    return splitmix64(grams)
