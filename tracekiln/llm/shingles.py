"""Hashed word shingles, bitmap signatures and Jaccard similarity matching within a tile."""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from tracekiln.llm.batches import chunk_slices
from tracekiln.llm.ragged import RaggedArray, changes, concat_ranges, splitmix64
from tracekiln.llm.words import hash_rows, split_words

_BITS_PER_SHINGLE = 2


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams.

    ASCII letters are lowercased. If a text has fewer than `ngram_size` words, they form a single
    shingle.
    """
    parts = [
        _build_shingle_sets(RaggedArray.from_binary(texts[rows]), ngram_size)
        for rows in chunk_slices(texts)
    ]
    lengths = np.concatenate([part.lengths for part in parts])
    return RaggedArray.from_lengths(
        np.concatenate([part.values for part in parts]), lengths
    )


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle toggles the bit indexed by its low bits.

    The width is a power of two that grows with the set size. XORing the two halves gives the same
    set's signature at half the width, so signatures of different widths can be compared.
    """
    width = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flip_counts = np.bincount((shingles & width - 1).astype(np.int64), minlength=width)
    return np.packbits(flip_counts & 1).tobytes()


def fold_bitmaps(bitmaps: pa.Array) -> np.ndarray:
    """XOR-fold all bitmaps to the narrowest width and return them as rows of 64-bit words."""
    rows = RaggedArray.from_binary(bitmaps, np.uint64)
    width = rows.lengths.min()
    return np.array([np.bitwise_xor.reduce(row.reshape(-1, width)) for row in rows])


class JaccardMatcher:
    """Jaccard matcher for a tile with bitmaps in `signature` and shingle sets in `payload`.

    Candidates are pruned with the bound from Sandes, Teodoro and Melo, "Bitmap filter: speeding up
    exact set similarity joins with bitwise operations" (2020). Each differing signature bit implies
    a shingle that is in only one set, so `overlap <= (size_a + size_b - hamming_distance) / 2`.
    """

    def __init__(self, threshold: Fraction, tile: pa.RecordBatch) -> None:
        self._share, self._whole = threshold.as_integer_ratio()
        self._tile = tile
        self._sizes = tile["size"].to_numpy()
        self._bitmaps = fold_bitmaps(tile["signature"])

    def shortlist(self, row: int, candidates: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[row]
        ).sum(1, np.int64)
        size = self._sizes[row]
        sizes = self._sizes[candidates]
        max_overlap = np.minimum(
            (size + sizes - distances) // 2, np.minimum(size, sizes)
        )
        may_match = self._is_enough(max_overlap, size + sizes)
        return candidates[may_match][np.argsort(distances[may_match])]

    def confirm(self, row: int, candidate: int) -> bool:
        left = self._sets[row]
        right = self._sets[candidate]
        overlap = np.count_nonzero(left[np.searchsorted(left[:-1], right)] == right)
        return self._is_enough(overlap, len(left) + len(right))

    @cached_property
    def _sets(self) -> RaggedArray:
        return RaggedArray.from_binary(self._tile["payload"], np.uint64)

    def _is_enough(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return overlap * self._whole >= (total_size - overlap) * self._share


def _build_shingle_sets(texts: RaggedArray, ngram_size: int) -> RaggedArray:
    lowercased = RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )
    words, word_offsets = split_words(lowercased)
    word_counts = np.diff(word_offsets)
    # Zero-pad short texts to the length of one shingle.
    padding = np.where(word_counts > 0, np.maximum(ngram_size - word_counts, 0), 0)
    padded = np.insert(hash_rows(words), np.repeat(word_offsets[1:], padding), 0)
    word_hashes = RaggedArray.from_lengths(padded, word_counts + padding)

    ngram_hashes = np.zeros(max(len(padded) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = splitmix64(
            ngram_hashes + padded[offset : offset + len(ngram_hashes)]
        )
    sizes = np.maximum(word_hashes.lengths - ngram_size + 1, 0)
    shingles = RaggedArray.from_lengths(
        ngram_hashes[concat_ranges(word_hashes.starts, sizes)], sizes
    )
    for row in shingles:
        row.sort()
    is_first = changes(shingles.values, shingles.owners())
    return RaggedArray.from_lengths(shingles.values[is_first], shingles.count(is_first))
