"""Vectorized word operations. Words are delimited by spaces and the bytes 0x09 to 0x0D."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracekiln.llm.ragged import (
    RaggedArray,
    concat_ranges,
    splitmix64,
    lengths_to_offsets,
)

SPACE = ord(" ")
_LIMB_BYTES = 8

TokenizeFn = Callable[[list[bytes]], RaggedArray]


class Words(NamedTuple):
    """`spellings` has one row per word; text `i` spans rows `bounds[i]:bounds[i + 1]`."""

    spellings: RaggedArray
    bounds: np.ndarray


def split_words(texts: RaggedArray, word_mask: np.ndarray | None = None) -> Words:
    """Split each text into words, in order. `word_mask` overrides which bytes belong to words."""
    if word_mask is None:
        word_mask = (texts.values != SPACE) & (
            texts.values - np.uint8(0x09) > 0x0D - 0x09
        )
    continues_word = np.append(False, word_mask)
    continues_word[:-1] &= word_mask
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    words = RaggedArray.from_lengths(texts.values[word_mask], ends - starts)
    return Words(words, np.searchsorted(starts, texts.offsets))


def is_continuation(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return utf8_bytes & 0xC0 == 0x80


def hash_rows(rows: RaggedArray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte string, reading eight bytes at a time."""
    num_limbs = -(-rows.lengths // _LIMB_BYTES)
    offsets = lengths_to_offsets(num_limbs)
    indices = concat_ranges(np.zeros_like(num_limbs), num_limbs)
    limbs = sliding_uint64(rows.values)[
        np.repeat(rows.starts, num_limbs) + _LIMB_BYTES * indices
    ]
    limbs[offsets[1:] - 1] <<= (8 * (-rows.lengths % _LIMB_BYTES)).astype(np.uint64)
    sums = np.add.reduceat(splitmix64(limbs ^ splitmix64(indices)), offsets[:-1])
    return sums + rows.lengths.astype(np.uint64)


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.append(content, np.zeros(_LIMB_BYTES, np.uint8))
    return np.ndarray(len(content), "<u8", padded, strides=(1,))


class WordTokenCache:
    """Caches token ids per distinct word, since a lookup is much faster than tokenizing.

    The cache is local to one task and is cleared once it exceeds `capacity` bytes.
    """

    _BYTES_PER_ENTRY = 150

    def __init__(self, capacity: int = 96 << 20) -> None:
        self._known: dict[bytes, bytes] = {}
        self._size, self._capacity = 0, capacity

    def encode(
        self, texts: RaggedArray, split_mask: np.ndarray, tokenize: TokenizeFn
    ) -> RaggedArray:
        """Encode each text as 32-bit ids. `split_mask` marks bytes guaranteed to start a token."""
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = RaggedArray(texts.values, word_offsets).to_binary().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = self._look_up(distinct_words, tokenize).take(words.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(word_offsets, texts.offsets)]
        )

    def _look_up(self, words: list[bytes], tokenize: TokenizeFn) -> RaggedArray:
        if self._size > self._capacity:
            self._known, self._size = {}, 0
        cache = self._known
        if misses := [word for word in words if word not in cache]:
            ids = tokenize(misses)
            cache.update(
                zip(misses, ids.to_binary().to_numpy(zero_copy_only=False), strict=True)
            )
            self._size += (
                len(misses) * self._BYTES_PER_ENTRY
                + sum(map(len, misses))
                + ids.values.nbytes
            )
        return RaggedArray.from_binary(
            pa.array([cache[word] for word in words], pa.binary()), np.int32
        )
