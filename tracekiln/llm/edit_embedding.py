"""Text fingerprints whose Hamming distance tracks edit distance.

Uses the CGK embedding from Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding
and computing edit distance in the low distance regime" (STOC 2016). At each step, a random walk
emits the current character, and a random bit that depends only on the step and that character
decides whether it advances. All texts use the same random bits. After an edit, the walks over two
texts diverge until they realign on the same character, and then emit the same output again.

A fingerprint samples the output of several walks. The sampled steps span the whole walk and are
shared by texts of similar length. Each sample is a one-byte hash of the current character and the
next two, which makes chance matches between unrelated texts rare.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tracekiln.llm.ragged import RaggedArray, splitmix64

_CONTEXT_CHARS = 3
_MAX_STEPS_PER_BATCH = 4096
# Below this many walks, a plain loop is faster than five array operations per step.
_SMALL_WALK_COUNT = 32
_COINS, _SAMPLING = 1, 2


@dataclass(frozen=True)
class EditEmbedding:
    """A CGK embedding: `walks` walks, each with `bands_per_walk` bands of `band_samples` samples."""

    walks: int = 8
    bands_per_walk: int = 4
    band_samples: int = 6
    seed: int = 0

    @property
    def bands(self) -> int:
        return self.walks * self.bands_per_walk

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    def fingerprints(self, utf8_texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each UTF-8 text."""
        texts = _encode_characters(utf8_texts)
        result = np.zeros((len(texts), self.samples), np.uint8)
        active_rows = np.arange(len(texts))
        ends = texts.ends - (_CONTEXT_CHARS - 1)
        positions = np.tile(texts.starts, (self.walks, 1))
        step = 0
        resample_steps = np.zeros(self.samples, np.int64)
        while len(active_rows):
            sample_indices = np.flatnonzero(resample_steps == step)
            for sample_idx in sample_indices:
                current = positions[sample_idx * self.walks // self.samples]
                in_bounds = current < ends
                result[active_rows[in_bounds], sample_idx] = _hash_contexts(
                    texts.values, current[in_bounds], step
                )
            resample_steps[sample_indices] = self._next_draws(step, sample_indices)

            stop = min(int(resample_steps.min()), step + _MAX_STEPS_PER_BATCH)
            hash_seeds = self._random(
                _COINS, np.arange(step * self.walks, stop * self.walks)
            )
            _advance_walks(texts.values, positions, hash_seeds.reshape(-1, self.walks))
            step = stop
            is_active = positions.min(axis=0) < ends
            active_rows = active_rows[is_active]
            ends = ends[is_active]
            positions = positions.compress(is_active, 1)
        return RaggedArray.from_lengths(
            result.ravel(), [self.samples] * len(texts)
        ).to_binary()

    def _next_draws(self, step: int, sample_indices: np.ndarray) -> np.ndarray:
        """Return the step at which each sample taken at `step` is next replaced.

        Step `n` replaces a sample with probability 1 / (n + 1), as in reservoir sampling. Each
        sample is therefore uniform over the walk's steps, regardless of the walk's length.
        """
        draws = self._random(_SAMPLING, step * self.samples + sample_indices) >> 40
        return (step + 1 << 24) // (draws.astype(np.int64) + 1)

    def _random(self, stream_id: int, counters: np.ndarray) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed << 2 | stream_id]))
            + counters.astype(np.uint64)
        )


def code_points(text: bytes) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), "<i4")


def edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> int | None:
    """Return the Levenshtein distance between two code point arrays, or None if above `limit`.

    Uses Ukkonen's algorithm, which tracks the furthest row reached on each diagonal for each edit
    count. Run time grows with the input lengths plus the square of the distance.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > limit:
        return None
    left_padded = np.append(left, -1)
    right_padded = np.append(right, -2)
    frontier = np.zeros(1, np.int64)
    for edits in range(limit + 1):
        active, width = np.arange(len(frontier)), 1
        while len(active):
            rows = frontier[active, None] + np.arange(width)
            columns = rows + (active[:, None] - edits)
            mismatches = left_padded.take(rows, mode="clip") != right_padded.take(
                columns, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            frontier[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch]
            width = min(8 * width, 1 + (1 << 20) // (len(active) + 1))
        if abs(target_diagonal) <= edits and frontier[target_diagonal + edits] >= len(
            left
        ):
            return edits
        padded = np.concatenate([[-2, -2], frontier, [-2, -2]])
        frontier = np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2])
    return None


def _advance_walks(
    characters: np.ndarray, positions: np.ndarray, hash_seeds: np.ndarray
) -> None:
    """Advance `positions`, of shape (walks, texts), in place.

    `hash_seeds` has shape (steps, walks). Each seed defines a random linear hash of a byte, whose
    top bit is unbiased and pairwise independent across characters.
    """
    factors = hash_seeds.astype(np.int8)
    offsets = (hash_seeds >> 8).astype(np.int8)
    if positions.size >= _SMALL_WALK_COUNT:
        for factor, offset in zip(
            factors[:, :, None], offsets[:, :, None], strict=True
        ):
            values = characters.take(positions, mode="clip")
            values *= factor
            values += offset
            positions += values < 0
        return
    for walk, row in enumerate(positions):
        coefficients = list(
            zip(factors[:, walk].tobytes(), offsets[:, walk].tobytes(), strict=True)
        )
        for text_idx, pos in enumerate(row):
            lookahead = (
                characters[pos : pos + len(hash_seeds)].tobytes().ljust(len(hash_seeds))
            )
            advance = 0
            for factor, offset in coefficients:
                advance += lookahead[advance] * factor + offset >> 7 & 1
            row[text_idx] += advance


def _encode_characters(utf8_texts: pa.Array) -> RaggedArray:
    """Encode each code point as one byte and zero-pad each text. Non-ASCII maps to 127 buckets."""

    def encode_text(text: bytes) -> bytes:
        if text.isascii():
            return text
        points = code_points(text)
        return (
            np.where(points < 128, points, 128 + points % 127)
            .astype(np.uint8)
            .tobytes()
        )

    buffer, offsets = bytearray(), [0]
    for text in RaggedArray.from_binary(utf8_texts):
        buffer += encode_text(text.tobytes()) + bytes(_CONTEXT_CHARS - 1)
        offsets.append(len(buffer))
    return RaggedArray(np.frombuffer(buffer, np.int8), np.array(offsets))


def _hash_contexts(
    characters: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    context = np.full(len(positions), step, np.uint64)
    for offset in range(_CONTEXT_CHARS):
        context = context << 8 | characters[positions + offset].view(np.uint8)
    return splitmix64(context).astype(np.uint8)
