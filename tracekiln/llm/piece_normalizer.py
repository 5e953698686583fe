"""SentencePiece text normalisation that tracks the source offset of every byte.

A model stores its normalisation rules as a precompiled character map: a double-array trie over
UTF-8 strings, followed by their replacements. The longest matching rule is applied at each
character. Trie traversal is vectorised over all characters in a batch, one byte per iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tracekiln.llm.ragged import RaggedArray, concat_ranges, lengths_to_offsets
from tracekiln.llm.words import SPACE, is_continuation

# The character SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class AlignedTexts:
    """Normalised `texts` with byte offsets into the concatenated original texts.

    Attributes:
        sources: for each byte, the start offset of the character or rule match that produced it.
        ends: for each text, the end offset of its last retained segment.
    """

    texts: RaggedArray
    sources: np.ndarray
    ends: np.ndarray

    def without(self, drop_mask: np.ndarray) -> AlignedTexts:
        lengths = self.texts.lengths - self.texts.count(drop_mask)
        texts = RaggedArray.from_lengths(self.texts.values[~drop_mask], lengths)
        return AlignedTexts(texts, self.sources[~drop_mask], self.ends)


class CharacterMap:
    """A precompiled character map. An empty map is a no-op."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        # Unpack the bit fields of each double-array unit.
        self._labels = units & (1 << 31 | 0xFF)
        self._has_rule = (units >> 8 & 1).astype(bool)
        self._children = units >> 10 << ((units & 1 << 9) >> 6)
        self._values = units & (1 << 31) - 1
        self._replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: RaggedArray) -> tuple[AlignedTexts, np.ndarray]:
        """Rewrite the texts from left to right, always applying the longest matching rule.

        Also returns a mask of the input bytes whose segment normalises to a single space.
        """
        starts, ends, repl_offsets = _drop_overlapping_matches(
            *self._longest_rules(texts)
        )
        positions = np.arange(len(texts.values), dtype=np.int32)
        source_offsets = np.maximum.accumulate(
            positions * ~is_continuation(texts.values)
        )
        maps_to_space = texts.values == SPACE
        if not len(starts):
            return AlignedTexts(texts, source_offsets, texts.ends), maps_to_space

        # Each byte emits itself, a replacement (at a match start) or nothing (inside a match).
        run_starts = positions + len(self._replacements)
        lengths = np.ones(len(source_offsets), np.int64)
        replaced = concat_ranges(starts, ends - starts)
        lengths[replaced] = 0
        run_starts[starts] = repl_offsets
        lengths[starts] = (
            self._terminators[np.searchsorted(self._terminators, repl_offsets)]
            - repl_offsets
        )
        is_space = (lengths[starts] == 1) & (self._replacements[repl_offsets] == SPACE)
        maps_to_space[replaced] = np.repeat(is_space, ends - starts)
        values = np.append(self._replacements, texts.values)[
            concat_ranges(run_starts, lengths)
        ]
        rewritten = RaggedArray(values, lengths_to_offsets(lengths)[texts.offsets])
        return (
            AlignedTexts(rewritten, np.repeat(source_offsets, lengths), texts.ends),
            maps_to_space,
        )

    def _longest_rules(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and replacement offset of the longest match at each position."""
        if not len(self._labels):
            return (np.zeros(0, np.int64),) * 3
        starts = np.flatnonzero(~is_continuation(texts.values))
        limits = texts.ends[texts.row_of(starts)]
        ends = starts.copy()
        repl_offsets = np.zeros_like(starts)
        active, cursors = np.arange(len(starts)), starts
        nodes = np.full(len(starts), self._children[0])
        while len(active):
            labels = texts.values[cursors]
            nodes = nodes ^ labels
            has_edge = self._labels[nodes] == labels
            active = active[has_edge]
            cursors = cursors[has_edge] + 1
            nodes = nodes[has_edge]
            is_terminal = self._has_rule[nodes]
            nodes ^= self._children[nodes]
            ends[active[is_terminal]] = cursors[is_terminal]
            repl_offsets[active[is_terminal]] = self._values[nodes[is_terminal]]
            in_bounds = cursors < limits[active]
            active = active[in_bounds]
            cursors = cursors[in_bounds]
            nodes = nodes[in_bounds]
        matched = ends > starts
        return starts[matched], ends[matched], repl_offsets[matched]


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's character map and its two whitespace options."""

    characters: CharacterMap
    adds_leading_space: bool
    removes_extra_spaces: bool

    def apply(self, texts: RaggedArray) -> AlignedTexts:
        """Normalise valid UTF-8 `texts` for segmentation, using spaces in place of `SPACE_MARK`."""
        aligned, maps_to_space = self.characters.apply(texts)
        prefix_offsets = texts.starts
        if self.removes_extra_spaces:
            non_spaces = np.flatnonzero(np.append(~maps_to_space, True))
            prefix_offsets = np.minimum(
                non_spaces[np.searchsorted(non_spaces, texts.starts)], texts.ends
            )
            aligned = _collapse_spaces(aligned)
        aligned = _replace_space_marks(aligned)
        if self.adds_leading_space:
            aligned = _prepend_space(aligned, texts.lengths > 0, prefix_offsets)
        return _trim_end(aligned) if self.removes_extra_spaces else aligned


def _drop_overlapping_matches(
    starts: np.ndarray, ends: np.ndarray, repl_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop matches that start inside an earlier applied match."""
    overlaps = starts < np.append(0, np.maximum.accumulate(ends))[:-1]
    applied, last_end = np.ones(len(starts), bool), 0
    for i in np.flatnonzero(overlaps | np.roll(overlaps, -1)):
        applied[i] = starts[i] >= last_end
        last_end = ends[i] if applied[i] else last_end
    return starts[applied], ends[applied], repl_offsets[applied]


def _collapse_spaces(aligned: AlignedTexts) -> AlignedTexts:
    """Strip leading spaces and collapse consecutive spaces."""
    texts = aligned.texts
    is_space = texts.values == SPACE
    after_space = np.append(True, is_space)
    after_space[texts.offsets] = True
    return aligned.without(is_space & after_space[:-1])


def _replace_space_marks(aligned: AlignedTexts) -> AlignedTexts:
    """Replace each literal `SPACE_MARK` with a space, since the model cannot distinguish them."""
    first, second, third = SPACE_MARK.encode()
    values = aligned.texts.values
    marks = np.flatnonzero(values == first)
    marks = marks[(values[marks + 1] == second) & (values[marks + 2] == third)]
    if not len(marks):
        return aligned
    values, drop_mask = values.copy(), np.zeros(len(values), bool)
    values[marks] = SPACE
    drop_mask[marks + 1] = drop_mask[marks + 2] = True
    texts = RaggedArray(values, aligned.texts.offsets)
    return AlignedTexts(texts, aligned.sources, aligned.ends).without(drop_mask)


def _prepend_space(
    aligned: AlignedTexts, mask: np.ndarray, source_offsets: np.ndarray
) -> AlignedTexts:
    starts = aligned.texts.starts[mask]
    values = np.insert(aligned.texts.values, starts, SPACE)
    texts = RaggedArray.from_lengths(values, aligned.texts.lengths + mask)
    return AlignedTexts(
        texts, np.insert(aligned.sources, starts, source_offsets[mask]), aligned.ends
    )


def _trim_end(aligned: AlignedTexts) -> AlignedTexts:
    texts = aligned.texts
    non_spaces = np.append(-1, np.flatnonzero(texts.values != SPACE))
    trim_starts = np.maximum(
        non_spaces[np.searchsorted(non_spaces, texts.ends) - 1] + 1, texts.starts
    )
    drop_mask = np.zeros(len(texts.values), bool)
    drop_mask[concat_ranges(trim_starts, texts.ends - trim_starts)] = True
    ends = aligned.ends.copy()
    is_trimmed = trim_starts < texts.ends
    ends[is_trimmed] = aligned.sources[trim_starts[is_trimmed]]
    return AlignedTexts(texts, aligned.sources, ends).without(drop_mask)
