"""Byte-pair encoding (BPE) from a rank file, with incremental updates of last-token tables."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from tracekiln.llm.prefix_tokens import PrefixTokenizer
from tracekiln.llm.ragged import RaggedArray
from tracekiln.llm.words import SPACE, WordTokenCache

# Pre-tokenization pattern used by the 50,000-token byte-level vocabularies.
STANDARD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, which tiktoken still treats as symbols.
_NEWER_UNICODE_PATTERN = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3])
_CACHE_BYTES = 64 << 20


@dataclass(frozen=True)
class BytePairRanks:
    """A `.tiktoken` file (one base64 token and its rank per line) and a split pattern.

    The pattern must match every character and have no capturing groups.
    """

    listing: bytes
    pattern: str = STANDARD_PATTERN

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = STANDARD_PATTERN
    ) -> BytePairRanks:
        ranks = cls(Path(path).read_bytes(), pattern)
        ranks.by_spelling()
        return ranks

    def by_spelling(self) -> dict[bytes, int]:
        lines = (line.split() for line in self.listing.splitlines() if line)
        ranks = {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines}
        if (
            len(set(ranks.values())) < len(ranks)
            or sum(len(token) == 1 for token in ranks) < 256
        ):
            raise ValueError(
                "every byte must be a token, and every token have a rank of its own"
            )
        return ranks


class Edit(NamedTuple):
    """A replacement of the byte range `[start, end)` with `new`."""

    start: int
    end: int
    new: bytes


def splice_edits(
    text: bytes, edits: Iterable[Edit], start: int = 0, end: int | None = None
) -> bytes:
    """Return `text[start:end]` after applying sorted, non-overlapping edits within that range."""
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.new]
        start = edit.end
    return b"".join([*parts, text[start:end]])


class RankCodec:
    """A per-task BPE codec that caches the words and token pairs it has seen."""

    def __init__(self, ranks: BytePairRanks) -> None:
        self._ranks = ranks.by_spelling()
        self._pattern = regex.compile(ranks.pattern)
        self._memo = WordTokenCache(_CACHE_BYTES)
        self.tokens = PrefixTokenizer(self._ranks)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode UTF-8 texts as token ids."""
        return self._memo.encode(texts, self._sure_borders(texts), self._encode_words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        rows = RaggedArray.from_lengths(flat_ids, ids.value_lengths().to_numpy())
        token_bytes = RaggedArray.from_binary(tokens)
        texts = RaggedArray(
            token_bytes.values, token_bytes.offsets[rows.offsets]
        ).to_binary()
        is_invalid = rows.count(tokens.is_null().to_numpy(zero_copy_only=False)) > 0
        return texts.take(pa.array(np.arange(len(rows)), mask=is_invalid))

    def table(self, text: bytes) -> list[int]:
        """Return, for each byte, the last token of the piece prefix that ends at that byte."""
        return list(chain.from_iterable(map(self.tokens.table, self._pieces(text))))

    def edit(
        self, text: bytes, table: list[int], start: int, end: int, new: bytes
    ) -> list[int]:
        """Return the last-token table after replacing `text[start:end]` with `new`."""
        return self.edit_all(text, table, [Edit(start, end, new)])

    def edit_all(
        self, text: bytes, table: list[int], edits: Iterable[Edit]
    ) -> list[int]:
        """Return the last-token table after applying sorted, non-overlapping edits.

        Edits between the same guaranteed piece boundaries are merged into one.
        """
        texts = RaggedArray.from_lengths(np.frombuffer(text, np.uint8), [len(text)])
        boundaries = np.flatnonzero(self._sure_borders(texts))
        lows = np.append(0, boundaries)
        highs = np.append(boundaries, len(text))
        regions: list[tuple[int, int, list[Edit]]] = []
        for edit in edits:
            # A boundary depends on its adjacent bytes, so those must be unchanged too.
            low = int(lows[np.searchsorted(boundaries, edit.start - 1)])
            group = []
            if regions and (low < regions[-1][1] or not text):
                low, _, group = regions.pop()
            group.append(edit)
            regions.append(
                (low, int(highs[np.searchsorted(boundaries, edit.end + 1)]), group)
            )

        entries, cursor = [], 0
        for low, high, group in regions:
            start, end = group[0].start, group[-1].end
            merged = Edit(start, end, splice_edits(text, group, start, end))
            entries += table[cursor:low] + self._between_borders(
                text, table, low, high, merged
            )
            cursor = high
        return entries + table[cursor:]

    def _between_borders(
        self, text: bytes, table: list[int], low: int, high: int, edit: Edit
    ) -> list[int]:
        """Compute the entries that replace `table[low:high]` after the edit."""
        start, end, new = edit
        piece_tables, heads, tails = {}, {}, {}
        for left, right, piece in self._spans(text[low:high], low):
            piece_tables[piece] = table[left:right]
            if len(piece) > self.tokens.longest:
                heads[left] = table[left : min(right, start)]
                tails[right + len(new) - (end - start)] = table[max(left, end) : right]

        entries = []
        for left, right, piece in self._spans(
            text[low:start] + new + text[end:high], low
        ):
            head = heads.get(left, [])[: len(piece)]
            tail = tails.get(right, [])[-len(piece) :]
            entries += piece_tables.get(piece) or self.tokens.table(piece, head, tail)
        return entries

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null for unknown ids."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.large_binary()
        )

    def _encode_words(self, words: list[bytes]) -> RaggedArray:
        ids = [self.tokens.ids(self.table(word)) for word in words]
        return RaggedArray.from_lengths(
            np.fromiter(chain.from_iterable(ids), np.int32), [*map(len, ids)]
        )

    def _pieces(self, content: bytes) -> list[bytes]:
        text = content.decode()
        masked = text if content.isascii() else _NEWER_UNICODE_PATTERN.sub("#", text)
        pieces = self._pattern.findall(masked)
        if sum(map(len, pieces)) != len(text):
            raise ValueError("the split pattern must match every character")
        if masked != text:
            pieces = [
                text[a:b] for a, b in pairwise(accumulate(map(len, pieces), initial=0))
            ]
        return [piece.encode() for piece in pieces]

    def _spans(self, content: bytes, offset: int) -> Iterator[tuple[int, int, bytes]]:
        for piece in self._pieces(content):
            yield offset, offset + len(piece), piece
            offset += len(piece)

    def _sure_borders(self, texts: RaggedArray) -> np.ndarray:
        """Flag the bytes where the standard pattern starts a piece regardless of wider context.

        These are a space followed by non-whitespace, and an ASCII byte that terminates a run of
        ASCII letters. No boundaries are assumed for other patterns.
        """
        values = texts.values
        if self._pattern.pattern != STANDARD_PATTERN:
            return np.zeros(len(values), bool)
        is_non_space = np.append(~_IS_SPACE_LEAD_BYTE[values], False)
        is_non_space[texts.offsets] = False
        is_letter = (values | 0x20) - np.uint8(ord("a")) < 26
        ends_letter_run = np.roll(is_letter, 1) & ~is_letter & (values < 0x80)
        return (values == SPACE) & is_non_space[1:] | ends_letter_run
