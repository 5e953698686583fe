"""Byte-pair encoding (BPE) by dynamic programming over the prefixes of a piece of text.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Every prefix therefore has
exactly one valid last token: the one that ends there and is compatible with the last token of the
preceding prefix. A table of these tokens is filled left to right, then backtracked right to left.

An entry depends only on the few bytes and entries before it. Appending bytes therefore leaves
existing entries unchanged, and after an edit the table quickly converges with the previous one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from math import inf
from typing import NamedTuple

# Many words share a prefix, so the table entries for their first bytes are cached.
_STEM_BYTES = 7
_MAX_REMEMBERED_STEMS = 1 << 17
_MAX_REMEMBERED_PAIRS = 1 << 19


class _MergeState(NamedTuple):
    """One step in merging a token's bytes: the first and last parts, and the next merge's rank."""

    first: bytes
    last: bytes
    rank: float


class PrefixTokenizer:
    """Builds and backtracks last-token tables. Merges apply lowest rank first, leftmost on ties.

    Attributes:
        computed: the number of table entries computed rather than reused.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._spellings = {rank: token_bytes for token_bytes, rank in ranks.items()}
        self._stages: dict[int, list[_MergeState]] = {}
        self._fitting: dict[int, bool] = {}
        self._stems: dict[bytes, tuple[int, ...]] = {}
        self.longest = max(map(len, ranks))
        self.computed = 0

    def table(
        self, piece: bytes, head: Sequence[int] = (), tail: Sequence[int] = ()
    ) -> list[int]:
        """Return the last token of each non-empty prefix. A piece that is a token is never split.

        Args:
            head: entries for a prefix shared with another piece that is longer than any token.
            tail: entries for a suffix shared with such a piece. They are reused once they have
                matched the recomputed entries for the length of the longest token.
        """
        table = list(head or self._stem(piece[:_STEM_BYTES]))
        tail_start = len(piece) - len(tail)
        for stop in range(
            max(tail_start, len(table)) + self.longest, len(piece), self.longest
        ):
            self._extend(table, piece, stop)
            tail_offset = stop - tail_start
            if table[-self.longest :] == list(
                tail[tail_offset - self.longest : tail_offset]
            ):
                return [*table, *tail[tail_offset:]]
        self._extend(table, piece, len(piece))
        if piece in self._ranks:
            table[-1] = self._ranks[piece]
        return table

    def ids(self, table: Sequence[int]) -> list[int]:
        """Return the token IDs from a table, or from the concatenated tables of adjacent pieces."""
        ids, end = [], len(table)
        while end > 0:
            ids.append(table[end - 1])
            end -= len(self._spellings[ids[-1]])
        return ids[::-1]

    def _stem(self, prefix: bytes) -> tuple[int, ...]:
        if (entries := self._stems.get(prefix)) is None:
            if len(self._stems) >= _MAX_REMEMBERED_STEMS:
                self._stems.clear()
            self._extend(table := [], prefix, len(prefix))
            entries = self._stems[prefix] = tuple(table)
        return entries

    def _extend(self, table: list[int], piece: bytes, stop: int) -> None:
        """Append entries up to `stop`, first trying the common case of extending the last token."""
        get_rank = self._ranks.get
        is_compatible = self._fits
        self.computed += stop - len(table)
        start = len(table) - len(self._spellings[table[-1]]) if table else 0
        for end in range(len(table) + 1, stop + 1):
            fallback_start = end
            while True:
                token = get_rank(piece[start:end])
                if token is not None and is_compatible(
                    table[start - 1] if start else -1, token
                ):
                    break
                start = fallback_start = fallback_start - 1
                if start < 0:
                    raise ValueError(
                        "the given entries do not belong to this text and these ranks"
                    )
            table.append(token)

    def _fits(self, left: int, right: int) -> bool:
        """Return whether `right` can follow `left`, which is -1 at the start of a piece."""
        pair_key = left << 32 | right
        if (is_compatible := self._fitting.get(pair_key)) is None:
            if len(self._fitting) >= _MAX_REMEMBERED_PAIRS:
                self._fitting.clear()
            is_reachable = self._stages_of(right)[-1].first == self._spellings[right]
            is_compatible = self._fitting[pair_key] = is_reachable and (
                left < 0 or self._stay_apart(left, right)
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both tokens' merges together and return True if no merge crosses their boundary."""
        left_states = iter(self._stages_of(left))
        right_states = iter(self._stages_of(right))
        left_state = next(left_states)
        right_state = next(right_states)
        while True:
            boundary_rank = self._ranks.get(left_state.last + right_state.first, inf)
            if boundary_rank < left_state.rank and boundary_rank <= right_state.rank:
                return False
            if right_state.rank < left_state.rank:
                right_state = next(right_states)
            elif left_state.rank < inf:
                left_state = next(left_states)
            else:
                return True

    def _stages_of(self, token: int) -> list[_MergeState]:
        if token not in self._stages:
            parts = [bytes([byte]) for byte in self._spellings[token]]
            states = []
            while True:
                ranks = [
                    self._ranks.get(left + right, inf)
                    for left, right in pairwise(parts)
                ]
                states.append(_MergeState(parts[0], parts[-1], min(ranks, default=inf)))
                if states[-1].rank == inf:
                    break
                merge_index = ranks.index(states[-1].rank)
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            self._stages[token] = states
        return self._stages[token]
