"""Suffix array construction for a single sequence using prefix doubling."""

from __future__ import annotations

import numpy as np

from tracekiln.llm.ragged import changes


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) array of `symbols`.

    Each LCP entry is the length of the prefix shared with the previous suffix in sorted order.

    Each round doubles the prefix length and sorts only the suffixes that are still tied. The number
    of rounds is logarithmic in the longest repeat's length, and each stores four bytes per symbol.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    ranks = np.zeros(size + 1, np.int32)
    rank_history = []
    # Number of rounds in which each suffix array position stayed tied with its predecessor.
    tied_rounds = np.zeros(size, np.int8)
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        is_group_start = changes(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        tied_rounds[tied[~is_group_start]] += 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = suffix_array[tied]
        keys = (
            ranks[suffixes].astype(np.int64) << 32
            | ranks[suffixes + (1 << len(rank_history))]
        )
        rank_history.append(ranks.copy())

    lcp = np.zeros(size, np.int64)
    while rank_history:
        ranks = rank_history.pop()
        positions = np.flatnonzero(tied_rounds > len(rank_history))
        offsets = lcp[positions]
        is_match = (
            ranks[suffix_array[positions - 1] + offsets]
            == ranks[suffix_array[positions] + offsets]
        )
        lcp[positions[is_match]] += 1 << len(rank_history)
    return suffix_array, lcp
