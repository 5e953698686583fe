"""Batch verification of candidate pairs that are similar but mostly exceed the edit limit.

No cheap bound separates these pairs from true matches, so each needs its exact edit distance. This
uses Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic
programming" (1999), where one machine word holds 64 rows of a pair's DP table. Each step is
vectorized over thousands of pairs, and a pair is pruned as soon as it must exceed its limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from os.path import commonprefix

import numpy as np

from tracekiln.llm.edit_embedding import code_points, edit_distance
from tracekiln.llm.ragged import RaggedArray

# Minimum pair counts that justify the overhead of starting and continuing a vectorized sweep.
_MIN_PAIRS, _MIN_LIVE = 256, 16
_MAX_PAIRS, _CELLS_AT_ONCE = 8192, 1 << 21
_WORD, _LONG_PIECE = 64, 16


def merge_close_labels(
    labels: np.ndarray,
    texts: RaggedArray,
    limits: np.ndarray,
    candidate_lists: Iterable[tuple[int, np.ndarray]],
    verify: Callable[[int, np.ndarray], np.ndarray],
) -> None:
    """Merge `labels` in place for each row and its candidates within the pair's larger edit limit.

    Candidates are ordered best first, and `verify` returns a match mask for a small set of them.
    They are checked one at a time while they keep matching, which merges a cluster of
    near-duplicates at linear cost. After one miss more are likely, so the remaining candidates are
    deferred to batch verification.
    """

    def merge(query: int, matches: np.ndarray) -> None:
        matched_labels = np.append(labels[matches], labels[query])
        if matched_labels.min() < matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()

    def confirm_top_candidate(query: int, candidates: np.ndarray) -> bool:
        """Try to confirm the top candidate, using the exact distance only for long lists.

        One exact distance costs as much as verifying a short list in a vectorized sweep.
        """
        left, right = (
            texts[row].tobytes().decode(errors="replace")
            for row in (query, candidates[0])
        )
        limit = int(max(limits[query], limits[candidates[0]]))
        if edit_distance_upper_bound(left, right, limit) <= limit:
            return True
        return len(candidates) > _MIN_PAIRS and verify(query, candidates[:1])[0]

    def flush(pending: list[tuple[int, np.ndarray]]) -> None:
        pending = [
            (query, rows[labels[rows] != labels[query]]) for query, rows in pending
        ]
        counts = [len(rows) for _, rows in pending]
        if sum(counts) < _MIN_PAIRS:
            for query, rows in pending:
                batch_size = 1 + _CELLS_AT_ONCE // (len(texts[query]) + 1)
                for batch in (
                    rows[i : i + batch_size] for i in range(0, len(rows), batch_size)
                ):
                    merge(query, batch[verify(query, batch)])
            return
        queries, candidate_rows = zip(*pending, strict=True)
        pairs = np.stack([np.repeat(queries, counts), np.concatenate(candidate_rows)])
        results = RaggedArray.from_lengths(
            within_edit_distance(texts, pairs, limits[pairs].max(axis=0)), counts
        )
        for (query, rows), is_match in zip(pending, results, strict=True):
            merge(query, rows[is_match])

    pending, num_pending = [], 0
    for query, candidates in candidate_lists:
        while len(
            candidates := candidates[labels[candidates] != labels[query]]
        ) and confirm_top_candidate(query, candidates):
            merge(query, candidates[:1])
        if len(candidates):
            pending.append((query, candidates))
            if (num_pending := num_pending + len(candidates)) >= _MAX_PAIRS:
                flush(pending)
                pending, num_pending = [], 0
    flush(pending)


def within_edit_distance(
    texts: RaggedArray, pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return whether each pair of UTF-8 `texts` (a column of `pairs`) is within its edit limit."""
    batch_size = min(_MAX_PAIRS, 1 + _CELLS_AT_ONCE // (int(limits.max()) + _WORD))
    batches = np.array_split(np.arange(len(limits)), max(len(limits) // batch_size, 1))
    return np.concatenate(
        [_sweep_dp_tables(texts, pairs[:, batch], limits[batch]) for batch in batches]
    )


def edit_distance_upper_bound(left: str, right: str, limit: int) -> int:
    """Compute an upper bound by greedily matching segments and rewriting the gaps."""
    edits = left_pos = right_pos = 0
    for start in range(0, len(left) - _LONG_PIECE + 1, _LONG_PIECE):
        end = start + _LONG_PIECE
        match_pos = right.find(
            left[start:end], right_pos, right_pos + end - left_pos + limit
        )
        if match_pos >= 0:
            if left_pos < start or right_pos < match_pos:
                edits += _rewrite_cost(left[left_pos:start], right[right_pos:match_pos])
            left_pos, right_pos = end, match_pos + _LONG_PIECE
    return edits + _rewrite_cost(left[left_pos:], right[right_pos:])


def _rewrite_cost(left: str, right: str) -> int:
    prefix_length = len(commonprefix([left, right]))
    reversed_suffixes = [text[prefix_length:][::-1] for text in (left, right)]
    return max(map(len, reversed_suffixes)) - len(commonprefix(reversed_suffixes))


def _sweep_dp_tables(
    texts: RaggedArray, pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Verify pairs `_WORD` DP rows at a time, pruning columns that cannot end within the limit."""
    rows, inverse = np.unique(pairs, return_inverse=True)
    points = [code_points(texts[row].tobytes()) for row in rows]
    symbols, sizes = _encode_symbols(points, limits.max())
    (left, right), alphabet_size = inverse.reshape(2, -1), int(symbols.max()) + 1
    target_diagonals = (sizes[right] - sizes[left]).astype(np.int32)
    active = np.arange(len(limits))

    # Row `top_row` of each active pair's DP table, starting at column `first_col`.
    scores = np.arange(limits.max() + 1, dtype=np.int32)[:, None].repeat(
        len(active), axis=1
    )
    top_row = first_col = 0
    while True:
        diagonals = np.arange(
            first_col - top_row, first_col - top_row + len(scores), dtype=np.int32
        )
        is_feasible = (
            scores + abs(diagonals[:, None] - target_diagonals[active])
            <= limits[active]
        )
        columns = np.flatnonzero(is_feasible.any(axis=1))
        is_active = is_feasible.any(axis=0)
        if len(active := active[is_active]) < _MIN_LIVE or top_row >= sizes.max():
            break
        scores = scores[columns[0] : columns[-1] + 1].compress(is_active, 1)
        first_col = first_col + columns[0]

        masks, starts = (
            np.zeros(len(rows) * alphabet_size, np.int64),
            np.arange(len(rows)) * alphabet_size,
        )
        for bit, row in zip(
            1 << np.arange(_WORD), symbols[top_row : top_row + _WORD], strict=True
        ):
            masks[starts + row] |= bit
        left_offsets, right_indices = starts[left[active]], right[active]
        lookahead = symbols[first_col : first_col + len(scores) + _WORD - 1]
        scores = _advance_scores(
            scores,
            (
                masks.take(left_offsets + column.take(right_indices))
                for column in lookahead
            ),
        )
        top_row += _WORD

    is_match = np.isin(np.arange(len(limits)), active)
    if top_row < sizes.max():
        for pair in active:
            distance = edit_distance(
                points[left[pair]], points[right[pair]], limits[pair]
            )
            is_match[pair] = distance is not None
    return is_match


def _encode_symbols(
    texts: list[np.ndarray], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a column of dictionary-encoded characters per text, and the text lengths.

    Columns are zero-padded, which does not add to the edit distance.
    """
    sizes = np.array([len(text) for text in texts])
    is_used = np.zeros(max(text.max(initial=0) for text in texts) + 1, bool)
    for text in texts:
        is_used[text] = True
    symbol_ids = np.cumsum(is_used)
    symbols = np.zeros(
        (sizes.max() + limit + _WORD, len(texts)), np.min_scalar_type(symbol_ids[-1])
    )
    for column, text in zip(symbols.T, texts, strict=True):
        column[: len(text)] = symbol_ids[text]
    return symbols, sizes


def _advance_scores(
    scores: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Advance the DP scores by `_WORD` rows and extend them by `_WORD` columns.

    `match_masks` gives each column's matching rows. In Myers' notation, `pv`/`mv` and `ph`/`mh`
    are the +1/-1 vertical and horizontal deltas.
    """
    next_scores = np.ones((len(scores) + _WORD, scores.shape[1]), np.int32)
    next_scores[0], next_scores[1 : len(scores)] = scores[0] + _WORD, np.diff(
        scores, axis=0
    )
    pv = np.full(scores.shape[1], -1, np.int64)
    mv = np.zeros(scores.shape[1], np.int64)
    for column, eq in enumerate(match_masks, 1):
        delta = next_scores[column].astype(np.int64)
        ph_carry = delta + 1 >> 1
        mh_carry = delta >> 1 & 1
        xv = eq | mv
        eq |= mh_carry
        xh = (eq & pv) + pv ^ pv | eq
        ph, mh = mv | ~(xh | pv), pv & xh
        next_scores[column] = next_scores[column - 1] + ((mh >> 63) - (ph >> 63))
        ph, mh = ph << 1 | ph_carry, mh << 1 | mh_carry
        pv, mv = mh | ~(xv | ph), ph & xv
    return next_scores
