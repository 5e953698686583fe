"""An R-tree for top-k inner product search over labelled integer vectors.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, ICDE 1997),
treating the label as an extra dimension. Within a node's minimum bounding box, each coordinate's
product with a query lies in an interval. Summing the interval endpoints bounds the score of every
row in the subtree.

Each query runs a best-first search with its own priority queue. A node is pruned if its bounds fall
outside the query's score range or strictly below the k-th best score, so tied rows are still
visited. Queries advance in lockstep so that scoring can use matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, inf
from typing import NamedTuple

import numpy as np

from tracekiln.llm.ragged import changes

LEAF_ROWS, FAN_OUT = 128, 8

# Sentinel that pads a node's entries. Never a valid row label or ID.
NONE = -1
# Floating-point sums of integers are exact below this value.
_MAX_EXACT_FLOAT = 2.0**52


class SearchBatch(NamedTuple):
    """A batch of queries, one per row of `vectors`, with inclusive score bounds `lows` and `highs`.

    With `same_label`, a query matches rows that share its label, excluding its own ID in `names`.
    Otherwise it matches rows with a different label.
    """

    vectors: np.ndarray
    labels: np.ndarray
    names: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool


class SearchHits(NamedTuple):
    """Matching `rows`, sorted by query index (`searches`) and rank. `opened` counts leaf scans."""

    searches: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    ranks: np.ndarray
    opened: int


@dataclass(frozen=True)
class BoxTree:
    """A packed R-tree. Nodes are numbered level by level from the leaves, so the root is last.

    Attributes:
        points: each row's label index followed by its vector.
        leaves: the row indices in each leaf, in ascending order.
        branches: the children of each internal node.
        lows: the minimum of each coordinate of `points` in each node's subtree.
        highs: the corresponding maximum.
    """

    points: np.ndarray
    leaves: np.ndarray
    branches: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def pack(
        cls, points: np.ndarray, leaf_rows: int = LEAF_ROWS, fan_out: int = FAN_OUT
    ) -> BoxTree:
        """Bulk-load one or more points by tiling them, then tiling each level's box centres."""
        leaves = _partition_into_tiles(points, leaf_rows)
        branches = np.empty((0, fan_out), np.int64)
        lows, highs = _compute_bounding_boxes(leaves, points, points)
        level_start = 0
        while len(lows) - level_start > 1:
            tiles = _partition_into_tiles(
                lows[level_start:] / 2 + highs[level_start:] / 2, fan_out
            )
            children = np.where(tiles == NONE, NONE, tiles + level_start)
            level_start = len(lows)
            parent_lows, parent_highs = _compute_bounding_boxes(children, lows, highs)
            branches = np.vstack([branches, children])
            lows = np.vstack([lows, parent_lows])
            highs = np.vstack([highs, parent_highs])
        return cls(points, leaves, branches, lows, highs)

    def search(self, batch: SearchBatch, names: np.ndarray, top_k: int) -> SearchHits:
        """Return the `top_k` highest-scoring rows per query, breaking ties by lowest row index."""
        return _TreeTraversal(self, batch, names, top_k).run()


class _TreeTraversal:
    """Priority queues and candidate results for a batched best-first search of one tree."""

    def __init__(
        self, tree: BoxTree, batch: SearchBatch, names: np.ndarray, top_k: int
    ) -> None:
        with np.errstate(over="ignore"):
            score_bounds = np.abs(batch.vectors) @ np.abs(tree.points[:, 1:]).max(
                axis=0
            )
        fits_float = score_bounds.max(initial=0) < _MAX_EXACT_FLOAT
        to_exact = (
            (lambda values: values.astype(float))
            if fits_float
            else np.frompyfunc(int, 1, 1)
        )
        self._tree, self._searches = tree, batch
        self._queries = to_exact(batch.vectors)
        self._members = to_exact(tree.points[tree.leaves, 1:])
        self._lows = to_exact(tree.lows[:, 1:])
        self._highs = to_exact(tree.highs[:, 1:])
        self._labels = tree.points[tree.leaves, 0].astype(np.int32)
        self._names = names[tree.leaves]
        self._floors = to_exact(batch.lows)
        self._ceilings = to_exact(batch.highs)

        num_queries = len(batch.vectors)
        dtype = self._queries.dtype
        self._best = np.full((num_queries, top_k), -inf, dtype)
        # Upper bound on the score of each queued node, per query.
        self._queues = np.full((num_queries, len(tree.lows)), -inf, dtype)
        self._found = [(np.empty(0, np.int64),) * 3]

    def run(self) -> SearchHits:
        num_leaves = len(self._tree.leaves)
        active = np.arange(len(self._queries))
        num_scans = 0
        self._enqueue(active, np.array([len(self._tree.lows) - 1]))
        while len(active):
            nodes = self._queues[active].argmax(axis=1)
            unfinished = np.flatnonzero(
                self._queues[active, nodes] >= self._floors[active]
            )
            by_node = unfinished[np.argsort(nodes[unfinished])]
            active, nodes = active[by_node], nodes[by_node]
            self._queues[active, nodes] = -inf
            num_at_leaves = np.searchsorted(nodes, num_leaves)
            self._scan(active[:num_at_leaves], nodes[:num_at_leaves])
            for node, group in _runs(nodes[num_at_leaves:]):
                children = self._tree.branches[node - num_leaves]
                self._enqueue(active[num_at_leaves:][group], children[children != NONE])
            num_scans += num_at_leaves

        query_ids, rows, scores = map(np.concatenate, zip(*self._found, strict=True))
        order = np.lexsort((rows, ~scores, query_ids))
        query_ids = query_ids[order]
        rows = rows[order]
        scores = scores[order]
        ranks = np.arange(len(order)) - np.searchsorted(query_ids, query_ids) + 1
        in_top_k = ranks <= self._best.shape[1]
        return SearchHits(
            query_ids[in_top_k],
            rows[in_top_k],
            scores[in_top_k],
            ranks[in_top_k],
            num_scans,
        )

    def _enqueue(self, query_ids: np.ndarray, nodes: np.ndarray) -> None:
        queries = self._queries[query_ids]
        lows = self._lows[nodes].T
        highs = self._highs[nodes].T
        positive = np.maximum(queries, 0)
        negative = np.minimum(queries, 0)
        lower = positive @ lows + negative @ highs
        upper = positive @ highs + negative @ lows
        label = self._searches.labels[query_ids, None]
        max_score = self._ceilings[query_ids, None]
        min_label = self._tree.lows[nodes, 0]
        max_label = self._tree.highs[nodes, 0]
        if self._searches.same_label:
            may_match = (min_label <= label) & (label <= max_label)
        else:
            may_match = (min_label != label) | (label != max_label)
        priority = np.where(
            may_match & (lower <= max_score), np.minimum(upper, max_score), -inf
        )
        self._queues[query_ids[:, None], nodes] = priority

    def _scan(self, query_ids: np.ndarray, leaves: np.ndarray) -> None:
        """Score one leaf per query and collect its top-k rows that meet the query's threshold."""
        rows = self._tree.leaves
        scores = np.empty((len(query_ids), rows.shape[1]), self._queries.dtype)
        for leaf, group in _runs(leaves):
            np.matmul(
                self._queries[query_ids[group]],
                self._members[leaf].T,
                out=scores[group],
            )
        is_excluded = self._labels[leaves] == self._searches.labels[query_ids, None]
        if self._searches.same_label:
            is_excluded = ~is_excluded | (
                self._names[leaves] == self._searches.names[query_ids, None]
            )
        is_excluded |= (rows == NONE)[leaves] | (
            scores > self._ceilings[query_ids, None]
        )
        np.putmask(scores, is_excluded, -inf)

        for _ in range(self._best.shape[1]):
            columns = scores.argmax(axis=1)
            top_scores = scores[np.arange(len(scores)), columns]
            scores[np.arange(len(scores)), columns] = -inf
            hits = np.flatnonzero(top_scores >= self._floors[query_ids])
            query_ids = query_ids[hits]
            leaves = leaves[hits]
            scores = scores[hits]
            top_scores = top_scores[hits]
            self._found.append(
                (query_ids, rows[leaves, columns[hits]], top_scores.astype(np.int64))
            )
            self._best[query_ids, self._best[query_ids].argmin(axis=1)] = top_scores
            self._floors[query_ids] = np.maximum(
                self._floors[query_ids], self._best[query_ids].min(1)
            )


def _partition_into_tiles(points: np.ndarray, capacity: int) -> np.ndarray:
    """Tile points by sorting on one axis, splitting into slabs and recursing on the next axis.

    The label axis comes first, then the others by descending range, because in high dimensions
    the slabs shrink to a single tile long before the last axis is reached.
    """

    def split(rows: np.ndarray, axes: list[int]) -> Iterator[np.ndarray]:
        if (num_tiles := ceil(len(rows) / capacity)) == 1:
            yield np.pad(np.sort(rows), (0, capacity - len(rows)), constant_values=NONE)
            return
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        slab_size = capacity * ceil(
            num_tiles / max(ceil(num_tiles ** (1 / len(axes))), 2)
        )
        for start in range(0, len(rows), slab_size):
            yield from split(rows[start : start + slab_size], axes[1:])

    spreads = np.ptp(points / 2, axis=0)
    axes = [
        axis
        for axis in (0, *1 + np.argsort(-spreads[1:], kind="stable"))
        if spreads[axis]
    ]
    return np.array(list(split(np.arange(len(points)), axes or [0])))


def _compute_bounding_boxes(
    tiles: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    members = np.where(tiles == NONE, tiles[:, :1], tiles)
    return lows[members].min(axis=1), highs[members].max(axis=1)


def _runs(nodes: np.ndarray) -> Iterator[tuple[int, slice]]:
    for start, end in pairwise([*np.flatnonzero(changes(nodes)).tolist(), len(nodes)]):
        yield nodes[start], slice(start, end)
