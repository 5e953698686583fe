"""Similarity self-join over size-banded tiles, with clustering of the matching items.

Two items can match only if they share a blocking key, so all items with the same key must be
compared. Near-duplicates share most of their keys, however, and should not be compared once per
key. Each key is therefore assigned to a neighbourhood (`area`), identified by the lowest-id item
that shares any key with that key's own lowest-id item. This co-locates the keys of a group of
near-duplicates without merging a long chain of overlapping items into one neighbourhood.

Within a neighbourhood, an item is assigned to every size band in which it could have a match. Each
band is split into bounded-size chunks, and a task processes one tile at a time: a chunk paired with
itself or with another chunk. Tiles are first prefiltered using compact signatures. An item's
payload is shuffled to a tile only if it still has a candidate match there.

Clustering does not need every matching pair, so pairs that are already connected are skipped. A
single-chunk band needs just one tile. A larger band is first randomly partitioned into chunks
twice, which connects a large group of near-duplicates at linear cost. Then only the items outside
the band's largest cluster (`is_open`) are compared with all others. No connection is missed, and no
task holds more than two chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.llm.batches import iter_group_batches
from tracekiln.operators.components import connected_components
from tracekiln.operators.ordered import with_group_totals
from tracekiln.storage.workspace import materialize

# Target item count per chunk, and the target total size that applies when items are large.
CHUNK_ITEMS, CHUNK_SIZE = 256, 1 << 21

_BANDS_PER_DOUBLING = 2
_SHUFFLE_ROUNDS = 2
_EDGES_PER_BATCH = 10_000
_TILE_KEYS = ("band", "upper", "lower")
_ASSIGNMENT_SCHEMA = (
    "id long, label long, band long, upper long, lower long, is_lower boolean"
)


class Matcher(Protocol):
    """Compares the rows of one tile. Only `confirm` may access the `payload` column."""

    def shortlist(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that pass a cheap prefilter, most likely matches first."""

    def confirm(self, row: int, candidate: int) -> bool:
        """Return whether the two rows match."""


class BulkMatcher(Matcher, Protocol):
    """A matcher that verifies pairs faster in bulk than one at a time."""

    def join(
        self, labels: np.ndarray, shortlists: Iterator[tuple[int, np.ndarray]]
    ) -> None:
        """Merge each row's cluster with those of its matching candidates, keeping the min label."""


@dataclass(frozen=True)
class TileJoin:
    """A self-join of materialized `items` with `id`, positive `size`, `signature` and `payload`."""

    items: DataFrame
    matcher: Callable[[pa.RecordBatch], Matcher]
    min_size_ratio: float

    @classmethod
    def of(
        cls,
        items: DataFrame,
        matcher: Callable[[pa.RecordBatch], Matcher],
        min_size_ratio: float,
    ) -> TileJoin:
        """Assign ids to `items` and materialize them. Matches must share one of their `keys`."""
        indexed_df = materialize(
            items.withColumn("id", F.monotonically_increasing_id())
        )
        return cls(indexed_df, matcher, min_size_ratio)

    def pairs(self) -> DataFrame:
        """Return the ids of every matching pair as `one` and `other`, where `one < other`."""
        members = self._members().withColumns(
            {"label": F.col("id"), "is_open": F.lit(True)}
        )
        all_open_df = members.withColumn("n_open", F.col("n_members"))
        return self._compare(
            _assign_open_tiles(all_open_df), _iter_matching_pairs
        ).distinct()

    def classes(self, in_bulk: bool = False) -> DataFrame:
        """Return the items with a `label` identifying their connected component of matches.

        With `in_bulk`, the matcher must be a `BulkMatcher` and receives all of a tile's shortlists.
        """
        members = self._members()
        links_in = _find_spanning_edges_bulk if in_bulk else _find_spanning_edges
        first_pass_df = self._components(_assign_shuffled_tiles(members), links_in)
        oversized_df = _relabel(
            members.where(F.col("n_members") > F.col("capacity")), "id", first_pass_df
        )
        second_pass_df = self._components(
            _assign_open_tiles(_flag_open_members(materialize(oversized_df))), links_in
        )
        return _relabel(
            _relabel(self.items, "id", first_pass_df), "label", second_pass_df
        )

    def _members(self) -> DataFrame:
        """Assign items with a shared key to bands, adding `n_members` and the chunk `capacity`."""
        postings_df = self.items.select("id", F.explode("keys").alias("key"))
        id_ranges_df = postings_df.groupBy("key").agg(
            F.min("id").alias("one"), F.max("id").alias("last")
        )
        shared_keys_df = materialize(
            id_ranges_df.where(F.col("one") < F.col("last")).drop("last")
        )
        edges_df = materialize(
            postings_df.join(shared_keys_df, "key").select("id", "one").distinct()
        )
        areas_df = materialize(
            edges_df.groupBy("id").agg(F.min("one")).toDF("one", "area")
        )
        item_areas_df = edges_df.join(areas_df, "one").select("id", "area").distinct()

        min_match_size = F.greatest(
            F.floor(F.col("size") * self.min_size_ratio), F.lit(1)
        )
        level = F.explode(
            F.sequence(_size_level(min_match_size), _size_level(F.col("size")))
        ).alias("level")
        banded_df = self.items.join(item_areas_df, "id").select("id", "area", level)
        capacity_by_size = F.ceil(
            CHUNK_SIZE / F.pow(2, F.col("level") / _BANDS_PER_DOUBLING)
        )
        members = banded_df.select(
            "id",
            F.xxhash64("area", "level").alias("band"),
            F.least(capacity_by_size, F.lit(CHUNK_ITEMS)).alias("capacity"),
        )
        return with_group_totals(members, ["band"], n_members=F.count("*"))

    def _components(self, assignments_df: DataFrame, links_in: Callable) -> DataFrame:
        return connected_components(
            self._compare(assignments_df, links_in), "one", "other"
        )

    def _compare(self, assignments_df: DataFrame, links_in: Callable) -> DataFrame:
        """Prefilter tile assignments by signature, then find edges among the remaining items."""
        signatures_df = assignments_df.join(
            self.items.select("id", "size", "signature"), "id"
        )
        prefilter = partial(_screen_tiles, matcher=self.matcher)
        candidates_df = _in_tiles(signatures_df).mapInArrow(
            prefilter, _ASSIGNMENT_SCHEMA
        )
        assignment = F.struct("band", "upper", "lower", "is_lower")
        by_item_df = materialize(
            candidates_df.groupBy("id", "label").agg(
                F.collect_list(assignment).alias("seats")
            )
        )
        payloads_df = by_item_df.join(
            self.items.select("id", "size", "signature", "payload"), "id"
        )
        search = partial(_search_tiles, matcher=self.matcher, links_in=links_in)
        return _in_tiles(payloads_df).mapInArrow(search, "one long, other long")


def _in_tiles(items: DataFrame) -> DataFrame:
    """Explode tile assignments (`seats`), then partition and sort by tile, upper chunk first."""
    exploded_df = items.select("*", F.inline("seats")).drop("seats")
    return exploded_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "is_lower"
    )


def _size_level(size: Column) -> Column:
    return F.floor(F.log2(size) * _BANDS_PER_DOUBLING)


def _count_chunks(items: Column | str) -> Column:
    return F.ceil(F.try_divide(items, "capacity"))


def _tile_assignment(upper: Column, lower: Column, is_lower: Column) -> Column:
    chunks = upper.cast("long").alias("upper"), lower.cast("long").alias("lower")
    return F.struct(*chunks, is_lower.alias("is_lower"))


def _assign_shuffled_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one chunk per shuffle round. Each chunk forms its own tile."""
    n_chunks = _count_chunks("n_members")
    assignments = F.transform(
        F.sequence(F.lit(1), F.least(n_chunks, F.lit(_SHUFFLE_ROUNDS))),
        lambda round_id: _tile_assignment(
            round_id, F.pmod(F.xxhash64(round_id, "id"), n_chunks), F.lit(False)
        ),
    )
    return members.select(
        "id", "band", F.col("id").alias("label"), assignments.alias("seats")
    )


def _assign_open_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so each `is_open` member is paired once with every other member of its band."""
    n_open_chunks = _count_chunks("n_open")
    n_other_chunks = _count_chunks(F.col("n_members") - F.col("n_open"))
    is_open = F.col("is_open")
    id_hash = F.xxhash64("id")
    chunked_df = members.where(F.col("n_open") > 0).withColumns(
        {
            "chunk": F.when(is_open, F.pmod(id_hash, n_open_chunks)).otherwise(
                n_open_chunks + F.pmod(id_hash, n_other_chunks)
            ),
            "partners": n_open_chunks + F.when(is_open, n_other_chunks).otherwise(0),
        }
    )
    chunk = F.col("chunk")
    assignments = F.transform(
        F.sequence(F.lit(0), F.col("partners") - 1),
        lambda partner: _tile_assignment(
            F.least(chunk, partner), F.greatest(chunk, partner), chunk > partner
        ),
    )
    return chunked_df.select("id", "band", "label", assignments.alias("seats"))


def _flag_open_members(members: DataFrame) -> DataFrame:
    """Flag members outside their band's largest cluster as `is_open` and count them in `n_open`."""
    cluster_sizes_df = members.groupBy("band", "label").count()
    largest_df = cluster_sizes_df.groupBy("band").agg(
        F.max(F.struct("count", "label")).alias("largest")
    )
    return members.join(materialize(largest_df), "band").withColumns(
        {
            "is_open": F.col("label") != F.col("largest.label"),
            "n_open": F.col("n_members") - F.col("largest.count"),
        }
    )


def _relabel(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Set `label` to the component of `node`, or to the node itself if it has no edges."""
    joined_df = rows.join(components.toDF(node, "_component"), node, "left")
    return joined_df.withColumn("label", F.coalesce("_component", node)).drop(
        "_component"
    )


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield the assignments of rows that have a candidate from another cluster in their tile."""
    for tile in iter_group_batches(batches, *_TILE_KEYS):
        labels = tile["label"].to_numpy()
        has_candidate = np.zeros(len(tile), bool)
        if labels.min() < labels.max():
            shortlist = matcher(tile).shortlist
            for row, candidates in _iter_candidates(tile):
                if len(
                    shortlisted := shortlist(
                        row, candidates[labels[candidates] != labels[row]]
                    )
                ):
                    has_candidate[row] = has_candidate[shortlisted] = True
            if has_candidate.any():
                yield tile.select(["id", "label", *_TILE_KEYS, "is_lower"]).filter(
                    has_candidate
                )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Callable, links_in: Callable
) -> Iterator[pa.RecordBatch]:
    tiles = (tile for tile in iter_group_batches(batches, *_TILE_KEYS) if len(tile) > 1)
    edges = (edge for tile in tiles for edge in links_in(tile, matcher(tile)))
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(edge_batch, np.int64).T), names=["one", "other"]
        )


def _iter_candidates(tile: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices together with the indices of their candidates.

    Lower-chunk rows are paired with the whole upper chunk. In a single-chunk tile, each row is
    paired with all preceding rows.
    """
    n_upper = len(tile) - tile["is_lower"].true_count
    if n_upper == len(tile):
        return ((row, np.arange(row)) for row in range(1, n_upper))
    return ((row, np.arange(n_upper)) for row in range(n_upper, len(tile)))


def _iter_matching_pairs(tile: pa.RecordBatch, matcher: Matcher) -> Iterator[list[int]]:
    labels = tile["label"].to_numpy()
    for row, candidates in _iter_candidates(tile):
        for candidate in matcher.shortlist(row, candidates):
            if matcher.confirm(row, candidate):
                yield sorted(labels[[row, candidate]])


def _find_spanning_edges(
    tile: pa.RecordBatch, matcher: Matcher
) -> set[tuple[int, int]]:
    """Return edges connecting each label in the tile to the minimum label in its component."""
    before = tile["label"].to_numpy()
    labels = before.copy()
    for row, candidates in _iter_candidates(tile):
        pending = matcher.shortlist(row, candidates[labels[candidates] != labels[row]])
        while len(pending):
            candidate, pending = pending[0], pending[1:]
            if matcher.confirm(row, candidate):
                min_label, max_label = sorted(labels[[row, candidate]])
                labels[labels == max_label] = min_label
                pending = pending[labels[pending] != min_label]
    return _label_changes_to_edges(before, labels)


def _find_spanning_edges_bulk(
    tile: pa.RecordBatch, matcher: BulkMatcher
) -> set[tuple[int, int]]:
    """Return the same edges as `_find_spanning_edges`, letting the matcher schedule comparisons."""
    before = tile["label"].to_numpy()
    labels = before.copy()
    unconnected = (
        (row, candidates[labels[candidates] != labels[row]])
        for row, candidates in _iter_candidates(tile)
    )
    matcher.join(
        labels,
        ((row, matcher.shortlist(row, candidates)) for row, candidates in unconnected),
    )
    return _label_changes_to_edges(before, labels)


def _label_changes_to_edges(
    before: np.ndarray, labels: np.ndarray
) -> set[tuple[int, int]]:
    is_changed = labels != before
    return set(
        zip(labels[is_changed].tolist(), before[is_changed].tolist(), strict=True)
    )
