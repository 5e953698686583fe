"""Connected components by randomized contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). Each iteration merges every node into the member of its neighbourhood with the lowest hash.
Reseeding the hash each time shrinks any graph by a constant factor in expectation, so the iteration
count is logarithmic even for a long chain, and each iteration is cheaper than the last. The first
iteration ranks by node ID instead, which immediately resolves any star centered on its lowest ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.storage.workspace import materialize

# Used to scale down the partition count as the graph shrinks with each iteration.
_EDGES_PER_TASK = 1_000_000


def to_bidirectional_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Expand each edge into two (`node`, `neighbour`) rows, one per direction."""

    def directed_edge(node_col: str, neighbour_col: str) -> Column:
        return F.struct(
            F.col(node_col).alias("node"), F.col(neighbour_col).alias("neighbour")
        )

    return edges.select(
        F.inline(
            F.array(directed_edge(src_col, dst_col), directed_edge(dst_col, src_col))
        )
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` in `edges` with its `component`, identified by one of its member nodes.

    Iterates until no edges remain. High-degree nodes are only ever aggregated or joined between
    materialized tables, where adaptive query execution (AQE) can split skewed partitions.
    """
    directed_edges = materialize(
        to_bidirectional_edges(edges, src_col, dst_col).distinct()
    )
    mappings = []
    while edge_count := directed_edges.count():
        num_partitions = max(
            directed_edges.sparkSession.sparkContext.defaultParallelism,
            edge_count // _EDGES_PER_TASK,
        )
        mappings.append(
            materialize(
                _choose_merge_targets(directed_edges, seed=len(mappings)).coalesce(
                    num_partitions
                )
            )
        )
        directed_edges = materialize(
            _contract_edges(directed_edges, mappings[-1]).coalesce(num_partitions)
        )

    components = (
        mappings.pop() if mappings else directed_edges.toDF("node", "component")
    )
    for mapping in reversed(mappings):
        final_mapping = components.toDF("component", "final")
        components = mapping.join(final_mapping, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(node_col: str) -> Column:
        node_hash = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(node_hash.alias("draw"), F.col(node_col).alias("node"))

    min_rank = F.min(F.least(rank_key("node"), rank_key("neighbour")))
    return edges.groupBy("node").agg(min_rank["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("node", "one"), "node")
        .join(mapping.toDF("neighbour", "other"), "neighbour")
        .where(F.col("one") != F.col("other"))
        .select(F.col("one").alias("node"), F.col("other").alias("neighbour"))
        .distinct()
    )
