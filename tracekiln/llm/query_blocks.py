"""Batched top-k search of any number of queries across all shards of an index.

The index is never shuffled. Queries are grouped into blocks by estimated size, and each pass over
the index broadcasts a bounded number of blocks. More queries require more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null
from tracekiln.storage.workspace import releasing_shuffles, create_scratch_dir

BLOCK_BYTES = 4 << 20
BLOCKS_PER_PASS = 8
HITS_SCHEMA = "query long, id long, score long"

_BYTES_PER_QUERY = 128
_TASKS_PER_GROUP = 1024
# Each shard is one row of several megabytes, so Parquet must be able to end a row group at any row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

SearchFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def write_index_parts(shards: DataFrame, output_dir: str) -> None:
    """Write index shards to a new directory, in small row groups so tasks read a few at a time."""
    shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(output_dir)


def search_top_k(
    shards: DataFrame,
    queries: DataFrame,
    query_bytes: Column,
    search_fn: SearchFn,
    k: int,
) -> DataFrame:
    """Return each query's top `k` hits with their `rank`, by descending score, then ascending ID.

    Args:
        queries: a materialized table with a unique numeric `query` key.
        query_bytes: the estimated size in bytes of a row of `queries`.
        search_fn: maps `shards` rows, joined with a `block` and its `queries`, to `HITS_SCHEMA` rows.
    """
    spark = shards.sparkSession
    (total_bytes,) = queries.agg(
        zero_if_null(F.sum(query_bytes + _BYTES_PER_QUERY))
    ).first()
    n_blocks = total_bytes // BLOCK_BYTES + 1
    hits_dir = create_scratch_dir(spark, "hits")
    blocks = queries.groupBy(
        F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block")
    ).agg(F.collect_list(F.struct(*queries.columns)).alias("queries"))
    for first_block in range(0, n_blocks, BLOCKS_PER_PASS):
        last_block = min(first_block + BLOCKS_PER_PASS, n_blocks) - 1
        exploded_shards = shards.withColumn(
            "block", F.explode(F.sequence(F.lit(first_block), F.lit(last_block)))
        )
        current_blocks = blocks.where(F.col("block").between(first_block, last_block))
        joined_df = exploded_shards.join(F.broadcast(current_blocks), "block")
        with releasing_shuffles(spark):
            _rank_hits(joined_df.mapInArrow(search_fn, HITS_SCHEMA), k).write.parquet(
                hits_dir, mode="append"
            )
    return spark.read.schema(f"{HITS_SCHEMA}, rank int").parquet(hits_dir)


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Take the top `k` per partition group, then overall, so no task gets all of a query's hits."""
    hits = hits.withColumn("lane", F.floor(F.spark_partition_id() / _TASKS_PER_GROUP))
    for partition_cols in (["query", "lane"], ["query"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.asc_nulls_last("id")
        )
        hits = hits.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= k
        )
    return hits.drop("lane")
