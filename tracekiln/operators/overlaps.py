"""Point-in-interval range join, with cost proportional to the number of matches.

Each key's points are indexed in time order, so the points in an interval form a contiguous index
range. Each interval is joined only to the index blocks that its range overlaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.operators.ordered import OrderedGroups, sum_before
from tracekiln.storage.workspace import materialize

BLOCK_SIZE = 32


def point_in_interval_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    time_col: str,
) -> DataFrame:
    """Join each interval to the points with the same key that fall within [`start`, `end`).

    The two sides must have only the `keys` columns in common. Null keys and timestamps never match.
    """
    pairs = get_candidate_pairs(intervals, points, keys, start, end, time_col)
    return pairs.where(
        (F.col(time_col) >= F.col(start)) & (F.col(time_col) < F.col(end))
    )


def get_candidate_pairs(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    time_col: str,
) -> DataFrame:
    """Return a superset of the pairs produced by `point_in_interval_join`.

    Only intervals with a match produce false positives, and fewer than two blocks of them each.
    """
    endpoints = (
        intervals.where(all_not_null(*keys) & (F.col(start) < F.col(end)))
        .withColumn("_id", F.monotonically_increasing_id())
        .select(
            *keys,
            "_id",
            _non_key_struct(intervals, keys, "_span"),
            F.explode(F.array(start, end)),
        )
        .withColumnRenamed("col", "_time")
    )
    point_rows = points.where(all_not_null(*keys, time_col)).select(
        *keys, _non_key_struct(points, keys, "_moment"), F.col(time_col).alias("_time")
    )
    is_point = all_not_null("_moment")
    timeline = endpoints.unionByName(point_rows, allowMissingColumns=True)
    ordered = OrderedGroups.of(
        timeline, keys, "_time", is_point, F.xxhash64("_id", "_moment")
    )
    indexed = materialize(
        ordered.running(_number=sum_before(is_point.cast("int"))).rows()
    )

    by_interval = indexed.where(~is_point).groupBy("_id", *keys, "_span")
    ranges = by_interval.agg(
        F.min("_number").alias("_first"), (F.max("_number") - 1).alias("_last")
    )
    blocks = F.explode(F.sequence(_block("_first"), _block("_last")))
    interval_blocks = ranges.where(F.col("_first") <= F.col("_last")).withColumn(
        "_block", blocks
    )
    point_blocks = indexed.where(is_point).select(
        *keys, "_moment", _block("_number").alias("_block")
    )
    return interval_blocks.join(point_blocks, ["_block", *keys]).select(
        *keys, "_span.*", "_moment.*"
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str], name: str) -> Column:
    return F.struct(*(column for column in df.columns if column not in keys)).alias(
        name
    )


def _block(index_col: str) -> Column:
    return F.floor(F.col(index_col) / BLOCK_SIZE)
