"""Deduplication: select one row or value per key.

These are aggregations, so rows are partially aggregated before the shuffle and hot keys cause no
skew. They sort by the keys, which is fastest when the highest-cardinality key comes first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, as_column, all_not_null


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`."""
    return _deduplicate(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`."""
    return _deduplicate(df, keys, order_by, F.max_by)


def first_where(
    condition: Column, value: ColumnOrName, *order_by: ColumnOrName
) -> Column:
    """Aggregate to the first `value` by `order_by` where `condition` holds, even if it is null."""
    return F.min_by(value, F.when(condition, _sort_key(order_by)))


def last_where(
    condition: Column, value: ColumnOrName, *order_by: ColumnOrName
) -> Column:
    """Aggregate to the last `value` by `order_by` where `condition` holds, even if it is null."""
    return F.max_by(value, F.when(condition, _sort_key(order_by)))


def first_non_null(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate to the first non-null `value` by `order_by`."""
    return first_where(all_not_null(value), value, *order_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(non_key_struct, _sort_key(order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def _sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    return as_column(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
