"""Backward as-of join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, as_column, all_not_null
from tracekiln.functions.times import UNIX_EPOCH, timestamp_literal
from tracekiln.operators.ordered import OrderedGroups, first_in_group, last_before


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tie_breaker: str,
    values: Mapping[str, ColumnOrName],
    or_first: bool = False,
) -> DataFrame:
    """Join each left row to the latest right-side values for its key, at or before its time.

    Each entry in `values` is an expression over `right` and becomes a column holding its latest
    non-null value. Wrap fields in a struct to take them from the same row, nulls included. Among
    right rows with the same timestamp, the highest `tie_breaker` is the latest. If no row matches,
    the column is null or, with `or_first`, the key's earliest value. Null keys and timestamps
    never match.

    Both sides are unioned into one timeline that is shuffled and sorted once, which avoids
    generating row pairs. Hot keys are split into slices, and only their right rows are aggregated
    across slices.
    """
    right_rows = right.where(all_not_null(*keys, right_time)).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.col(tie_breaker).alias("_tie"),
        *(as_column(value).alias(f"_new_{name}") for name, value in values.items()),
    )
    non_key_columns = [name for name in left.columns if name not in keys]
    left_rows = left.select(
        *keys,
        F.coalesce(left_time, timestamp_literal(UNIX_EPOCH)).alias("_time"),
        F.struct(*non_key_columns).alias("_left"),
        # A unique ID lets left rows with the same timestamp span slices, even exact duplicates.
        # The timeline is materialized before slicing, so a retried task sees the same IDs.
        F.monotonically_increasing_id().alias("_spread"),
    )

    aggregates, value_columns = {}, []
    for name in values:
        candidates = {f"_last_{name}": last_before(f"_new_{name}")}
        if or_first:
            candidates[f"_first_{name}"] = first_in_group(f"_new_{name}")
        aggregates.update(candidates)
        value_columns.append(
            F.when(
                all_not_null(F.col("_left")[left_time]), F.coalesce(*candidates)
            ).alias(name)
        )

    is_left = all_not_null("_left")
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True)
    order_by = ("_time", is_left, "_tie")
    spread = F.col("_spread")
    merged = OrderedGroups.for_one_step(
        timeline, keys, *order_by, spread=spread
    ).running(**aggregates)
    left_columns = (
        name if name in keys else F.col("_left")[name].alias(name)
        for name in left.columns
    )
    return merged.rows().where(is_left).select(*left_columns, *value_columns)
