"""Exact quantiles for groups too large to sort or hold in a single task.

`compute_value_ranks` computes the range of ranks that each distinct value occupies in its group.
The other functions are aggregate expressions over its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, as_column, all_not_null
from tracekiln.operators.ordered import OrderedGroups, group_aggregate, sum_before


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, weight: str | None = None
) -> DataFrame:
    """Compute rank statistics for each key and distinct non-null `value`.

    The output holds the value's `count`, the number of rows `below` it, and the group's `total`
    row count and minimum value (`least`). `weight` optionally names a frequency weight column.
    """
    counts = (
        df.where(all_not_null(value))
        .groupBy(*keys, as_column(value).alias("value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("count"))
    )
    ranked = OrderedGroups.of(counts, keys, "value").running(
        below=sum_before("count"),
        total=group_aggregate(F.sum, "count"),
        least=group_aggregate(F.min, "value"),
    )
    return ranked.rows()


def nearest_rank_percentile(percent: int) -> Column:
    """Return the value at the 1-based rank ceil(`percent` * n / 100)."""
    reaches_rank = (F.col("below") + F.col("count")) * 100 >= F.col("total") * percent
    return F.min(F.when(reaches_rank, F.col("value")))


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = F.max(F.when(F.col("below") * 2 <= F.col("total"), F.col("value")))
    return (nearest_rank_percentile(50) + upper_median) / 2


def mean() -> Column:
    """Return the mean of the group's values."""
    return F.sum(F.col("value") * F.col("count")).cast("double") / F.sum("count")


def standard_deviation() -> Column:
    """Return the population standard deviation.

    Values are shifted by the group minimum to avoid catastrophic cancellation.
    """
    offset = (F.col("value") - F.col("least")).cast("double")
    proportion = F.col("count") / F.col("total")
    variance = F.sum(offset * offset * proportion) - F.pow(
        F.sum(offset * proportion), 2
    )
    return F.sqrt(F.greatest(variance, F.lit(0.0)))
