"""Instance features available at request time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.formats import SIZE
from tracekiln.functions.times import seconds_between

# Categorical feature -> source columns.
CATEGORIES = {"image": ("image_ref",), "size": SIZE, "project": ("project_id",)}


def with_categories(
    instances: DataFrame, names: Iterable[str] = tuple(CATEGORIES)
) -> DataFrame:
    """Add categorical features as non-null strings. Missing values form their own category."""
    return instances.withColumns(
        {name: F.to_json(F.struct(*CATEGORIES[name])) for name in names}
    )


def with_lifetimes(instances: DataFrame) -> DataFrame:
    """Filter to instances deleted after launch and add `lifetime_sec`."""
    terminated = instances.where(F.col("deleted_at") > F.col("launched_at"))
    return terminated.withColumn(
        "lifetime_sec", seconds_between("launched_at", "deleted_at")
    )


def stable_sum(column: Column) -> Column:
    """Sum as decimals so that, unlike a sum of doubles, the result is independent of row order."""
    return F.sum(column.cast("decimal(28,13)")).cast("double")
