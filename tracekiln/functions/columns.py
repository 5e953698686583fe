"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache, reduce, wraps
from operator import and_
from typing import TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def first_non_empty(*columns: ColumnOrName) -> Column:
    """Return the first non-null, non-empty string. Whitespace counts as non-empty."""
    return F.coalesce(
        *(F.when(column != "", column) for column in map(as_column, columns))
    )


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(as_column(column), F.lit(0))


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize large expressions per Spark application, since each node requires JVM calls."""

    @lru_cache(maxsize=1024)
    def build_cached(_spark_context: Hashable, *args: Hashable) -> Built:
        return build(*args)

    return wraps(build)(
        lambda *args: build_cached(SparkSession.active().sparkContext, *args)
    )
