"""Write and read sorted Parquet so that key lookups avoid a full table scan.

Rows are sorted by a numeric lookup key derived from one column. IDs and timestamps preserve their
order, since batches mostly request recent values, and are looked up with range predicates. Strings
are hashed, written in small pages and looked up with IN lists, which reads about one page per key
regardless of table size. Both kinds of predicate let the reader skip files, row groups and pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType

from tracekiln.functions.times import (
    SECONDS_PER_HOUR,
    UNIX_EPOCH,
    timestamp_literal,
    whole_periods,
)

LOOKUP_KEY_COLUMN = "_place"
# Above this limit, the ranges separated by the smallest gaps are merged.
MAX_RANGES = 128
# Lookups with more hashed keys than this fall back to a full table scan.
MAX_LISTED_PLACES = 1 << 15

_ROWS_PER_PAGE, _ROWS_PER_HASHED_PAGE = 4096, 256
# Parquet filters pages by individual IN values only if the list length is within this threshold.
_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_PLACES_PER_LIST = 256
# Version 0.3 wrote 16-bit hashes. Those rows are always read until compaction rehashes them.
_SHORT_HASH_RANGE = (0, (1 << 16) - 1)
# Requested keys are aggregated into log-scale buckets about 0.1% wide: at most 90,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1024


def with_place(rows: DataFrame, by: str) -> DataFrame:
    """Add `LOOKUP_KEY_COLUMN`, derived from the column `by`."""
    data_type = rows.schema[by].dataType
    if _is_hashed(data_type):
        lookup_key = F.xxhash64(by)
    else:
        lookup_key = (
            F.col(by) if isinstance(data_type, IntegralType) else _epoch_hour(F.col(by))
        )
    return rows.withColumn(LOOKUP_KEY_COLUMN, lookup_key.cast("long"))


def write_for_lookup(rows: DataFrame, by: str, path: str) -> None:
    """Write `rows` sorted by lookup key, then by row hash to spread hot keys across files."""
    sorted_df = with_place(rows, by).orderBy(
        LOOKUP_KEY_COLUMN, F.xxhash64(*rows.columns)
    )
    rows_per_page = (
        _ROWS_PER_HASHED_PAGE
        if _is_hashed(rows.schema[by].dataType)
        else _ROWS_PER_PAGE
    )
    options = {
        "parquet.page.row.count.limit": rows_per_page,
        f"parquet.enable.dictionary#{LOOKUP_KEY_COLUMN}": False,
    }
    sorted_df.write.options(**options).parquet(path)


def look_up(stored: DataFrame, by: str, requested_df: DataFrame) -> DataFrame:
    """Semi-join a table written by `write_for_lookup` on all columns of `requested_df`.

    As a side effect, this raises the session's Parquet IN filter pushdown threshold if needed.
    """
    conf = stored.sparkSession.conf
    conf.set(_LIST_SETTING, max(int(conf.get(_LIST_SETTING)), _PLACES_PER_LIST))
    lookup_keys_df = with_place(requested_df.dropna(), by).select(LOOKUP_KEY_COLUMN)
    predicates = (
        _lists(lookup_keys_df)
        if _is_hashed(requested_df.schema[by].dataType)
        else _range_predicates(lookup_keys_df)
    )
    return stored.where(_any_of(predicates)).join(
        requested_df.distinct(), requested_df.columns, "left_semi"
    )


def look_up_since(stored: DataFrame, by: str, since: Column) -> DataFrame:
    """Filter a `write_for_lookup` table to timestamps `by` at or after the constant `since`."""
    return stored.where(
        (F.col(LOOKUP_KEY_COLUMN) >= _epoch_hour(since)) & (F.col(by) >= since)
    )


def _is_hashed(kind: DataType) -> bool:
    return not isinstance(kind, IntegralType | TimestampNTZType)


def _epoch_hour(timestamp: Column) -> Column:
    return whole_periods(timestamp_literal(UNIX_EPOCH), timestamp, SECONDS_PER_HOUR)


def _lists(places: DataFrame) -> list[str]:
    """Build IN predicates for the lookup keys, or fall back to a full scan for too many keys."""
    keys = sorted(
        key for (key,) in places.distinct().limit(MAX_LISTED_PLACES + 1).collect()
    )
    if not 0 < len(keys) <= MAX_LISTED_PLACES:
        return ["true"] if keys else []
    chunks = (
        keys[i : i + _PLACES_PER_LIST] for i in range(0, len(keys), _PLACES_PER_LIST)
    )
    return [_between(*_SHORT_HASH_RANGE)] + [
        f"{_between(chunk[0], chunk[-1])} AND {LOOKUP_KEY_COLUMN} IN ({', '.join(f'{key}L' for key in chunk)})"
        for chunk in chunks
    ]


def _range_predicates(places: DataFrame) -> list[str]:
    """Build at most `MAX_RANGES` range predicates that cover the lookup keys."""
    lookup_key = F.col(LOOKUP_KEY_COLUMN)
    bucket = F.floor(
        F.signum(lookup_key)
        * F.log1p(F.abs(lookup_key.cast("double")))
        * _BUCKETS_PER_LOG_UNIT
    )
    bucket_bounds = (
        places.groupBy(bucket).agg(F.min(lookup_key), F.max(lookup_key)).collect()
    )
    return [
        _between(*bounds)
        for bounds in _merge_closest_ranges(sorted(row[1:] for row in bucket_bounds))
    ]


def _between(low: int, high: int) -> str:
    return f"{LOOKUP_KEY_COLUMN} >= {low}L AND {LOOKUP_KEY_COLUMN} <= {high}L"


def _merge_closest_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]


def _any_of(predicates: Sequence[str]) -> Column:
    # Combine predicates pairwise to keep the expression tree shallow.
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[i : i + 2])})"
            for i in range(0, len(predicates), 2)
        ]
    return F.expr(predicates[0] if predicates else "false")
