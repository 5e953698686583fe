"""Skew-tolerant running aggregates, lag and lead over ordered groups of any size.

A window partitioned by key sorts all rows of a hot key in one task. Here, oversized groups are
split into consecutive slices and windows run per slice. Each slice is also aggregated into one
summary row. Only the summaries are combined per key, and the resulting carry-over values are
joined back by broadcast, as there are only a few for each of at most `MAX_SLICE_BOUNDARIES` slices.

Rows are materialized, with slice IDs for sliced groups, and all steps share one shuffle and one
sort. Summaries read only the non-null values of sliced groups. If those values come from an
earlier step, that step is recomputed for the sliced groups, so pass independent aggregates in a
single call.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tracekiln.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    zero_if_null,
    all_not_null,
)
from tracekiln.functions.times import UNIX_EPOCH, micros_between, timestamp_literal
from tracekiln.operators.slices import (
    SLICE_COLUMN,
    SliceBoundaries,
    position,
    materialize_with_boundaries,
)
from tracekiln.storage.workspace import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class SliceAggregate:
    """A two-phase aggregate, computed per slice and then over the per-slice results.

    Attributes:
        merge: combines the result from preceding slices with the result from preceding rows in
            the current slice. If omitted, the aggregate covers the whole group.
        pick: for an order-dependent aggregate, the function (`F.min_by` or `F.max_by`) that gives
            the same result on unsorted rows.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column] | None = None
    pick: Callable[[Column, Column], Column] | None = None

    def summary(self, value: Column, sort_key: Column) -> Column:
        """Aggregate `value` over unsorted rows, using `sort_key` if order matters."""
        if self.pick:
            return self.pick(value, F.when(all_not_null(value), sort_key))
        return self.aggregate(value)


def sum_before(value: ColumnOrName) -> SliceAggregate:
    """Sum `value` over the preceding rows; 0 for the first row."""
    return SliceAggregate(
        as_column(value),
        F.sum,
        lambda carry, local: zero_if_null(carry) + zero_if_null(local),
    )


def running_sum(value: ColumnOrName) -> SliceAggregate:
    """Sum `value` over the preceding rows and the current row."""
    current = zero_if_null(value)
    return SliceAggregate(
        current,
        F.sum,
        lambda carry, local: zero_if_null(carry) + zero_if_null(local) + current,
    )


def count_before() -> SliceAggregate:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def min_before(value: ColumnOrName) -> SliceAggregate:
    """Take the minimum `value` over the preceding rows."""
    return SliceAggregate(as_column(value), F.min, F.least)


def max_before(value: ColumnOrName) -> SliceAggregate:
    """Take the maximum `value` over the preceding rows."""
    return SliceAggregate(as_column(value), F.max, F.greatest)


def last_before(value: ColumnOrName) -> SliceAggregate:
    """Take the last non-null `value` from the preceding rows."""
    last_non_null = partial(F.last, ignorenulls=True)
    return SliceAggregate(
        as_column(value),
        last_non_null,
        lambda carry, local: F.coalesce(local, carry),
        F.max_by,
    )


def forward_fill(value: ColumnOrName) -> SliceAggregate:
    """Fill nulls in `value` with the last preceding non-null value."""
    return replace(
        last_before(value), merge=lambda carry, local: F.coalesce(value, local, carry)
    )


def first_in_group(value: ColumnOrName) -> SliceAggregate:
    """Take the first non-null `value` in the whole group."""
    return SliceAggregate(
        as_column(value), partial(F.first, ignorenulls=True), pick=F.min_by
    )


def group_aggregate(
    agg_func: Callable[[Column], Column], value: ColumnOrName
) -> SliceAggregate:
    """Apply `agg_func` (`F.sum`, `F.min` or `F.max`) to the whole group."""
    return SliceAggregate(as_column(value), agg_func)


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame grouped by key and ordered within each group.

    For example, to number each host's events and add the time of the previous event:

        history = OrderedGroups.of(events, ["host"], "event_time", "event")
        history.running(number=count_before()).previous(since="event_time").rows()

    Sorting is fastest when the highest-cardinality column comes first in `keys`.
    """

    sliced: DataFrame
    cuts: SliceBoundaries
    is_cut: Column | None
    keys: tuple[str, ...]
    order: tuple[ColumnOrName, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
    ) -> OrderedGroups:
        """Group by `keys` in ascending `order_by` order, nulls first. Tied rows share a slice."""
        materialized, boundaries = materialize_with_boundaries(df, keys, order_by)
        if not boundaries.count:
            return cls(
                boundaries.numbered(materialized),
                boundaries,
                None,
                tuple(keys),
                order_by,
            )
        hot_key_rows = materialize(
            boundaries.numbered(materialized.where(boundaries.in_cut_group))
        )
        sliced = materialized.where(~boundaries.in_cut_group).unionByName(
            hot_key_rows, allowMissingColumns=True
        )
        return cls(
            sliced, boundaries, all_not_null(SLICE_COLUMN), tuple(keys), order_by
        )

    @classmethod
    def for_one_step(
        cls, df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName, spread: Column
    ) -> OrderedGroups:
        """Like `of`, but compute slice IDs lazily, which is cheaper if summaries read few rows.

        Rows tied on `order_by` may be split across slices by `spread`, which is not a sort column.
        """
        materialized, boundaries = materialize_with_boundaries(
            df, keys, [*order_by, spread]
        )
        return cls(
            boundaries.numbered(materialized),
            boundaries,
            boundaries.in_cut_group,
            tuple(keys),
            order_by,
        )

    @classmethod
    def by_instant(
        cls, df: DataFrame, keys: Sequence[str], time_col: str
    ) -> OrderedGroups:
        """Order groups by a single non-null timestamp, in a form that supports `skip_ties`."""
        return cls.of(df, keys, micros_between(timestamp_literal(UNIX_EPOCH), time_col))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter by `condition`; later steps see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns other than the key and sort columns."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def running(
        self, *, skip_ties: bool = False, **aggregates: SliceAggregate
    ) -> OrderedGroups:
        """Add one column per aggregate.

        With `skip_ties`, rows tied with the current row do not count as preceding it. This
        requires ordering by a single integer column.
        """
        slice_window = self._inside()
        cross_window = _cross_slice_window(F.asc)
        preceding_window = (
            slice_window.rangeBetween(_FIRST, -1)
            if skip_ties
            else slice_window.rowsBetween(_FIRST, -1)
        )
        local_columns, carry_specs, results = {}, {}, {}
        for name, agg in aggregates.items():
            local_name = f"_near_{name}"
            carry_name = f"_far_{name}"
            window = (
                preceding_window
                if agg.merge
                else slice_window.rowsBetween(_FIRST, _LAST)
            )
            local_columns[local_name] = agg.aggregate(agg.value).over(window)
            carry_specs[carry_name] = agg, cross_window.rowsBetween(
                _FIRST, -1 if agg.merge else _LAST
            )
            results[name] = (agg.merge or F.coalesce)(
                F.col(carry_name), F.col(local_name)
            )
        aggregated = self._with_both(local_columns, carry_specs).withColumns(results)
        return replace(
            self,
            sliced=aggregated.select(
                *dict.fromkeys([*self.sliced.columns, *aggregates])
            ),
        )

    def previous(self, **values: ColumnOrName) -> OrderedGroups:
        """Add `values` from the previous row (lag); null for a group's first row."""
        return self._shifted(F.lag, F.max_by, F.asc, values)

    def following(self, **values: ColumnOrName) -> OrderedGroups:
        """Add `values` from the next row (lead); null for a group's last row."""
        return self._shifted(F.lead, F.min_by, F.desc, values)

    def _shifted(
        self,
        shift_func: Callable[[Column], Column],
        pick_func: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
        values: Mapping[str, ColumnOrName],
    ) -> OrderedGroups:
        value_struct = F.struct(
            *(as_column(value).alias(name) for name, value in values.items())
        )
        boundary_agg = replace(last_before(value_struct), pick=pick_func)
        local_columns = {"_near": shift_func(value_struct).over(self._inside())}
        carry_specs = {
            "_far": (
                boundary_agg,
                _cross_slice_window(direction).rowsBetween(_FIRST, -1),
            )
        }
        shifted = self._with_both(local_columns, carry_specs).withColumn(
            "_other", F.coalesce("_near", "_far")
        )
        return replace(self, sliced=shifted.select(*self.sliced.columns, "_other.*"))

    def _with_both(
        self,
        local_columns: dict[str, Column],
        carry_specs: dict[str, tuple[SliceAggregate, WindowSpec]],
    ) -> DataFrame:
        """Add the per-slice window columns and the carry-over values from the slice summaries."""
        df = self.sliced.withColumns(local_columns)
        boundaries = self.cuts
        if not boundaries.count:
            return df.withColumns(dict.fromkeys(carry_specs, F.lit(None)))
        value_columns = []
        summary_columns = []
        carry_columns = []
        for name, (agg, window) in carry_specs.items():
            value_columns.append(agg.value.alias(name))
            summary_columns.append(
                agg.summary(F.col(name), F.col("_place")).alias(name)
            )
            carry_columns.append(agg.aggregate(F.col(name)).over(window).alias(name))
        slice_ids = df.sparkSession.range(boundaries.count, numPartitions=1)
        all_slices = slice_ids.select(F.col("id").cast("int").alias(SLICE_COLUMN))
        carry_df = (
            self.sliced.where(self.is_cut)
            .select(SLICE_COLUMN, position(self.order).alias("_place"), *value_columns)
            .where(~all_of(F.col(name).isNull() for name in carry_specs))
            .unionByName(all_slices, allowMissingColumns=True)
            .groupBy(SLICE_COLUMN)
            .agg(*summary_columns)
            .withColumn("_group", boundaries.group())
            .select(SLICE_COLUMN, *carry_columns)
        )
        return df.join(F.broadcast(carry_df), SLICE_COLUMN, "left")

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form a group.

    Both sides of the join are materialized, so adaptive query execution can broadcast the totals
    if they are small, or split skewed partitions otherwise.
    """
    materialized = materialize(df).withColumn("_group", position(keys))
    totals_df = materialized.groupBy("_group").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return materialized.join(materialize(totals_df), "_group").select(
        *df.columns, *totals
    )


def _cross_slice_window(direction: Callable[[str], Column]) -> WindowSpec:
    return Window.partitionBy("_group").orderBy(direction(SLICE_COLUMN))
