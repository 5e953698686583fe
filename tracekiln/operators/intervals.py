"""Time interval operators: concurrency counts and sessionization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, as_column, all_not_null
from tracekiln.functions.times import add_seconds
from tracekiln.operators.ordered import OrderedGroups, max_before, running_sum


def count_concurrent_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: ColumnOrName,
    end: ColumnOrName,
    **weights: ColumnOrName,
) -> OrderedGroups:
    """Count the open intervals per key at each `time` when one starts or ends.

    Intervals are half-open, [`start`, `end`), and unbounded if `end` is null. In the output,
    `started` counts the intervals that start at that time, `open` counts those open from then on,
    and each of `weights` is summed over the open intervals. Starts and ends with the same
    timestamp are applied together.
    """
    metrics = {
        "open": F.lit(1),
        **{name: as_column(value) for name, value in weights.items()},
    }

    def endpoint_delta(time: ColumnOrName, sign: int) -> Column:
        changes = ((metric * sign).alias(name) for name, metric in metrics.items())
        started = F.lit(int(sign > 0)).alias("started")
        return F.struct(as_column(time).alias("time"), started, *changes)

    deltas = (
        intervals.select(
            *keys, F.inline(F.array(endpoint_delta(start, 1), endpoint_delta(end, -1)))
        )
        .where(all_not_null("time"))
        .groupBy(*keys, "time")
        .agg(*(F.sum(name).alias(name) for name in ["started", *metrics]))
    )
    running_totals = {name: running_sum(name) for name in metrics}
    return OrderedGroups.of(deltas, keys, "time").running(**running_totals)


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, gap_seconds: int
) -> DataFrame:
    """Add `session_start`, grouping a key's intervals at most `gap_seconds` apart into sessions.

    For point events, pass the same column as `start` and `end`.
    """
    is_new_session = F.coalesce(
        F.col(start) > add_seconds("_reach", gap_seconds), F.lit(True)
    )
    sessionized = (
        OrderedGroups.by_instant(intervals, keys, start)
        .running(_reach=max_before(end), skip_ties=True)
        .with_columns(_opened=F.when(is_new_session, F.col(start)))
        .running(_opened_before=max_before("_opened"), skip_ties=True)
        .with_columns(session_start=F.coalesce("_opened", "_opened_before"))
    )
    return sessionized.rows().select(*intervals.columns, "session_start")
