"""Co-residency analysis: projects with instances on the same host at the same time."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.analytics.usage import filter_positive_duration_runs
from tracekiln.functions.times import (
    UNIX_EPOCH,
    seconds_to_hours,
    micros_between,
    timestamp_literal,
)
from tracekiln.operators.intervals import count_concurrent_intervals
from tracekiln.operators.overlaps import point_in_interval_join
from tracekiln.storage.workspace import materialize


class _OccupancyInterval(NamedTuple):
    """An interval, in microseconds, during which a project runs `open` instances on a host.

    `started` is the number of those instances launched at `begin`.
    """

    project: Column
    begin: Column
    end: Column
    started: Column
    open: Column

    @classmethod
    def of(cls, prefix: str) -> _OccupancyInterval:
        return cls(*(F.col(f"{prefix}_{name}") for name in cls._fields))

    def named(self, prefix: str) -> list[Column]:
        return [
            column.alias(f"{prefix}_{name}") for name, column in self._asdict().items()
        ]


def coresidency(instances: DataFrame) -> DataFrame:
    """Count co-resident instance pairs, shared hosts and overlap hours for each project pair.

    To avoid an instance-level self-join, each project's instances on a host are aggregated into
    intervals of constant concurrency. The metrics are derived from the overlapping intervals.
    """
    later = _OccupancyInterval.of("later")
    earlier = _OccupancyInterval.of("earlier")
    active_pairs = later.open * earlier.open
    # Count each instance pair once, when its second instance starts.
    simultaneous_starts = F.when(
        earlier.begin == later.begin, earlier.started
    ).otherwise(0)
    existing_pairs = (later.open - later.started) * (earlier.open - simultaneous_starts)
    overlap_micros = (F.least(later.end, earlier.end) - later.begin).cast("double")
    return (
        _find_overlapping_intervals(instances, later, earlier)
        .groupBy(
            F.least(later.project, earlier.project).alias("project_a"),
            F.greatest(later.project, earlier.project).alias("project_b"),
        )
        .agg(
            F.sum(active_pairs - existing_pairs).alias("instance_pairs"),
            F.count_distinct("host").alias("hosts"),
            seconds_to_hours(F.sum(overlap_micros * active_pairs) / 1e6).alias(
                "overlap_hours"
            ),
        )
    )


def _find_overlapping_intervals(
    instances: DataFrame, later: _OccupancyInterval, earlier: _OccupancyInterval
) -> DataFrame:
    """Return each pair of overlapping intervals once, joining on the later interval's start."""
    valid_runs = filter_positive_duration_runs(instances).where(
        (F.col("host") != "") & (F.col("project_id") != "")
    )
    concurrency = count_concurrent_intervals(
        valid_runs, ["project_id", "host"], "launched_at", "ended_at"
    )
    intervals = materialize(
        concurrency.following(until="time").where(F.col("open") > 0).rows()
    )

    begin, end = (
        micros_between(timestamp_literal(UNIX_EPOCH), time)
        for time in ("time", "until")
    )
    interval = _OccupancyInterval(
        F.col("project_id"), begin, end, F.col("started"), F.col("open")
    )
    earlier_intervals, later_intervals = (
        intervals.select("host", *interval.named(prefix))
        for prefix in ("earlier", "later")
    )
    is_ordered_pair = (earlier.begin < later.begin) | (earlier.project < later.project)
    return point_in_interval_join(
        earlier_intervals,
        later_intervals,
        ["host"],
        "earlier_begin",
        "earlier_end",
        "later_begin",
    ).where(is_ordered_pair)
