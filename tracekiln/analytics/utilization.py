"""Daily utilization of each site's usable capacity, from the instance and machine traces.

A host's metrics change only at its own events, so each delta is recorded once, on the day it occurs,
and carried forward with a running sum. This avoids generating a row per host and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.analytics.replay import RUNNING, build_schedule
from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.functions.times import seconds_to_hours, days_covered, exact_seconds
from tracekiln.operators.joins import union_all
from tracekiln.operators.lifecycle import DELETE, created_state_flag, enabled_state_flag
from tracekiln.operators.ordered import OrderedGroups, forward_fill, running_sum
from tracekiln.storage.workspace import materialize
from tracekiln.vocabulary import BUILD, succeeded

_MACHINE_KEYS = ["host", "site"]
_HOUR_COLUMNS = ("capacity_hours", "used_hours", "excess_hours", "idle_host_hours")


def daily_utilization(
    trace: DataFrame, machine_events: DataFrame, is_baremetal: Column
) -> DataFrame:
    """Compute capacity, used, excess load and idle host hours per site and day.

    A host provides capacity while it is created and enabled. Capacity and load are measured in
    vCPUs, or in whole machines where `is_baremetal` is true. Running instances count toward load
    even if their host is unusable. A site's observation period runs from its first successful
    build to its latest finish time in the materialized instance `trace`.
    """
    built_at = F.when((F.col("event") == BUILD) & succeeded(), F.col("finish_time"))
    site_bounds = trace.groupBy("site").agg(
        F.min(built_at).alias("since"), F.max("finish_time").alias("until")
    )
    observation_periods = materialize(
        site_bounds.where(F.col("since") < F.col("until"))
    )

    day = F.col("report_date")
    time = F.greatest("time", "since")
    day_start = F.greatest(day.cast("timestamp_ntz"), "since")
    day_end = F.least(F.date_add(day, 1).cast("timestamp_ntz"), "until")
    remaining_seconds = exact_seconds(time, day_end)
    daily_deltas = (
        _changes(_build_host_timeline(trace, machine_events, is_baremetal))
        .join(observation_periods, "site")
        .where(time < F.col("until"))
        .withColumn("report_date", time.cast("date"))
        .groupBy("site", "report_date")
        .agg(
            *(F.sum(name).alias(name) for name in _HOUR_COLUMNS),
            *(
                F.sum(F.col(name) * remaining_seconds).alias(f"new_{name}")
                for name in _HOUR_COLUMNS
            ),
        )
    )

    # Partition size is bounded by the number of calendar days.
    site_window = Window.partitionBy("site").orderBy(day)
    preceding_days = site_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_hours(name: str) -> Column:
        carryover = zero_if_null(F.sum(name).over(preceding_days)) * exact_seconds(
            day_start, day_end
        )
        return seconds_to_hours(carryover + zero_if_null(f"new_{name}")).alias(name)

    site_days = observation_periods.withColumn(
        "report_date", F.explode(days_covered("since", "until"))
    )
    site_days = site_days.join(daily_deltas, ["site", "report_date"], "left")
    report = site_days.select("site", day, *map(compute_hours, _HOUR_COLUMNS))
    return report.withColumn(
        "utilization", F.try_divide("used_hours", "capacity_hours")
    )


def _build_host_timeline(
    trace: DataFrame, machine_events: DataFrame, is_baremetal: Column
) -> DataFrame:
    """Union each host's machine events with its `load` and `runs` deltas per timestamp."""

    def to_capacity_units(vcpu_col: str) -> Column:
        return (
            F.when(is_baremetal, 1)
            .otherwise(F.greatest(vcpu_col, F.lit(0)))
            .cast("decimal(19, 0)")
        )

    def build_delta(time_col: str, sign: int) -> Column:
        load = (to_capacity_units("vcpus") * sign).alias("load")
        return F.struct(F.col(time_col).alias("time"), load, F.lit(sign).alias("runs"))

    load_deltas = (
        build_schedule(trace)
        .where(F.col("state") == RUNNING)
        .select(
            *_MACHINE_KEYS,
            F.inline(
                F.array(build_delta("valid_from", 1), build_delta("valid_to", -1))
            ),
        )
        .where(all_not_null("time"))
        .groupBy(*_MACHINE_KEYS, "time")
        .agg(F.sum("load").alias("load"), F.sum("runs").alias("runs"))
    )
    host_events = machine_events.where(F.col("host") != "").select(
        *_MACHINE_KEYS,
        F.col("event_time").alias("time"),
        "event",
        F.when(F.col("event") != DELETE, to_capacity_units("vcpu_capability")).alias(
            "size"
        ),
    )
    return union_all([load_deltas, host_events], fill_missing=True)


def _changes(timeline: DataFrame) -> DataFrame:
    """Compute the per-row change in the host's accrual rate for each of the `_HOUR_COLUMNS`."""
    states = OrderedGroups.of(timeline, _MACHINE_KEYS, "time", "event").running(
        created=forward_fill(created_state_flag()),
        enabled=forward_fill(enabled_state_flag()),
        size=forward_fill("size"),
        load=running_sum("load"),
        runs=running_sum("runs"),
    )
    is_usable = (F.col("created") & F.col("enabled")).eqNullSafe(True)
    capacity = zero_if_null(F.when(is_usable, F.col("size")))
    used = F.least("load", capacity)
    is_idle = is_usable & (F.col("runs") == 0)
    rates = dict(
        zip(
            _HOUR_COLUMNS,
            (capacity, used, F.col("load") - used, is_idle.cast("int")),
            strict=True,
        )
    )
    lagged = states.previous(
        **{f"{name}_before": rate for name, rate in rates.items()}
    ).rows()
    deltas = (
        (rate - zero_if_null(f"{name}_before")).alias(name)
        for name, rate in rates.items()
    )
    return lagged.select("site", "time", *deltas)
