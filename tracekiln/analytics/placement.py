"""Reports that join instance and machine traces on the masked host. Both must use the same salt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.functions.times import seconds_to_hours, exact_seconds
from tracekiln.operators.asof import asof_join
from tracekiln.operators.dedupe import keep_first
from tracekiln.operators.intervals import count_concurrent_intervals
from tracekiln.operators.lifecycle import (
    CREATE,
    DELETE,
    created_state_flag,
    enabled_state_flag,
)
from tracekiln.operators.ordered import with_group_totals

_MACHINE_KEYS = ["host", "site"]


def with_host_state(instance_trace: DataFrame, machine_trace: DataFrame) -> DataFrame:
    """Enrich instance events with the hypervisor's state, rack and vCPUs as of the finish time."""
    state_columns = {
        "state_time": "event_time",
        "created": created_state_flag(),
        "enabled": enabled_state_flag(),
        "shown": F.when(F.col("event") != DELETE, F.struct("rack", "vcpu_capability")),
    }
    event_columns = ["instance_uuid", "event", "result", "finish_time", "host"]
    events = instance_trace.select("site", *event_columns)
    host_state = (
        F.when(~all_not_null("state_time"), "unknown")
        .when(~F.col("created"), "deleted")
        .when(F.col("enabled"), "enabled")
        .otherwise("disabled")
    )
    joined = asof_join(
        events,
        machine_trace,
        _MACHINE_KEYS,
        "finish_time",
        "event_time",
        "event",
        state_columns,
    )
    return joined.select(
        *event_columns, host_state.alias("host_state"), "shown.*", "state_time"
    )


def peak_allocation(lifetimes: DataFrame, machine_trace: DataFrame) -> DataFrame:
    """Compute each hypervisor's peak vCPU allocation and its overcommit ratio at that time."""
    has_duration = ~all_not_null("ended_at") | (F.col("ended_at") > F.col("started_at"))
    allocations = lifetimes.where(
        (F.col("host") != "") & (F.col("vcpus") > 0) & has_duration
    )
    concurrency = count_concurrent_intervals(
        allocations, _MACHINE_KEYS, "started_at", "ended_at", vcpus="vcpus"
    ).rows()
    peaks = keep_first(concurrency, _MACHINE_KEYS, -F.col("vcpus"), "time")

    state_columns = {
        "shown": F.when(F.col("event") != DELETE, F.struct("vcpu_capability"))
    }
    capacity = F.col("shown.vcpu_capability")
    return asof_join(
        peaks,
        machine_trace,
        _MACHINE_KEYS,
        "time",
        "event_time",
        "event",
        state_columns,
    ).select(
        *_MACHINE_KEYS,
        F.col("vcpus").alias("peak_vcpus"),
        F.col("time").alias("peak_time"),
        F.col("open").alias("peak_instances"),
        capacity,
        F.when(capacity > 0, F.col("vcpus") / capacity).alias("overcommit"),
    )


def node_type_usage(lifetimes: DataFrame, machine_trace: DataFrame) -> DataFrame:
    """Compute node counts and usage hours per site and bare-metal node type.

    Instances without an end time are counted up to the latest start or end time at their site.
    """
    latest_time = F.max(F.greatest("started_at", "ended_at"))
    runs = with_group_totals(lifetimes, ["site"], horizon=latest_time)
    concurrency = count_concurrent_intervals(
        runs, _MACHINE_KEYS, "started_at", F.coalesce("ended_at", "horizon")
    )
    duration = exact_seconds("time", "until")
    node_usage = (
        concurrency.following(until="time")
        .rows()
        .groupBy(*_MACHINE_KEYS)
        .agg(
            F.sum("started").alias("instances"),
            F.sum(duration * F.col("open")).alias("instance_seconds"),
            F.sum(F.when(F.col("open") > 0, duration)).alias("busy_seconds"),
        )
    )
    nodes = machine_trace.where(F.col("event") == CREATE)
    return (
        nodes.join(node_usage, _MACHINE_KEYS, "left")
        .groupBy("site", F.coalesce("node_type", F.lit("UNKNOWN")).alias("node_type"))
        .agg(
            F.count("*").alias("nodes"),
            F.count("instances").alias("used_nodes"),
            zero_if_null(F.sum("instances")).alias("instances"),
            seconds_to_hours(zero_if_null(F.sum("instance_seconds"))).alias(
                "instance_hours"
            ),
            seconds_to_hours(zero_if_null(F.sum("busy_seconds"))).alias("busy_hours"),
        )
    )
