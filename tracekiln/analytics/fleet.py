"""Fleet analytics for machine traces: capacity, availability and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.functions.times import exact_seconds
from tracekiln.operators.intervals import with_session_start
from tracekiln.operators.lifecycle import (
    DELETE,
    DISABLE,
    created_state_flag,
    enabled_state_flag,
)
from tracekiln.operators.ordered import (
    OrderedGroups,
    forward_fill,
    running_sum,
    with_group_totals,
)
from tracekiln.storage.workspace import materialize


def daily_capacity(trace: DataFrame) -> DataFrame:
    """Compute end-of-day installed and usable capacity from a single hypervisor trace."""
    capacity = F.struct("vcpu_capability", "memory_capability_mb")
    states = _with_state(
        trace, ["host"], size=F.when(F.col("event") != DELETE, capacity)
    )
    is_installed = F.col("created")
    is_usable = F.col("created") & F.col("enabled")
    metrics = {
        "installed_hosts": F.when(is_installed, 1),
        "usable_hosts": F.when(is_usable, 1),
        "installed_vcpus": F.when(is_installed, F.col("size.vcpu_capability")),
        "usable_vcpus": F.when(is_usable, F.col("size.vcpu_capability")),
        "usable_memory_mb": F.when(is_usable, F.col("size.memory_capability_mb")),
    }

    # Sum per-event capacity deltas to avoid generating a row per host per day.
    daily_deltas = (
        states.previous(
            **{f"{name}_before": metric for name, metric in metrics.items()}
        )
        .rows()
        .groupBy(F.col("event_time").cast("date").alias("day"))
        .agg(
            *(
                F.sum(zero_if_null(metric) - zero_if_null(f"{name}_before")).alias(name)
                for name, metric in metrics.items()
            )
        )
    )
    running_totals = (
        OrderedGroups.of(daily_deltas, [], "day")
        .running(**{name: running_sum(name) for name in metrics})
        .following(next_day="day")
    )
    date_range = F.sequence("day", F.coalesce(F.date_sub("next_day", 1), "day"))
    return running_totals.rows().select(
        F.explode(date_range).alias("report_date"), *metrics
    )


def availability(trace: DataFrame) -> DataFrame:
    """Compute uptime, downtime and outage counts for every machine that was ever enabled.

    Each machine is measured from its first ENABLE to its site's last event, except while deleted.
    """
    machine_keys = ["host", "site"]
    intervals = _with_state(trace, machine_keys).following(until="event_time").rows()
    is_up = F.when(F.col("created"), F.col("enabled"))
    duration = exact_seconds("event_time", "until")
    machine_stats = intervals.groupBy(*machine_keys).agg(
        F.bool_or("enabled").alias("ever_enabled"),
        F.sum(F.when(is_up, duration)).alias("up"),
        F.sum(F.when(~is_up, duration)).alias("down"),
        F.count_if((F.col("event") == DISABLE) & F.col("created")).alias("outages"),
        F.max("event_time").alias("last_event"),
        F.bool_or(F.when(~all_not_null("until"), is_up)).alias("ends_up"),
    )

    stats_with_horizon = with_group_totals(
        machine_stats, ["site"], horizon=F.max("last_event")
    )
    tail_duration = exact_seconds("last_event", "horizon")
    uptime = (
        zero_if_null("up") + zero_if_null(F.when(F.col("ends_up"), tail_duration))
    ).cast("double")
    downtime = (
        zero_if_null("down") + zero_if_null(F.when(~F.col("ends_up"), tail_duration))
    ).cast("double")
    return stats_with_horizon.where("ever_enabled").select(
        "site",
        "host",
        uptime.alias("up_sec"),
        downtime.alias("down_sec"),
        F.try_divide(uptime, uptime + downtime).alias("availability"),
        "outages",
        F.try_divide(downtime, F.col("outages")).alias("mean_down_sec"),
    )


def rack_outages(trace: DataFrame, gap_seconds: int = 15 * 60) -> DataFrame:
    """Sessionise DISABLE events per rack and return the incidents affecting multiple hosts."""
    events = materialize(
        trace.where(all_not_null("rack")).select("rack", "host", "event_time", "event")
    )
    disable_events = events.where(F.col("event") == DISABLE)
    incidents = (
        with_session_start(
            disable_events, ["rack"], "event_time", "event_time", gap_seconds
        )
        .groupBy("rack", F.col("session_start").alias("started_at"))
        .agg(
            F.max("event_time").alias("last_disabled_at"),
            F.count_distinct("host").alias("hosts"),
            F.count("*").alias("disables"),
        )
        .where(F.col("hosts") > 1)
    )
    # A rack has at most one incident per gap interval, so join skew is bounded by the time range.
    rack_sizes = events.groupBy("rack").agg(
        F.count_distinct("host").alias("rack_hosts")
    )
    share = (F.col("hosts") / F.col("rack_hosts")).alias("rack_share")
    return incidents.join(rack_sizes, "rack").select(*incidents.columns, share)


def _with_state(
    trace: DataFrame, machine_keys: list[str], **extra_columns: Column
) -> OrderedGroups:
    """Add the forward-filled `created` and `enabled` state after each event; null until set."""
    state_columns = {
        "created": created_state_flag(),
        "enabled": enabled_state_flag(),
        **extra_columns,
    }
    ordered = OrderedGroups.of(trace, machine_keys, "event_time", "event")
    return ordered.running(
        **{name: forward_fill(column) for name, column in state_columns.items()}
    )
