"""Workload replay schedules and machine outage impact, derived from an instance trace."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.analytics.events import lifetimes
from tracekiln.functions.columns import first_non_empty, zero_if_null, all_not_null
from tracekiln.functions.times import seconds_to_hours, exact_seconds, timestamp_literal
from tracekiln.operators.asof import asof_join
from tracekiln.operators.dedupe import last_where
from tracekiln.operators.joins import union_all
from tracekiln.operators.lifecycle import DELETE, DISABLE, ENABLE
from tracekiln.operators.ordered import OrderedGroups, forward_fill
from tracekiln.operators.overlaps import point_in_interval_join
from tracekiln.storage.workspace import materialize, materialize_all
from tracekiln.vocabulary import (
    MIGRATION_EVENTS,
    POWER_OFF,
    POWER_ON,
    failed,
    succeeded,
)

RUNNING, STOPPED = "running", "stopped"

_INSTANCE = ["instance_uuid", "site"]
_MACHINE = ["host", "site"]
_OUTAGE_KEYS = ["site", "host", "started_at", "ended_at"]


def build_schedule(trace: DataFrame) -> DataFrame:
    """Build each instance's running and stopped intervals per host from a materialized trace.

    The intervals cover the instance's lifetime without gaps. Each spans [`valid_from`, `valid_to`),
    with a null `valid_to` if still open. Events with the same timestamp collapse to the final state.
    """
    event, time = F.col("event"), F.col("valid_from")
    state = F.when(event == POWER_ON, RUNNING).when(event == POWER_OFF, STOPPED)
    is_migration = event.isin(*MIGRATION_EVENTS) & (F.col("host") != "")
    state_updates = (
        trace.where(succeeded() & (all_not_null(state) | is_migration))
        .groupBy(*_INSTANCE, F.col("finish_time").alias("valid_from"))
        .agg(
            last_where(all_not_null(state), state, "event").alias("state"),
            last_where(is_migration, "host", "event", "host").alias("host"),
        )
    )
    initial_states = lifetimes(trace).select(
        *_INSTANCE,
        F.col("started_at").alias("valid_from"),
        F.lit(RUNNING).alias("state"),
        "host",
        F.struct("ended_at", "project_id", "vcpus", "memory_mb").alias("life"),
    )

    # The initial state sorts last on timestamp ties, so it overrides updates at or before the start.
    timeline = union_all([state_updates, initial_states], fill_missing=True)
    state_and_host = F.struct("state", "host")
    intervals = (
        OrderedGroups.of(
            timeline.withColumn("starts", all_not_null("life")),
            _INSTANCE,
            time,
            "starts",
        )
        .running(**{name: forward_fill(name) for name in ("life", "state", "host")})
        .where(
            all_not_null("life") & ~(time >= F.col("life.ended_at")).eqNullSafe(True)
        )
        .previous(before=state_and_host)
        .where(~state_and_host.eqNullSafe(F.col("before")))
        .following(until=time)
    )
    return intervals.rows().select(
        "site",
        "instance_uuid",
        time,
        F.coalesce("until", "life.ended_at").alias("valid_to"),
        "state",
        "host",
        "life.project_id",
        "life.vcpus",
        "life.memory_mb",
    )


def outage_impact(trace: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Summarize the failed events and running workload on the host during each outage.

    An outage lasts from a DISABLE until the host's next ENABLE or DELETE. Workload is counted only
    up to the site's latest finish time in the materialized instance `trace`.
    """
    status_changes = machine_events.where(F.col("event").isin(DISABLE, ENABLE, DELETE))
    ordered = OrderedGroups.of(status_changes, _MACHINE, "event_time", "event")
    disabled = (
        ordered.following(ended_at="event_time").where(F.col("event") == DISABLE).rows()
    )
    outages, runs = materialize_all(
        [
            disabled.withColumnRenamed("event_time", "started_at").select(
                *_OUTAGE_KEYS
            ),
            _runs(trace),
        ]
    )

    # A host's outages do not overlap, so each failure or run start matches at most one.
    failures = trace.where(failed()).select(
        *_MACHINE, F.col("finish_time").alias("time")
    )
    point_events = union_all(
        [failures, runs.withColumn("time", runs.valid_from)], fill_missing=True
    )
    outage_cols = {"outage": F.struct("started_at", "ended_at")}
    events_in_outage = (
        asof_join(
            point_events,
            outages,
            _MACHINE,
            "time",
            "started_at",
            "started_at",
            outage_cols,
        )
        .select("*", "outage.*")
        .where(
            all_not_null("started_at")
            & (F.col("time") < _coalesce_max_timestamp("ended_at"))
        )
    )
    interrupted = point_in_interval_join(
        runs, outages, _MACHINE, "valid_from", "valid_to", "started_at"
    )
    start = F.col("started_at")
    interrupted = interrupted.where(
        (start > F.col("valid_from")) & (start < _coalesce_max_timestamp("ended_at"))
    )

    is_run = all_not_null("valid_from")
    overlap = exact_seconds(
        F.greatest("valid_from", start), F.least("valid_to", "ended_at")
    )
    return (
        union_all([outages, events_in_outage, interrupted], fill_missing=True)
        .groupBy(*_OUTAGE_KEYS)
        .agg(
            F.count_if(all_not_null("time") & ~is_run).alias("errors"),
            F.count_distinct(first_non_empty("instance_uuid")).alias("instances"),
            F.count_distinct(first_non_empty("project_id")).alias("projects"),
            seconds_to_hours(zero_if_null(F.sum(F.when(is_run, overlap)))).alias(
                "instance_hours"
            ),
        )
    )


def _runs(trace: DataFrame) -> DataFrame:
    """Return the running intervals, clipped to each site's latest finish time."""
    cutoffs = trace.groupBy("site").agg(F.max("finish_time").alias("horizon"))
    running = (
        build_schedule(trace)
        .where(F.col("state") == RUNNING)
        .join(materialize(cutoffs), "site")
    )
    clipped = running.withColumn("valid_to", F.least("valid_to", "horizon"))
    non_empty = clipped.where(F.col("valid_from") < F.col("valid_to"))
    return non_empty.select(
        *_MACHINE, "instance_uuid", "project_id", "valid_from", "valid_to"
    )


def _coalesce_max_timestamp(time_col: str) -> Column:
    return F.coalesce(time_col, timestamp_literal(datetime.max))
