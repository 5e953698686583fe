"""Request analytics on the live tables: latency, failures, migrations and slow hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.functions.times import seconds_between
from tracekiln.operators import quantiles
from tracekiln.operators.dedupe import first_where
from tracekiln.operators.joins import salted_join
from tracekiln.operators.ordered import OrderedGroups, count_before, last_before
from tracekiln.operators.runs import collapse_runs
from tracekiln.storage.workspace import materialize
from tracekiln.vocabulary import failed, succeeded

_ACTION_KEYS = ["action_id", "cell"]
_INSTANCE_KEYS = ["instance_uuid", "cell"]


def latency(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the wait time, run time, outcome and slowest event of each action."""
    start = F.col("start_time")
    finish = F.col("finish_time")
    event_stats = events.groupBy(*_ACTION_KEYS).agg(
        F.count("*").alias("events"),
        F.bool_or(failed()).alias("failed"),
        F.bool_or(finish.isNull()).alias("unfinished"),
        F.min(start).alias("first_start"),
        F.max(finish).alias("last_finish"),
        first_where(all_not_null(start, finish), "event", start - finish, "id").alias(
            "slowest_event"
        ),
    )
    outcome = (
        F.when(~all_not_null("events"), "no_events")
        .when(F.col("failed"), "error")
        .when(F.col("unfinished"), "unfinished")
        .otherwise("ok")
    )
    return (
        actions.withColumnRenamed("id", "action_id")
        .join(event_stats, _ACTION_KEYS, "left")
        .select(
            "cell",
            "action_id",
            "instance_uuid",
            "action",
            zero_if_null("events").alias("events"),
            outcome.alias("outcome"),
            seconds_between("created_at", "first_start").alias("wait_sec"),
            seconds_between("first_start", "last_finish").alias("run_sec"),
            "slowest_event",
        )
    )


def failure_streaks(
    actions: DataFrame, events: DataFrame, min_failures: int = 2
) -> DataFrame:
    """Find streaks of consecutive failed actions per instance, with the next action's time."""
    outcomes = events.groupBy(*_ACTION_KEYS).agg(
        (F.count_if(failed()) > 0).alias("failed")
    )
    requests = actions.withColumnRenamed("id", "action_id")
    joined = requests.where(all_not_null("instance_uuid", "created_at")).join(
        outcomes, _ACTION_KEYS
    )
    ordered = OrderedGroups.of(joined, _INSTANCE_KEYS, "created_at", "action_id")
    streaks = collapse_runs(ordered, "created_at", "failed")
    return streaks.where(F.col("failed") & (F.col("run_rows") >= min_failures)).select(
        "cell",
        "instance_uuid",
        F.col("action_id").alias("first_action_id"),
        F.col("created_at").alias("started_at"),
        F.col("run_last").alias("last_failed_at"),
        F.col("run_rows").alias("failures"),
        F.col("run_next.created_at").alias("recovered_at"),
        seconds_between("created_at", "run_next.created_at").alias("recovery_sec"),
    )


def migrations(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Detect migrations as host changes between an instance's consecutive successful events."""
    successes = events.where(
        succeeded() & (F.col("host") != "") & all_not_null("finish_time")
    )
    requests = actions.where(all_not_null("instance_uuid")).withColumnRenamed(
        "id", "action_id"
    )
    ordered = OrderedGroups.of(
        successes.join(requests, _ACTION_KEYS), _INSTANCE_KEYS, "finish_time", "id"
    )
    # The initial placement is not a migration, but is needed to measure time on the first host.
    placements = ordered.previous(from_host="host").where(
        ~F.col("host").eqNullSafe(F.col("from_host"))
    )
    return (
        placements.running(
            move_no=count_before(), stayed_since=last_before("finish_time")
        )
        .where(all_not_null("from_host"))
        .rows()
        .select(
            "cell",
            "instance_uuid",
            "move_no",
            F.col("id").alias("event_id"),
            "action",
            F.col("finish_time").alias("moved_at"),
            "from_host",
            F.col("host").alias("to_host"),
            seconds_between("stayed_since", "finish_time").alias("stay_sec"),
        )
    )


def slow_hosts(
    events: DataFrame, slowdown_threshold: float = 2, min_events: int = 5
) -> DataFrame:
    """Compute each host's median ratio of event duration to the median for that event type."""
    duration = seconds_between("start_time", "finish_time").alias("duration")
    has_duration = F.col("finish_time") > F.col("start_time")
    valid_events = events.where(
        succeeded() & all_not_null("event") & (F.col("host") != "") & has_duration
    )
    durations = materialize(valid_events.select("id", "event", "host", duration))
    baselines = (
        quantiles.compute_value_ranks(durations, ["event"], "duration")
        .groupBy("event")
        .agg(quantiles.median().alias("typical"))
    )
    with_baseline = salted_join(durations, baselines, ["event"], spread="id")
    host_stats = (
        quantiles.compute_value_ranks(
            with_baseline, ["host"], F.col("duration") / F.col("typical")
        )
        .groupBy("host")
        .agg(F.sum("count").alias("events"), quantiles.median().alias("slowdown"))
    )
    is_slow = (F.col("events") >= min_events) & (
        F.round("slowdown", 6) > slowdown_threshold
    )
    return host_stats.withColumn("is_slow", is_slow)
