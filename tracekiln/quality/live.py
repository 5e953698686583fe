"""Data quality checks for the live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.functions.times import UNIX_EPOCH, add_seconds, timestamp_literal
from tracekiln.operators.changes import diff_by_key
from tracekiln.operators.joins import salted_join
from tracekiln.operators.ordered import OrderedGroups, max_before
from tracekiln.plans.inventory import STATE_FIELDS
from tracekiln.sources.cells import CellTables

_SCATTER_SECONDS = 10_000_000


def reconcile(replayed: DataFrame, live: DataFrame) -> DataFrame:
    """Return the instances and fields that differ between a site's replayed log and live table."""
    fields = sorted(STATE_FIELDS)
    diff = diff_by_key(
        replayed.select("instance_uuid", *fields),
        live.select(F.col("uuid").alias("instance_uuid"), *fields),
        ["instance_uuid"],
    )
    audit_state = F.col("old")
    live_state = F.col("new")
    status = F.when(live_state.isNull(), "only_audit").when(
        audit_state.isNull(), "only_live"
    )
    mismatches = (
        F.when(~audit_state[name].eqNullSafe(live_state[name]), name) for name in fields
    )
    return diff.select(
        "instance_uuid",
        status.otherwise("differs").alias("status"),
        F.when(
            all_not_null(audit_state, live_state), F.concat_ws(",", *mismatches)
        ).alias("fields"),
    )


def find_event_anomalies(tables: CellTables) -> DataFrame:
    """Return one row per event and violated timestamp rule, for known instances only."""
    actions = tables.actions.where(all_not_null("instance_uuid")).select(
        "cell", F.col("id").alias("action_id"), "instance_uuid", "created_at"
    )
    instances = tables.instances.select(
        "cell", F.col("uuid").alias("instance_uuid"), "deleted_at"
    )
    instance_actions = salted_join(
        actions, instances, ["instance_uuid", "cell"], spread="action_id"
    )
    events = tables.action_events.join(instance_actions, ["action_id", "cell"])

    # Events with a null start are excluded from overlaps and get a hashed sort key to avoid skew.
    start = F.col("start_time")
    finish = F.col("finish_time")
    hashed_time = add_seconds(
        timestamp_literal(UNIX_EPOCH), F.xxhash64("id") % _SCATTER_SECONDS
    )
    with_sort_key = events.withColumn("place", F.coalesce(start, hashed_time))
    timeline = OrderedGroups.by_instant(
        with_sort_key, ["instance_uuid", "cell"], "place"
    ).running(
        busy_until=max_before(F.when(all_not_null(start), finish)), skip_ties=True
    )

    rules = {
        "no_start": start.isNull(),
        "unfinished": finish.isNull(),
        "negative_duration": finish < start,
        "before_action": start < F.col("created_at"),
        "after_delete": start > F.col("deleted_at"),
        "overlap": F.col("busy_until") > start,
    }
    violation = F.explode(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return (
        timeline.rows()
        .select(
            "cell",
            F.col("id").alias("event_id"),
            violation.alias("rule_name"),
            "instance_uuid",
        )
        .where(all_not_null("rule_name"))
    )
