"""Change detection that separates heartbeat-only hosts from hosts whose lifecycle may change.

A host is `settled` if its latest node state reflects its latest service state and neither predates
a CREATE or DELETE of the host. Later rows that repeat those states can then only produce candidate
events that the lifecycle logic discards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.operators.dedupe import last_where
from tracekiln.operators.joins import union_all
from tracekiln.operators.lifecycle import UPDATE, created_state_flag, enabled_state_flag
from tracekiln.plans.hypervisors import HOST_KEY
from tracekiln.plans.machines import NODE_CAPACITIES


def reports(nodes_df: DataFrame, services_df: DataFrame) -> DataFrame:
    """Union node and service states into rows with a `time` and either `node` or `disabled`."""
    node = F.struct("created_at", "deleted_at", *NODE_CAPACITIES).alias("node")
    return nodes_df.select(
        *HOST_KEY, "audit_id", F.col("updated_at").alias("time"), node
    ).unionByName(
        services_df.withColumnRenamed("service_time", "time"), allowMissingColumns=True
    )


def latest_states(reports_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return each host's latest reported `time`, `node` and `disabled`, with a `settled` flag."""

    def max_event_time(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("event_time")))

    def last_non_null(name: str) -> Column:
        return last_where(all_not_null(name), name, "time", "audit_id")

    last_create_or_delete_at = max_event_time(all_not_null(created_state_flag()))
    is_status_event = all_not_null(enabled_state_flag())
    is_status_current = (
        max_event_time(is_status_event) >= last_create_or_delete_at
    ) & (
        last_where(is_status_event, enabled_state_flag(), "event_time")
        != last_non_null("disabled")
    )
    is_settled = (
        max_event_time(F.col("event") == UPDATE) >= last_create_or_delete_at
    ) & (last_non_null("disabled").isNull() | is_status_current)
    by_host = union_all([reports_df, candidates_df], fill_missing=True).groupBy(
        *HOST_KEY
    )
    return by_host.agg(
        F.max("time").alias("time"),
        last_non_null("node").alias("node"),
        last_non_null("disabled").alias("disabled"),
        is_settled.alias("settled"),
    )


def find_changed_hosts(reports_df: DataFrame, latest_states_df: DataFrame) -> DataFrame:
    """Return hosts with any report that is not a heartbeat (a later repeat of a settled state)."""
    incoming_df = reports_df.groupBy(*HOST_KEY, "node", "disabled").agg(
        F.min("time").alias("time")
    )
    previous_df = latest_states_df.select(
        *HOST_KEY, F.struct("time", "node", "disabled", "settled").alias("known")
    )
    is_unchanged = F.coalesce(
        *(F.col(name) == F.col(f"known.{name}") for name in ("node", "disabled"))
    )
    is_heartbeat = (
        F.col("known.settled") & (F.col("time") > F.col("known.time")) & is_unchanged
    )
    return (
        incoming_df.join(previous_df, HOST_KEY, "left")
        .where(~is_heartbeat.eqNullSafe(True))
        .select(*HOST_KEY)
        .distinct()
    )
