"""Build hypervisor events from the compute node and service audit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import first_non_empty, all_not_null
from tracekiln.functions.racks import extract_rack
from tracekiln.operators.asof import asof_join
from tracekiln.operators.dedupe import keep_last
from tracekiln.operators.lifecycle import CREATE
from tracekiln.operators.ordered import OrderedGroups
from tracekiln.operators.runs import collapse_runs
from tracekiln.options import TraceOptions
from tracekiln.plans.machines import (
    EVENT_KEY,
    NODE_CAPACITIES,
    filter_compute_services,
    generate_hypervisor_candidates,
)
from tracekiln.sources import audit
from tracekiln.storage.workspace import materialize

LOGS = (audit.COMPUTE_NODES, audit.SERVICES)
HOST_KEY = ["host", "site"]


def node_states(nodes: DataFrame, options: TraceOptions) -> DataFrame:
    """Return compute node changes that have a hostname, using audit rather than payload time."""
    changed_at = F.col("audit_changed_at")
    nodes_with_host = nodes.withColumn(
        "host", first_non_empty("hypervisor_hostname", "host")
    )
    return nodes_with_host.where(all_not_null("host")).select(
        "audit_id",
        *HOST_KEY,
        extract_rack("host", options.rack_pattern, options.rack_group).alias("rack"),
        F.coalesce("created_at", changed_at).alias("created_at"),
        changed_at.alias("updated_at"),
        F.coalesce("deleted_at", F.when(audit.is_delete(), changed_at)).alias(
            "deleted_at"
        ),
        *NODE_CAPACITIES,
    )


def service_states(services: DataFrame) -> DataFrame:
    """Return compute service states, using the audit timestamp as `service_time`."""
    service_time = F.col("audit_changed_at").alias("service_time")
    compute_services = filter_compute_services(services).where(all_not_null("host"))
    return compute_services.select("audit_id", *HOST_KEY, service_time, "disabled")


def with_service_state(nodes: DataFrame, services: DataFrame) -> DataFrame:
    """As-of join node states to service states, adding `service_time` and `disabled`."""
    service_cols = {"service_time": "service_time", "disabled": "disabled"}
    return asof_join(
        nodes,
        services,
        HOST_KEY,
        "updated_at",
        "service_time",
        "audit_id",
        service_cols,
    )


def candidates(
    nodes: DataFrame, services: DataFrame, options: TraceOptions
) -> DataFrame:
    """Generate candidate events from node and service states."""
    build_candidates = (
        all_change_candidates if options.all_changes else published_candidates
    )
    return build_candidates(nodes, services)


def published_candidates(nodes: DataFrame, services: DataFrame) -> DataFrame:
    """Generate candidate events using the same rules as previously published traces.

    Events are deduplicated to the latest state, so a CREATE has the node's current capacities.
    A service state change is captured only if a node state is logged before the next such change.
    """
    order_cols = ("updated_at", "audit_id")
    candidate_events = generate_hypervisor_candidates(
        with_service_state(nodes, services), "site", *order_cols
    )
    return keep_last(candidate_events, [*EVENT_KEY, "site"], *order_cols).drop(
        *order_cols
    )


def all_change_candidates(nodes: DataFrame, services: DataFrame) -> DataFrame:
    """Generate candidates with every service state change and each host's initial capacities."""
    nodes = materialize(nodes.distinct())
    service_changes = keep_last(services, [*HOST_KEY, "service_time"], "audit_id")
    node_cols = {"node": F.struct("rack", *NODE_CAPACITIES)}
    enriched_changes = asof_join(
        service_changes,
        nodes,
        HOST_KEY,
        "service_time",
        "updated_at",
        "audit_id",
        node_cols,
        or_first=True,
    )
    matched_changes = enriched_changes.where(all_not_null("node")).select(
        *service_changes.columns, "node.*"
    )

    sort_key = F.struct("updated_at", "audit_id").alias("recency")
    states = nodes.unionByName(matched_changes, allowMissingColumns=True)
    first_props = F.min_by("properties", "recency")
    last_props = F.max_by("properties", "recency")
    return (
        generate_hypervisor_candidates(states, "site", sort_key)
        .groupBy(*EVENT_KEY, "site")
        .agg(
            F.when(F.col("event") == CREATE, first_props)
            .otherwise(last_props)
            .alias("properties")
        )
    )


def build_capacity_history(nodes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of hypervisor capacities from node states.

    Each interval runs from `valid_from` up to `valid_to`, which is null for the current record.
    """
    reports = nodes.select(
        *HOST_KEY,
        "updated_at",
        "audit_id",
        all_not_null("deleted_at").alias("removed"),
        *NODE_CAPACITIES,
    )
    deduped_reports = keep_last(reports, [*HOST_KEY, "updated_at"], "audit_id")
    ordered_reports = OrderedGroups.of(deduped_reports, HOST_KEY, "updated_at")
    runs = collapse_runs(ordered_reports, "updated_at", "removed", *NODE_CAPACITIES)
    return runs.where(~F.col("removed")).select(
        *HOST_KEY,
        F.col("updated_at").alias("valid_from"),
        F.col("run_next.updated_at").alias("valid_to"),
        *NODE_CAPACITIES,
        F.col("run_rows").alias("reports"),
    )
