"""Build bare-metal machine events from the node, enrolment and capability audit logs.

A node is enrolled for reservation, an enrolment has capability values, and each value references a
property name. The logs hold many versions of all four, and versions match regardless of timestamp.
To avoid join fan-out, each log is first aggregated to its first and last versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.formats import MachineLayout
from tracekiln.functions.columns import all_not_null
from tracekiln.operators.dedupe import keep_last, last_where
from tracekiln.operators.lifecycle import CREATE, UPDATE, switch_event
from tracekiln.operators.ordered import OrderedGroups
from tracekiln.operators.runs import collapse_runs
from tracekiln.plans.machines import EVENT_KEY, generate_candidates
from tracekiln.sources import audit
from tracekiln.storage.workspace import materialize

LOGS = (
    audit.BAREMETAL_NODES,
    audit.ENROLMENTS,
    audit.CAPABILITIES,
    audit.PROPERTY_NAMES,
)
_NODE = ["site", "node_uuid"]


def get_node_properties(
    nodes: DataFrame,
    enrolments: DataFrame,
    capabilities: DataFrame,
    names: DataFrame,
    layout: MachineLayout,
) -> DataFrame:
    """Return the latest property values, one row per node with any of the layout's properties.

    `created_at` comes from the first enrolment and `updated_at` from the last capability change.
    `first_property` and `first_value` describe the first capability assigned to the node.
    """
    node_keys = nodes.select("site", F.col("uuid").alias("node_uuid")).distinct()
    return _get_enrolment_properties(enrolments, capabilities, names, layout).join(
        node_keys, _NODE, "left_semi"
    )


def candidates(
    nodes: DataFrame,
    enrolments: DataFrame,
    capabilities: DataFrame,
    names: DataFrame,
    layout: MachineLayout,
    include_all_properties: bool = False,
) -> DataFrame:
    """Generate one CREATE and one UPDATE per node, plus a DISABLE or ENABLE per maintenance state.

    In published traces, ENABLE and DISABLE events contain only the node's first capability. With
    `include_all_properties` they contain all properties, like the other events; the UPDATE then
    becomes a no-op and is dropped downstream.
    """
    # Add a row with a null `switch` for each node, from which its CREATE and UPDATE are generated.
    maintenance_state = F.struct("audit_changed_at", "maintenance")
    states = nodes.select(
        "site",
        F.col("uuid").alias("node_uuid"),
        F.explode(F.array(maintenance_state, F.lit(None))).alias("switch"),
    ).distinct()
    # Materialize so the join shuffles this side, which allows a partition skewed by a flapping
    # node to be split.
    node_properties = materialize(
        _get_enrolment_properties(enrolments, capabilities, names, layout)
    )

    is_node_row = F.col("switch").isNull()
    candidate_events = generate_candidates(
        states.join(node_properties, _NODE).withColumnRenamed("node_uuid", "host"),
        (CREATE, F.when(is_node_row, F.col("created_at"))),
        (UPDATE, F.when(is_node_row, F.col("updated_at"))),
        (switch_event("switch.maintenance"), "switch.audit_changed_at"),
    )
    property_cols = (
        F.when(is_node_row | F.lit(include_all_properties), F.col(column))
        .when(F.col("first_property") == key, F.col("first_value"))
        .alias(column)
        for key, column in zip(layout.keys, layout.columns, strict=True)
    )
    return candidate_events.select(
        "site", *EVENT_KEY, F.struct(*property_cols).alias("properties")
    )


def last_property_values(
    layout: MachineLayout, value_col: str, *order_cols: str
) -> list[Column]:
    """Return aggregates that pivot the latest `value_col` of each layout property into a column."""
    return [
        last_where(F.col("property_name") == key, value_col, *order_cols).alias(column)
        for key, column in zip(layout.keys, layout.columns, strict=True)
    ]


def build_property_history(capabilities: DataFrame, names: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of enrolment properties, with each interval's end reason."""
    name_versions = names.select(
        "site", F.col("id").alias("property_id"), "property_name", "audit_id"
    )
    latest_names = keep_last(name_versions, ["site", "property_id"], "audit_id").drop(
        "audit_id"
    )
    named_capabilities = capabilities.where(all_not_null("computehost_id")).join(
        materialize(latest_names.where(all_not_null("property_name"))),
        ["site", "property_id"],
    )

    keys = ["site", "computehost_id", "property_name"]
    changes = named_capabilities.select(
        *keys,
        F.col("audit_changed_at").alias("valid_from"),
        "audit_id",
        audit.is_delete().alias("deleted"),
        "capability_value",
    )
    deduped_changes = keep_last(changes, [*keys, "valid_from"], "audit_id")
    ordered_changes = OrderedGroups.of(deduped_changes, keys, "valid_from")
    runs = collapse_runs(ordered_changes, "valid_from", "deleted", "capability_value")
    next_is_delete = F.col("run_next.deleted")
    return runs.where(~F.col("deleted")).select(
        *keys,
        "valid_from",
        F.col("run_next.valid_from").alias("valid_to"),
        "capability_value",
        F.when(next_is_delete, "delete")
        .when(~next_is_delete, "change")
        .alias("ended_by"),
    )


def _get_enrolment_properties(
    enrolments: DataFrame,
    capabilities: DataFrame,
    names: DataFrame,
    layout: MachineLayout,
) -> DataFrame:
    """Return the rows for `get_node_properties`, including enrolments with no matching node."""
    property_lookup = materialize(
        names.where(F.col("property_name").isin(*layout.keys))
        .groupBy("site", F.col("id").alias("property_id"), "property_name")
        .agg(F.min("audit_id").alias("name_first"))
    )
    enrolment_summary = enrolments.groupBy(
        "site",
        F.col("id").alias("computehost_id"),
        F.col("hypervisor_hostname").alias("node_uuid"),
    ).agg(
        F.min("audit_id").alias("enrolment_first"),
        F.max("audit_id").alias("enrolment_last"),
        F.min_by("created_at", "audit_id").alias("created_at"),
    )
    layout_capabilities = capabilities.join(property_lookup, ["site", "property_id"])
    capability_summary = layout_capabilities.groupBy(
        "computehost_id", *property_lookup.columns
    ).agg(
        F.min("audit_id").alias("value_first"),
        F.max("audit_id").alias("value_last"),
        F.min_by("capability_value", "audit_id").alias("first_value"),
        F.max_by("capability_value", "audit_id").alias("last_value"),
        F.max("audit_changed_at").alias("updated_at"),
    )

    node_capabilities = capability_summary.join(
        enrolment_summary, ["site", "computehost_id"]
    )
    first_seen_order = F.struct("enrolment_first", "value_first", "name_first")
    return node_capabilities.groupBy(*_NODE).agg(
        F.min_by("created_at", first_seen_order).alias("created_at"),
        F.max("updated_at").alias("updated_at"),
        *last_property_values(layout, "last_value", "enrolment_last", "value_last"),
        F.min_by("property_name", first_seen_order).alias("first_property"),
        F.min_by("first_value", first_seen_order).alias("first_value"),
    )
