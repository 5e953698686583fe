"""Build the instance trace: one anonymised row per finished instance action event.

The source can be audit logs, live tables or saved API responses. Instances are masked before
they are joined to events, so each is hashed once rather than once per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.formats import INSTANCE_COLUMNS, SIZE
from tracekiln.functions.columns import first_non_empty, all_not_null
from tracekiln.functions.masking import Masker, mask_fields, mask_column
from tracekiln.functions.times import (
    naive_timestamp,
    seconds_between,
    timestamp_literal,
)
from tracekiln.operators.asof import asof_join
from tracekiln.operators.dedupe import keep_first, keep_last
from tracekiln.operators.joins import salted_join, union_all
from tracekiln.options import BAREMETAL, Sites, TraceOptions, sites_of_type
from tracekiln.sources import audit
from tracekiln.sources.cells import CellTables
from tracekiln.storage.workspace import materialize
from tracekiln.vocabulary import ADMIN

STEP = ("event", "start_time", "finish_time", "result", "host")
_IDENTIFIERS = ("instance_uuid", "instance_name", "user_id", "project_id")

_INSTANCES = audit.INSTANCES.only(
    "uuid", "hostname", "user_id", "project_id", "host", "node", *SIZE
)
# Input logs for `build_audit_trace` and `build_point_in_time_trace`, in argument order.
TRACE_LOGS = (
    _INSTANCES.of_changes("INSERT"),
    audit.ACTIONS.only("id", "instance_uuid", "created_at").of_changes("INSERT"),
    audit.EVENTS.only("action_id", *STEP).of_changes("INSERT"),
)
POINT_IN_TIME_LOGS = (
    _INSTANCES,
    audit.ACTIONS.only("id", "instance_uuid"),
    audit.EVENTS.only("id", "action_id", *STEP),
)


def build_audit_trace(
    instances: DataFrame,
    actions: DataFrame,
    events: DataFrame,
    sites: Sites,
    options: TraceOptions,
) -> DataFrame:
    """Build each site's trace, including a `site` column, from the audit logs' INSERT rows."""
    return to_trace(
        join_events_to_instances(instances, actions, events, sites, options),
        options,
        "site",
    )


def join_events_to_instances(
    instances: DataFrame,
    actions: DataFrame,
    events: DataFrame,
    sites: Sites,
    options: TraceOptions,
) -> DataFrame:
    """Left join inserted events to masked instances through their actions."""
    instance_lookup = build_action_instance_lookup(instances, actions, sites, options)
    event_inserts = audit.filter_inserts(events).select("site", "action_id", *STEP)
    # Events with a null `action_id` bypass the join, where they would skew a single partition.
    joined_events = event_inserts.where(all_not_null("action_id")).join(
        instance_lookup, ["action_id", "site"], "left"
    )
    return joined_events.unionByName(
        event_inserts.where(~all_not_null("action_id")), allowMissingColumns=True
    )


def build_action_instance_lookup(
    instances: DataFrame, actions: DataFrame, sites: Sites, options: TraceOptions
) -> DataFrame:
    """Map each site and `action_id` to its masked instance, using both logs' first INSERTs."""
    action_keys = materialize(get_first_action_inserts(actions, options))
    return join_actions_to_instances(
        action_keys,
        get_first_instance_inserts(instances, sites, options.masker),
        "site",
    )


def get_first_instance_inserts(
    instances: DataFrame, sites: Sites, masker: Masker, *extra_cols: str
) -> DataFrame:
    """Return the first non-admin INSERT per site and `uuid`, with identifiers masked."""
    inserts = exclude_owner(audit.filter_inserts(instances), keep_unknown=True)
    first_inserts = keep_first(
        inserts.where(all_not_null("uuid")), ["uuid", "site"], "audit_id"
    )
    return _select_masked_instances(
        first_inserts, masker, "site", *extra_cols, on_metal=is_baremetal(sites)
    )


def get_first_action_inserts(
    actions: DataFrame, options: TraceOptions, *extra_cols: str
) -> DataFrame:
    """Return the instance `uuid` from the first INSERT in the period, per site and `action_id`."""
    inserts = filter_to_period(audit.filter_inserts(actions), options).where(
        all_not_null("id")
    )
    action_keys = _select_action_keys(inserts, "site", "audit_id")
    first_inserts = keep_first(action_keys, ["action_id", "site"], "audit_id")
    return first_inserts.select("site", "action_id", "uuid", *extra_cols)


def join_actions_to_instances(
    actions: DataFrame, instances: DataFrame, scope: str
) -> DataFrame:
    """Join actions to their masked instances.

    The join is salted because one automated instance can account for a large share of all actions.
    """
    valid_actions = actions.where(all_not_null(scope, "action_id", "uuid"))
    return salted_join(
        valid_actions, instances, ["uuid", scope], spread="action_id"
    ).drop("uuid")


def to_trace(
    events: DataFrame, options: TraceOptions, *leading_cols: str | Column
) -> DataFrame:
    """Select `leading_cols` and the trace columns for finished events with a matching instance."""
    return select_trace_columns(events, options, *leading_cols).where(is_emitted())


def select_trace_columns(
    events: DataFrame, options: TraceOptions, *leading_cols: str | Column
) -> DataFrame:
    """Select `leading_cols` and the trace columns for all events, without filtering."""
    epoch = timestamp_literal(options.epoch)
    derived_cols = {
        "start_sec": seconds_between(epoch, "start_time"),
        "finish_sec": seconds_between(epoch, "finish_time"),
        "event_duration": seconds_between("start_time", "finish_time"),
        "host": mask_column(
            first_non_empty("machine", "host", "instance_host"), options.masker
        ),
    }
    return events.withColumns(derived_cols).select(*leading_cols, *INSTANCE_COLUMNS)


def is_emitted() -> Column:
    """Return the trace's filter condition: the event has a matching instance and has finished."""
    return all_not_null("instance_uuid", "finish_time")


def event_outcome_conditions() -> dict[str, Column]:
    """Map each inserted-event outcome to a condition on the output of `select_trace_columns`."""
    return {
        "inserted": F.lit(True),
        "matched": all_not_null("instance_uuid"),
        "emitted": is_emitted(),
        "skipped": all_not_null("instance_uuid") & ~all_not_null("finish_time"),
        "no_start": is_emitted() & ~all_not_null("start_time"),
        "no_host": is_emitted() & (F.col("host") == ""),
    }


def count_events(events: DataFrame) -> DataFrame:
    """Count events per site for each outcome in `event_outcome_conditions`."""
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in event_outcome_conditions().items()
    )
    return events.groupBy("site").agg(*counts)


def cell_trace(tables: CellTables, options: TraceOptions) -> DataFrame:
    """Build one trace from the live tables of all cells, using each instance's latest host."""
    instances = exclude_owner(tables.instances, keep_unknown=False)
    actions = _select_action_keys(filter_to_period(tables.actions, options), "cell")
    instance_lookup = join_actions_to_instances(
        actions, _select_masked_instances(instances, options.masker, "cell"), "cell"
    )
    events = tables.action_events.withColumn("host", _null_string()).select(
        "cell", "action_id", *STEP
    )
    return to_trace(events.join(instance_lookup, ["action_id", "cell"]), options)


def build_api_trace(
    servers: DataFrame, action_details: DataFrame, options: TraceOptions
) -> DataFrame:
    """Build a trace from saved API responses, without owner or time filters or deduplication."""
    instances = servers.select(
        F.col("id").alias("uuid"),
        F.col("name").alias("hostname"),
        "user_id",
        "project_id",
        F.col("hypervisor_hostname").alias("host"),
        F.col("flavor.ram").alias("memory_mb"),
        F.col("flavor.disk").alias("root_gb"),
        "flavor.vcpus",
    )
    actions = action_details.select(
        F.col("instance_uuid").alias("uuid"), "request_id", "events"
    )
    joined_actions = salted_join(
        actions,
        _select_masked_instances(instances, options.masker),
        ["uuid"],
        spread="request_id",
    )
    events = joined_actions.select("*", F.inline("events")).withColumns(
        {
            "start_time": naive_timestamp("start_time"),
            "finish_time": naive_timestamp("finish_time"),
            "host": _null_string(),
        }
    )
    return to_trace(events, options)


def build_point_in_time_trace(
    instances: DataFrame,
    actions: DataFrame,
    events: DataFrame,
    sites: Sites,
    options: TraceOptions,
) -> DataFrame:
    """Build a trace, including `site` and `event_id`, from both INSERT and UPDATE audit rows.

    Events are deduplicated to their latest version to capture late-arriving finish times. Each is
    joined to its instance as of the finish time, or to the first version if the event predates it.
    """
    order_cols = ("audit_changed_at", "audit_id")
    instances, actions, events = (
        audit.exclude_deletes(log).where(all_not_null("site", key))
        for log, key in ((instances, "uuid"), (actions, "id"), (events, "id"))
    )
    finished_events = keep_last(events, ["id", "site"], *order_cols).where(
        all_not_null("action_id", "finish_time")
    )
    action_keys = keep_last(
        _select_action_keys(actions, "site", *order_cols),
        ["action_id", "site"],
        *order_cols,
    )
    joined_events = salted_join(
        finished_events.select("site", "id", "action_id", *STEP),
        action_keys.drop(*order_cols),
        ["action_id", "site"],
        spread="id",
    )

    flagged_instances = instances.distinct().withColumn(
        "excluded", _is_owned_by(ADMIN).eqNullSafe(True)
    )
    instance_versions = _select_masked_instances(
        flagged_instances,
        options.masker,
        "site",
        "excluded",
        *order_cols,
        on_metal=is_baremetal(sites),
    )
    instance_cols = {
        "then": F.struct("excluded", *_IDENTIFIERS, *SIZE, "machine", "instance_host")
    }
    enriched_events = asof_join(
        joined_events,
        instance_versions,
        ["uuid", "site"],
        "finish_time",
        *order_cols,
        instance_cols,
        or_first=True,
    )
    non_admin_events = enriched_events.select("*", "then.*").where(~F.col("excluded"))
    return to_trace(non_admin_events, options, "site", F.col("id").alias("event_id"))


def merge_sources(**traces: DataFrame) -> DataFrame:
    """Merge traces masked with the same salt into one row per instance, event and finish time.

    `<name>_rows` counts the rows from each source trace. Start time, result and host each come
    from the first trace that has a value, using the minimum if that trace has several.
    """
    combined_traces = union_all(
        trace.withColumn("source", F.lit(name)) for name, trace in traces.items()
    )
    source = F.col("source")
    host = first_non_empty("host")

    def coalesce_by_source(value: Column) -> Column:
        return F.coalesce(*(F.min(F.when(source == name, value)) for name in traces))

    return combined_traces.groupBy("instance_uuid", "event", "finish_time").agg(
        coalesce_by_source(F.col("start_time")).alias("start_time"),
        coalesce_by_source(F.col("result")).alias("result"),
        coalesce_by_source(host).alias("host"),
        *(F.count_if(source == name).alias(f"{name}_rows") for name in traces),
        (~F.min(host).eqNullSafe(F.max(host))).alias("host_conflict"),
    )


def exclude_owner(
    instances: DataFrame, keep_unknown: bool, owner: str = ADMIN
) -> DataFrame:
    """Drop instances whose user or project is `owner`, as they are tests, not real workloads."""
    is_owned = _is_owned_by(owner)
    return instances.where(~is_owned.eqNullSafe(True) if keep_unknown else ~is_owned)


def filter_to_period(actions: DataFrame, options: TraceOptions) -> DataFrame:
    """Keep actions created between `start` and `end`, inclusive.

    Rows with a null `created_at` are dropped if either bound is set.
    """
    if options.start:
        actions = actions.where(F.col("created_at") >= timestamp_literal(options.start))
    if options.end:
        actions = actions.where(F.col("created_at") <= timestamp_literal(options.end))
    return actions


def is_baremetal(sites: Sites) -> Column:
    """Return a condition that is true for rows from a bare-metal `site`."""
    baremetal_sites = sites_of_type(sites, BAREMETAL)
    return F.col("site").isin(*baremetal_sites) if baremetal_sites else F.lit(False)


def _select_masked_instances(
    instances: DataFrame,
    masker: Masker,
    *extra_cols: str,
    on_metal: Column | None = None,
) -> DataFrame:
    """Select instance columns and mask identifiers, keeping raw `uuid` and hosts for later stages.

    Where `on_metal` is true, the instance's `host` is a controller, so `node` is used as `machine`.
    """
    machine = _null_string() if on_metal is None else F.when(on_metal, F.col("node"))
    projected_instances = instances.select(
        *extra_cols,
        "uuid",
        F.col("uuid").alias("instance_uuid"),
        F.col("hostname").alias("instance_name"),
        "user_id",
        "project_id",
        *SIZE,
        machine.alias("machine"),
        F.col("host").alias("instance_host"),
    )
    return mask_fields(projected_instances, _IDENTIFIERS, masker)


def _select_action_keys(actions: DataFrame, *extra_cols: str) -> DataFrame:
    return actions.select(
        *extra_cols,
        F.col("id").alias("action_id"),
        F.col("instance_uuid").alias("uuid"),
    )


def _is_owned_by(owner: str) -> Column:
    return (F.col("user_id") == owner) | (F.col("project_id") == owner)


def _null_string() -> Column:
    return F.lit(None).cast("string")
