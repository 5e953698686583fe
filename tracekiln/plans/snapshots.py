"""Machine events derived from database backups, where each dump is a snapshot of the fleet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.formats import MachineLayout, machine_layout
from tracekiln.functions.columns import ColumnOrName, all_of, all_not_null
from tracekiln.functions.payload import FLAG, LONG, TEXT, TIME, FieldType
from tracekiln.functions.racks import extract_rack
from tracekiln.operators.dedupe import keep_first, keep_last
from tracekiln.operators.lifecycle import CREATE, UPDATE, switch_event
from tracekiln.options import CELLS, VM, TraceOptions
from tracekiln.plans.baremetal import last_property_values
from tracekiln.plans.machines import (
    EVENT_KEY,
    NODE_CAPACITIES,
    filter_compute_services,
    machine_trace,
    generate_candidates,
    generate_hypervisor_candidates,
)
from tracekiln.sources.backups import DUMP_KEY, Backups, group_by_backup_dir
from tracekiln.storage.workspace import materialize

_HYPERVISOR_TABLES = ("compute_nodes", "services")
_NODE_TIMES = ("created_at", "updated_at", "deleted_at")
_NODES = ("ironic", "nodes")
_ENROLMENTS = ("blazar", "computehosts")
_CAPABILITIES = ("blazar", "computehost_extra_capabilities")
_CAPABILITY_NAMES = ("blazar", "extra_capabilities")


def get_required_tables(
    instance_type: str, options: TraceOptions
) -> list[tuple[str, str]]:
    """Return the (database, table) pairs needed to build the trace for `instance_type`."""
    if instance_type == VM:
        return [
            (cell, table) for cell in _cells(options) for table in _HYPERVISOR_TABLES
        ]
    return [_NODES, _ENROLMENTS, _CAPABILITIES, _CAPABILITY_NAMES]


def backup_trace(
    backups: Backups, instance_type: str, options: TraceOptions
) -> DataFrame:
    """Build the machine trace for each `backup_dir`."""
    candidates = build_backup_candidates(backups, instance_type, options)
    return machine_trace(
        candidates, "backup_dir", machine_layout(instance_type, options), options
    )


def build_backup_candidates(
    backups: Backups, instance_type: str, options: TraceOptions
) -> DataFrame:
    """Build the candidate events that `backup_trace` turns into a machine trace."""
    if instance_type == VM:
        return build_hypervisor_candidates(backups, options)
    return build_baremetal_candidates(backups, machine_layout(instance_type, options))


def usable_dumps(
    backups: Backups, instance_type: str, options: TraceOptions
) -> DataFrame:
    """Return the intact dumps that define the required tables, with their sequence numbers."""
    return backups.numbered(_dumps_with_tables(backups, instance_type, options))


def skipped_dumps(
    backups: Backups, instance_type: str, options: TraceOptions
) -> DataFrame:
    """Return the dump files excluded from the trace, each with a `reason`."""
    complete_dumps = _dumps_with_tables(backups, instance_type, options)
    files = backups.catalog.join(
        complete_dumps.withColumn("has_tables", F.lit(True)), DUMP_KEY, "left"
    )
    reason = F.when(~F.col("readable"), "unreadable").when(
        ~all_not_null("has_tables"), "lacks_tables"
    )
    return files.select(*DUMP_KEY, "size_bytes", reason.alias("reason")).where(
        all_not_null("reason")
    )


def build_hypervisor_snapshots(
    backups: Backups, options: TraceOptions, *extra_cols: str
) -> DataFrame:
    """Return one row per dump, cell, named compute node and compute service on the node's host.

    `extra_cols` are dump columns, such as `file_name`, to append to the output.
    """
    node_fields = {
        "host": TEXT,
        "hypervisor_hostname": TEXT,
        **dict.fromkeys(_NODE_TIMES, TIME),
        **dict.fromkeys(NODE_CAPACITIES, LONG),
    }
    service_fields = {
        "host": TEXT,
        "binary": TEXT,
        "disabled": FLAG,
        "updated_at": TIME,
    }
    nodes = backups.table(_cells(options), "compute_nodes", node_fields)
    services = backups.table(
        _cells(options), "services", service_fields
    ).withColumnsRenamed({"row_position": "service_row", "updated_at": "service_time"})
    hostname = F.col("hypervisor_hostname")
    nodes_with_services = nodes.where(hostname != "").join(
        filter_compute_services(services), ["host", "database_name", *DUMP_KEY]
    )
    return backups.numbered(nodes_with_services).select(
        "backup_dir",
        "snapshot_seq",
        "snapshot_time",
        F.col("database_name").alias("cell"),
        F.col("row_position").alias("node_row"),
        "service_row",
        hostname.alias("host"),
        extract_rack(hostname, options.rack_pattern, options.rack_group).alias("rack"),
        *_NODE_TIMES,
        *NODE_CAPACITIES,
        "service_time",
        "disabled",
        *extra_cols,
    )


def vanished_hosts(
    backups: Backups, snapshots: DataFrame, options: TraceOptions
) -> DataFrame:
    """Return the hosts in each hypervisor snapshot that are missing from the next usable dump.

    Dumps are compared within a `backup_dir`. A dump is usable if it is intact and defines the
    required tables. Other dumps are ignored, whereas empty tables mark every host as removed.
    """
    grouped_dumps = group_by_backup_dir(usable_dumps(backups, VM, options))
    dumps_with_next = grouped_dumps.following(
        next_seq="snapshot_seq", event_time="snapshot_time"
    ).rows()
    hosts = snapshots.select("backup_dir", "snapshot_seq", "host").distinct()
    expected = hosts.join(
        dumps_with_next.where(all_not_null("next_seq")), ["backup_dir", "snapshot_seq"]
    )
    expected = expected.select(
        "backup_dir",
        F.col("next_seq").alias("snapshot_seq"),
        "host",
        "event_time",
        F.col("snapshot_seq").alias("last_seen_seq"),
    )
    missing = expected.join(hosts, ["host", "backup_dir", "snapshot_seq"], "left_anti")
    return missing.select(*expected.columns)


def build_hypervisor_candidates(backups: Backups, options: TraceOptions) -> DataFrame:
    """Build candidate hypervisor events, keeping each event's row from the earliest dump."""
    return dated_hypervisor_candidates(backups, options).drop("snapshot_time")


def dated_hypervisor_candidates(backups: Backups, options: TraceOptions) -> DataFrame:
    """Build deduplicated hypervisor candidates with the `snapshot_time` of their source dump."""
    snapshots = materialize(build_hypervisor_snapshots(backups, options))
    time_cols = (
        F.col("event_time").alias(name) for name in ("deleted_at", "snapshot_time")
    )
    removed_hosts = vanished_hosts(backups, snapshots, options).select(
        "backup_dir", "snapshot_seq", "host", *time_cols
    )
    precedence = F.struct("snapshot_seq", *snapshot_sort_order(options)).alias(
        "precedence"
    )
    states = snapshots.unionByName(removed_hosts, allowMissingColumns=True)
    candidates = generate_hypervisor_candidates(
        states, "backup_dir", "snapshot_time", precedence
    )
    return keep_first(candidates, [*EVENT_KEY, "backup_dir"], "precedence").drop(
        "precedence"
    )


def snapshot_sort_order(options: TraceOptions) -> list[Column]:
    """Return sort keys for a dump's hypervisor snapshots: last cell first, then last row first."""
    cell_position = F.array_position(F.lit(list(_cells(options))), F.col("cell"))
    return [(-cell_position).alias("cell_rank"), (-F.col("node_row")).alias("row_rank")]


def build_baremetal_snapshots(
    backups: Backups, layout: MachineLayout, *extra_cols: str
) -> DataFrame:
    """Return one row per dump and enrolled node that has any of the layout's properties.

    Duplicates within a dump resolve to the last row. `extra_cols` are dump columns to append.
    """
    nodes = _read_backup_table(
        backups, _NODES, uuid=TEXT, maintenance=FLAG, updated_at=TIME
    )
    states = keep_last(nodes, ["uuid", *DUMP_KEY], "row_position").select(
        *DUMP_KEY, "uuid", F.col("updated_at").alias("state_time"), "maintenance"
    )
    enrolments = _read_backup_table(
        backups, _ENROLMENTS, id=TEXT, hypervisor_hostname=TEXT, created_at=TIME
    )
    enrolments = enrolments.withColumnsRenamed(
        {
            "id": "computehost_id",
            "hypervisor_hostname": "uuid",
            "row_position": "enrolment_row",
        }
    )
    node_properties = (
        _resolve_capability_names(backups, layout)
        .join(enrolments, ["computehost_id", *DUMP_KEY])
        .groupBy("uuid", *DUMP_KEY)
        .agg(
            F.max_by("created_at", "enrolment_row").alias("created_at"),
            F.max("changed_at").alias("updated_at"),
            *last_property_values(
                layout, "capability_value", "enrolment_row", "row_position"
            ),
        )
    )
    return backups.numbered(node_properties.join(states, ["uuid", *DUMP_KEY])).select(
        "backup_dir",
        "snapshot_seq",
        F.col("uuid").alias("node_uuid"),
        "created_at",
        "updated_at",
        "state_time",
        "maintenance",
        *layout.columns,
        *extra_cols,
    )


def build_baremetal_candidates(backups: Backups, layout: MachineLayout) -> DataFrame:
    """Build bare-metal candidates, keeping each from its earliest dump. Never emits a DELETE."""
    snapshots = build_baremetal_snapshots(backups, layout)
    events = generate_baremetal_candidates(
        snapshots, layout, "backup_dir", "snapshot_seq"
    )
    return keep_first(events, [*EVENT_KEY, "backup_dir"], "snapshot_seq").drop(
        "snapshot_seq"
    )


def generate_baremetal_candidates(
    snapshots: DataFrame, layout: MachineLayout, *extra_cols: ColumnOrName
) -> DataFrame:
    """Generate candidate events from each bare-metal snapshot, passing through `extra_cols`."""
    candidates = generate_candidates(
        snapshots.withColumnRenamed("node_uuid", "host"),
        (CREATE, "created_at"),
        (UPDATE, "updated_at"),
        (switch_event("maintenance"), "state_time"),
    )
    return candidates.select(
        *extra_cols, *EVENT_KEY, F.struct(*layout.columns).alias("properties")
    )


def _resolve_capability_names(backups: Backups, layout: MachineLayout) -> DataFrame:
    """Return the layout's property values. Old dumps store names inline; newer ones use an ID."""
    database, table = _CAPABILITIES
    text_cols = (
        "computehost_id",
        "capability_name",
        "capability_id",
        "capability_value",
    )
    capabilities = backups.table(
        [database],
        table,
        {**dict.fromkeys(text_cols, TEXT), "created_at": TIME, "updated_at": TIME},
        named_in_row=F.array_contains("columns", "capability_name"),
    )
    name_lookup = _read_backup_table(
        backups, _CAPABILITY_NAMES, id=TEXT, capability_name=TEXT
    ).select(
        *DUMP_KEY,
        F.col("id").alias("capability_id"),
        F.col("capability_name").alias("listed_name"),
    )
    name = F.when(F.col("named_in_row"), F.col("capability_name")).otherwise(
        F.col("listed_name")
    )
    return (
        capabilities.join(name_lookup, ["capability_id", *DUMP_KEY], "left")
        .where(name.isin(*layout.keys))
        .select(
            *DUMP_KEY,
            "computehost_id",
            "row_position",
            name.alias("property_name"),
            "capability_value",
            F.greatest("created_at", "updated_at").alias("changed_at"),
        )
    )


def _dumps_with_tables(
    backups: Backups, instance_type: str, options: TraceOptions
) -> DataFrame:
    """Return dumps that define all hypervisor tables of any one cell, or the bare-metal tables."""
    if instance_type == VM:
        table_sets = [
            [(cell, table) for table in _HYPERVISOR_TABLES] for cell in _cells(options)
        ]
    else:
        table_sets = [[_NODES, _ENROLMENTS, _CAPABILITIES]]

    def has_table(database: str, table: str) -> Column:
        return F.bool_or(
            (F.col("database_name") == database) & (F.col("table_name") == table)
        )

    complete_flags = F.array(
        *(all_of(has_table(*table) for table in tables) for tables in table_sets)
    )
    dumps = (
        backups.definitions()
        .groupBy(*DUMP_KEY)
        .agg(F.array_max(complete_flags).alias("complete"))
    )
    return dumps.where("complete").select(*DUMP_KEY)


def _read_backup_table(
    backups: Backups, table: tuple[str, str], **fields: FieldType
) -> DataFrame:
    database, table_name = table
    return backups.table([database], table_name, fields).drop("database_name")


def _cells(options: TraceOptions) -> Sequence[str]:
    return options.cells or CELLS
