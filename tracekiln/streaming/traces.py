"""Instance and machine traces, updated incrementally from incoming audit files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracekiln.formats import CAPACITIES, MachineLayout
from tracekiln.functions.columns import all_not_null
from tracekiln.functions.masking import mask_fields
from tracekiln.options import VM, Sites, TraceOptions
from tracekiln.plans import hypervisors, instances
from tracekiln.plans.machines import EVENT_KEY, machine_trace
from tracekiln.sources import audit
from tracekiln.storage.files import join
from tracekiln.storage.lookup import look_up, write_for_lookup
from tracekiln.storage.store import UNREADABLE_TABLE, Changes, Store, Table
from tracekiln.storage.workspace import (
    materialize,
    materialize_all,
    create_scratch_dir,
    temporary_workspace,
)
from tracekiln.streaming import heartbeats
from tracekiln.streaming.runner import LandingZone, deduplicate_by_audit_id

INSTANCE_TRACE = Table("instance_trace", by="audit_id")
MACHINE_TRACE = Table("machine_trace", keys=(*EVENT_KEY, "site"))
_NODE_STATES = Table("node_states", by="host")
_SERVICE_STATES = Table("service_states", by="host")
LATEST_STATES = Table("latest_states", keys=tuple(hypervisors.HOST_KEY))
# Rack numbering depends on all racks in a release, so a streaming trace cannot include it.
_LAYOUT_WITHOUT_RACK = MachineLayout(VM, CAPACITIES, CAPACITIES, rack=None)


def start_instance_trace(
    landing: LandingZone, store: Store, sites: Sites, options: TraceOptions
) -> StreamingQuery:
    """Append incoming events to `INSTANCE_TRACE`, deduplicated by `audit_id`.

    Instances and actions are read once as a snapshot at startup. If they can arrive after their
    events, use `IncrementalInstanceTrace`.
    """
    store.pin(options.fingerprint(sites))
    instance_log, action_log, event_log = instances.TRACE_LOGS
    audit_folder = audit.AuditFolder(landing.spark, landing.folder, sites)
    lookup_dir = join(create_scratch_dir(landing.spark, "owners"), "rows")
    join_keys = ["action_id", "site"]
    with temporary_workspace(landing.spark):
        action_instances_df = instances.build_action_instance_lookup(
            audit_folder.read(instance_log),
            audit_folder.read(action_log),
            sites,
            options,
        )
        write_for_lookup(action_instances_df, "action_id", lookup_dir)
    lookup_df = landing.spark.read.parquet(lookup_dir)

    def compute_changes(batch_df: DataFrame) -> Changes:
        finished_df = audit.readable_rows(batch_df).where(
            all_not_null("action_id", "finish_time")
        )
        new_events_df = deduplicate_by_audit_id(finished_df, store, INSTANCE_TRACE)
        enriched_df = new_events_df.join(
            look_up(lookup_df, "action_id", new_events_df.select(*join_keys)), join_keys
        )
        return {
            INSTANCE_TRACE: instances.to_trace(
                enriched_df, options, "site", "audit_id"
            ),
            UNREADABLE_TABLE: audit.unreadable_rows(batch_df),
        }

    return landing.run(landing.logs([event_log], sites), store, compute_changes)


def start_machine_trace(
    landing: LandingZone, store: Store, sites: Collection[str], options: TraceOptions
) -> StreamingQuery:
    """Maintain each hypervisor's lifecycle in `MACHINE_TRACE`.

    A late-arriving row can update or retract any earlier event for its host, so each changed host
    is recomputed from its stored states and only the rows that differ are written. Most rows are
    heartbeats, which are stored without triggering a recomputation.
    """
    store.pin(options.fingerprint(dict.fromkeys(sites, VM)))

    def compute_changes(batch_df: DataFrame) -> Changes:
        node_log_df, service_log_df = (
            audit.readable_rows(batch_df.where(F.col("log_name") == log.name))
            for log in hypervisors.LOGS
        )
        incoming_states = {
            _NODE_STATES: hypervisors.node_states(node_log_df, options),
            _SERVICE_STATES: hypervisors.service_states(service_log_df),
        }
        reports_df = heartbeats.reports(*incoming_states.values())
        template_df = reports_df.drop("audit_id").withColumn("settled", F.lit(True))
        previous_states_df = store.read(
            LATEST_STATES,
            template_df,
            matching=reports_df.select(*hypervisors.HOST_KEY),
        )
        changed_hosts_df = materialize(
            heartbeats.find_changed_hosts(reports_df, previous_states_df)
        )
        nodes_df, services_df = materialize_all(
            store.read(table, like=states_df, matching=changed_hosts_df).unionByName(
                states_df.join(changed_hosts_df, hypervisors.HOST_KEY, "left_semi")
            )
            for table, states_df in incoming_states.items()
        )
        candidates_df = materialize(
            hypervisors.candidates(nodes_df, services_df, options)
        )
        latest_states_df = heartbeats.latest_states(
            heartbeats.reports(nodes_df, services_df), candidates_df
        )
        updated_trace_df = machine_trace(
            candidates_df, "site", _LAYOUT_WITHOUT_RACK, options
        )
        masked_hosts_df = mask_fields(changed_hosts_df, ["host"], options.masker)
        stored_trace_df = store.read(
            MACHINE_TRACE, like=updated_trace_df, matching=masked_hosts_df
        )
        return {
            **incoming_states,
            LATEST_STATES: latest_states_df,
            MACHINE_TRACE: MACHINE_TRACE.changes(stored_trace_df, updated_trace_df),
            UNREADABLE_TABLE: audit.unreadable_rows(batch_df),
        }

    return landing.run(landing.logs(hypervisors.LOGS, sites), store, compute_changes)
