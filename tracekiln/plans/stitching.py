"""Merges dumps and the later audit log into one hypervisor trace of a site's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.formats import HYPERVISOR_LAYOUT
from tracekiln.functions.columns import all_not_null
from tracekiln.operators.dedupe import keep_first
from tracekiln.operators.lifecycle import CREATE
from tracekiln.options import TraceOptions
from tracekiln.plans.machines import EVENT_KEY, machine_trace
from tracekiln.storage.workspace import materialize


def stitched_trace(
    dump_events: DataFrame,
    audit_events: DataFrame,
    cutover: DataFrame,
    site: str,
    options: TraceOptions,
) -> DataFrame:
    """Build a machine trace from dump and audit candidates, with the `source` of each event.

    Dumps supply events before the cutover and all events for hosts absent from the audit log. The
    log supplies events from the cutover onward, plus its hosts' CREATE events. Deduplication
    prefers dumps over the log, and earlier dumps over later ones.

    Args:
        dump_events: the output of `dated_hypervisor_candidates` for the site's backup directories.
        audit_events: the site's candidate events from the audit logs.
        cutover: a single row with the start time of the audit log.
    """
    audit_events = materialize(audit_events)
    is_before_cutover = F.col("event_time") < cutover.scalar()
    audited_hosts = audit_events.select("host", "site").distinct()
    from_dumps = dump_events.join(audited_hosts, "host", "left").where(
        is_before_cutover | ~all_not_null("site")
    )
    from_log = audit_events.where(~is_before_cutover | (F.col("event") == CREATE))

    is_from_log = F.col("snapshot_time").isNull()
    combined = from_dumps.unionByName(from_log, allowMissingColumns=True)
    candidates = keep_first(
        combined, EVENT_KEY, is_from_log, "snapshot_time", "backup_dir"
    ).select(
        F.lit(site).alias("site"),
        *EVENT_KEY,
        "properties",
        F.when(is_from_log, "audit").otherwise("dump").alias("source"),
    )
    return machine_trace(candidates, "site", HYPERVISOR_LAYOUT, options, "source")
