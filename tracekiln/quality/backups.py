"""Reconciliation of backups against the audit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.operators.asof import asof_join
from tracekiln.plans.machines import NODE_CAPACITIES


def reconcile_with_audit_log(snapshots: DataFrame, node_states: DataFrame) -> DataFrame:
    """Compare each dump's non-deleted hypervisors with one site's audit log as of the dump time.

    A trace can cut over from backups to the logs only where the two agree. A hypervisor counts as
    `unlogged` if it has no log record yet, and `removed` if its latest record marks it deleted.
    Otherwise it counts as `agreeing` or `differing`, depending on whether its capacities match.
    """
    dump_cols = ["backup_dir", "snapshot_seq", "snapshot_time"]
    capacities = F.struct(*NODE_CAPACITIES)
    active_nodes = snapshots.where(~all_not_null("deleted_at")).select(
        *dump_cols, "host", *NODE_CAPACITIES
    )
    audit_cols = {"logged": capacities, "gone": all_not_null("deleted_at")}
    joined = asof_join(
        active_nodes.distinct(),
        node_states,
        ["host"],
        "snapshot_time",
        "updated_at",
        "audit_id",
        audit_cols,
    )
    capacities_match = capacities.eqNullSafe(F.col("logged"))
    is_active = ~F.col("gone")
    return joined.groupBy(*dump_cols).agg(
        F.count_if(is_active & capacities_match).alias("agreeing"),
        F.count_if(is_active & ~capacities_match).alias("differing"),
        F.count_if("gone").alias("removed"),
        F.count_if(~all_not_null("gone")).alias("unlogged"),
    )
