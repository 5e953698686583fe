"""Unmasked instance inventory for internal use by cloud operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.operators.dedupe import first_non_null, keep_last
from tracekiln.sources import audit

INSTANCE_KEY = ["instance_uuid", "site"]
_OWNER_AND_HOST = ("user_id", "project_id", "host")
_SIZE = ("vcpus", "memory_mb", "root_gb")
STATE_FIELDS = ("hostname", *_OWNER_AND_HOST, *_SIZE, "vm_state", "deleted_at")
STATE_LOG = audit.INSTANCES.only("uuid", *STATE_FIELDS)


def get_first_non_null_values(instances: DataFrame) -> DataFrame:
    """Return the first non-null value of each field per instance.

    Fields are resolved independently because the host is populated in a later version.
    """
    fields = (*_OWNER_AND_HOST, "node", *_SIZE, "created_at", "deleted_at")
    return (
        instances.where(all_not_null("uuid"))
        .groupBy("site", F.col("uuid").alias("instance_uuid"))
        .agg(
            first_non_null("hostname", "audit_id").alias("instance_name"),
            *(first_non_null(name, "audit_id").alias(name) for name in fields),
            F.count_distinct("audit_id").alias("versions"),
        )
    )


def to_state_changes(instances: DataFrame) -> DataFrame:
    """Convert `STATE_LOG` rows to state changes, flagging hard deletes as `purged`."""
    return instances.where(all_not_null("uuid")).select(
        "site",
        F.col("uuid").alias("instance_uuid"),
        "audit_id",
        F.col("audit_changed_at").alias("changed_at"),
        *STATE_FIELDS,
        audit.is_delete().alias("purged"),
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per instance by event time, regardless of arrival order."""
    return keep_last(changes, INSTANCE_KEY, "changed_at", "audit_id")


def exclude_purged(latest_states: DataFrame) -> DataFrame:
    """Drop instances whose latest change is a hard delete."""
    return latest_states.where(~F.col("purged")).drop("purged")


def count_by_cell(instances: DataFrame) -> DataFrame:
    """Count instances per cell and append a total row, even if the input is empty."""
    cell_counts = instances.groupBy("cell").agg(
        F.lit(False).alias("is_total"), F.count("*").alias("instances")
    )
    total = cell_counts.agg(
        F.lit(True).alias("is_total"),
        zero_if_null(F.sum("instances")).alias("instances"),
    )
    return cell_counts.unionByName(total, allowMissingColumns=True)
