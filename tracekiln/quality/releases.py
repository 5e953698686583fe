"""Release checks: diffs, referential integrity between traces, and disclosure risk."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.formats import HYPERVISOR_LAYOUT, SIZE
from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.functions.masking import Masker
from tracekiln.operators.changes import diff_by_key
from tracekiln.operators.ordered import with_group_totals
from tracekiln.plans.machines import EVENT_KEY

# Masked trace field -> source column in the live instance table.
_MASKED_FIELDS = {
    "instance_uuid": "uuid",
    "instance_name": "hostname",
    "user_id": "user_id",
    "project_id": "project_id",
    "host": "host",
}


def diff_releases(old_trace: DataFrame, new_trace: DataFrame) -> DataFrame:
    """Return rows added, removed or changed between two hypervisor traces with the same salt."""
    columns = (*EVENT_KEY, *HYPERVISOR_LAYOUT.columns)
    aliases = zip(
        ("rack", "vcpus", "memory_mb", "disk_gb"),
        HYPERVISOR_LAYOUT.columns,
        strict=True,
    )
    change_type = (
        F.when(~all_not_null("old"), "added")
        .when(~all_not_null("new"), "removed")
        .otherwise("changed")
    )
    return diff_by_key(
        old_trace.select(*columns), new_trace.select(*columns), EVENT_KEY
    ).select(
        *EVENT_KEY,
        change_type.alias("change_type"),
        *(
            F.col(side)[column].alias(f"{side}_{name}")
            for name, column in aliases
            for side in ("old", "new")
        ),
    )


def compute_host_coverage(
    instance_trace: DataFrame, machine_trace: DataFrame
) -> DataFrame:
    """Report which traces contain each site and masked host. No hosts match if the salts differ."""
    instance_hosts = (
        instance_trace.where(F.col("host") != "")
        .groupBy("site", "host")
        .agg(
            F.count("*").alias("instance_events"),
            F.count_distinct("instance_uuid").alias("instances"),
        )
    )
    machine_hosts = (
        machine_trace.where(F.col("host") != "")
        .groupBy("site", "host")
        .agg(F.count("*").alias("machine_events"))
    )
    status = (
        F.when(~all_not_null("machine_events"), "instance_only")
        .when(~all_not_null("instance_events"), "machine_only")
        .otherwise("both")
    )
    return instance_hosts.join(machine_hosts, ["site", "host"], "full").select(
        "site",
        "host",
        *(
            zero_if_null(name).alias(name)
            for name in ("instance_events", "instances", "machine_events")
        ),
        status.alias("status"),
    )


def compute_reidentification_risk(trace: DataFrame) -> DataFrame:
    """Count the launches whose date and size would uniquely identify each masked user.

    An instance's fingerprint consists of its quasi-identifiers: first event date and size.
    `crowd` is the number of users who share a fingerprint (the k in k-anonymity).
    """
    fingerprint_cols = ["first_day", *SIZE]
    user_fingerprints = (
        trace.where(F.col("user_id") != "")
        .groupBy("user_id", "instance_uuid", *SIZE)
        .agg(F.min("finish_time").cast("date").alias("first_day"))
        .groupBy("user_id", *fingerprint_cols)
        .count()
    )
    with_user_counts = with_group_totals(
        user_fingerprints, fingerprint_cols, crowd=F.count("*")
    )
    return with_user_counts.groupBy("user_id").agg(
        F.sum("count").alias("instances"),
        F.count("*").alias("fingerprints"),
        F.sum(F.when(F.col("crowd") == 1, F.col("count")).otherwise(0)).alias(
            "exposed_instances"
        ),
        F.min("crowd").alias("smallest_crowd"),
    )


def build_mask_crosswalk(
    instances: DataFrame, maskers: Mapping[str, Masker]
) -> DataFrame:
    """Map raw identifiers to one column per masker. This reverses masking, so keep it private."""
    fields = instances.select(
        *(F.col(raw).alias(name) for name, raw in _MASKED_FIELDS.items())
    )
    values = fields.unpivot([], list(_MASKED_FIELDS), "field_name", "raw_value")
    counts = (
        values.where(F.col("raw_value") != "")
        .groupBy("field_name", "raw_value")
        .count()
    )
    return counts.select(
        "field_name",
        "raw_value",
        *(masker(F.col("raw_value")).alias(name) for name, masker in maskers.items()),
        F.col("count").alias("instances"),
    )


def build_rack_crosswalk(lifecycles: DataFrame) -> DataFrame:
    """Map rack names to this release's rack numbers. This reverses masking, so keep it private."""
    with_rack = lifecycles.where(all_not_null("rack"))
    return with_rack.groupBy("site", "rack", "rack_number").agg(
        F.count_distinct("host").alias("hosts")
    )
