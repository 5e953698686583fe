"""Monthly workload and fleet size, using only the published instance and machine trace columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.functions.columns import first_non_empty, zero_if_null
from tracekiln.operators.joins import union_all
from tracekiln.operators.lifecycle import CREATE, DELETE
from tracekiln.storage.workspace import materialize
from tracekiln.vocabulary import failed

_MONTH_KEYS = ["site", "month_start"]
_DISTINCT_COUNT_COLUMNS = {
    "instances": "instance_uuid",
    "users": "user_id",
    "projects": "project_id",
}


def monthly_report(instance_trace: DataFrame, machine_trace: DataFrame) -> DataFrame:
    """Report activity and fleet size (`machines`) for each site and month in either trace."""
    activity = materialize(
        instance_trace.groupBy(
            "site",
            _month_start("finish_time"),
            "host",
            *_DISTINCT_COUNT_COLUMNS.values(),
        ).agg(F.count("*").alias("events"), F.count_if(failed()).alias("errors"))
    )
    workload = activity.groupBy(*_MONTH_KEYS).agg(
        F.sum("events").alias("events"),
        F.sum("errors").alias("errors"),
        *(
            F.count_distinct(first_non_empty(column)).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    busiest_hosts = (
        activity.where(F.col("host") != "")
        .groupBy(*_MONTH_KEYS, "host")
        .agg(F.sum("events").alias("load"))
        .groupBy(*_MONTH_KEYS)
        .agg(F.min_by("host", F.struct(-F.col("load"), "host")).alias("busiest_host"))
    )
    fleet_changes = machine_trace.groupBy("site", _month_start("event_time")).agg(
        F.count_if(F.col("event") == CREATE).alias("machines_added"),
        F.count_if(F.col("event") == DELETE).alias("machines_removed"),
    )

    def sum_counts(*names: str) -> list[Column]:
        return [zero_if_null(F.sum(name)).alias(name) for name in names]

    combined_metrics = union_all(
        [workload, busiest_hosts, fleet_changes], fill_missing=True
    )
    monthly_metrics = combined_metrics.groupBy(*_MONTH_KEYS).agg(
        *sum_counts("events", "errors", *_DISTINCT_COUNT_COLUMNS),
        F.max("busiest_host").alias("busiest_host"),
        *sum_counts("machines_added", "machines_removed"),
    )
    # Each window partition has at most one row per calendar month.
    cumulative_window = Window.partitionBy("site").orderBy("month_start")
    net_change = F.col("machines_added") - F.col("machines_removed")
    return monthly_metrics.withColumn(
        "machines", F.sum(net_change).over(cumulative_window)
    )


def _month_start(time_column: str) -> Column:
    return F.trunc(F.col(time_column).cast("date"), "month").alias("month_start")
