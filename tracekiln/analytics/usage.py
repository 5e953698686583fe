"""Resource usage over time, computed from the live instance table.

An instance runs from its launch (inclusive) to its deletion (exclusive). Instances that have not
been deleted run until the observation cutoff: the latest launch or deletion in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.functions.times import (
    SECONDS_PER_HOUR,
    days_covered,
    micros_between,
    months_covered,
    whole_periods,
)
from tracekiln.operators.intervals import count_concurrent_intervals
from tracekiln.operators.ordered import OrderedGroups, count_before

_MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000


def monthly_usage(instances: DataFrame) -> DataFrame:
    """Compute instance, vCPU and memory hours per project and month, ranked by vCPU hours."""
    month = F.col("month_start")
    runs = filter_positive_duration_runs(instances).where(all_not_null("project_id"))
    monthly_runs = runs.withColumn(
        "month_start", F.explode(months_covered("launched_at", "ended_at"))
    )
    # Integer microseconds sum exactly, so projects with equal usage get the same rank.
    micros = micros_between(
        F.greatest("launched_at", month.cast("timestamp_ntz")),
        F.least("ended_at", F.add_months(month, 1).cast("timestamp_ntz")),
    ).cast("decimal(18,0)")
    totals = monthly_runs.groupBy("project_id", month).agg(
        F.count("*").alias("instances"),
        F.sum(micros).alias("instance_time"),
        F.sum(micros * zero_if_null("vcpus")).alias("vcpu_time"),
        F.sum(micros * zero_if_null("memory_mb")).alias("memory_time"),
    )
    ranked = OrderedGroups.of(totals, ["month_start"], -F.col("vcpu_time"))
    return (
        ranked.running(ahead=count_before(), skip_ties=True)
        .rows()
        .select(
            "project_id",
            month,
            "instances",
            _micros_to_hours(F.col("instance_time")).alias("instance_hours"),
            _micros_to_hours(F.col("vcpu_time")).alias("vcpu_hours"),
            (_micros_to_hours(F.col("memory_time")) / 1024).alias("memory_gb_hours"),
            (F.col("ahead") + 1).alias("usage_rank"),
        )
    )


def daily_peaks(instances: DataFrame) -> DataFrame:
    """Compute the daily peaks of concurrent instances and vCPUs, including days with no activity."""
    concurrency = count_concurrent_intervals(
        filter_positive_duration_runs(instances),
        [],
        "launched_at",
        "ended_at",
        vcpus="vcpus",
    )
    intervals = concurrency.following(until="time").where(all_not_null("until")).rows()
    daily_intervals = intervals.withColumn(
        "report_date", F.explode(days_covered("time", "until"))
    )
    clipped_start = F.greatest("time", F.col("report_date").cast("timestamp_ntz"))
    return daily_intervals.groupBy("report_date").agg(
        F.max("open").alias("peak_instances"),
        F.max("vcpus").alias("peak_vcpus"),
        F.min_by(clipped_start, F.struct(-F.col("vcpus"), "time")).alias("peak_time"),
    )


def survival(instances: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate by vCPU count and age in hours."""
    runs = _runs(instances).where(
        all_not_null("vcpus") & (F.col("ended_at") >= F.col("launched_at"))
    )
    age = whole_periods("launched_at", "ended_at", SECONDS_PER_HOUR).alias("age_hours")
    counts_by_age = runs.groupBy("vcpus", age).agg(
        F.count("*").alias("leaving"), F.count("deleted_at").alias("ended")
    )
    # Each partition has at most one row per hour of age, regardless of the instance count.
    window = Window.partitionBy("vcpus")
    conditional_survival = 1 - F.col("ended") / F.col("at_risk")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(F.desc("age_hours")))
        )
        .where(F.col("ended") > 0)
        .select(
            "vcpus",
            "age_hours",
            "at_risk",
            "ended",
            F.product(conditional_survival)
            .over(window.orderBy("age_hours"))
            .alias("survival"),
        )
    )


def filter_positive_duration_runs(instances: DataFrame) -> DataFrame:
    """Return the instances with a positive run duration, adding an `ended_at` column."""
    return _runs(instances).where(F.col("ended_at") > F.col("launched_at"))


def _runs(instances: DataFrame) -> DataFrame:
    cutoff = instances.agg(F.max(F.greatest("launched_at", "deleted_at"))).scalar()
    return instances.withColumn("ended_at", F.coalesce("deleted_at", cutoff))


def _micros_to_hours(micros: Column) -> Column:
    return micros.cast("double") / _MICROS_PER_HOUR
