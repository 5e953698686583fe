"""User and project analytics: launch burstiness and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.functions.times import exact_seconds, add_seconds, week_start
from tracekiln.operators import quantiles
from tracekiln.operators.intervals import count_concurrent_intervals
from tracekiln.operators.ordered import OrderedGroups
from tracekiln.vocabulary import is_tenant


def launch_interarrivals(instances: DataFrame, burst_seconds: int = 60) -> DataFrame:
    """Compute interarrival statistics and the largest burst per project with two or more launches."""
    launches = instances.where(all_not_null("project_id", "created_at"))
    launch_counts = launches.groupBy("project_id", "created_at").count()
    lagged = OrderedGroups.of(launch_counts, ["project_id"], "created_at").previous(
        before="created_at"
    )
    # n launches with the same timestamp yield one gap to the previous timestamp and n - 1 zero gaps.
    gaps = F.array(
        F.struct(
            exact_seconds("before", "created_at").alias("gap"), F.lit(1).alias("times")
        ),
        F.struct(F.lit(0).alias("gap"), (F.col("count") - 1).alias("times")),
    )
    weighted_gaps = (
        lagged.rows().select("project_id", F.inline(gaps)).where(F.col("times") > 0)
    )
    gap_stats = (
        quantiles.compute_value_ranks(
            weighted_gaps, ["project_id"], "gap", weight="times"
        )
        .groupBy("project_id")
        .agg(
            (F.sum("count") + 1).alias("launches"),
            quantiles.mean().alias("mean_gap_sec"),
            quantiles.median().cast("double").alias("median_gap_sec"),
            F.try_divide(quantiles.standard_deviation(), quantiles.mean()).alias(
                "gap_variation"
            ),
        )
    )

    # With one window starting at each launch, the peak overlap equals the largest burst.
    window_end = add_seconds("created_at", burst_seconds)
    windows = count_concurrent_intervals(
        launches, ["project_id"], "created_at", window_end
    ).rows()
    bursts = windows.groupBy("project_id").agg(F.max("open").alias("largest_burst"))
    return gap_stats.join(bursts, "project_id")


def cohort_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by their first active week."""
    tenant_actions = actions.where(is_tenant("user_id") & all_not_null("created_at"))
    user_weeks = tenant_actions.select(
        "user_id", week_start("created_at").alias("week")
    ).distinct()
    # Both windows have at most one row per calendar week in each partition.
    cohorts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .withColumn("week_offset", (F.date_diff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
    )
    return cohorts.withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )
