"""Event analytics for instance traces: lifetimes, durations, error rates and transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.formats import INSTANCE_ORDER
from tracekiln.functions.columns import all_not_null
from tracekiln.functions.times import exact_seconds, seconds_between
from tracekiln.operators import quantiles
from tracekiln.operators.ordered import OrderedGroups, with_group_totals
from tracekiln.vocabulary import BUILD, TERMINATE, failed, succeeded


def preview(trace: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first N rows in published order, numbered. Each task keeps only its top N."""
    columns = ("instance_uuid", "event", "start_time", "finish_time", "result", "host")
    top_n = trace.select(*columns).orderBy(*INSTANCE_ORDER).limit(num_rows)
    return top_n.select(
        F.row_number().over(Window.orderBy(*INSTANCE_ORDER)).alias("row_no"), "*"
    )


def lifetimes(trace: DataFrame) -> DataFrame:
    """Return one row per built instance with its initial host, start time and end time.

    A lifetime runs from the first successful build to the first successful termination at or
    after that build. Duplicate rows are counted once.
    """
    instance_keys = ["instance_uuid", "site"]
    attributes = ["user_id", "project_id", "vcpus", "memory_mb"]
    events = trace.select(
        *instance_keys,
        *attributes,
        "event",
        "start_time",
        "finish_time",
        "result",
        "host",
    ).distinct()

    # Aggregate each instance to one summary row plus one row per termination. When sorted by time,
    # the row after the summary holds the end time.
    termination_keys = F.when(
        _is_successful_event(TERMINATE), F.array(F.lit(None), "finish_time")
    )
    first_build = F.min(
        F.when(_is_successful_event(BUILD), F.struct("finish_time", "host"))
    )
    boundaries = (
        events.select("*", F.explode_outer(termination_keys).alias("terminated_at"))
        .groupBy(*instance_keys, *attributes, "terminated_at")
        .agg(
            first_build.alias("build"),
            F.count("*").alias("events"),
            F.count_if(failed()).alias("errors"),
        )
        .withColumn("time", F.coalesce("terminated_at", "build.finish_time"))
        .where(all_not_null("time"))
    )
    ordered = OrderedGroups.of(boundaries, instance_keys, "time", "terminated_at")
    return (
        ordered.following(ended_at="terminated_at")
        .where(all_not_null("build"))
        .rows()
        .select(
            "site",
            "instance_uuid",
            "user_id",
            "project_id",
            "build.host",
            "vcpus",
            "memory_mb",
            F.col("time").alias("started_at"),
            "ended_at",
            seconds_between("time", "ended_at").alias("lifetime_sec"),
            "events",
            "errors",
        )
    )


def duration_percentiles(trace: DataFrame) -> DataFrame:
    """Compute exact duration statistics per site, event and result, ignoring negative durations."""
    group_keys = ["site", "event", "result"]
    valid_events = trace.where(
        all_not_null("event", "result") & (F.col("event_duration") >= 0)
    )
    ranks = quantiles.compute_value_ranks(
        valid_events, group_keys, exact_seconds("start_time", "finish_time")
    )
    return ranks.groupBy(*group_keys).agg(
        F.sum("count").alias("events"),
        quantiles.mean().alias("mean_sec"),
        *(
            quantiles.nearest_rank_percentile(p).cast("double").alias(f"p{p}_sec")
            for p in (50, 90, 99)
        ),
        F.max("value").cast("double").alias("max_sec"),
    )


def daily_error_rates(trace: DataFrame) -> DataFrame:
    """Compute daily and rolling seven-day error rates per site and event."""
    daily_counts = (
        trace.where(all_not_null("event"))
        .groupBy(
            "site", "event", F.col("finish_time").cast("date").alias("report_date")
        )
        .agg(F.count("*").alias("events"), F.count_if(failed()).alias("errors"))
    )
    # Each window partition has at most one row per calendar day.
    date_window = Window.partitionBy("site", "event").orderBy(
        F.unix_date("report_date")
    )
    week_window = date_window.rangeBetween(-6, 0)
    return daily_counts.select(
        "*",
        (F.col("errors") / F.col("events")).alias("error_rate"),
        F.sum("events").over(week_window).alias("week_events"),
        (F.sum("errors").over(week_window) / F.sum("events").over(week_window)).alias(
            "week_error_rate"
        ),
    )


def transitions(trace: DataFrame) -> DataFrame:
    """Compute transition probabilities and mean gaps between consecutive events of an instance."""
    events = (
        trace.where(all_not_null("event"))
        .select("instance_uuid", "finish_time", "event")
        .distinct()
    )
    transition_stats = (
        OrderedGroups.of(events, ["instance_uuid"], "finish_time", "event")
        .previous(from_event="event", from_time="finish_time")
        .where(all_not_null("from_event"))
        .rows()
        .groupBy("from_event", F.col("event").alias("to_event"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("instance_uuid").alias("instances"),
            F.sum(exact_seconds("from_time", "finish_time"))
            .cast("double")
            .alias("gaps"),
        )
    )
    return with_group_totals(
        transition_stats, ["from_event"], leaving=F.sum("transitions")
    ).select(
        "from_event",
        "to_event",
        "transitions",
        "instances",
        (F.col("transitions") / F.col("leaving")).alias("probability"),
        (F.col("gaps") / F.col("transitions")).alias("mean_gap_sec"),
    )


def _is_successful_event(event: str) -> Column:
    return (F.col("event") == event) & succeeded()
