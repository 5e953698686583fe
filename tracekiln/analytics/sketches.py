"""Approximate aggregations using bounded-size sketches that tasks build and merge without sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.functions.times import seconds_between, week_start
from tracekiln.operators.joins import union_all

# 2^15 registers give a standard error of about 0.6%.
_HLL_BITS = 15
_QUANTILE_ACCURACY = 5000
_ACTIVE_COUNT_COLUMNS = {"users": "user_id", "instances": "instance_uuid"}


def daily_activity(actions: DataFrame) -> DataFrame:
    """Compute daily action counts and HyperLogLog sketches of users and instances."""

    def build_sketch(column: str) -> Column:
        # Hash the values first: sketches ignore empty strings, which must be counted here.
        return F.hll_sketch_agg(
            F.when(all_not_null(column), F.xxhash64(column)), _HLL_BITS
        )

    return (
        actions.where(all_not_null("created_at"))
        .groupBy(F.col("created_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("actions"),
            *(
                build_sketch(column).alias(name)
                for name, column in _ACTIVE_COUNT_COLUMNS.items()
            ),
        )
    )


def active_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct users and instances from `daily_activity`."""
    day = F.col("day").cast("string")
    periods = {"day": day, "month": F.substring_index(day, "-", 2), "all": F.lit("all")}
    grains = F.map_from_arrays(F.lit(list(periods)), F.array(*periods.values()))
    return (
        daily_sketches.select("*", F.explode(grains).alias("grain", "period_name"))
        .groupBy("grain", "period_name")
        .agg(
            F.sum("actions").alias("actions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _ACTIVE_COUNT_COLUMNS
            ),
        )
    )


def weekly_duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimate duration quantiles per event type and week, with at most 0.02% rank error."""
    valid_events = events.where(
        all_not_null("event") & (F.col("finish_time") >= F.col("start_time"))
    )
    duration = seconds_between("start_time", "finish_time")
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        duration, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return valid_events.groupBy(
        "event", week_start("finish_time").alias("week_start")
    ).agg(
        F.count("*").alias("events"),
        *(estimates[index].alias(f"p{p}_sec") for index, p in enumerate(percentiles)),
        F.max(duration).alias("max_sec"),
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Find the values that occur in at least 1 / `inverse_support` of each column's non-null rows.

    The first pass uses a frequent-items sketch to find at most 2 * `inverse_support` candidates per
    column, with no false negatives. The second counts them exactly and groups all other values
    into one bucket.
    """
    candidates = union_all(
        df.where(all_not_null(column))
        .freqItems([column], support=0.5 / inverse_support)
        .toDF("values")
        .select(F.lit(column).alias("field_name"), F.explode("values").alias("value"))
        for column in columns
    ).withColumn("field_value", F.col("value"))
    unpivoted = df.unpivot([], list(columns), "field_name", "value").where(
        all_not_null("value")
    )
    return (
        unpivoted.join(F.broadcast(candidates), ["field_name", "value"], "left")
        .groupBy("field_name", "field_value")
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy("field_name")))
        .where(
            all_not_null("field_value")
            & (F.col("count") * inverse_support >= F.col("total"))
        )
    )
