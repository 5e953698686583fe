"""Forecast hourly launch requests from daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null
from tracekiln.functions.times import (
    SECONDS_PER_HOUR,
    hour_start,
    add_seconds,
    timestamp_literal,
)


def forecast_launches(
    instances: DataFrame, history_start: datetime, forecast_start: datetime, hours: int
) -> DataFrame:
    """Return actual `launches`, `forecast` and `baseline` for `hours` hours from `forecast_start`.

    Both predictions use only the full hours between `history_start` and `forecast_start`. The
    baseline is the mean hourly count. The forecast scales it by hour-of-day and day-of-week
    factors; these 31 parameters are far less noisy than one per hour of the week.
    """
    history_hours = (forecast_start - history_start) // timedelta(hours=1)
    cutoff = timestamp_literal(forecast_start)
    calendar = instances.sparkSession.range(
        -history_hours, hours, numPartitions=1
    ).select(add_seconds(cutoff, F.col("id") * SECONDS_PER_HOUR).alias("hour_start"))
    counts = instances.groupBy(hour_start("created_at").alias("hour_start")).count()
    series = calendar.join(counts, "hour_start", "left").withColumn(
        "launches", zero_if_null("count")
    )

    def history_mean(*partition_cols: Column) -> Column:
        # The window stays small: one row per calendar hour, regardless of launch volume.
        history_launches = F.when(F.col("hour_start") < cutoff, F.col("launches"))
        return F.avg(history_launches).over(Window.partitionBy(*partition_cols))

    seasonal = history_mean(F.hour("hour_start")) * history_mean(
        F.weekday("hour_start")
    )
    return series.select(
        "hour_start",
        "launches",
        F.coalesce(
            F.try_divide(seasonal, history_mean()), zero_if_null(history_mean())
        ).alias("forecast"),
        zero_if_null(history_mean()).alias("baseline"),
    ).where(F.col("hour_start") >= cutoff)


def quality(forecast: DataFrame) -> dict[str, float]:
    """Return the mean squared error of the forecast and of the baseline."""
    errors = (
        F.avg(F.pow(F.col(name) - F.col("launches"), 2)).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    return forecast.agg(*errors).first().asDict()
