"""Checks for missing and duplicate records in a crawl of the compute API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.functions.times import naive_timestamp


def crawl_coverage(servers: DataFrame, action_details: DataFrame) -> DataFrame:
    """Count the server listings and fetched actions for each instance in either input."""
    host = F.col("hypervisor_hostname").alias("host")
    listings = servers.select(F.col("id").alias("instance_uuid"), "project_id", host)
    finish_times = F.filter(
        "events.finish_time", lambda time: all_not_null(naive_timestamp(time))
    )
    responses = action_details.select(
        "instance_uuid",
        "request_id",
        zero_if_null(F.array_size(finish_times)).alias("finished"),
    )
    status = (
        F.when(F.col("listings") == 0, "unlisted")
        .when(F.col("responses") == 0, "no_actions")
        .otherwise("both")
    )
    return (
        listings.unionByName(responses, allowMissingColumns=True)
        .groupBy("instance_uuid")
        .agg(
            F.count_if(~all_not_null("finished")).alias("listings"),
            F.count("finished").alias("responses"),
            F.count_distinct("request_id").alias("actions"),
            zero_if_null(F.sum("finished")).alias("finished_events"),
            F.min("project_id").alias("project_id"),
            F.min("host").alias("host"),
        )
        .withColumn("status", status)
    )
