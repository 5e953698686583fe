"""Named queries that train and score models on a time-based split and log evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.times import timestamp_literal
from tracekiln.models import demand, launch_failure, lifetime, workloads
from tracekiln.models.features import with_lifetimes
from tracekiln.models.launch_failure import LaunchFailureModel
from tracekiln.models.lifetime import LifetimeModel
from tracekiln.profile import current_profile
from tracekiln.sources.tables import read_table
from tracekiln.storage.workspace import materialize, create_scratch_dir

LOG = logging.getLogger(__name__)

FORECAST_HOURS = 4 * 7 * 24


def launch_failure_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the failure probability and actual outcome of launches after the training cutoff."""
    instances = read_table(spark, data_dir, "cell_instances")
    cutoff = timestamp_literal(current_profile().date("training_end"))
    training = instances.where(F.col("created_at") < cutoff)
    model = LaunchFailureModel.train(
        training, model_dir or create_scratch_dir(spark, "models")
    )
    holdout = launch_failure.with_failed(instances.where(F.col("created_at") >= cutoff))
    scored = materialize(
        model.score(holdout).select("cell", "uuid", "failed", "probability")
    )
    LOG.info("launch failure model: %s", launch_failure.quality(scored))
    return scored


def instance_lifetime_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual lifetimes of terminated instances launched after the cutoff."""
    instances = read_table(spark, data_dir, "cell_instances")
    cutoff = timestamp_literal(current_profile().date("training_end"))
    training = instances.where(F.col("deleted_at") < cutoff)
    model = LifetimeModel.train(
        training, model_dir or create_scratch_dir(spark, "models")
    )
    holdout = with_lifetimes(instances.where(F.col("launched_at") >= cutoff))
    scored = materialize(
        model.score(holdout).select("cell", "uuid", "lifetime_sec", "predicted_sec")
    )
    LOG.info("lifetime model: %s", lifetime.quality(scored, training))
    return scored


def project_workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's workload features and its assignment to one of four clusters."""
    return workloads.cluster_projects(read_table(spark, data_dir, "cell_instances"))


def launch_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of hourly launch requests alongside the actual counts."""
    instances = read_table(spark, data_dir, "cell_instances")
    history_start, cutoff = map(
        current_profile().date, ("history_start", "forecast_start")
    )
    forecast = materialize(
        demand.forecast_launches(instances, history_start, cutoff, FORECAST_HOURS)
    )
    LOG.info("launch forecast: %s", demand.quality(forecast))
    return forecast.drop("baseline")
