"""Kinds of workload: projects clustered by how many, how large and how long-lived instances are."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.models.features import stable_sum, with_lifetimes
from tracekiln.storage.workspace import materialize, run_concurrently

FEATURES = ("log_instances", "mean_log_vcpus", "mean_log_lifetime")
_PROJECTS_PER_TASK, _MIN_TASKS = 100_000, 8
_NUM_INITS = 4
_ROUNDING_DIGITS = 9


def compute_project_features(instances: DataFrame) -> DataFrame:
    """The `FEATURES` of each project, from its ended instances."""
    ended = with_lifetimes(instances).where(
        all_not_null("project_id") & (F.col("vcpus") > 0)
    )
    return ended.groupBy("project_id").agg(
        F.log(F.count("*")).alias("log_instances"),
        (stable_sum(F.log("vcpus")) / F.count("*")).alias("mean_log_vcpus"),
        (stable_sum(F.log("lifetime_sec")) / F.count("*")).alias("mean_log_lifetime"),
    )


def cluster_projects(instances: DataFrame, clusters: int = 4) -> DataFrame:
    """`project_features` with a `cluster`: the best of several k-means runs on standard scores.

    There are fewer clusters only if there are fewer different projects.
    """
    projects = materialize(compute_project_features(instances))
    clusters = projects.select(*FEATURES).distinct().limit(clusters).count()
    if clusters < 2:
        return projects.withColumn("cluster", F.lit(0))

    summary = projects.agg(
        F.count("*").alias("projects"),
        *(
            F.array(
                F.round(F.avg(name), _ROUNDING_DIGITS),
                F.round(F.stddev_pop(name), _ROUNDING_DIGITS),
            ).alias(name)
            for name in FEATURES
        ),
    ).first()

    scores = []
    for name in FEATURES:
        mean, deviation = summary[name]
        scores.append((F.col(name) - mean) / deviation if deviation else F.lit(0.0))
    # k-means draws its first centres per partition, so those follow from the data, not the cluster.
    tasks = max(math.ceil(summary.projects / _PROJECTS_PER_TASK), _MIN_TASKS)
    points = (
        projects.withColumn("features", array_to_vector(F.array(*scores)))
        .repartition(tasks, "project_id")
        .sortWithinPartitions("project_id")
    )
    starts = (
        KMeans(k=clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster")
        for seed in range(_NUM_INITS)
    )
    models = run_concurrently(*(partial(start.fit, points) for start in starts))
    best = min(
        models,
        key=lambda model: round(model.summary.trainingCost / summary.projects, 6),
    )
    return best.transform(points).drop("features")
