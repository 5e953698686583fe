"""Additive model of log instance lifetime, with effects for image, size and project.

Project is the strongest predictor and its cardinality grows with the cloud, so effects are stored
in a table rather than a vector. The model is fitted by backfitting: each feature in turn is fitted
to the mean residual of the others, with shrinkage towards 0 for values with few instances.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null
from tracekiln.models.features import (
    CATEGORIES,
    stable_sum,
    with_categories,
    with_lifetimes,
)
from tracekiln.operators import quantiles
from tracekiln.operators.joins import union_all
from tracekiln.sinks.tables import write_table
from tracekiln.sources.tables import literal_table, table_path
from tracekiln.storage.workspace import materialize

_MODEL_NAME = "lifetime_model"
_BASE_CATEGORY = "base"
_NUM_PASSES = 2
# Strength of each effect's shrinkage towards 0, expressed as an equivalent number of instances.
_SHRINKAGE = 0.5


@dataclass(frozen=True)
class LifetimeModel:
    """Additive model. `effects` has a row per `category` and `value`, plus an intercept row."""

    effects: DataFrame

    @classmethod
    def train(cls, instances: DataFrame, folder: str) -> LifetimeModel:
        """Fit on aggregates of terminated instances, using one scan, and save to `folder`."""
        groups = materialize(
            with_categories(with_lifetimes(instances))
            .groupBy(*CATEGORIES)
            .agg(
                F.count("*").alias("count"),
                stable_sum(F.log("lifetime_sec")).alias("log_sum"),
            )
        )
        (intercept,) = groups.agg(
            zero_if_null(stable_sum(F.col("log_sum")) / F.sum("count"))
        ).first()

        effects: dict[str, DataFrame] = {}
        for category in [*CATEGORIES] * _NUM_PASSES:
            other_effects = {
                name: table for name, table in effects.items() if name != category
            }
            residual = F.col("log_sum") - F.col("count") * (
                intercept + F.col("explained")
            )
            effects[category] = materialize(
                _with_total_effect(groups, other_effects)
                .groupBy(F.col(category).alias("value"))
                .agg(
                    (stable_sum(residual) / (F.sum("count") + _SHRINKAGE)).alias(
                        "effect"
                    )
                )
            )
        effects[_BASE_CATEGORY] = literal_table(
            instances.sparkSession, ["value", "effect"], [("", intercept)]
        )
        tables = (
            table.withColumn("category", F.lit(name)) for name, table in effects.items()
        )
        return cls(write_table(union_all(tables), folder, _MODEL_NAME))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LifetimeModel:
        return cls(spark.read.parquet(table_path(folder, _MODEL_NAME)))

    def score(self, instances: DataFrame) -> DataFrame:
        """Add `predicted_sec`. Category values not seen in training have an effect of 0."""
        tables = {
            name: self.effects.where(F.col("category") == name).select(
                "value", "effect"
            )
            for name in (*CATEGORIES, _BASE_CATEGORY)
        }
        intercept = tables.pop(_BASE_CATEGORY).select("effect").scalar()
        predicted = F.exp(intercept + F.col("explained")).alias("predicted_sec")
        return _with_total_effect(with_categories(instances), tables).select(
            *instances.columns, predicted
        )


def quality(scored: DataFrame, training: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute log error of `scored` and of a training-median baseline."""
    lifetimes = quantiles.compute_value_ranks(
        with_lifetimes(training), [], "lifetime_sec"
    )
    median = lifetimes.agg(quantiles.median()).scalar()
    errors = scored.select(
        F.abs(F.log(F.col("predicted_sec") / F.col("lifetime_sec"))).alias("error"),
        F.abs(F.log(median / F.col("lifetime_sec"))).alias("baseline_error"),
    )
    return (
        errors.agg(*(F.avg(name).alias(name) for name in errors.columns))
        .first()
        .asDict()
    )


def _with_total_effect(df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    """Add `explained`, the sum of each row's category effects."""
    total_effect = F.lit(0.0)
    for category, table in effects.items():
        df = df.join(table.toDF(category, f"{category}_effect"), category, "left")
        total_effect += zero_if_null(f"{category}_effect")
    return df.withColumn("explained", total_effect)
