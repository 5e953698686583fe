"""Predict launch failures with a logistic regression on boot image and instance size.

Owner features are excluded because they do not improve accuracy on held-out launches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.models.features import with_categories
from tracekiln.operators.ordered import OrderedGroups, sum_before
from tracekiln.sources.tables import literal_table
from tracekiln.storage.files import join
from tracekiln.storage.staging import staged
from tracekiln.storage.workspace import materialize

_MODEL_NAME = "launch_failure_model"
_FEATURES = ["image", "size"]
_HASH_BUCKETS = 1 << 14
# L2 penalty weight, expressed as an equivalent number of launches.
_REGULARIZATION = 3.0
_ROUND_DIGITS = 6


def with_failed(instances: DataFrame) -> DataFrame:
    """Add a `failed` flag that is true if the instance never launched."""
    return instances.withColumn("failed", F.col("launched_at").isNull())


@dataclass(frozen=True)
class LaunchFailureModel:
    """Classifier that uses feature hashing to handle unseen categories and keep its size fixed."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, instances: DataFrame, folder: str) -> LaunchFailureModel:
        """Fit on launch counts by features and label, using one scan, and save to `folder`."""
        label = F.col("failed").cast("double").alias("label")
        observed = (
            with_categories(with_failed(instances), _FEATURES)
            .groupBy(*_FEATURES, label)
            .count()
        )
        # Add one pseudocount per class so that no probability is exactly 0 or 1.
        pseudocounts = [("", "", outcome, 1) for outcome in (0.0, 1.0)]
        prior = literal_table(instances.sparkSession, observed.columns, pseudocounts)
        counts = materialize(
            observed.sortWithinPartitions(*_FEATURES, "label")
        ).unionByName(prior)
        (launches,) = counts.agg(F.sum("count")).first()
        stages = [
            FeatureHasher(
                inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
            ),
            LogisticRegression(
                weightCol="count",
                regParam=_REGULARIZATION / launches,
                standardization=False,
                tol=1e-4,
            ),
        ]
        with staged(instances.sparkSession, folder, [_MODEL_NAME]) as staging_dir:
            Pipeline(stages=stages).fit(counts).save(join(staging_dir, _MODEL_NAME))
        # Reload to drop the training summary, which cannot always be serialized to executors.
        return cls.load(folder)

    @classmethod
    def load(cls, folder: str) -> LaunchFailureModel:
        return cls(PipelineModel.load(join(folder, _MODEL_NAME)))

    def score(self, instances: DataFrame) -> DataFrame:
        """Add the `probability` that the launch fails."""
        scored = self.pipeline.transform(with_categories(instances, _FEATURES))
        probability = F.round(vector_to_array("probability")[1], _ROUND_DIGITS)
        return scored.select(*instances.columns, probability.alias("probability"))


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC, mean predicted probability and observed failure rate."""
    failed = F.col("failed")
    score_counts = scored.groupBy("probability").agg(
        F.count_if(failed).cast("double").alias("bad"),
        F.count_if(~failed).alias("good"),
    )
    ranked = OrderedGroups.of(score_counts, [], "probability").running(
        below=sum_before("good")
    )
    pos, neg = F.col("bad"), F.col("good")
    concordant_pairs = F.sum(pos * (F.col("below") + neg / 2))
    metrics = ranked.rows().agg(
        F.try_divide(concordant_pairs, F.sum(pos) * F.sum(neg)).alias("auc"),
        (F.sum(F.col("probability") * (pos + neg)) / F.sum(pos + neg)).alias(
            "mean_probability"
        ),
        (F.sum(pos) / F.sum(pos + neg)).alias("failed_share"),
    )
    return metrics.first().asDict()
