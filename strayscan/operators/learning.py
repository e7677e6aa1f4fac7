"""Supervised outlier scoring trained on review labels, as an alternative to a fixed multiplier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from strayscan.functions.numeric import sql
from strayscan.functions.rule import z_score
from strayscan.model import Model, shared_axes, add_suffix
from strayscan.operators.assignment import (
    predict_cluster_id,
    cluster_grouping,
    score_with_models,
    with_distance,
)
from strayscan.operators.outliers import compute_cluster_statistics
from strayscan.sources.scratch import checkpoint

# Features computed per point and model. Log scaling keeps extreme values from dominating.
FEATURE_EXPRESSIONS = {
    "extremity": "asinh(coalesce(z_score, 0))",
    "remoteness": "log1p(distance)",
    "company": "log(n_points)",
}
# A small ridge penalty keeps the coefficients finite when the labels are perfectly separable.
RIDGE_PENALTY = 1e-3


class ClusterPositionFeatures:
    """Computes per-model point features from the cluster statistics of a reference population."""

    def __init__(self, population: DataFrame, models: Mapping[str, Model]):
        keys = ["model_name", "cluster_id", *add_suffix(shared_axes(models), "center")]
        scored = score_with_models(population, models)
        self._models = models
        self._statistics = checkpoint(compute_cluster_statistics(scored, keys))
        self.names = [
            f"{name}_{index}"
            for index in range(len(models))
            for name in FEATURE_EXPRESSIONS
        ]

    def describe(self, points: DataFrame) -> DataFrame:
        """Add the feature columns without a shuffle. They depend only on the coordinates."""
        models = list(enumerate(self._models.items()))
        cluster_ids = {
            f"cluster_{index}": predict_cluster_id(model)
            for index, (_, model) in models
        }
        featurized = points.withColumns(cluster_ids)
        for index, (model_name, model) in models:
            model_stats = self._statistics.filter(col("model_name") == model_name)
            assigned = featurized.withColumnRenamed(f"cluster_{index}", "cluster_id")
            scored = with_distance(
                cluster_grouping(model).attach(assigned, model_stats), model.axes
            )
            features = [
                f"{expr} AS {name}_{index}"
                for name, expr in FEATURE_EXPRESSIONS.items()
            ]
            passthrough = [
                sql(name) for name in assigned.columns if name != "cluster_id"
            ]
            featurized = scored.withColumn("z_score", z_score()).selectExpr(
                *passthrough, *features
            )
        return featurized


def fit_logistic_regression(examples: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression to the boolean `label`, and return its prediction as a column.

    Returns a constant 0.5 if the training data does not contain both classes.
    """
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-3
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    training = checkpoint(vectors.selectExpr("features", "double(label) AS label"))
    if training.select("label").distinct().count() < 2:
        return lit(0.5)
    model = regression.fit(training)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def with_learned_score(
    points: DataFrame, examples: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Add an `outlier_score` from 0 to 1 to valid points, learned from labelled `examples`."""
    features = ClusterPositionFeatures(points, models)
    probability = fit_logistic_regression(features.describe(examples), features.names)
    return features.describe(points).select(
        *points.columns, probability.alias("outlier_score")
    )
