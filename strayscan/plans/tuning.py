"""Queries for model selection and for tuning k and the threshold multiplier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strayscan.errors import NoPointsError
from strayscan.functions.rule import multiplier_steps
from strayscan.model import XY, Model
from strayscan.operators import tuning
from strayscan.operators.assignment import cluster_grouping, score
from strayscan.operators.cleaning import deduplicate_points
from strayscan.operators.fitting import fit_models
from strayscan.operators.learning import with_learned_score
from strayscan.operators.suitability import assess_data_sets
from strayscan.plans.inputs import (
    FINE_MODELS,
    load_current_model,
    load_line_points,
    load_scored_typed_points,
    typed_points,
)
from strayscan.plans.shared_sql import (
    FLAGGED_CTE,
    SCORED_LINE_POINTS_CTE,
    SCORED_TYPED_POINTS_CTE,
    TYPED_POINTS_CTE,
    build_scored_cte,
)
from strayscan.sources.models import load_models
from strayscan.sources.scratch import ScratchTables, checkpoint, materialize
from strayscan.sources.tables import read_table

BUDGETS_PER_MILLE = (1, 5, 10)
SWEEP_K_VALUES = (5, 10, 50, 200)
CANDIDATE_K_VALUES = (10, 25, 50, 100, 200)
# Hold out every fifth point from training to validate the learned score.
HOLDOUT_CONDITION = "point_id % 5 = 0"


def multiplier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers in the parsed raw lines for each multiplier from 2 to 4."""
    model = load_current_model(spark, data_dir)
    scored = score(load_line_points(spark, data_dir), model).select(
        "cluster_id", "distance"
    )
    with ScratchTables() as scratch:
        materialized = scratch.store(scored)
        multipliers = multiplier_steps(0.25)
        return checkpoint(
            tuning.sweep_multipliers(materialized, cluster_grouping(model), multipliers)
        )


MULTIPLIER_SWEEP_SQL = f"""
WITH {SCORED_LINE_POINTS_CTE}, {FLAGGED_CTE}
SELECT quarters / 4 AS multiplier,
    count(*) FILTER (z_score > quarters / 4) AS n_outliers,
    count(DISTINCT cluster_id) FILTER (z_score > quarters / 4) AS n_clusters,
    n_outliers / nullif(count(line_id), 0) AS outlier_share
FROM range(8, 17) AS steps(quarters) LEFT JOIN flagged ON true GROUP BY quarters
"""


def multiplier_for_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest multipliers that flag at most 1, 5 and 10 points per thousand."""
    return tuning.find_multipliers_for_budgets(
        *load_scored_typed_points(spark, data_dir), BUDGETS_PER_MILLE
    )


MULTIPLIER_FOR_BUDGET_SQL = f"""
WITH {SCORED_TYPED_POINTS_CTE}, {FLAGGED_CTE},
budgets AS (
    SELECT per_mille, (SELECT count(*) FROM points) * per_mille // 1000 AS n_allowed
    FROM (VALUES (1), (5), (10)) AS wanted(per_mille)
),
ranked AS (
    SELECT z_score, row_number() OVER highest AS place, rank() OVER highest - 1 AS n_above
    FROM flagged WHERE z_score IS NOT NULL WINDOW highest AS (ORDER BY z_score DESC)
)
SELECT per_mille, n_allowed, z_score AS multiplier,
    coalesce(n_above, (SELECT count(*) FROM ranked)) AS n_flagged
FROM budgets LEFT JOIN ranked ON place = n_allowed + 1
"""


def _fit_models_by_k(points: DataFrame, k_values: Sequence[int]) -> dict[str, Model]:
    """Fit one model per k, keyed by zero-padded k so that the names sort in numeric order."""
    return {f"{k:09d}": model for k, model in fit_models(points, k_values).items()}


def _with_k(df: DataFrame) -> DataFrame:
    return df.select(expr("int(model_name) AS k"), "*").drop("model_name")


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models with k from 5 to 200 to compare their cost and outlier counts."""
    points = typed_points(spark, data_dir).select(*XY)
    try:
        models = _fit_models_by_k(points, SWEEP_K_VALUES)
    except NoPointsError:
        models = {"0": Model.without_centers()}
    return _with_k(tuning.compute_cluster_metrics(points, models))


def tune_without_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search k and the multiplier on the unlabeled raw lines, and mark the best pair.

    Local density provides pseudo-labels: points far from every dense region count as `tp` if
    flagged and `fn` otherwise, and flagged points inside a dense region count as `fp`.
    """
    with ScratchTables() as scratch:
        points = scratch.store(load_line_points(spark, data_dir))
        models = _fit_models_by_k(points, CANDIDATE_K_VALUES)
        metrics = tuning.evaluate_against_density(
            points, models, multiplier_steps(0.25)
        )
        return checkpoint(_with_k(metrics))


def tune_on_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored model and multiplier against human review labels."""
    points = typed_points(spark, data_dir).select("point_id", *XY)
    labels = tuning.get_latest_labels(read_table(spark, data_dir, "point_reviews"))
    labeled_points = deduplicate_points(points).join(labels, "point_id")
    models = load_models(spark, data_dir)
    metrics = tuning.evaluate_against_labels(
        points, labeled_points, models, multiplier_steps(0.5)
    )
    return metrics.drop("n_open", "n_open_flagged")


TUNE_ON_REVIEWS_SQL = f"""
WITH {TYPED_POINTS_CTE}, {build_scored_cte()}, {FLAGGED_CTE},
opinions AS (
    SELECT point_id, last(marked_outlier ORDER BY reviewed_at, review_id) AS marked
    FROM point_reviews WHERE marked_outlier IS NOT NULL GROUP BY point_id
),
judged AS (
    SELECT DISTINCT model_name, point_id, marked, coalesce(z_score, 0) AS z_score
    FROM flagged JOIN opinions USING (point_id)
),
rated AS (
    SELECT model_name, halves / 2 AS multiplier,
        count(*) FILTER (z_score > halves / 2 AND marked) AS tp,
        count(*) FILTER (z_score > halves / 2 AND NOT marked) AS fp,
        count(*) FILTER (z_score <= halves / 2 AND marked) AS fn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM model_bounds LEFT JOIN judged USING (model_name), range(4, 9) AS steps(halves)
    GROUP BY model_name, halves
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, multiplier DESC, model_name) = 1 AS is_best
FROM rated
"""


def learn_outlier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on review labels to predict outliers from point positions, and score all points."""
    labels = tuning.get_latest_labels(read_table(spark, data_dir, "point_reviews"))
    points = deduplicate_points(read_table(spark, data_dir, "typed_points"))
    points = materialize(points.join(labels, "point_id", "left"))
    training_points = points.filter(f"label IS NOT NULL AND NOT ({HOLDOUT_CONDITION})")
    scored = with_learned_score(
        points, training_points, load_models(spark, data_dir, FINE_MODELS)
    )
    return scored.selectExpr(
        "point_id",
        "label AS review_label",
        f"{HOLDOUT_CONDITION} AS held_out",
        "outlier_score",
    )


def check_data_set_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source has three to six clusters of similar density and few outliers."""
    with ScratchTables() as scratch:
        points = scratch.store(load_line_points(spark, data_dir, "source_id"))
        return checkpoint(assess_data_sets(points, "source_id"))
