"""Hyperparameter tuning for k and the multiplier. Extra multipliers add columns, not scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
)

from strayscan.functions import rule
from strayscan.functions.rule import DEFAULT_MULTIPLIER
from strayscan.model import Model, shared_axes, add_suffix
from strayscan.operators.assignment import (
    multi_model_cluster_grouping,
    score_with_models,
    squared_error,
)
from strayscan.operators.grouping import Grouping
from strayscan.operators.outliers import compute_cluster_statistics, flag_outliers
from strayscan.operators.ranks import find_values_at_ranks
from strayscan.operators.regions import with_remoteness
from strayscan.sources.scratch import checkpoint


def sweep_multipliers(
    scored: DataFrame, grouping: Grouping, multipliers: Sequence[float]
) -> DataFrame:
    """Return the outlier count, affected cluster count and outlier rate for each multiplier."""
    outlier_counts = [
        count_if(rule.is_outlier(multiplier)).alias(f"flagged_{index}")
        for index, multiplier in enumerate(multipliers)
    ]
    trial_exprs = [
        f"""struct(
            double({multiplier}) AS multiplier,
            coalesce(sum(flagged_{index}), 0) AS n_outliers,
            count_if(flagged_{index} > 0) AS n_clusters,
            sum(flagged_{index}) / sum(members) AS outlier_share)"""
        for index, multiplier in enumerate(multipliers)
    ]
    return (
        flag_outliers(scored, grouping)
        .groupBy(*grouping.keys)
        .agg(expr("count(*) AS members"), *outlier_counts)
        .selectExpr(f"array({', '.join(trial_exprs)}) AS trials")
        .select(inline("trials"))
    )


def find_multipliers_for_budgets(
    scored: DataFrame, grouping: Grouping, budgets_per_mille: Sequence[int]
) -> DataFrame:
    """Find the lowest multiplier that meets each budget, given in outliers per 1,000 points.

    The multiplier is the exact z-score at descending rank `n_allowed + 1`, or null if the budget
    covers every point that has a z-score.
    """
    # Use the constant key `pool` to rank all z-scores as a single group.
    statistics = checkpoint(
        compute_cluster_statistics(scored, grouping.keys).withColumn("pool", lit(0))
    )
    ((n_points, n_scores),) = statistics.selectExpr(
        "coalesce(sum(n_points), 0)",
        "coalesce(sum(n_points) FILTER (WHERE std_distance > 0), 0)",
    ).collect()
    budget_data = {
        "per_mille": pa.array(budgets_per_mille, pa.int32()),
        "n_allowed": [n_points * per_mille // 1000 for per_mille in budgets_per_mille],
    }
    budgets = scored.sparkSession.createDataFrame(pa.table(budget_data)).selectExpr(
        "*", "0 AS pool", f"{n_scores} AS n_points", "n_allowed + 1 AS rank"
    )
    negated_scores = (
        flag_outliers(scored, grouping, statistics=statistics)
        .filter("std_distance > 0")
        .selectExpr("pool", "-z_score AS value")
    )
    global_grouping = Grouping(("pool",), 1, nullable=False)
    targets = budgets.filter("rank <= n_points")
    cutoffs = find_values_at_ranks(
        negated_scores,
        global_grouping,
        "value",
        targets,
        len(budgets_per_mille),
        n_scores,
    )
    return budgets.join(cutoffs, "rank", "left").selectExpr(
        "per_mille",
        "n_allowed",
        "-value AS multiplier",
        f"coalesce(n_smaller, {n_scores}) AS n_flagged",
    )


def compute_cluster_metrics(
    points: DataFrame,
    models: Mapping[str, Model],
    multiplier: float = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Return scaled center, size, squared error and outlier count per model and non-empty cluster."""
    axes = shared_axes(models)
    center_cols = add_suffix(axes, "center_scaled")
    return (
        flag_outliers(
            score_with_models(points, models),
            multi_model_cluster_grouping(models),
            multiplier,
        )
        .groupBy("model_name", "cluster_id", *center_cols)
        .agg(
            expr("count(*) AS n_points"),
            F.sum(squared_error(axes)).alias("sum_squares"),
            expr("count_if(is_outlier) AS n_outliers"),
        )
        .withColumnsRenamed(dict(zip(center_cols, add_suffix(axes, "scaled"))))
    )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each point's latest non-null `label`, by review time and then by review ID."""
    latest_label = expr(
        "max_by(marked_outlier, struct(reviewed_at, review_id)) AS label"
    )
    return (
        reviews.filter("marked_outlier IS NOT NULL")
        .groupBy("point_id")
        .agg(latest_label)
    )


def evaluate_against_density(
    points: DataFrame, models: Mapping[str, Model], multipliers: Sequence[float]
) -> DataFrame:
    """Run `evaluate_against_labels` on unreviewed 2-D points using density-based pseudo-labels.

    The labels do not depend on k: points in dense regions are inliers, and points not adjacent to
    one are outliers. The ambiguous border points are reported as `n_fringe` and `n_fringe_flagged`.
    If all candidates have the same F1 score, none is marked best and `is_conclusive` is false.
    """
    labelled = with_remoteness(points).withColumnRenamed("is_remote", "label")
    metrics = evaluate_against_labels(points, labelled, models, multipliers)
    f1_varies = F.max("f1").over(Window.partitionBy()) > F.min("f1").over(
        Window.partitionBy()
    )
    metrics = metrics.withColumns(
        {"is_best": col("is_best") & f1_varies, "is_conclusive": f1_varies}
    )
    return metrics.withColumnsRenamed(
        {"n_open": "n_fringe", "n_open_flagged": "n_fringe_flagged"}
    )


def evaluate_against_labels(
    points: DataFrame,
    labelled: DataFrame,
    models: Mapping[str, Model],
    multipliers: Sequence[float],
) -> DataFrame:
    """Evaluate outlier flags against the `label` column of `labelled`, per model and multiplier.

    Thresholds are computed from all `points`. `is_best` marks the highest `f1`, breaking ties by
    highest multiplier, then lowest model name. `n_open` and `n_open_flagged` count null labels.
    """
    grouping = multi_model_cluster_grouping(models)
    statistics = compute_cluster_statistics(
        score_with_models(points, models), grouping.keys
    )
    flagged = flag_outliers(
        score_with_models(labelled, models), grouping, statistics=statistics
    )
    # A row flagged at one multiplier is flagged at all lower ones, so one count encodes every flag.
    sorted_multipliers = sorted(map(float, multipliers))
    n_exceeded = sum(
        rule.is_outlier(multiplier).cast("int") for multiplier in sorted_multipliers
    )
    counts = flagged.groupBy(
        "model_name", "label", n_exceeded.alias("n_exceeded")
    ).count()
    model_names = points.sparkSession.createDataFrame(
        pa.table({"model_name": list(models)})
    )
    metrics = (
        model_names.join(counts, "model_name", "left")
        .select(
            "*", posexplode(lit(sorted_multipliers)).alias("position", "multiplier")
        )
        .groupBy("model_name", "multiplier")
        .agg(
            expr("sum(IF(position < n_exceeded AND label, count, 0)) AS tp"),
            expr("sum(IF(position < n_exceeded AND NOT label, count, 0)) AS fp"),
            expr("sum(IF(position >= n_exceeded AND label, count, 0)) AS fn"),
            expr("coalesce(sum(IF(label IS NULL, count, 0)), 0) AS n_open"),
            expr(
                "sum(IF(position < n_exceeded AND label IS NULL, count, 0)) AS n_open_flagged"
            ),
        )
        .withColumn("f1", expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)"))
    )
    # An unpartitioned window is safe here: there is only one row per model and multiplier.
    ranking_window = Window.orderBy(desc("f1"), desc("multiplier"), "model_name")
    return metrics.withColumn("is_best", row_number().over(ranking_window) == 1)
