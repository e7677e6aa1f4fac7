"""K-means fitting. A k far above the true cluster count approximates any shape with small clusters.

Every function takes valid points in original units and scans them several times.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from strayscan.functions.numeric import sql, min_max_unscale
from strayscan.functions.rule import DEFAULT_MULTIPLIER
from strayscan.kernels.batches import to_coordinate_array
from strayscan.model import XY, Centers, Model
from strayscan.operators.assignment import predict_cluster_id, cluster_grouping, score
from strayscan.operators.lloyd import UNTIL_STILL, PointBlocks, Schedule, refine
from strayscan.operators.outliers import drop_outliers, flag_outliers
from strayscan.operators.scaling import require_bounds, with_feature_vector
from strayscan.operators.seeding import draw_coreset, parallel_starts
from strayscan.sources.scratch import ScratchTables

DEFAULT_K = 200
DEFAULT_SEED = 22


def fit_models(
    points_df: DataFrame,
    k_values: Sequence[int],
    axes: Sequence[str] = XY,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = UNTIL_STILL,
) -> dict[int, Model]:
    """Fit one model per k on all points, sharing each scan across the fits.

    Each fit uses k-means|| initialization and up to 20 Lloyd iterations, regardless of input size.
    Cluster ids are consecutive from 0. Raises `NoPointsError` if there are no points.
    """
    if min(k_values) < 1:
        raise ValueError(f"k must be at least 1, not {min(k_values)}")
    bounds = require_bounds(points_df, axes)
    with PointBlocks(points_df, bounds) as blocks:
        fits = refine(blocks, parallel_starts(blocks, k_values, seed), schedule)
    return {
        k: Model(bounds, Centers.numbered(fit.centers.positions))
        for k, fit in zip(k_values, fits)
    }


def fit_model(
    points_df: DataFrame,
    k: int = DEFAULT_K,
    axes: Sequence[str] = XY,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = UNTIL_STILL,
) -> Model:
    """Fit up to k centers on all points."""
    return fit_models(points_df, [k], axes, seed, schedule)[k]


def fit_on_coreset(
    points_df: DataFrame,
    k: int = DEFAULT_K,
    axes: Sequence[str] = XY,
    seed: int = DEFAULT_SEED,
) -> Model:
    """Fit on a bounded, weighted sample. Needs only two scans, at a slightly higher K-means cost."""
    coreset = draw_coreset(points_df, axes, k, seed)
    return Model(coreset.bounds, coreset.centers(k, seed))


def fit_with_mllib(
    points_df: DataFrame,
    k: int = DEFAULT_K,
    axes: Sequence[str] = XY,
    seed: int = DEFAULT_SEED,
) -> Model:
    """Fit with MLlib's K-means, using k-means|| initialization and up to 20 iterations."""
    bounds = require_bounds(points_df, axes)
    features_df = with_feature_vector(points_df, bounds, "_features")
    # The default block solver can crash when there are fewer than k distinct points.
    kmeans = KMeans(k=k, seed=seed, featuresCol="_features", solver="row")
    kmeans_model = kmeans.fit(features_df.select("_features"))
    return Model(bounds, Centers.numbered(np.array(kmeans_model.clusterCenters())))


def count_cluster_sizes(points_df: DataFrame, model: Model) -> np.ndarray:
    """Count the points assigned to each cluster, in the order of the model's centers."""
    counts = dict(
        points_df.select(predict_cluster_id(model).alias("id"))
        .groupBy("id")
        .count()
        .collect()
    )
    return np.array(
        [counts.get(cluster_id, 0) for cluster_id in model.centers.ids.tolist()],
        dtype=np.int64,
    )


def refit_without_outliers(
    points_df: DataFrame,
    model: Model,
    n_passes: int,
    multiplier: float = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Iteratively drop outliers and recompute each center as the mean of its remaining points.

    Dropped points are excluded from all later passes. Returns one row per pass (`round_no`) and
    non-empty cluster, with `n_kept`, `n_removed` and the updated center in original units.
    """
    bounds, history = model.bounds, []
    agg_exprs = [
        expr("count_if(NOT is_outlier) AS n_kept"),
        expr("count_if(is_outlier) AS n_removed"),
        *(
            expr(f"avg({name}) FILTER (WHERE NOT is_outlier) AS {name}")
            for name in map(sql, bounds.scaled_axes)
        ),
    ]
    with ScratchTables() as scratch:
        flagged_df = points_df
        for round_no in range(1, n_passes + 1):
            next_flagged_df = flag_outliers(
                score(points_df, model), cluster_grouping(model), multiplier
            )
            next_flagged_df = next_flagged_df.select(
                *bounds.axes, *bounds.scaled_axes, "cluster_id", "is_outlier"
            )
            flagged_df = (
                scratch.replace(flagged_df, next_flagged_df)
                if round_no < n_passes
                else next_flagged_df
            )
            cluster_stats = (
                flagged_df.groupBy("cluster_id")
                .agg(*agg_exprs)
                .toArrow()
                .sort_by("cluster_id")
            )
            history.append(
                points_df.sparkSession.createDataFrame(cluster_stats).withColumn(
                    "round_no", lit(round_no)
                )
            )
            if not cluster_stats.num_rows:
                break
            positions = to_coordinate_array(
                cluster_stats.select(bounds.scaled_axes).columns
            ).T
            model = Model(
                bounds, Centers(cluster_stats["cluster_id"].to_numpy(), positions)
            )
            points_df = drop_outliers(flagged_df).select(*bounds.axes)
    center_cols = [
        min_max_unscale(f"{axis}_scaled", low, high).alias(f"{axis}_center")
        for axis, low, high in bounds.per_axis()
    ]
    history_df = reduce(DataFrame.unionByName, history)
    return history_df.select(
        "round_no", "cluster_id", "n_kept", "n_removed", *center_cols
    )
