"""Cluster assignment and scoring. None of these operators shuffle the points.

The nearest center is found in scaled space, where the model was fitted. The distance used by the
outlier rule is measured in original units.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, posexplode, struct

from strayscan.functions.nearest import nearest_center
from strayscan.functions.numeric import euclidean, sql, squared_distance
from strayscan.model import XY, Centers, Model, shared_axes, add_suffix
from strayscan.operators.grouping import Grouping
from strayscan.operators.scaling import scale, scaled_position
from strayscan.sources.models import build_catalog_df, build_centers_df


def cluster_grouping(model: Model) -> Grouping:
    """Return the grouping for a single model's clusters, keyed by `cluster_id`."""
    return Grouping(("cluster_id",), len(model.centers), nullable=False)


def multi_model_cluster_grouping(models: Mapping[str, Model]) -> Grouping:
    """Return the grouping for multiple models' clusters, keyed by the catalog's `center_no`."""
    n_centers = sum(len(model.centers) for model in models.values())
    return Grouping(("center_no",), n_centers, nullable=False)


def predict_cluster_id(model: Model) -> Column:
    """Return an expression for the cluster id of a valid point."""
    return nearest_center(model.centers, scaled_position(model.bounds))


def squared_error(axes: Sequence[str] = XY) -> Column:
    """Return a scored point's squared distance to its center in scaled space (the K-means loss)."""
    return squared_distance(
        add_suffix(axes, "scaled"), add_suffix(axes, "center_scaled")
    )


def with_distance(points_df: DataFrame, axes: Sequence[str] = XY) -> DataFrame:
    """Add the Euclidean `distance` from each point to its `<axis>_center` coordinates."""
    return points_df.withColumn("distance", euclidean(axes, add_suffix(axes, "center")))


def with_cluster(points_df: DataFrame, model: Model) -> DataFrame:
    """Add the `cluster_id` of the nearest center to valid points."""
    return points_df.withColumn("cluster_id", predict_cluster_id(model))


def assign(points_df: DataFrame, model: Model) -> DataFrame:
    """Add `<axis>_scaled` and the `cluster_id` of the nearest center to valid points."""
    return scale(with_cluster(points_df, model), model.bounds)


def score(points_df: DataFrame, model: Model) -> DataFrame:
    """Assign valid points to clusters and add their center and `distance`. Supports streaming."""
    return score_assigned(with_cluster(points_df, model), model)


def score_assigned(assigned_df: DataFrame, model: Model) -> DataFrame:
    """Add the `score` columns to points that already have a `cluster_id`. Runs entirely in the JVM."""
    centers_df = build_centers_df(assigned_df.sparkSession, model)
    scaled_df = scale(
        assigned_df.drop(*centers_df.drop("cluster_id").columns), model.bounds
    )
    return with_distance(
        cluster_grouping(model).attach(scaled_df, centers_df), model.axes
    )


def score_with_models(points_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score points with multiple models in one scan, returning a row per point and `model_name`.

    All models must have the same axes.
    """
    assignments, id_offset = [], 0
    for model in models.values():
        scaled_cols = scaled_position(model.bounds)
        center_no = nearest_center(
            Centers.numbered(model.centers.positions, id_offset), scaled_cols
        )
        assignments.append(struct(center_no.alias("center_no"), *scaled_cols))
        id_offset += len(model.centers)
    assigned_df = points_df.select("*", inline(array(*assignments)))
    catalog_df = build_catalog_df(points_df.sparkSession, models)
    return with_distance(
        multi_model_cluster_grouping(models).attach(assigned_df, catalog_df),
        shared_axes(models),
    )


def score_against_means(
    vectors_df: DataFrame, grouping: Grouping, vector_col: str, n_dims: int
) -> DataFrame:
    """Replace an array column with its `distance` to the mean of its preassigned cluster."""
    means_df = (
        vectors_df.select(
            *grouping.keys, posexplode(sql(vector_col)).alias("_axis", "_value")
        )
        .groupBy(*grouping.keys, "_axis")
        .agg(expr("count(*) AS _size"), expr("avg(_value) AS _mean"))
        .groupBy(*grouping.keys, "_size")
        .agg(expr("sort_array(collect_list(struct(_axis, _mean)))._mean AS _means"))
    )
    squared_diffs = f"zip_with({sql(vector_col)}, _means, (value, mean) -> (value - mean) * (value - mean))"
    distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    with_means_df = grouping.attach(
        vectors_df, means_df, size="_size", per_group=n_dims
    )
    return with_means_df.withColumn("distance", distance).drop(
        vector_col, "_size", "_means"
    )
