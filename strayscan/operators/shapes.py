"""Elongation and orientation of 2-D clusters, derived from their covariance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit, sqrt, when

from strayscan.functions import rule
from strayscan.functions.numeric import euclidean
from strayscan.functions.rule import DEFAULT_MULTIPLIER
from strayscan.operators.assignment import squared_error
from strayscan.operators.grouping import Grouping
from strayscan.operators.outliers import compute_cluster_statistics

# A cluster is treated as collinear if its minor-to-major axis ratio is at most this value,
MIN_ASPECT = 1e-4
# or if its squared correlation is within this tolerance of 1.
MIN_DECORRELATION = 1e-9


def _covariance_aggregates(x: str, y: str) -> list[Column]:
    """Build mean and covariance aggregates, forcing exactly zero variance for a constant axis."""
    x_varies = f"min({x}) < max({x})"
    y_varies = f"min({y}) < max({y})"
    return [
        expr("count(*) AS n_points"),
        expr(f"avg({x}) AS x_mean"),
        expr(f"avg({y}) AS y_mean"),
        expr(f"IF({x_varies}, var_pop({x}), 0) AS xx"),
        expr(f"IF({y_varies}, var_pop({y}), 0) AS yy"),
        expr(f"IF({x_varies} AND {y_varies}, covar_pop({x}, {y}), 0) AS xy"),
    ]


def compute_shape_profile(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each cluster's shape metrics in scaled space.

    Returns the center's offset from the mean, the standard deviation along each principal axis,
    and the density.
    """
    center_cols = ["x_center_scaled", "y_center_scaled"]
    eigen_mean = expr("(xx + yy) / 2")
    half_eigengap = expr("hypot((xx - yy) / 2, xy)")
    major_sd = sqrt(eigen_mean + half_eigengap)
    minor_sd = sqrt(greatest(eigen_mean - half_eigengap, lit(0.0)))
    return (
        scored.groupBy(*keys, *center_cols)
        .agg(*_covariance_aggregates("x_scaled", "y_scaled"))
        .select(
            *keys,
            "n_points",
            euclidean(center_cols, ["x_mean", "y_mean"]).alias("center_offset"),
            major_sd.alias("major_sd"),
            when(minor_sd > major_sd * MIN_ASPECT, minor_sd)
            .otherwise(0.0)
            .alias("minor_sd"),
        )
        .withColumn("density", expr("try_divide(n_points, major_sd * minor_sd)"))
    )


def with_mahalanobis_distance(assigned: DataFrame, grouping: Grouping) -> DataFrame:
    """Add `shape_distance`, the Mahalanobis distance from the cluster's mean.

    The distance is null for degenerate clusters, whose points are identical or collinear.
    """
    moments = assigned.groupBy(*grouping.keys).agg(*_covariance_aggregates("x", "y"))
    moments = moments.withColumn("tilt", expr("try_divide(xy, sqrt(xx) * sqrt(yy))"))
    z_x = "try_divide(x - x_mean, sqrt(xx))"
    z_y = "try_divide(y - y_mean, sqrt(yy))"
    distance = expr(f"""
        CASE WHEN tilt * tilt < 1 - {MIN_DECORRELATION}
             THEN sqrt(pow({z_x}, 2) + pow({z_y} - tilt * {z_x}, 2) / (1 - tilt * tilt)) END
    """)
    scored = grouping.attach(assigned, moments).withColumn("shape_distance", distance)
    return scored.select(*assigned.columns, "shape_distance")


def find_scale_dependent_outliers(
    scored: DataFrame, grouping: Grouping, multiplier: float = DEFAULT_MULTIPLIER
) -> DataFrame:
    """Return points that are outliers in original units or in scaled space, but not in both."""
    scored = scored.withColumn("scaled_distance", sqrt(squared_error()))
    statistics = compute_cluster_statistics(
        scored, grouping.keys, ["distance", "scaled_distance"]
    )
    is_unscaled_outlier = rule.is_outlier(multiplier)
    return (
        grouping.attach(scored, statistics)
        .filter(is_unscaled_outlier != rule.is_outlier(multiplier, "scaled_distance"))
        .withColumn(
            "flagged_in", when(is_unscaled_outlier, "original").otherwise("scaled")
        )
    )
