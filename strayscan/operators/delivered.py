"""Score and audit external cluster assignments: scaled points labeled with a model and cluster."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, sqrt, when

from strayscan.functions.nearest import nearest_center_distance
from strayscan.functions.numeric import all_finite
from strayscan.model import Model, shared_axes, add_suffix
from strayscan.operators.assignment import squared_error, with_distance
from strayscan.operators.cleaning import filter_valid_points
from strayscan.operators.scaling import unscale_by_row_bounds
from strayscan.sources.models import build_catalog_df

CLUSTER_KEYS = ("model_name", "cluster_id")
# A point is misassigned only if another center is closer by more than this, in scaled space.
MISASSIGNMENT_TOLERANCE = 1e-9


def score_delivered(
    assignments_df: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Add the point and center coordinates in original units, and the `distance` between them.

    The supplied assignment is kept even if another center is closer. Rows with invalid coordinates
    or an unknown cluster are dropped; `audit_deliveries` counts them.
    """
    axes = shared_axes(models)
    catalog_df = build_catalog_df(assignments_df.sparkSession, models)
    valid_df = filter_valid_points(assignments_df, add_suffix(axes, "scaled"))
    matched_df = valid_df.join(broadcast(catalog_df), list(CLUSTER_KEYS))
    return with_distance(unscale_by_row_bounds(matched_df, axes), axes)


def audit_deliveries(
    assignments_df: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Count invalid, orphaned, misassigned and correct rows for each supplied model name."""
    axes = shared_axes(models)
    catalog_df = build_catalog_df(assignments_df.sparkSession, models)
    scaled_cols = add_suffix(axes, "scaled")
    is_valid = coalesce(all_finite(scaled_cols), lit(False))
    nearest_distance = nearest_center_distance(
        {name: model.centers for name, model in models.items()},
        when(is_valid, col("model_name")),
        scaled_cols,
    )
    assigned_distance = sqrt(squared_error(axes))
    status = (
        when(~is_valid, "invalid")
        .when(assigned_distance.isNull(), "orphan")
        .when(
            assigned_distance > col("shortest") + MISASSIGNMENT_TOLERANCE, "misassigned"
        )
        .otherwise("fine")
    )
    count_exprs = [
        expr(f"count_if(verdict = '{status_name}') AS n_{status_name}")
        for status_name in ("invalid", "orphan", "misassigned", "fine")
    ]
    return (
        assignments_df.withColumn("shortest", nearest_distance)
        .join(broadcast(catalog_df), list(CLUSTER_KEYS), "left")
        .withColumn("verdict", status)
        .groupBy("model_name")
        .agg(expr("count(*) AS n_rows"), *count_exprs)
    )
