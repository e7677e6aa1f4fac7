"""Queries for feature bounds and min-max scaling."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from strayscan.model import XY
from strayscan.operators import scaling
from strayscan.operators.cleaning import (
    unpack_vectors,
    filter_valid_points,
    filter_valid_vectors,
)
from strayscan.operators.grouping import Grouping
from strayscan.plans.inputs import typed_points
from strayscan.plans.shared_sql import TYPED_POINTS_CTE, scale_over_window_sql
from strayscan.sources.models import save_bounds
from strayscan.sources.scratch import create_scratch_dir
from strayscan.sources.tables import read_table, write_table

WIDE_POINT_AXES = 8
LINE_ITEM_AXES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each axis after cleaning, including outliers."""
    return scaling.compute_axis_bounds(typed_points(spark, data_dir))


FEATURE_BOUNDS_SQL = f"""
WITH {TYPED_POINTS_CTE}
SELECT count(*) AS n_points, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
FROM points HAVING count(*) > 0
"""


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale both axes to [0, 1] and save the bounds to `bounds.json` for the inverse transform."""
    points = typed_points(spark, data_dir).select("point_id", "source_id", *XY)
    bounds = scaling.find_bounds(points)
    save_bounds(spark, bounds, f"{output_dir or create_scratch_dir(spark)}/bounds.json")
    return scaling.scale(points, bounds)


MINMAX_SCALE_SQL = f"""
WITH {TYPED_POINTS_CTE}
SELECT point_id, source_id, x, y,
    {scale_over_window_sql("x")} AS x_scaled, {scale_over_window_sql("y")} AS y_scaled
FROM points
"""


def per_source_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each source by its own bounds. Points with a null `source_id` form a separate group."""
    scaled = scaling.scale_each_group(
        typed_points(spark, data_dir), Grouping(("source_id",))
    )
    return scaled.select("point_id", "source_id", "x_scaled", "y_scaled")


PER_SOURCE_SCALING_SQL = f"""
WITH {TYPED_POINTS_CTE}
SELECT point_id, source_id,
    {scale_over_window_sql("x", "PARTITION BY source_id")} AS x_scaled,
    {scale_over_window_sql("y", "PARTITION BY source_id")} AS y_scaled
FROM points
"""


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write four numeric columns as one scaled feature vector per row, and return its elements."""
    line_items = filter_valid_points(
        read_table(spark, data_dir, "lineitem"), LINE_ITEM_AXES
    )
    vectors = scaling.with_feature_vector(
        line_items, scaling.find_bounds(line_items, LINE_ITEM_AXES)
    )
    path = f"{output_dir or create_scratch_dir(spark)}/features"
    saved_vectors = write_table(vectors.drop(*LINE_ITEM_AXES), path)
    element_exprs = [
        f"elements[{index}] AS f{index}" for index in range(len(LINE_ITEM_AXES))
    ]
    unpacked = saved_vectors.withColumn(
        "elements", vector_to_array(saved_vectors.features)
    )
    return unpacked.selectExpr("l_orderkey", "l_linenumber", *element_exprs)


ASSEMBLE_FEATURES_SQL = f"""
SELECT l_orderkey, l_linenumber,
    {scale_over_window_sql("l_quantity")} AS f0, {scale_over_window_sql("l_extendedprice")} AS f1,
    {scale_over_window_sql("l_discount")} AS f2, {scale_over_window_sql("l_tax")} AS f3
FROM lineitem
WHERE isfinite(l_quantity) AND isfinite(l_extendedprice)
    AND isfinite(l_discount) AND isfinite(l_tax)
"""


def scale_wide_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each axis of the valid feature arrays and return one row per vector and axis."""
    vectors = filter_valid_vectors(
        read_table(spark, data_dir, "wide_points"), "features", WIDE_POINT_AXES
    )
    points, axes = unpack_vectors(vectors, "features", WIDE_POINT_AXES)
    return scaling.unpivot_axes(
        points.drop("features"), scaling.find_bounds(points, axes)
    )


SCALE_WIDE_POINTS_SQL = f"""
WITH entries AS (
    SELECT vector_id, unnest(range(8))::INTEGER AS axis, unnest(features) AS original
    FROM wide_points
    WHERE len(features) = 8 AND len([v FOR v IN features IF isfinite(v)]) = 8
)
SELECT *, {scale_over_window_sql("original", "PARTITION BY axis")} AS scaled FROM entries
"""
