"""Queries that fit, refit, apply and export models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strayscan.errors import NoPointsError
from strayscan.jobs.model_refresh import refresh_model
from strayscan.jobs.stored_models import refit_model
from strayscan.model import XY, Model
from strayscan.operators import fitting
from strayscan.operators.assignment import assign
from strayscan.operators.layout import cached, ensure_parallelism
from strayscan.operators.scaling import unscale_by_row_bounds
from strayscan.plans.inputs import (
    CURRENT_MODEL,
    load_current_model,
    load_line_points,
    typed_points,
)
from strayscan.plans.shared_sql import CENTERS_CTE, SCORED_TYPED_POINTS_CTE
from strayscan.sources import exports
from strayscan.sources.models import build_centers_df, load_model, save_model
from strayscan.sources.scratch import create_scratch_dir
from strayscan.sources.tables import read_table

REFRESH_CUTOFF = date(2024, 3, 29)


def _centers_with_counts(points: DataFrame, model: Model) -> DataFrame:
    """Return each center in scaled and original units, with its cluster size."""
    cluster_sizes = fitting.count_cluster_sizes(points, model)
    centers = build_centers_df(points.sparkSession, model, n_points=cluster_sizes)
    return centers.withColumnsRenamed(
        {f"{axis}_center_scaled": f"{axis}_scaled" for axis in XY}
    )


def kmeans_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the over-clustering model to convergence, save it as `fitted` and return the saved centers."""
    points = typed_points(spark, data_dir)
    model_dir = f"{output_dir or create_scratch_dir(spark)}/model"
    save_model(spark, fitting.fit_model(points), model_dir, "fitted")
    centers = _centers_with_counts(points, load_model(spark, model_dir, "fitted"))
    return centers.withColumn("cluster_id", centers.cluster_id.cast("int"))


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centers found by MLlib K-means, as a baseline for the other fits."""
    points = typed_points(spark, data_dir)
    return _centers_with_counts(
        points, fitting.fit_with_mllib(ensure_parallelism(points.select(*XY)))
    )


def approx_kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit centers on a coreset of the parsed raw lines, and count cluster sizes over all points."""
    with cached(load_line_points(spark, data_dir)) as points:
        try:
            model = fitting.fit_on_coreset(points)
        except NoPointsError:
            model = Model.without_centers()
        return _centers_with_counts(points, model).drop("x_scaled", "y_scaled")


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the current model from its existing centers to keep cluster IDs stable."""
    points = typed_points(spark, data_dir)
    initial_model = load_current_model(spark, data_dir)
    output_dir = output_dir or create_scratch_dir(spark)
    model, iterations = refit_model(points, initial_model, output_dir, "refitted")
    return _centers_with_counts(points, model).selectExpr(
        "cluster_id", "x_scaled", "y_scaled", "n_points", f"{iterations} AS n_rounds"
    )


def model_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
    cutoff: date = REFRESH_CUTOFF,
) -> DataFrame:
    """Fit a new model and publish it if it outperforms the stored one on the latest data."""
    raw_points = read_table(spark, data_dir, "typed_points")
    return refresh_model(
        raw_points,
        data_dir,
        model_name,
        cutoff,
        output_dir or create_scratch_dir(spark),
    )


def remove_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three passes of outlier removal and refitting to correct centers biased by outliers."""
    points = typed_points(spark, data_dir)
    model = load_current_model(spark, data_dir)
    return fitting.refit_without_outliers(points, model, n_passes=3)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the nearest center of the current model."""
    assigned = assign(
        typed_points(spark, data_dir), load_current_model(spark, data_dir)
    )
    return assigned.select("point_id", "x_scaled", "y_scaled", "cluster_id")


KMEANS_ASSIGN_SQL = f"""
WITH {SCORED_TYPED_POINTS_CTE}
SELECT point_id, x_scaled, y_scaled, cluster_id FROM scored
"""


def sink_centers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the centers to one CSV file per stored model, then read back and return the lines."""
    bounds = read_table(spark, data_dir, "model_bounds")
    scaled_centers = read_table(spark, data_dir, "model_centers").join(
        bounds, "model_name"
    )
    centers = unscale_by_row_bounds(scaled_centers).withColumnsRenamed(
        {"x": "x_center", "y": "y_center"}
    )
    centers_dir = f"{output_dir or create_scratch_dir(spark)}/centers"
    exports.write_centers_by_model(centers, centers_dir)
    return exports.read_center_lines(spark, centers_dir)


SINK_CENTERS_CSV_SQL = f"""
WITH {CENTERS_CTE}
SELECT DISTINCT model_name, 1 AS line_no, 'x,y,clusterId' AS line_text FROM centers
UNION ALL
SELECT model_name, 1 + (row_number() OVER (PARTITION BY model_name ORDER BY cluster_id))::INTEGER,
    concat_ws(
        ',', x_center::VARCHAR::DECIMAL(38, 6), y_center::VARCHAR::DECIMAL(38, 6), cluster_id
    )
FROM centers
"""
