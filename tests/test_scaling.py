from pyspark.ml.linalg import VectorUDT

from strayscan.operators.scaling import find_bounds, scale, unscale
from strayscan.plans.scaling import assemble_features, minmax_scale
from strayscan.sources.models import load_bounds
from tests.support.compare import assert_same_rows, collect_sorted_rows


def _make_points_df(spark, rows):
    return spark.createDataFrame(
        [tuple(map(float, row)) for row in rows], "x double, y double"
    )


def test_scaling_is_exact_and_invertible(spark):
    rows = [(-10, 100), (0, 400), (10, 200), (30, 500)]
    bounds = find_bounds(_make_points_df(spark, rows))
    scaled = scale(_make_points_df(spark, rows), bounds).drop("x", "y")
    assert collect_sorted_rows(scaled, "*") == [
        (0, 0),
        (0.25, 0.75),
        (0.5, 0.25),
        (1, 1),
    ]
    assert collect_sorted_rows(unscale(scaled, bounds), "x", "y") == rows


def test_constant_axis_scales_to_midpoint_and_round_trips(spark):
    points = _make_points_df(spark, [(1, 7), (3, 7)])
    bounds = find_bounds(points)
    restored = unscale(scale(points, bounds).drop("x", "y"), bounds)
    assert collect_sorted_rows(restored, "y_scaled", "y") == [(0.5, 7), (0.5, 7)]


def test_range_that_overflows_double_scales_to_unit_interval(spark):
    points = _make_points_df(spark, [(-1.5e308, 0), (0, 5e-324), (1.5e308, 1e-323)])
    scaled = scale(points, find_bounds(points))
    assert collect_sorted_rows(scaled, "x_scaled", "y_scaled") == [
        (0, 0),
        (0.5, 0.5),
        (1, 1),
    ]


def test_unscale_with_stored_bounds_restores_original_values(
    spark, awkward_dir, tmp_path
):
    scaled = minmax_scale(spark, awkward_dir, str(tmp_path))
    restored = unscale(
        scaled.drop("x", "y"), load_bounds(spark, f"{tmp_path}/bounds.json")
    )
    assert_same_rows(restored.select(*scaled.columns).toPandas(), scaled.toPandas())


def test_features_are_stored_as_one_vector_column(spark, awkward_dir, tmp_path):
    assemble_features(spark, awkward_dir, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "features"))
    assert stored.columns == ["l_orderkey", "l_linenumber", "features"]
    assert stored.schema["features"].dataType == VectorUDT()
