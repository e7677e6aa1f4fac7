import shutil
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from strayscan.operators import neighbors, outlines
from strayscan.operators.grouping import Grouping
from strayscan.operators.medoids import find_cluster_medoids
from strayscan.plans.inspection import outlier_isolation
from strayscan.plans.monitoring import emerging_regions
from strayscan.sources.scratch import ScratchTables
from tests.support import plain, tables
from tests.support.compare import collect_sorted_rows


def _make_points_df(spark, points, **columns):
    return spark.createDataFrame(
        pd.DataFrame({"x": points[:, 0], "y": points[:, 1], **columns})
    )


def test_convex_hulls_of_square_line_and_single_point(spark, monkeypatch):
    monkeypatch.setattr(outlines, "ROWS_PER_STEP", 3)
    square = [(0, x, y) for x in range(5) for y in range(5)] * 2
    rows = square + [(1, step, -step) for step in range(9)] + [(2, 7, 7)] * 9
    points = spark.createDataFrame(rows, "cluster_id int, x int, y int").repartition(5)
    assert collect_sorted_rows(outlines.compute_convex_hulls(points), "*") == [
        *[(0, 1, 0, 0), (0, 2, 4, 0), (0, 3, 4, 4), (0, 4, 0, 4)],
        *[(1, 1, 0, 0), (1, 2, 8, -8)],
        (2, 1, 7, 7),
    ]


def _assert_medoids_within_tolerance(result, points, tolerance):
    assert sorted(result.cluster_id) == sorted(set(points.cluster_id))
    for medoid in result.itertuples():
        members = points[points.cluster_id == medoid.cluster_id]
        mean_distances = np.sqrt(
            plain.squared_distances(
                plain.to_xy_array(members), plain.to_xy_array(members)
            )
        ).mean(axis=1)
        index = members.point_id.tolist().index(medoid.point_id)
        assert (medoid.n_points, medoid.x, medoid.y) == (
            len(members),
            *plain.to_xy_array(members)[index],
        )
        assert medoid.mean_distance == pytest.approx(mean_distances[index])
        assert medoid.mean_distance <= (1 + tolerance) * mean_distances.min() + 1e-12


@pytest.mark.parametrize("tolerance", [0.02, 0.001])
def test_medoids_are_within_tolerance_for_irregular_clusters(spark, tolerance):
    rng = np.random.default_rng(3)
    angles = rng.normal(0, 1.5, 800)
    shapes = [
        np.column_stack([np.cos(angles), np.sin(angles)]),
        np.vstack(
            [rng.normal(0, 1, (500, 2)), rng.normal(90, 1, (299, 2)), [[34, 34]]]
        ),
        np.vstack([rng.normal(0, 1, (799, 2)), [[1e4, 0]]]),
        np.full((800, 2), 5.0),
    ]
    ids = np.arange(3200)
    points = _make_points_df(
        spark, np.vstack(shapes), point_id=ids, cluster_id=ids // 800
    )
    result = find_cluster_medoids(
        points, Grouping(("cluster_id",), 4), "point_id", tolerance
    )
    _assert_medoids_within_tolerance(result.toPandas(), points.toPandas(), tolerance)


def test_nearest_neighbor_distances_are_exact_with_deep_tree(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_LEAF_POINTS", 8)
    rng = np.random.default_rng(4)
    jitter = rng.normal(tables.STUCK_SENSOR_POINT, 1e-4, (500, 2))
    targets = np.vstack([tables.generate_point_cloud(rng, 3000), jitter, [[1e5, 0]]])
    random_probes = rng.normal(500, 900, (200, 2))
    probes = np.vstack([random_probes, jitter[:20] + 1e-5, targets[:3], [[0, 1e9]]])
    result = neighbors.with_nearest_neighbor_distance(
        _make_points_df(spark, probes), _make_points_df(spark, targets)
    ).toPandas()
    assert len(result) == len(probes)
    assert (
        result.gap
        == np.sqrt(
            plain.squared_distances(plain.to_xy_array(result), targets).min(axis=1)
        )
    ).all()


def test_nearest_neighbor_search_materializes_only_targets_near_probes(
    spark, monkeypatch
):
    original_store = ScratchTables.store
    stored_counts = []

    def store_spy(scratch, df):
        stored = original_store(scratch, df)
        if {"x", "y", "cell"} <= set(stored.columns):
            stored_counts.append(stored.count())
        return stored

    monkeypatch.setattr(ScratchTables, "store", store_spy)
    rng = np.random.default_rng(5)
    probes = rng.random((300, 2))
    targets = rng.random((20_000, 2))
    result = neighbors.with_nearest_neighbor_distance(
        _make_points_df(spark, probes), _make_points_df(spark, targets)
    ).toPandas()
    assert len(result) == len(probes)
    assert (
        result.gap
        == np.sqrt(
            plain.squared_distances(plain.to_xy_array(result), targets).min(axis=1)
        )
    ).all()
    assert 0 < sum(stored_counts) < len(targets) / 10


@pytest.mark.parametrize(
    ("probes", "targets", "gaps"),
    [
        ([], [(1.0, 1.0)], []),
        ([(1.0, 1.0)], [], []),
        ([(3.0, 4.0), (3.0, 4.0), (None, 4.0)], [(0.0, -0.0)] * 600, [5, 5]),
        ([(-0.0, 2.0), (0.0, 2.0)], [(float(x), 0.0) for x in range(600)], [2, 2]),
        ([(3.0, 4.0)], [(0.0, 0.0), (None, None), (-1e308, 1.0), (1e308, 1.0)], [5]),
    ],
    ids=["no probes", "no targets", "one location", "one line", "widest range"],
)
def test_nearest_neighbor_distance_handles_edge_cases(spark, probes, targets, gaps):
    input_dfs = (
        spark.createDataFrame(rows, "x double, y double") for rows in (probes, targets)
    )
    assert [
        row.gap
        for row in neighbors.with_nearest_neighbor_distance(*input_dfs).collect()
    ] == gaps


def test_isolation_deduplicates_outliers_and_skips_invalid_rows(spark, tmp_path):
    points = [(point_id, 0.0, 0.0) for point_id in range(100)] + [(100, 3.0, 4.0)]
    points += [
        (200, 30.0, 40.0),
        (200, 30.0, 40.0),
        (201, 30.0, 40.0),
        (None, -50.0, 0.0),
    ]
    points += [(300, 30.0, None), (301, np.nan, 40.0), (302, np.inf, 40.0)]
    rows_by_table = {
        "typed_points": [
            (point_id, None, None, tables.START, x, y) for point_id, x, y in points
        ],
        "model_bounds": [("current", 0.0, 1.0, 0.0, 1.0)],
        "model_centers": [("current", 7, 0.0, 0.0)],
    }
    result = outlier_isolation(
        spark, tables.write_tables(tmp_path, rows_by_table)
    ).orderBy("point_id")
    assert result.collect() == [(None, 7, 50, 50), (200, 7, 50, 45), (201, 7, 50, 45)]


def _expected_groups(cluster_ids, centers_by_id):
    sizes = cluster_ids.value_counts().sort_index()
    large_clusters = sizes.index[sizes >= sizes.mean() / 4].tolist()
    return plain.single_linkage(
        large_clusters,
        np.array([centers_by_id[cluster_id] for cluster_id in large_clusters]),
        5,
    )


def test_emerging_regions_detects_only_new_dense_cluster(spark, tmp_path):
    rng = np.random.default_rng(9)
    new_cluster = tables.generate_ellipse_points(rng, 300, [(500, 110)], radii=(60, 6))
    points_by_day = {
        0: tables.generate_point_cloud(rng, 20_000),
        9: tables.generate_point_cloud(rng, 5000),
        10: new_cluster,
    }
    dated_points = [
        (day, *point)
        for day, points in points_by_day.items()
        for point in points.tolist()
    ]
    rows = [
        (point_id, 1, None, tables.START + timedelta(days=day), x, y)
        for point_id, (day, x, y) in enumerate([*dated_points, (99, None, 1.0)])
    ]
    data_dir = tables.write_tables(tmp_path, {"typed_points": rows})
    (region,) = emerging_regions(spark, data_dir).where("is_cluster_sized").collect()
    assert region.n_points == pytest.approx(300, abs=15)
    assert region[2:6] == pytest.approx((440, 560, 104, 116), rel=0.05)


def test_sixth_sample_cluster_is_detected_despite_outlier_and_late_row(
    spark, sample_dir, tmp_path
):
    def get_largest_region(data_dir, *args):
        regions = emerging_regions(spark, data_dir, *args).collect()
        return max(regions, key=lambda region: region.n_points)

    table_dir = tmp_path / "typed_points.parquet"
    table_dir.mkdir()
    shutil.copy(f"{sample_dir}/typed_points.parquet", table_dir / "sample")
    anomalous_rows = [(-1, 1, tables.START, tables.START, 1e6, 1e6)]
    anomalous_rows += [(-2, 1, None, datetime(2024, 4, 10), 0.0, 0.0)]
    tables.write_rows(table_dir / "odd", "typed_points", anomalous_rows)
    sixth_cluster = get_largest_region(sample_dir)
    assert sixth_cluster.is_cluster_sized and sixth_cluster.n_points > 40
    assert get_largest_region(str(tmp_path))[1:] == pytest.approx(
        sixth_cluster[1:], rel=0.15
    )
    assert not get_largest_region(sample_dir, date(2024, 3, 24)).is_cluster_sized
