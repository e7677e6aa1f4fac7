import numpy as np
import pytest

from strayscan.operators.grouping import Grouping
from strayscan.operators.sampling import sample_each_group
from strayscan.plans import inspection
from tests.support import plain, tables
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def points(awkward_dir):
    deduplicated = plain.typed_points(awkward_dir).drop_duplicates("point_id")
    return plain.score_points(deduplicated, awkward_dir).set_index("point_id")


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(200_000).selectExpr("id", "id % 100 AS lot")
    groups = Grouping(("lot",), 100)
    sampled = collect_sorted_rows(
        sample_each_group(df, groups, 50, "id"), "id", "weight"
    )
    repartitioned_sample = sample_each_group(df.repartition(3), groups, 50, "id")
    assert collect_sorted_rows(repartitioned_sample, "id", "weight") == sampled
    ids, weights = np.array(sampled, dtype=int).T
    assert set(np.bincount(ids % 100)) == {50} and set(weights) == {40}
    assert np.abs(np.bincount(ids // 20_000) - 500).max() < 100


def test_peer_distances_are_exact_means_over_sampled_peers(spark, awkward_dir, points):
    result = (
        inspection.peer_distance_outliers(spark, awkward_dir)
        .toPandas()
        .set_index("point_id")
    )
    assert sorted(result.index) == sorted(points.index)
    for cluster_id, members in points.groupby("cluster_id"):
        actual = result.loc[members.index]
        assert set(actual.cluster_id) == {cluster_id} and actual.is_peer.sum() == min(
            100, len(members)
        )
        distances = np.sqrt(
            plain.squared_distances(
                plain.to_xy_array(members), plain.to_xy_array(members[actual.is_peer])
            )
        )
        np.testing.assert_allclose(actual.peer_distance, distances.mean(axis=1))
    expected_flags = plain.is_outlier(result.peer_distance, result.cluster_id)
    assert (
        result.is_outlier.tolist() == expected_flags.tolist() and expected_flags.any()
    )


def test_plot_sample_keeps_all_outliers_and_weights_sum_to_row_counts(
    spark, awkward_dir, points
):
    result = inspection.plot_sample(spark, awkward_dir).toPandas().set_index("point_id")
    columns = ["cluster_id", "x", "y", "is_outlier"]
    assert result.index.is_unique and result[columns].equals(
        points.loc[result.index, columns]
    )
    outlier_weights = dict.fromkeys(points.index[points.is_outlier], 1)
    assert result.weight[result.is_outlier].to_dict() == outlier_weights
    sizes = points[~points.is_outlier].groupby("cluster_id").size()
    inlier_weights = result[~result.is_outlier].groupby("cluster_id").weight
    assert (
        inlier_weights.size().tolist() == sizes.clip(upper=100).tolist()
        and sizes.max() > 1000
    )
    np.testing.assert_allclose(inlier_weights.sum(), sizes)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Return a data directory and its scored points, with clusters far above the sample size."""
    coordinates = tables.generate_ellipse_points(
        np.random.default_rng(1), 20_000
    ).tolist()
    rows = [
        (point_id, 1, None, tables.START, *point)
        for point_id, point in enumerate(sorted(coordinates))
    ]
    tmp_dir = tmp_path_factory.mktemp("crowded")
    data_dir = tables.write_tables(
        tmp_dir, {**tables.make_tables_without_valid_points(), "typed_points": rows}
    )
    return data_dir, plain.score_points(plain.typed_points(data_dir), data_dir)


def test_peer_distances_approximate_mean_distance_to_all_members(spark, crowded):
    data_dir, points = crowded
    result = inspection.peer_distance_outliers(spark, data_dir).drop("is_outlier")
    points = points.merge(result.toPandas())
    errors = [
        members.peer_distance
        / np.sqrt(
            plain.squared_distances(
                plain.to_xy_array(members), plain.to_xy_array(members)
            )
        ).mean(axis=1)
        - 1
        for _, members in points.groupby("cluster_id")
    ]
    assert (
        points.is_peer.mean() < 0.15
        and (np.abs(np.concatenate(errors)) <= 0.25).mean() >= 0.9
    )


def test_plot_sample_means_approximate_cluster_means(spark, crowded):
    data_dir, points = crowded
    sample, population = (
        df[~df.is_outlier].groupby("cluster_id")[["point_id", "x", "y"]]
        for df in (inspection.plot_sample(spark, data_dir).toPandas(), points)
    )
    within_tolerance = (
        sample.mean() - population.mean()
    ).abs() <= 0.4 * population.std(ddof=0)
    assert within_tolerance.all(axis=1).mean() >= 0.95


@pytest.mark.parametrize(
    "query", [inspection.peer_distance_outliers, inspection.plot_sample]
)
def test_result_is_empty_without_valid_points(spark, pointless_dir, query):
    assert query(spark, pointless_dir).collect() == []
