import numpy as np
import pandas as pd
import pytest

from strayscan.operators.fitting import fit_models
from strayscan.operators.grouping import Grouping
from strayscan.operators.suitability import assess_data_sets
from strayscan.operators.tuning import find_multipliers_for_budgets
from strayscan.plans import comparison, tuning
from strayscan.plans.inputs import load_line_points
from tests.support import plain, tables
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_silhouette_matches_pairwise_reference(spark, awkward_dir):
    raw_points = plain.to_xy_array(plain.typed_points(awkward_dir))
    result = comparison.model_quality(spark, awkward_dir).collect()
    assert len(result) == 6
    for row in result:
        low, high, centers = plain.load_stored_model(awkward_dir, row.model_name)
        points = plain.scale(raw_points, low, high)
        membership = pd.get_dummies(plain.nearest(points, centers)).to_numpy()
        distance_sums = plain.squared_distances(points, points) @ membership
        sizes = membership.sum(axis=0)
        own_cluster_size = membership @ sizes
        within = distance_sums[membership] / np.maximum(own_cluster_size - 1, 1)
        between = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
        scores = np.where(
            own_cluster_size > 1, (between - within) / np.maximum(within, between), 0
        )
        cost = plain.squared_distances(points, centers).min(axis=1).sum()
        assert row[1:] == pytest.approx((len(sizes), cost, scores.mean()), rel=1e-9)


def test_single_cluster_has_null_silhouette_and_perfect_agreement(spark, tmp_path):
    duplicates = [(1, 1, tables.START, tables.START, 5.0, 5.0)] * 2
    data_dir = tables.write_tables(
        tmp_path,
        {**tables.make_tables_without_valid_points(), "typed_points": duplicates},
    )
    quality_df = comparison.model_quality(spark, data_dir)
    assert (
        collect_sorted_rows(quality_df, "n_clusters", "silhouette") == [(1, None)] * 6
    )
    assert (
        collect_sorted_rows(
            comparison.model_agreement(spark, data_dir), "adjusted_rand"
        )
        == [(1,)] * 15
    )


def test_flagged_count_stays_within_budget_with_tied_scores(spark):
    rows = [(0, 1.0)] * 95 + [(0, 9.0)] * 4 + [(0, 20.0)] + [(1, 3.0)] * 900
    scored_df = spark.createDataFrame(rows, "cluster_id int, distance double")
    result = find_multipliers_for_budgets(
        scored_df, Grouping(("cluster_id",), 2), [0, 3, 5, 100]
    )
    counts = collect_sorted_rows(
        result, "n_allowed", "n_flagged", result.multiplier.isNull()
    )
    assert counts == [(0, 0, False), (3, 1, False), (5, 5, False), (100, 100, True)]


def test_learned_score_ranks_held_out_outliers_above_inliers(spark, sample_dir):
    result = tuning.learn_outlier_score(spark, sample_dir).toPandas()
    points = plain.typed_points(sample_dir).drop_duplicates("point_id").merge(result)
    assert len(points) == len(result) and result.outlier_score.between(0, 1).all()
    assert points.groupby(["x", "y"]).outlier_score.nunique().max() == 1
    assert result.held_out.equals(result.point_id % 5 == 0)
    held_out = result[result.held_out].groupby("review_label").outlier_score
    outliers = held_out.get_group(True).to_numpy()
    inliers = held_out.get_group(False).to_numpy()
    assert (np.sign(outliers[:, None] - inliers).mean() + 1) / 2 >= 0.85


def test_held_out_labels_do_not_affect_scores(spark, awkward_dir, tmp_path):
    rows_by_table = tables.make_edge_case_tables()
    rows_by_table["point_reviews"] = [
        (review_id, point_id, reviewed_at, not label if point_id % 5 == 0 else label)
        for review_id, point_id, reviewed_at, label in rows_by_table["point_reviews"]
    ]
    before, after = (
        tuning.learn_outlier_score(spark, data_dir).drop("review_label").toPandas()
        for data_dir in (awkward_dir, tables.write_tables(tmp_path, rows_by_table))
    )
    assert_same_rows(before, after)


def test_single_class_training_labels_give_constant_score(spark, tmp_path):
    reviews = [
        (1, 1, tables.START, True),
        (2, 2, tables.START, True),
        (3, 5, tables.START, False),
    ]
    data_dir = tables.write_tables(
        tmp_path, {**tables.make_edge_case_tables(), "point_reviews": reviews}
    )
    scores_df = (
        tuning.learn_outlier_score(spark, data_dir).select("outlier_score").distinct()
    )
    assert scores_df.count() == 1


def test_unsupervised_tuning_matches_ground_truth_tuning(spark, tmp_path):
    rng = np.random.default_rng(5)
    noise = rng.uniform((-300, -30), (1300, 130), (150, 2))
    points = np.vstack([tables.generate_ellipse_points(rng, 30_000), noise])
    data_dir = _write_point_lines(tmp_path, points)

    is_noise = tables.is_noise_point(points)
    true_f1 = {}
    for k, model in fit_models(
        load_line_points(spark, data_dir), tuning.CANDIDATE_K_VALUES
    ).items():
        labels = plain.nearest(plain.scale(points), model.centers.positions)
        residuals = points - model.bounds.unscale(model.centers.positions)[labels]
        for multiplier in np.arange(2, 4.25, 0.25):
            flags = plain.is_outlier(
                np.linalg.norm(residuals, axis=1), labels, multiplier
            )
            true_f1[k, multiplier] = (
                2 * (flags & is_noise).sum() / (flags.sum() + is_noise.sum())
            )

    trials = tuning.tune_without_labels(spark, data_dir).collect()
    (best_params,) = [row[:2] for row in trials if row.is_best]
    assert {row[:2]: row.f1 for row in trials} == pytest.approx(true_f1, abs=0.03)
    assert true_f1[best_params] == pytest.approx(max(true_f1.values()), abs=0.01)


def _write_point_lines(output_dir, points):
    lines = [
        (i, 1, "f", i, None, f"{x},{y}") for i, (x, y) in enumerate(points.tolist())
    ]
    return tables.write_tables(output_dir, {"point_lines": lines})


def test_unsupervised_tuning_is_robust_to_one_extreme_outlier(
    spark, sample_dir, tmp_path
):
    points = np.vstack([plain.to_xy_array(plain.line_points(sample_dir)), [[1e6, 1e6]]])
    trials = tuning.tune_without_labels(
        spark, _write_point_lines(tmp_path, points)
    ).collect()
    (best,) = [row for row in trials if row.is_best]
    assert (
        best.is_conclusive
        and best.f1 > 0.4
        and 0 < best.n_fringe_flagged < best.n_fringe
    )
    assert len({(row.tp + row.fn, row.n_fringe) for row in trials}) == 1


def test_inconclusive_tuning_selects_no_best_params(spark, tmp_path):
    trials_df = tuning.tune_without_labels(
        spark, _write_point_lines(tmp_path, np.ones((50, 2)))
    )
    assert collect_sorted_rows(
        trials_df.select("is_best", "is_conclusive").distinct(), "*"
    ) == [(False, False)]


def test_suitability_check_detects_each_failure_mode(spark):
    rng = np.random.default_rng(6)
    nine_centers = [(x, y) for x in (0, 500, 1000) for y in (0, 50, 100)]
    five_clusters = tables.generate_ellipse_points(rng, 5000)
    noise = rng.uniform((-300, -30), (1300, 130), (900, 2))
    dense_cluster = tables.generate_ellipse_points(
        rng, 5000, tables.ELLIPSE_CENTERS[:1]
    )
    data_sets = {
        "five": (five_clusters, 5, "suitable"),
        "three and sparse": (
            tables.generate_ellipse_points(rng, 400, tables.ELLIPSE_CENTERS[:3]),
            3,
            "suitable",
        ),
        "stuck, with strays": (tables.generate_point_cloud(rng, 50_000), 5, "suitable"),
        "one far point": (np.vstack([five_clusters, [[1e9, -1e9]]]), 5, "suitable"),
        "two": (
            tables.generate_ellipse_points(rng, 2000, tables.ELLIPSE_CENTERS[1:3]),
            2,
            "too_few_clusters",
        ),
        "one location": (np.ones((500, 2)), 1, "too_few_clusters"),
        "nine": (
            tables.generate_ellipse_points(rng, 5000, nine_centers),
            9,
            "too_many_clusters",
        ),
        "lopsided": (np.vstack([five_clusters, dense_cluster]), 5, "uneven_density"),
        "noisy": (np.vstack([five_clusters, noise]), 5, "too_many_outliers"),
        "a small, far sixth": (
            np.vstack([five_clusters, five_clusters[:150:5] + (9e4, 9e3)]),
            6,
            "suitable",
        ),
        "a far placeholder": (
            np.vstack([five_clusters, [[-9999, -9999]] * 30]),
            5,
            "suitable",
        ),
        "forty": (
            tables.generate_ellipse_points(rng, 40, tables.ELLIPSE_CENTERS[:4]),
            4,
            "suitable",
        ),
        "forty and a far one": (
            np.vstack([five_clusters[:40], [[1e9, 1e9]]]),
            5,
            "suitable",
        ),
        None: (five_clusters[:1], 0, "too_few_clusters"),
    }
    frames = [
        pd.DataFrame({"name": name, "x": points[:, 0], "y": points[:, 1]})
        for name, (points, _, _) in data_sets.items()
    ]
    result = assess_data_sets(
        spark.createDataFrame(pd.concat(frames)), "name"
    ).collect()
    actual = {row.name: (row.n_points, row.n_clusters, row.verdict) for row in result}
    assert actual == {
        name: (len(points), *expected)
        for name, (points, *expected) in data_sets.items()
    }
    assert all(row.is_suitable == (row.verdict == "suitable") for row in result)
    assert {row.n_points for row in result if not row.is_confident} == {1, 40, 41}


def test_large_sample_source_passes_suitability_check(spark, sample_dir):
    result = tuning.check_data_set_suitability(spark, sample_dir).toPandas()
    assert result.n_points.sum() == len(plain.line_points(sample_dir))
    assert result.drop(columns="source_id").notna().all().all()
    assert result[result.source_id == 1][["n_clusters", "verdict"]].values.tolist() == [
        [5, "suitable"]
    ]


@pytest.mark.parametrize(
    "query",
    [
        comparison.model_quality,
        tuning.learn_outlier_score,
        tuning.check_data_set_suitability,
    ],
)
def test_returns_no_rows_without_valid_points(spark, pointless_dir, query):
    assert query(spark, pointless_dir).collect() == []
