"""Assertion helpers for comparing and validating result sets."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tests.support import plain


def assert_same_rows(actual, expected):
    """Assert that two pandas DataFrames are equal within float tolerance, ignoring row order."""
    assert list(actual.columns) == list(expected.columns)

    def sort_rows(df):
        df = df.reset_index(drop=True)
        sort_keys = sorted(df.columns, key=lambda name: actual[name].dtype == float)
        return df.loc[df.round(6).sort_values(sort_keys).index].reset_index(drop=True)

    pd.testing.assert_frame_equal(
        sort_rows(actual), sort_rows(expected), check_dtype=False, rtol=1e-9, atol=1e-9
    )


def assert_matches_sql(result, data_dir, sql):
    """Assert that a Spark result matches DuckDB's schema and rows for `sql`, and return the row count."""
    actual = result.toArrow()
    expected = plain.run_sql(data_dir, sql)
    assert actual.schema.types == [
        pa.string() if pa.types.is_large_string(dtype) else dtype
        for dtype in expected.schema.types
    ]
    assert_same_rows(actual.to_pandas(), expected.to_pandas())
    return actual.num_rows


def assert_good_clustering(points, labels, assigned_centers, k):
    """Assert nearest-center assignment of scaled points, few empty clusters and near convergence."""
    labels = np.asarray(labels)
    cluster_ids, first_index, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    assert 0 <= cluster_ids.min() and cluster_ids.max() < k
    assert len(cluster_ids) >= 0.9 * min(k, len(np.unique(points, axis=0)))
    errors = ((points - assigned_centers) ** 2).sum(axis=1)
    np.testing.assert_allclose(
        errors,
        plain.squared_distances(points, assigned_centers[first_index]).min(1),
        atol=1e-12,
    )
    sse_at_means = (
        (points - plain.compute_cluster_means(points, labels)[1][inverse]) ** 2
    ).sum()
    assert sse_at_means >= 0.98 * errors.sum() - 1e-20


def assert_valid_outlier_detection(result, k, multiplier=3.5):
    """Validate the cluster assignments, distances and outlier flags of one complete dataset."""
    points = plain.to_xy_array(result)
    centers = plain.to_xy_array(result, "_center")
    scaled_centers = plain.scale(centers, points.min(axis=0), points.max(axis=0))
    assert_good_clustering(plain.scale(points), result.cluster_id, scaled_centers, k)
    distances = np.linalg.norm(points - centers, axis=1)
    if "distance" in result:
        np.testing.assert_allclose(result.distance, distances, atol=1e-9)
    if multiplier is not None:
        expected = plain.is_outlier(distances, result.cluster_id, multiplier)
        assert result.is_outlier.tolist() == expected.tolist()


def collect_sorted_rows(df, *columns):
    """Collect the selected columns of a Spark DataFrame as a sorted list of tuples."""
    return sorted(tuple(row) for row in df.select(*columns).collect())
