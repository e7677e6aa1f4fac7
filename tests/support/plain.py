"""Brute-force reference implementations, written independently of the library's algorithms."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from strayscan.plans.shared_sql import LINE_POINTS_CTE


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def typed_points(data_dir):
    df = pd.read_parquet(f"{data_dir}/typed_points.parquet")
    return df[np.isfinite(df.x) & np.isfinite(df.y)].reset_index(drop=True)


def line_points(data_dir):
    sql = f"WITH {LINE_POINTS_CTE} SELECT line_id, source_id, x, y FROM points ORDER BY line_id"
    return run_sql(data_dir, sql).to_pandas()


def to_xy_array(df, suffix=""):
    return df[[f"x{suffix}", f"y{suffix}"]].to_numpy()


def load_stored_model(data_dir, name):
    """Return a model's lower and upper bounds, and its scaled centers ordered by cluster ID."""
    bounds = pd.read_parquet(f"{data_dir}/model_bounds.parquet")
    centers = pd.read_parquet(f"{data_dir}/model_centers.parquet").sort_values(
        "cluster_id"
    )
    bounds = bounds[bounds.model_name == name]
    centers = centers[centers.model_name == name]
    return (
        to_xy_array(bounds, "_min")[0],
        to_xy_array(bounds, "_max")[0],
        to_xy_array(centers, "_scaled"),
    )


def scale(points, low=None, high=None):
    if low is None:
        low, high = points.min(axis=0), points.max(axis=0)
    return np.divide(
        points - low, high - low, np.full(points.shape, 0.5), where=high > low
    )


def squared_distances(points, others):
    """Return pairwise squared distances. Axes are summed left to right, which determines exact ties."""
    return sum(
        (coords[:, None] - other_coords) ** 2
        for coords, other_coords in zip(points.T, others.T)
    )


def nearest(points, centers):
    return squared_distances(points, centers).argmin(axis=1)


def is_outlier(distances, clusters, multiplier=3.5):
    grouped = pd.Series(np.asarray(distances)).groupby(np.asarray(clusters))
    mean = grouped.transform("mean")
    stddev = grouped.transform("std", ddof=0)
    return (
        (grouped.obj > mean + multiplier * stddev) & (stddev > 1e-9 * mean)
    ).to_numpy()


def score_points(df, data_dir, name="current"):
    """Add each point's cluster ID, distance and outlier flag using a stored model."""
    low, high, centers = load_stored_model(data_dir, name)
    clusters = nearest(scale(to_xy_array(df), low, high), centers)
    distances = np.linalg.norm(
        to_xy_array(df) - (centers * (high - low) + low)[clusters], axis=1
    )
    flags = is_outlier(distances, clusters)
    return df.assign(cluster_id=clusters, distance=distances, is_outlier=flags)


def compute_cluster_means(points, labels):
    """Return the distinct labels and the centroid of each cluster."""
    unique_labels = np.unique(labels)
    return unique_labels, np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )


def rounded_lloyd(points, centers, max_iterations=20):
    """Run Lloyd's algorithm with rounding and return the non-empty cluster IDs, centers and iteration count."""
    ids = np.arange(len(centers))
    for iteration in range(1, max_iterations + 1):
        nonempty, new_centers = compute_cluster_means(points, nearest(points, centers))
        new_centers = np.floor(new_centers * 1e9 + 0.5) / 1e9
        max_shift = np.linalg.norm(new_centers - centers[nonempty], axis=1).max()
        ids, centers = ids[nonempty], new_centers
        if max_shift <= 1e-4:
            break
    return ids, centers, iteration


def single_linkage(ids, centers, n_groups):
    """Map each ID to its single-linkage group, identified by the group's lowest ID."""
    group_by_id, distances = dict(zip(ids, ids)), np.sqrt(
        squared_distances(centers, centers)
    )
    pairs = [
        (distances[a, b], ids[a], ids[b]) for b in range(len(ids)) for a in range(b)
    ]
    for _, a, b in sorted(pairs):
        if len(set(group_by_id.values())) > n_groups:
            target, source = sorted([group_by_id[a], group_by_id[b]])
            group_by_id = {
                member: target if group == source else group
                for member, group in group_by_id.items()
            }
    return group_by_id
