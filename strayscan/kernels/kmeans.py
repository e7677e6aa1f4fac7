"""K-means kernels for a single block of points."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from strayscan.kernels.hashing import hash_points
from strayscan.kernels.nearest import (
    CenterIndex,
    find_nearest_brute_force,
    squared_distances,
    squared_distances_to_assigned,
)

# Building an index pays off above this many point-to-center distances.
_INDEX_THRESHOLD = 1_000_000
# Each initial center is the best of this many candidates, which lowers the final cost by 2-3%.
_TRIALS = 3
_COARSE_STEPS = 2.0**16


def compute_block_totals(points: np.ndarray, index: CenterIndex) -> np.ndarray:
    """Compute additive per-cluster totals in the layout expected by `ClusterTotals.read`.

    Each coordinate is split into a coarse part, which sums exactly, and a tiny residual, so the
    order in which blocks are summed has almost no effect on the mean.
    """
    labels = index.nearest(points)
    coarse = np.rint(points * _COARSE_STEPS) / _COARSE_STEPS
    addends = [
        None,
        squared_distances_to_assigned(points, index.centers, labels),
        *coarse,
        *(points - coarse),
    ]
    return np.column_stack(
        [np.bincount(labels, addend, len(index.centers)) for addend in addends]
    )


def empty_totals(centers: np.ndarray) -> np.ndarray:
    """Return zero-initialized totals for the given centers."""
    return np.zeros((len(centers), 2 + 2 * centers.shape[1]))


@dataclass(frozen=True, eq=False)
class ClusterTotals:
    """Per-cluster point count, sum of squared distances and coordinate sums."""

    counts: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    @classmethod
    def read(cls, totals: np.ndarray) -> ClusterTotals:
        coarse, residual = np.hsplit(totals[:, 2:], 2)
        return cls(totals[:, 0].astype(np.int64), totals[:, 1], coarse + residual)


def compute_sampling_keys(
    points: np.ndarray, index: CenterIndex | None, seed: int
) -> np.ndarray:
    """Compute sampling keys weighted by squared distance to the nearest center in `index`, if any.

    The lowest keys form a weighted sample (Efraimidis and Spirakis, 2006). Duplicate points share a
    key, and a point that coincides with an existing center gets an infinite key.
    """
    uniform = ((hash_points(points, seed) >> np.uint64(12)) + 0.5) / 2.0**52
    weights = (
        squared_distances_to_assigned(points, index.centers, index.nearest(points))
        if index
        else 1.0
    )
    with np.errstate(divide="ignore", over="ignore"):
        return -np.log(uniform) / weights


def select_lowest_keys(keyed_points: np.ndarray, size: int) -> np.ndarray:
    """Select the `size` distinct points with the lowest sampling keys, given in the first row."""
    return keyed_points[:, np.unique(keyed_points[0], return_index=True)[1][:size]]


def select_initial_centers(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Select up to k distinct points using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centers = []
    sampling_weights = weights
    min_sq_dists = np.inf
    for draws in np.random.default_rng(seed % 2**64).random(
        (min(k, len(weights)), _TRIALS)
    ):
        cum_weights = np.cumsum(sampling_weights)
        if cum_weights[-1] <= 0:
            break
        candidates = points[
            :, cum_weights[:-1].searchsorted(draws * cum_weights[-1], side="right")
        ]
        trial_sq_dists = np.minimum(
            min_sq_dists, squared_distances(candidates, points.T)
        )
        best = (trial_sq_dists * weights).sum(axis=1).argmin()
        centers.append(candidates[:, best])
        min_sq_dists = trial_sq_dists[best]
        sampling_weights = trial_sq_dists[best] * weights
    return np.array(centers)


def fit_block(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted k-means and return up to k centers and each point's nearest-center index."""

    def assign_labels(centers: np.ndarray) -> np.ndarray:
        if len(weights) * len(centers) < _INDEX_THRESHOLD:
            return find_nearest_brute_force(points, centers)
        return CenterIndex(centers, levels=5).nearest(points)

    centers = select_initial_centers(points, weights, k, seed)
    labels, weighted_points = assign_labels(centers), points * weights
    for _ in range(iterations):
        cluster_weights = np.bincount(labels, weights)
        sums = np.array([np.bincount(labels, axis) for axis in weighted_points])
        centers = (
            sums[:, cluster_weights > 0] / cluster_weights[cluster_weights > 0]
        ).T
        previous_labels, labels = labels, assign_labels(centers)
        if np.array_equal(previous_labels, labels):
            break
    return centers, labels
