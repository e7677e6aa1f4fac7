"""Exact nearest-center search. Every optimization returns the same result as brute force."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Point-to-center distances per chunk, sized to fit in the CPU cache.
_DISTANCES_PER_CHUNK = 1 << 15
# Relative tolerance, well above rounding error, within which a center remains a candidate.
_DISTANCE_TOLERANCE = 1e-10
# Below this range brute force is as fast as the grid; above it, cells have too many candidates.
_GRID_CENTERS = range(12, 20_000)
_MAX_CANDIDATES = 24
_QUADRANTS = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])


def iter_chunk_slices(n_points: int, n_centers: int) -> Iterator[slice]:
    """Return slices of the points that are small enough to compare with all centers at once."""
    chunk_size = max(1, _DISTANCES_PER_CHUNK // n_centers)
    return (
        slice(start, start + chunk_size) for start in range(0, n_points, chunk_size)
    )


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances, with shape (n_points, n_centers)."""
    total = np.square(points[0][:, None] - centers[:, 0])
    for axis in range(1, len(points)):
        total += np.square(points[axis][:, None] - centers[:, axis])
    return total


def squared_distances_to_assigned(
    points: np.ndarray, centers: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to its assigned center."""
    return sum(
        np.square(coords - center_coords.take(labels))
        for coords, center_coords in zip(points, centers.T)
    )


def find_nearest_brute_force(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center. Ties go to the lowest index."""
    nearest = np.empty(points.shape[1], dtype=np.intp)
    for chunk in iter_chunk_slices(len(nearest), len(centers)):
        if len(points) <= 2:
            nearest[chunk] = squared_distances(points[:, chunk], centers).argmin(axis=1)
        else:
            nearest[chunk] = _find_nearest_by_matmul(points[:, chunk], centers)
    return nearest


def _find_nearest_by_matmul(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Rank centers with one matrix product, then recompute distances directly for near ties."""
    sq_norms = np.square(centers).sum(axis=1)
    scores = points.T @ (-2 * centers.T)
    scores += sq_norms
    nearest = scores.argmin(axis=1)
    rows = np.arange(len(scores))
    tie_threshold = scores[rows, nearest] + _DISTANCE_TOLERANCE * (
        np.square(points).sum(axis=0) + sq_norms.max()
    )
    scores[rows, nearest] = np.inf
    is_ambiguous = ~(scores.min(axis=1) > tie_threshold)
    if is_ambiguous.any():
        nearest[is_ambiguous] = squared_distances(
            points[:, is_ambiguous], centers
        ).argmin(axis=1)
    return nearest


class CenterIndex:
    """Nearest-center index whose 2-D lookup cost is nearly independent of the number of centers.

    Each grid cell stores the few candidate centers that can be nearest to a point in it, as in the
    filtering algorithm of Kanungo et al. (2002). Points outside the grid or in a cell with too many
    candidates fall back to brute force.
    """

    def __init__(self, centers: np.ndarray, levels: int = 6):
        self.centers = centers
        self._side = 2**levels
        self._has_grid = False
        if centers.shape[1] == 2 and len(centers) in _GRID_CENTERS:
            low, high = np.quantile(centers, [0.02, 0.98], axis=0)[:, :, None]
            margin = 0.2 * np.where(high > low, high - low, (high - low).max())
            self._origin = low - margin
            self._extent = high - low + 2 * margin
            self._has_grid = bool(
                1e-100 < self._extent.min() and self._extent.max() < 1e100
            )
        if self._has_grid:
            self._list_candidates(levels)

    def _list_candidates(self, levels: int) -> None:
        """Split cells into quadrants at each level, pruning centers that cannot be nearest."""
        center_coords = self.centers.T
        coord_bound = np.abs(self._origin).max() + self._extent.max()
        candidate = np.arange(len(self.centers))
        corner = np.zeros((2, len(candidate)), dtype=np.intp)
        for side in 2 ** np.arange(1, levels + 1):
            width = self._extent / side
            corner = (2 * corner[:, None, :] + _QUADRANTS[:, :, None]).reshape(2, -1)
            candidate = np.tile(candidate, 4)
            cell = corner[0] * side + corner[1]
            midpoint_sq_dists = squared_distances_to_assigned(
                self._origin + (corner + 0.5) * width, self.centers, candidate
            )
            min_sq_dists = np.full(side * side, np.inf)
            np.minimum.at(min_sq_dists, cell, midpoint_sq_dists)
            excess = midpoint_sq_dists - min_sq_dists[cell]
            nearest = np.zeros(side * side, dtype=np.intp)
            nearest[cell[excess == 0]] = candidate[excess == 0]
            # The excess squared distance is linear in position, so it changes most at a cell corner.
            diffs = center_coords.take(candidate, axis=1) - center_coords.take(
                nearest[cell], axis=1
            )
            max_change = (
                np.abs(diffs) * (width + _DISTANCE_TOLERANCE * coord_bound)
            ).sum(axis=0)
            keep = np.flatnonzero(
                excess <= max_change + _DISTANCE_TOLERANCE * midpoint_sq_dists
            )
            corner = corner.take(keep, axis=1)
            candidate = candidate[keep]
            cell = cell[keep]
        counts = np.bincount(cell, minlength=self._side**2)
        self._candidates = candidate[np.lexsort((candidate, cell))].astype(np.int32)
        self._starts = (np.cumsum(counts) - counts).astype(np.int32)
        self._counts = np.where(counts <= _MAX_CANDIDATES, counts, 0).astype(np.int8)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest center. Ties go to the lowest index."""
        if not self._has_grid:
            return find_nearest_brute_force(points, self.centers)
        grid_coords = (points - self._origin) * (self._side / self._extent)
        on_grid = ((grid_coords >= 0) & (grid_coords < self._side)).all(axis=0)
        column, row = np.where(on_grid, grid_coords, 0).astype(np.intp)
        cell = column * self._side + row
        starts = self._starts.take(cell)
        counts = self._counts.take(cell) * on_grid

        nearest = self._candidates.take(starts).astype(np.intp)
        min_sq_dists = squared_distances_to_assigned(points, self.centers, nearest)
        for offset in range(1, counts.max(initial=0)):
            indices = np.flatnonzero(counts > offset)
            candidate = self._candidates.take(starts.take(indices) + offset)
            sq_dists = squared_distances_to_assigned(
                points.take(indices, axis=1), self.centers, candidate
            )
            closer = np.flatnonzero(sq_dists < min_sq_dists.take(indices))
            indices = indices.take(closer)
            nearest[indices], min_sq_dists[indices] = candidate.take(
                closer
            ), sq_dists.take(closer)

        fallback_indices = np.flatnonzero(counts == 0)
        nearest[fallback_indices] = find_nearest_brute_force(
            points.take(fallback_indices, axis=1), self.centers
        )
        return nearest
