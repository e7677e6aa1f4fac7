"""Fitted model types: per-axis scaling bounds and cluster centers in scaled space.

A model's size depends only on k and the number of axes, not the number of points, so it is held
as plain in-memory values and sent to the tasks that need it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

XY = ("x", "y")


def add_suffix(axes: Sequence[str], suffix: str) -> list[str]:
    """Return a suffixed column name for each axis, such as `x_scaled` and `y_scaled`."""
    return [f"{axis}_{suffix}" for axis in axes]


@dataclass(frozen=True)
class Bounds:
    """The minimum and maximum of each axis, in original units."""

    axes: tuple[str, ...]
    low: tuple[float, ...]
    high: tuple[float, ...]

    @classmethod
    def unit(cls, axes: Sequence[str]) -> Bounds:
        """Create [0, 1] bounds, for which scaling is a no-op."""
        return cls(tuple(axes), (0.0,) * len(axes), (1.0,) * len(axes))

    @property
    def scaled_axes(self) -> list[str]:
        return add_suffix(self.axes, "scaled")

    def per_axis(self) -> list[tuple[str, float, float]]:
        return list(zip(self.axes, self.low, self.high))

    def unscale(self, positions: np.ndarray) -> np.ndarray:
        """Convert scaled positions, one per row, back to original units."""
        return positions * np.subtract(self.high, self.low) + self.low


@dataclass(frozen=True, eq=False)
class Centers:
    """Cluster ids in ascending order, and one row of scaled coordinates for each."""

    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def numbered(cls, positions: np.ndarray, start_id: int = 0) -> Centers:
        """Create centers with consecutive ids starting at `start_id`."""
        ids = np.arange(start_id, start_id + len(positions), dtype=np.int32)
        return cls(ids, np.asarray(positions, dtype=float))

    def __len__(self) -> int:
        return len(self.ids)


@dataclass(frozen=True, eq=False)
class Model:
    """The scaling bounds and centers needed to assign a new point to a cluster."""

    bounds: Bounds
    centers: Centers

    @classmethod
    def without_centers(cls, axes: Sequence[str] = XY) -> Model:
        """Create an empty model, so that empty input produces empty reports instead of an error."""
        return cls(Bounds.unit(axes), Centers.numbered(np.empty((0, len(axes)))))

    @property
    def axes(self) -> tuple[str, ...]:
        return self.bounds.axes


def shared_axes(models: Mapping[str, Model]) -> tuple[str, ...]:
    """Return the models' axes, raising `ValueError` unless there is exactly one common set."""
    distinct_axes = {model.axes for model in models.values()}
    if len(distinct_axes) != 1:
        raise ValueError(
            f"expected models with one common set of axes, got {sorted(distinct_axes)}"
        )
    return distinct_axes.pop()
