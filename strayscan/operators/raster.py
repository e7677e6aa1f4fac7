"""A 2-D density raster that covers extreme outliers without being distorted by them.

The core is a uniform grid over the bulk of the points. Each surrounding ring of cells is 1/8 wider
than the previous one, so a fixed number of cells covers the whole plane.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nullif,
    signum,
)

from strayscan.model import XY, Bounds
from strayscan.operators.quantiles import estimate_quantiles
from strayscan.operators.scaling import bounds_from_row

CORE_GRID_SIDE = 96
OUTER_RINGS = 208
RASTER_SIDE = CORE_GRID_SIDE + 2 * OUTER_RINGS
_RING_GROWTH_RATE = 1 / 8
# The percentiles used for the bounds have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def compute_robust_bounds_by_group(
    points: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_points` and outlier-robust `<axis>_min` and `<axis>_max` for each group.

    The bounds span the central 98% of each axis plus a margin. Even those percentiles can be
    extreme in small groups, so they are clamped to the central 80% plus half its width per side.
    """

    def build_axis_bounds(axis: str) -> list[Column]:
        quantiles = col(f"{axis}_quantiles")
        low, inner_low, inner_high, high = (quantiles[index] for index in range(4))
        max_extension = nullif(inner_high / 2 - inner_low / 2, lit(0.0))
        low = greatest(low, inner_low - max_extension)
        high = least(high, inner_high + max_extension)
        margin = nullif(high / 8 - low / 8, lit(0.0))
        return [
            coalesce(low - margin, f"{axis}_min").alias(f"{axis}_min"),
            coalesce(high + margin, f"{axis}_max").alias(f"{axis}_max"),
        ]

    summary = estimate_quantiles(
        points, by, XY, [0.01, 0.1, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    bounds = summary.select(
        *by,
        expr("n_values AS n_points"),
        *build_axis_bounds("x"),
        *build_axis_bounds("y"),
    )
    return bounds.filter("n_points > 0")


def compute_robust_bounds(points: DataFrame) -> Bounds:
    """Compute outlier-robust bounds over all points, or unit bounds if the input is empty."""
    rows = compute_robust_bounds_by_group(points).collect()
    return bounds_from_row(rows[0], XY) if rows else Bounds.unit(XY)


def raster_cell_id(position: Sequence[Column]) -> Column:
    """Return the cell ID, `RASTER_SIDE * column + row`, of a position scaled by robust bounds."""

    def to_cell_index(value: Column) -> Column:
        clamped = least(greatest(value, lit(0.0)), lit(1.0))
        excess = (value - clamped) * CORE_GRID_SIDE
        rings = least(
            log1p(F.abs(excess) * _RING_GROWTH_RATE) / _RING_GROWTH_RATE,
            lit(OUTER_RINGS - 1),
        )
        return floor(clamped * CORE_GRID_SIDE + signum(excess) * rings) + OUTER_RINGS

    column, row = map(to_cell_index, position)
    return (column * RASTER_SIDE + row).cast("int")


def is_in_core_grid(cell_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the cells in the uniform core grid."""
    indices = np.array(np.divmod(cell_ids, RASTER_SIDE)) - OUTER_RINGS
    return ((indices >= 0) & (indices < CORE_GRID_SIDE)).all(axis=0)
