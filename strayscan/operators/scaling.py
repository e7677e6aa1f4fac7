"""Min-max scaling, so that no axis dominates the clustering because of its units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, expr, posexplode, struct

from strayscan.errors import NoPointsError
from strayscan.functions.numeric import min_max_scale, sql, min_max_unscale
from strayscan.model import XY, Bounds
from strayscan.operators.grouping import Grouping


def bound_aggregates(axes: Sequence[str] = XY) -> list[Column]:
    """Build aggregate expressions for `n_points` and each `<axis>_min` and `<axis>_max`."""
    min_max_exprs = [
        expr(f"{agg_name}(double({sql(axis)})) AS {sql(f'{axis}_{agg_name}')}")
        for axis in axes
        for agg_name in ("min", "max")
    ]
    return [expr("count(*) AS n_points"), *min_max_exprs]


def compute_axis_bounds(
    points: DataFrame, axes: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Compute bounds globally or per group. Empty input produces no rows."""
    return points.groupBy(*by).agg(*bound_aggregates(axes)).filter("n_points > 0")


def bounds_from_row(row: Row, axes: Sequence[str]) -> Bounds:
    """Convert a row of `bound_aggregates` results to `Bounds`."""
    low, high = (
        tuple(row[f"{axis}_{agg_name}"] for axis in axes) for agg_name in ("min", "max")
    )
    return Bounds(tuple(axes), low, high)


def find_bounds(points: DataFrame, axes: Sequence[str] = XY) -> Bounds:
    """Compute global bounds in one pass. Empty input gives [0, 1], which makes scaling a no-op."""
    rows = compute_axis_bounds(points, axes).collect()
    return bounds_from_row(rows[0], axes) if rows else Bounds.unit(axes)


def require_bounds(points: DataFrame, axes: Sequence[str] = XY) -> Bounds:
    """Compute the bounds of the training points, raising `NoPointsError` if there are none."""
    rows = compute_axis_bounds(points, axes).collect()
    if not rows:
        raise NoPointsError()
    return bounds_from_row(rows[0], axes)


def scaled_position(bounds: Bounds) -> list[Column]:
    """Return expressions for a point's scaled coordinates, aliased as `<axis>_scaled`."""
    return [
        min_max_scale(*axis_bounds).alias(name)
        for axis_bounds, name in zip(bounds.per_axis(), bounds.scaled_axes)
    ]


def scale(points: DataFrame, bounds: Bounds) -> DataFrame:
    """Add `<axis>_scaled`. Points outside the bounds fall below 0 or above 1."""
    return points.withColumns(
        {
            f"{axis}_scaled": min_max_scale(axis, low, high)
            for axis, low, high in bounds.per_axis()
        }
    )


def unscale(points: DataFrame, bounds: Bounds) -> DataFrame:
    """Restore each axis to original units from `<axis>_scaled`."""
    return points.withColumns(
        {
            axis: min_max_unscale(f"{axis}_scaled", low, high)
            for axis, low, high in bounds.per_axis()
        }
    )


def scale_by_row_bounds(points: DataFrame, axes: Sequence[str] = XY) -> DataFrame:
    """Add `<axis>_scaled` using each row's `<axis>_min` and `<axis>_max` columns."""
    return points.withColumns(
        {
            f"{axis}_scaled": min_max_scale(axis, f"{axis}_min", f"{axis}_max")
            for axis in axes
        }
    )


def unscale_by_row_bounds(
    df: DataFrame, axes: Sequence[str] = XY, suffix: str = ""
) -> DataFrame:
    """Restore `<axis><suffix>` from `<axis><suffix>_scaled` using each row's bounds columns."""
    return df.withColumns(
        {
            f"{axis}{suffix}": min_max_unscale(
                f"{axis}{suffix}_scaled", f"{axis}_min", f"{axis}_max"
            )
            for axis in axes
        }
    )


def scale_each_group(
    points: DataFrame, grouping: Grouping, axes: Sequence[str] = XY
) -> DataFrame:
    """Scale each group by its own bounds and add those bounds as columns."""
    return scale_by_row_bounds(
        grouping.attach(points, compute_axis_bounds(points, axes, grouping.keys)), axes
    )


def with_feature_vector(
    points: DataFrame, bounds: Bounds, output_col: str = "features"
) -> DataFrame:
    """Assemble the scaled axes, in order, into an MLlib vector column."""
    assembler = VectorAssembler(inputCols=bounds.scaled_axes, outputCol=output_col)
    return assembler.transform(scale(points, bounds)).drop(*bounds.scaled_axes)


def unpivot_axes(points: DataFrame, bounds: Bounds) -> DataFrame:
    """Unpivot each point into rows of `axis` (a 0-based index), `original` and `scaled`."""
    entries = [
        struct(
            expr(f"{sql(axis)} AS original"),
            min_max_scale(axis, low, high).alias("scaled"),
        )
        for axis, low, high in bounds.per_axis()
    ]
    exploded = points.select("*", posexplode(array(*entries)).alias("axis", "_entry"))
    return exploded.select("*", "_entry.*").drop("_entry", *bounds.axes)
