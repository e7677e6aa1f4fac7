"""Distance statistics that can be merged without rereading the underlying points.

Moments are the columns `n_points`, `mean_distance` and `scatter`, the sum of squared deviations
from the mean. Unlike a naive sum of squares, they produce no spurious variance for equal distances
(Chan, Golub and LeVeque, 1983).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from strayscan.functions import rule
from strayscan.functions.rule import DEFAULT_MULTIPLIER

MOMENT_COLUMNS = ("n_points", "mean_distance", "scatter")
MOMENTS_SCHEMA = "n_points bigint, mean_distance double, scatter double"


def compute_distance_moments(
    scored: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the moments and any `extra_aggs` for each group of scored points."""
    return scored.groupBy(*keys).agg(
        expr("count(*) AS n_points"),
        expr("avg(distance) AS mean_distance"),
        expr("var_pop(distance) * count(*) AS scatter"),
        *extra_aggs,
    )


def merge_moments(
    partials: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial moments by `keys` and compute any `extra_aggs`. Expects few rows per key."""
    window = Window.partitionBy(*keys)
    total = expr("sum(n_points * mean_distance)")
    count = F.sum("n_points")
    return (
        partials.withColumn("pooled", total.over(window) / count.over(window))
        .groupBy(*keys)
        .agg(
            expr("sum(n_points) AS n_points"),
            expr("max(pooled) AS mean_distance"),
            expr("sum(scatter + n_points * pow(mean_distance - pooled, 2)) AS scatter"),
            *extra_aggs,
        )
    )


def with_threshold(
    moments: DataFrame, multiplier: float = DEFAULT_MULTIPLIER
) -> DataFrame:
    """Add `std_distance` and `threshold` so the moments can be used as cluster statistics."""
    stddev = rule.apply_noise_floor(
        expr("sqrt(try_divide(scatter, n_points))"), col("mean_distance")
    )
    statistics = moments.withColumn("std_distance", stddev)
    return statistics.withColumn("threshold", rule.threshold(multiplier))


def accumulate_prior_moments(
    partials: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Replace each row's moments with the cumulative moments of its group's strictly earlier rows.

    Rows with no earlier row are dropped. Each group is sorted in one task, so groups must be
    small. Sums use offsets from the group's first mean for numerical stability.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {time_column}"
    prior_window = f"({window} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"
    offset = "(mean_distance - anchor)"
    return (
        partials.selectExpr("*", f"first(mean_distance) OVER ({window}) AS anchor")
        .selectExpr(
            "*",
            f"sum(n_points) OVER {prior_window} AS count",
            f"sum(n_points * {offset}) OVER {prior_window} AS offsets",
            f"sum(scatter + n_points * {offset} * {offset}) OVER {prior_window} AS squares",
        )
        .filter("count > 0")
        .selectExpr(
            *(name for name in partials.columns if name not in MOMENT_COLUMNS),
            "count AS n_points",
            "anchor + offsets / count AS mean_distance",
            "greatest(squares - offsets * offsets / count, 0) AS scatter",
        )
    )
