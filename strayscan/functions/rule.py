"""Outlier rule: flag distances above the cluster mean plus a multiple of the standard deviation.

For a metric named `distance`, the expressions read the cluster statistics from the columns
`mean_distance` and `std_distance`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import avg, expr, stddev_pop, when

from strayscan.functions.numeric import Term, sql

# Default number of standard deviations, and its useful tuning range.
DEFAULT_MULTIPLIER = 3.5
MULTIPLIER_RANGE = (2.0, 4.0)

# A standard deviation up to this fraction of the mean is rounding error between equal distances.
NOISE_FLOOR = 1e-9


def apply_noise_floor(stddev: Column, mean: Column) -> Column:
    """Return the standard deviation, or 0 if it is within rounding error."""
    return when(stddev > mean * NOISE_FLOOR, stddev).otherwise(0.0)


def mean_stddev_aggregates(metric: str = "distance") -> list[Column]:
    """Return aggregate expressions for the mean and population standard deviation of a metric."""
    mean = avg(metric)
    stddev = apply_noise_floor(stddev_pop(metric), mean)
    return [mean.alias(f"mean_{metric}"), stddev.alias(f"std_{metric}")]


def threshold(multiplier: Term = DEFAULT_MULTIPLIER) -> Column:
    """Return the distance above which a point is an outlier."""
    return expr(f"mean_distance + {sql(multiplier)} * std_distance")


def z_score() -> Column:
    """Return the z-score of a distance, or null in a zero-variance cluster."""
    return expr("try_divide(distance - mean_distance, std_distance)")


def is_outlier(
    multiplier: Term = DEFAULT_MULTIPLIER, metric: str = "distance"
) -> Column:
    """Return whether a metric strictly exceeds its threshold. False in a zero-variance cluster."""
    mean_col = f"mean_{metric}"
    stddev_col = f"std_{metric}"
    return expr(
        f"{stddev_col} > 0 AND {metric} > {mean_col} + {sql(multiplier)} * {stddev_col}"
    )


def smallest_flaggable_size(multiplier: float = DEFAULT_MULTIPLIER) -> int:
    """Return the minimum size of a cluster that can contain an outlier.

    Among n values, none is over sqrt(n - 1) standard deviations from the mean (Samuelson, 1968).
    """
    return math.floor(multiplier**2) + 2


def multiplier_steps(step: float) -> list[float]:
    """Return evenly spaced multipliers across the tuning range, including both endpoints."""
    low, high = MULTIPLIER_RANGE
    return [low + step * index for index in range(round((high - low) / step) + 1)]
