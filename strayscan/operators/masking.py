"""Detection of masked outliers, which the standard rule misses as they inflate its statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt

from strayscan.functions import rule
from strayscan.functions.rule import DEFAULT_MULTIPLIER, NOISE_FLOOR
from strayscan.operators.grouping import Grouping
from strayscan.operators.layout import cached
from strayscan.operators.outliers import flag_outliers
from strayscan.operators.ranks import compute_exact_medians
from strayscan.sources.scratch import checkpoint

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826


def select_small_cluster_points(
    scored: DataFrame, grouping: Grouping, multiplier: float = DEFAULT_MULTIPLIER
) -> DataFrame:
    """Return the points of clusters too small to contain an outlier, with the cluster size."""
    sizes = scored.groupBy(*grouping.keys).agg(expr("count(*) AS n_points"))
    small_clusters = sizes.filter(
        col("n_points") < rule.smallest_flaggable_size(multiplier)
    )
    return grouping.attach(scored, small_clusters)


def find_leave_one_out_outliers(
    scored: DataFrame,
    grouping: Grouping,
    multiplier: float = DEFAULT_MULTIPLIER,
    min_size: int = 5,
) -> DataFrame:
    """Return the points that are outliers under leave-one-out cluster statistics.

    Adds `others_mean`, and `was_masked`, which is true if the standard rule misses the point. Among
    n points, one exceeds the others' mean by `a` of their standard deviations if and only if its
    ordinary z-score exceeds a * sqrt((n - 1) / (n + a^2)), so no per-point statistics are needed.
    The maximum distance is excluded from the cluster's sum, since subtracting a huge value
    afterwards would cause catastrophic cancellation.
    """
    size = col("n_points")
    count = expr("count(*) AS n_points")
    max_distances = scored.groupBy(*grouping.keys).agg(
        count, expr("max(distance) AS farthest")
    )
    grouped = grouping.attach(scored, max_distances).groupBy(*grouping.keys, "farthest")
    sum_below_max = expr("sum(IF(distance < farthest, distance, 0))")
    sum_without_max = sum_below_max + expr(
        "(count_if(distance = farthest) - 1) * farthest"
    )
    statistics = grouped.agg(
        count, *rule.mean_stddev_aggregates(), sum_without_max.alias("rest")
    )

    critical_z = sqrt((size - 1) / (size + multiplier**2)) * multiplier
    others_mean = expr("(rest + (farthest - distance)) / (n_points - 1)")
    return (
        flag_outliers(scored, grouping, multiplier, statistics)
        .filter((size >= min_size) & (col("z_score") > critical_z))
        .withColumns({"others_mean": others_mean, "was_masked": expr("NOT is_outlier")})
        .drop("farthest", "rest")
    )


def find_mad_outliers(
    scored: DataFrame, grouping: Grouping, multiplier: float = DEFAULT_MULTIPLIER
) -> DataFrame:
    """Find outliers using the exact `median_distance` and `mad`, which are robust to masking."""
    with cached(scored.select(*grouping.keys, "distance")) as distances:
        sizes = checkpoint(
            distances.groupBy(*grouping.keys).agg(expr("count(*) AS n_points"))
        )
        max_size = sizes.agg(F.max("n_points")).collect()[0][0] or 0
        medians = compute_exact_medians(
            distances, grouping, "distance", sizes, max_size
        )
        medians = checkpoint(medians.withColumnRenamed("median", "median_distance"))
        abs_deviation = expr("abs(distance - median_distance)")
        deviations = grouping.attach(distances, medians).withColumn(
            "offset", abs_deviation
        )
        mads = compute_exact_medians(deviations, grouping, "offset", sizes, max_size)
        mads = mads.select(*grouping.keys, col("median").alias("mad"))
        median = col("median_distance")
        mad = col("mad")
        thresholds = checkpoint(
            grouping.attach(mads, medians)
            .filter(mad > median * NOISE_FLOOR)
            .withColumn("threshold", median + mad * (multiplier * MAD_SCALE_FACTOR))
        )
    return grouping.attach(scored, thresholds).filter("distance > threshold")


def sigma_clip(
    scored: DataFrame,
    grouping: Grouping,
    multiplier: float = DEFAULT_MULTIPLIER,
    max_passes: int = 20,
) -> DataFrame:
    """Remove outliers iteratively, for up to `max_passes`, since large ones mask smaller ones.

    Returns the removed points with the pass (`round_no`) and `threshold` that removed them. A
    cluster's remaining points are found by filtering on its latest threshold, so no points are
    rewritten between passes. Clusters that have converged are skipped in later passes.
    """
    # A cluster has outliers if and only if its farthest point is one.
    aggregates = [
        expr("count(*) AS n_points"),
        expr("max(distance) AS distance"),
        *rule.mean_stddev_aggregates(),
    ]
    thresholds = []
    with cached(scored.select(*grouping.keys, "distance")) as distances:
        remaining = distances
        for round_no in range(1, max_passes + 1):
            statistics = remaining.groupBy(*grouping.keys).agg(*aggregates)
            round_thresholds = statistics.filter(rule.is_outlier(multiplier)).select(
                *grouping.keys,
                "n_points",
                lit(round_no).alias("round_no"),
                rule.threshold(multiplier).alias("threshold"),
                expr("distance AS farthest"),
            )
            thresholds.append(checkpoint(round_thresholds))
            if thresholds[-1].isEmpty():
                break
            remaining = grouping.attach(distances, thresholds[-1]).filter(
                "distance <= threshold"
            )
    joined = grouping.attach(
        scored, reduce(DataFrame.union, thresholds), per_group=len(thresholds)
    )
    return joined.filter("distance > threshold AND distance <= farthest").drop(
        "farthest"
    )
