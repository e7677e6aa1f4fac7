"""Daily and per-source monitoring of a deployed model."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count_if, expr

from strayscan.functions import rule
from strayscan.functions.numeric import all_finite
from strayscan.functions.rule import DEFAULT_MULTIPLIER, MULTIPLIER_RANGE
from strayscan.model import Bounds, Model
from strayscan.operators.assignment import cluster_grouping, score
from strayscan.operators.cleaning import filter_valid_points
from strayscan.operators.grouping import Grouping
from strayscan.operators.moments import (
    compute_distance_moments,
    merge_moments,
    with_threshold,
)
from strayscan.operators.outliers import flag_outliers, select_outliers
from strayscan.operators.settings import with_settings
from strayscan.sources.scratch import checkpoint

# Trailing dates count as sparse while together they hold at most this fraction of all rows.
SPARSE_DATE_FRACTION = 0.001


def find_last_regular_date(df: DataFrame, date_expr: Column) -> datetime.date | None:
    """Return the latest date after skipping sparse trailing dates, based on daily row counts."""
    counts = sorted(df.groupBy(date_expr).count().collect(), reverse=True)
    skip_budget = max(1, SPARSE_DATE_FRACTION * sum(count for _, count in counts))
    for date, count in counts:
        if (skip_budget := skip_budget - count) < 0:
            return date
    return None


def _is_out_of_bounds(bounds: Bounds) -> Column:
    in_bounds = [col(axis).between(low, high) for axis, low, high in bounds.per_axis()]
    return array_contains(array(*in_bounds), False)


def compute_daily_drift(
    scored: DataFrame, bounds: Bounds, date_column: str
) -> DataFrame:
    """Compute three model drift metrics per date.

    They are the out-of-bounds count, the mean distance, and `share_shift`: the fraction of the
    date's points that would have to change cluster to match the overall cluster distribution.
    """
    daily_stats = checkpoint(
        scored.groupBy(date_column, "cluster_id").agg(
            expr("count(*) AS members"),
            count_if(_is_out_of_bounds(bounds)).alias("outside"),
            expr("sum(distance) AS total_distance"),
        )
    )
    n_points = F.sum("members")
    overall_share = (
        n_points.over(Window.partitionBy("cluster_id"))
        / daily_stats.agg(n_points).scalar()
    )
    # Both distributions sum to 1, so the positive differences add up to half the total absolute
    # difference, and clusters that are absent on a date need no row.
    share_diff = col("members") / n_points.over(Window.partitionBy(date_column)) - col(
        "usual"
    )
    return (
        daily_stats.withColumn("usual", overall_share)
        .withColumn("surplus", share_diff)
        .groupBy(date_column)
        .agg(
            expr("sum(members) AS n_points"),
            expr("sum(outside) AS n_outside"),
            expr("sum(total_distance) / sum(members) AS mean_distance"),
            expr("sum(greatest(surplus, 0)) AS share_shift"),
        )
    )


def find_rolling_baseline_outliers(
    scored: DataFrame,
    date_column: str,
    n_days: int = 7,
    multiplier: float = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Find outliers against a rolling baseline of each cluster's previous `n_days` calendar days.

    `n_points` is the baseline size; a baseline too small to contain an outlier flags nothing. Only
    the daily moments, never the points, are exploded across the dates they contribute to.
    """
    keys = ("cluster_id", date_column)
    target_dates = expr(
        f"explode(sequence(date_add({date_column}, 1), date_add({date_column}, {n_days})))"
    )
    baselines = merge_moments(
        compute_distance_moments(scored, keys).withColumn(date_column, target_dates),
        keys,
    )
    baselines = baselines.filter(
        col("n_points") >= rule.smallest_flaggable_size(multiplier)
    )
    grouping = Grouping(keys, nullable=False)
    flagged = flag_outliers(scored, grouping, multiplier, with_threshold(baselines))
    return select_outliers(flagged)


def compute_rates_by_source(
    df: DataFrame, settings: DataFrame, model: Model
) -> DataFrame:
    """Count the rows, valid points and outliers of each source, using its configured multiplier.

    Cluster statistics span all sources. Settings are joined after aggregating by source, and only
    the few points flagged at the lowest allowed multiplier are joined to their source's multiplier.
    """
    counts = df.groupBy("source_id").agg(
        expr("count(*) AS n_rows"), count_if(all_finite(model.axes)).alias("n_points")
    )
    sources = checkpoint(
        with_settings(counts, settings).select(*counts.columns, "multiplier")
    )
    scored = score(filter_valid_points(df, model.axes), model)
    candidates = select_outliers(
        flag_outliers(scored, cluster_grouping(model), min(MULTIPLIER_RANGE))
    )
    candidates = candidates.select(
        "source_id", "distance", "mean_distance", "std_distance"
    )
    joined = Grouping(("source_id",)).counted_in(sources).attach(candidates, sources)
    outliers = joined.filter(rule.is_outlier("multiplier")).groupBy(
        expr("source_id AS sender")
    )
    return sources.join(
        outliers.count(), expr("source_id <=> sender"), "left"
    ).selectExpr(
        "source_id",
        "multiplier",
        "n_rows",
        "n_points",
        "coalesce(count, 0) AS n_outliers",
        "try_divide(coalesce(count, 0), n_points) AS outlier_share",
    )
