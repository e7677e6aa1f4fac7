"""Outlier detection on scored points, that is, rows with a cluster and a `distance`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from strayscan.functions import rule
from strayscan.functions.numeric import Term, sql
from strayscan.functions.rule import DEFAULT_MULTIPLIER
from strayscan.operators.grouping import Grouping


def compute_cluster_statistics(
    scored: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = ("distance",),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute per-cluster `n_points`, each measure's mean and population stddev, and `extra_aggs`."""
    measure_aggs = [
        column
        for measure in measures
        for column in rule.mean_stddev_aggregates(measure)
    ]
    return scored.groupBy(*keys).agg(
        expr("count(*) AS n_points"), *measure_aggs, *extra_aggs
    )


def compute_cluster_thresholds(
    scored: DataFrame, keys: Sequence[str], multiplier: float = DEFAULT_MULTIPLIER
) -> DataFrame:
    """Compute each cluster's statistics and `threshold` over all its points, including outliers."""
    return compute_cluster_statistics(scored, keys).withColumn(
        "threshold", rule.threshold(multiplier)
    )


def flag_outliers(
    scored: DataFrame,
    grouping: Grouping,
    multiplier: Term = DEFAULT_MULTIPLIER,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Add the cluster's statistics and `threshold`, and the point's `z_score` and `is_outlier`.

    If `statistics` is not given, it is computed from `scored`. `multiplier` is a number or a
    column name.
    """
    if statistics is None:
        statistics = compute_cluster_statistics(scored, grouping.keys)
    stat_columns = [name for name in statistics.columns if name not in grouping.keys]
    return grouping.attach(scored.drop(*stat_columns), statistics).withColumns(
        {
            "threshold": rule.threshold(multiplier),
            "z_score": rule.z_score(),
            "is_outlier": rule.is_outlier(multiplier),
        }
    )


def select_outliers(flagged: DataFrame) -> DataFrame:
    """Return the points that exceed their threshold."""
    return flagged.filter("is_outlier")


def drop_outliers(flagged: DataFrame) -> DataFrame:
    """Filter out the outliers. Points exactly at their threshold are kept."""
    return flagged.filter("NOT is_outlier")


def with_dominant_axis(scored: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add the index of the `axis` on which a point is farthest from its cluster center.

    Also adds the signed `offset` along that axis and the axis's `share` of the squared distance.
    """
    offsets = [f"({sql(axis)} - {sql(f'{axis}_center')})" for axis in axes]
    structs = [
        f"struct(-abs({offset}) AS nearness, {index} AS axis, {offset} AS offset)"
        for index, offset in enumerate(offsets)
    ]
    with_dominant = scored.selectExpr(
        "*", f"array_min(array({', '.join(structs)})) AS _main"
    )
    share = "pow(try_divide(_main.offset, distance), 2) AS share"
    return with_dominant.selectExpr("*", "_main.axis", "_main.offset", share).drop(
        "_main"
    )


def rank_outliers(flagged: DataFrame, point_id: str, limit: int) -> DataFrame:
    """Return the top outliers by z-score, deduplicated by id, with a 1-based rank in `place`."""
    order = [desc("z_score"), point_id]
    top_outliers = (
        select_outliers(flagged).dropDuplicates([point_id]).orderBy(*order).limit(limit)
    )
    return top_outliers.withColumn("place", row_number().over(Window.orderBy(*order)))
