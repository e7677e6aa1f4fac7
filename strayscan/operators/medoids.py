"""Approximate medoids of 2-D clusters, with a guaranteed error bound.

An exhaustive search needs all pairwise distances. But the mean distance to a cluster's points is a
convex function of position, so the tangent plane at each evaluated candidate is a global lower
bound. Evaluating a few candidates per cluster prunes nearly all other points, and evaluating a few
of the remaining ones prunes the rest.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from strayscan.functions.numeric import euclidean, sql
from strayscan.model import XY
from strayscan.operators.grouping import Grouping
from strayscan.operators.layout import cached
from strayscan.sources.scratch import checkpoint

CANDIDATES_PER_PASS = 32


def find_cluster_medoids(
    assigned: DataFrame, grouping: Grouping, point_id: str, tolerance: float = 0.02
) -> DataFrame:
    """Return each cluster's `n_points` and approximate medoid, with its exact `mean_distance`.

    The mean distance to the cluster's points is within a relative `tolerance` of that of the true
    medoid.
    """
    with cached(assigned.select(*grouping.keys, point_id, *XY)) as points:
        candidates = checkpoint(_sample_candidates(points, grouping, point_id, 0))
        evaluated = checkpoint(_evaluate_candidates(points, candidates, grouping))
        for n_passes in itertools.count(1):
            remaining = _prune_candidates(
                points, evaluated, grouping, tolerance, n_passes
            )
            candidates = checkpoint(
                _sample_candidates(remaining, grouping, point_id, n_passes)
            )
            if candidates.isEmpty():
                break
            evaluated = evaluated.union(
                checkpoint(_evaluate_candidates(points, candidates, grouping))
            )
    best = expr("min(struct(mean_distance, pick_id, pick_x, pick_y)) AS best")
    return (
        evaluated.groupBy(*grouping.keys, "n_points")
        .agg(best)
        .selectExpr(
            *grouping.keys,
            "n_points",
            f"best.pick_id AS {sql(point_id)}",
            "best.pick_x AS x",
            "best.pick_y AS y",
            "best.mean_distance",
        )
    )


def _sample_candidates(
    points: DataFrame, grouping: Grouping, point_id: str, seed: int
) -> DataFrame:
    """Randomly sample up to `CANDIDATES_PER_PASS` points per cluster, at distinct locations."""
    bucket = expr(f"pmod(xxhash64(x, y, {seed}), {CANDIDATES_PER_PASS}) AS slot")
    sort_key = f"xxhash64({sql(point_id)}, x, y, {seed})"
    return points.groupBy(*grouping.keys, bucket).agg(
        expr("count(*) AS n_points"),
        expr(f"min_by({sql(point_id)}, {sort_key}) AS pick_id"),
        expr(f"min_by(x, {sort_key}) AS pick_x"),
        expr(f"min_by(y, {sort_key}) AS pick_y"),
    )


def _evaluate_candidates(
    points: DataFrame, candidates: DataFrame, grouping: Grouping
) -> DataFrame:
    """Compute each candidate's mean distance to all points of its cluster, and the gradient."""
    return (
        grouping.attach(points, candidates, per_group=CANDIDATES_PER_PASS)
        .withColumn("gap", euclidean(XY, ["pick_x", "pick_y"]))
        .groupBy(*grouping.keys, "slot")
        .agg(
            expr("count(*) AS n_points"),
            *(
                expr(f"max({name}) AS {name}")
                for name in ("pick_id", "pick_x", "pick_y")
            ),
            expr("sum(gap) / count(*) AS mean_distance"),
            expr("sum(IF(gap > 0, (pick_x - x) / gap, 0)) / count(*) AS slope_x"),
            expr("sum(IF(gap > 0, (pick_y - y) / gap, 0)) / count(*) AS slope_y"),
        )
    )


def _prune_candidates(
    points: DataFrame,
    evaluated: DataFrame,
    grouping: Grouping,
    tolerance: float,
    n_passes: int,
) -> DataFrame:
    """Return unevaluated points that may improve on the best candidate by more than `tolerance`."""
    best_distance = F.min("mean_distance").over(Window.partitionBy(*grouping.keys))
    planes = evaluated.withColumn("to_beat", best_distance / (1 + tolerance))
    is_pruned = """
        mean_distance + slope_x * (x - pick_x) + slope_y * (y - pick_y) >= to_beat
        OR (x = pick_x AND y = pick_y)
    """
    return grouping.exclude(
        points, planes, is_pruned, per_group=n_passes * CANDIDATES_PER_PASS
    )
