"""Outlier diagnostics and alternative detection methods for `typed_points`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayscan.functions.rule import DEFAULT_MULTIPLIER
from strayscan.model import XY
from strayscan.operators import outliers, sampling, shapes
from strayscan.operators.assignment import assign, cluster_grouping, score
from strayscan.operators.cleaning import deduplicate_points
from strayscan.operators.comparison import vote_on_outliers
from strayscan.operators.neighbors import with_nearest_neighbor_distance
from strayscan.plans.inputs import (
    FINE_MODELS,
    load_current_model,
    load_scored_typed_points,
    typed_points,
)
from strayscan.plans.shared_sql import (
    FLAGGED_CTE,
    SCORED_TYPED_POINTS_CTE,
    TYPED_POINTS_CTE,
    stddev_pop_sql,
    build_scored_cte,
)
from strayscan.sources.models import load_model, load_models
from strayscan.sources.scratch import ScratchTables, checkpoint, materialize
from strayscan.sources.tables import read_table

TOP_OUTLIERS_LIMIT = 100


def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 outliers across all clusters, ranked by z-score."""
    flagged = outliers.flag_outliers(*load_scored_typed_points(spark, data_dir))
    ranked = outliers.rank_outliers(flagged, "point_id", TOP_OUTLIERS_LIMIT)
    return ranked.select("place", "point_id", "cluster_id", *XY, "distance", "z_score")


TOP_OUTLIERS_SQL = f"""
WITH {SCORED_TYPED_POINTS_CTE}, {FLAGGED_CTE},
found AS (
    SELECT DISTINCT point_id, cluster_id, x, y, distance, z_score FROM flagged WHERE is_outlier
)
SELECT (row_number() OVER (ORDER BY z_score DESC, point_id))::INTEGER AS place, *
FROM found QUALIFY place <= 100
"""


def consensus_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a three-model majority vote to separate stable outliers from initialization artifacts."""
    models = load_models(spark, data_dir, FINE_MODELS)
    return vote_on_outliers(typed_points(spark, data_dir), models, "point_id")


CONSENSUS_OUTLIERS_SQL = f"""
WITH {TYPED_POINTS_CTE}, {build_scored_cte(*FINE_MODELS)}, {FLAGGED_CTE}
SELECT point_id, x, y, count(DISTINCT model_name)::INTEGER AS votes, votes >= 2 AS is_consensus
FROM flagged WHERE is_outlier GROUP BY point_id, x, y
"""


def outlier_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outlier's distance to the nearest inlier. A small gap suggests a false positive."""
    scored, clusters = load_scored_typed_points(spark, data_dir)
    with ScratchTables() as scratch:
        scored = scratch.store(scored.select("point_id", "cluster_id", *XY, "distance"))
        statistics = checkpoint(
            outliers.compute_cluster_statistics(scored, clusters.keys)
        )
        flagged = outliers.flag_outliers(scored, clusters, statistics=statistics)
        outlier_points = materialize(
            outliers.select_outliers(flagged).select(*scored.columns).distinct()
        )
        outlier_gaps = with_nearest_neighbor_distance(
            outlier_points, outliers.drop_outliers(flagged)
        )
    return outlier_gaps.select("point_id", "cluster_id", "distance", "gap")


OUTLIER_ISOLATION_SQL = f"""
WITH {SCORED_TYPED_POINTS_CTE}, {FLAGGED_CTE}
SELECT a.point_id, a.cluster_id, a.distance,
    sqrt(min((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS gap
FROM flagged a, flagged b WHERE a.is_outlier AND NOT b.is_outlier GROUP BY ALL
"""


def distance_space_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points whose outlier flag differs between original units and scaled space."""
    scale_dependent = shapes.find_scale_dependent_outliers(
        *load_scored_typed_points(spark, data_dir)
    )
    columns = ("point_id", "cluster_id", "distance", "scaled_distance", "flagged_in")
    return scale_dependent.select(*columns).distinct()


DISTANCE_SPACE_CHECK_SQL = f"""
WITH {SCORED_TYPED_POINTS_CTE}, {FLAGGED_CTE},
rescaled AS (
    SELECT *, sqrt(squared_error) AS scaled_distance,
        avg(sqrt(squared_error)) OVER cluster AS mean,
        {stddev_pop_sql("sqrt(squared_error)", "OVER cluster")} AS spread
    FROM flagged WINDOW cluster AS (PARTITION BY cluster_id)
)
SELECT DISTINCT point_id, cluster_id, distance, scaled_distance,
    CASE WHEN is_outlier THEN 'original' ELSE 'scaled' END AS flagged_in
FROM rescaled WHERE is_outlier != (spread > 0 AND scaled_distance > mean + 3.5 * spread)
"""


def shape_aware_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers by Mahalanobis distance, which models covariance and so needs fewer clusters."""
    model = load_model(spark, data_dir, "medium")
    assigned = assign(typed_points(spark, data_dir), model).select(
        "point_id", "cluster_id", *XY
    )
    scored = shapes.with_mahalanobis_distance(assigned, cluster_grouping(model))
    return scored.filter(f"shape_distance > {DEFAULT_MULTIPLIER}")


SHAPE_AWARE_OUTLIERS_SQL = f"""
WITH {TYPED_POINTS_CTE}, {build_scored_cte("medium")},
shapes AS (
    SELECT cluster_id, avg(x) AS mx, avg(y) AS my,
        var_pop(x) AS xx, var_pop(y) AS yy, covar_pop(x, y) AS xy
    FROM scored GROUP BY cluster_id
    HAVING min(x) < max(x) AND min(y) < max(y) AND xy * xy < (1 - 1e-9) * xx * yy
)
SELECT point_id, cluster_id, x, y,
    sqrt((yy * pow(x - mx, 2) - 2 * xy * (x - mx) * (y - my) + xx * pow(y - my, 2))
        / (xx * yy - xy * xy)) AS shape_distance
FROM scored JOIN shapes USING (cluster_id) WHERE shape_distance > 3.5
"""


def peer_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers by each point's mean distance to 100 points sampled from its cluster."""
    model = load_current_model(spark, data_dir)
    points = deduplicate_points(read_table(spark, data_dir, "typed_points"))
    assigned = materialize(assign(points, model).select("point_id", "cluster_id", *XY))
    scored = materialize(
        sampling.score_against_peers(assigned, model, "point_id").drop(*XY)
    )
    return outliers.flag_outliers(scored, cluster_grouping(model)).selectExpr(
        "point_id", "cluster_id", "is_peer", "distance AS peer_distance", "is_outlier"
    )


def plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample for plotting, keeping all outliers and up to 100 random inliers per cluster."""
    model = load_current_model(spark, data_dir)
    points = deduplicate_points(read_table(spark, data_dir, "typed_points"))
    columns = ("point_id", "cluster_id", *XY)
    clusters = cluster_grouping(model)
    scored = materialize(score(points, model).select(*columns, "distance"))
    statistics = checkpoint(outliers.compute_cluster_statistics(scored, clusters.keys))
    flagged = outliers.flag_outliers(scored, clusters, statistics=statistics)
    return sampling.downsample_for_plotting(
        flagged.select(*columns, "is_outlier"), clusters, "point_id"
    )
