"""Queries that score the cluster assignments delivered by upstream teams in `clustered_points`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayscan.operators import masking, outliers
from strayscan.operators.assignment import multi_model_cluster_grouping
from strayscan.operators.delivered import (
    CLUSTER_KEYS,
    audit_deliveries,
    score_delivered,
)
from strayscan.operators.grouping import Grouping
from strayscan.plans.shared_sql import DELIVERED_CTE, FLAGGED_CTE, THRESHOLD_COLUMNS
from strayscan.sources import exports
from strayscan.sources.models import load_models
from strayscan.sources.scratch import materialize, create_scratch_dir
from strayscan.sources.tables import read_table, write_table

_MEMBER_KEYS = ("member_id", *CLUSTER_KEYS)


def _load_scored_members(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Grouping]:
    """Score delivered rows that match a stored cluster and return them with the cluster grouping."""
    deliveries = read_table(spark, data_dir, "clustered_points")
    models = load_models(spark, data_dir)
    return score_delivered(deliveries, models), multi_model_cluster_grouping(models)


def audit_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with invalid coordinates, unknown clusters or wrong assignments before scoring."""
    deliveries = read_table(spark, data_dir, "clustered_points")
    return audit_deliveries(deliveries, load_models(spark, data_dir))


AUDIT_ASSIGNMENTS_SQL = """
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM clustered_points),
gaps AS (
    SELECT row_no, p.model_name, isfinite(p.x_scaled) AND isfinite(p.y_scaled) AS is_valid,
        p.cluster_id = c.cluster_id AS is_own,
        sqrt(pow(p.x_scaled - c.x_scaled, 2) + pow(p.y_scaled - c.y_scaled, 2)) AS gap
    FROM numbered p LEFT JOIN model_centers c USING (model_name)
),
judged AS (
    SELECT model_name,
        CASE WHEN is_valid IS NOT TRUE THEN 'invalid'
             WHEN bool_or(is_own) IS NOT TRUE THEN 'orphan'
             WHEN min(gap) FILTER (is_own) - min(gap) > 1e-9 THEN 'misassigned'
             ELSE 'fine' END AS verdict
    FROM gaps GROUP BY row_no, model_name, is_valid
)
SELECT model_name, count(*) AS n_rows,
    count(*) FILTER (verdict = 'invalid') AS n_invalid,
    count(*) FILTER (verdict = 'orphan') AS n_orphan,
    count(*) FILTER (verdict = 'misassigned') AS n_misassigned,
    count(*) FILTER (verdict = 'fine') AS n_fine
FROM judged GROUP BY model_name
"""


def scored_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the members with their center and distance as CSV, and read the export back."""
    columns = ["member_id", "model_name", *exports.SCORED_COLUMNS]
    output_path = f"{output_dir or create_scratch_dir(spark)}/predictions"
    members, _ = _load_scored_members(spark, data_dir)
    return exports.write_predictions(members, columns, output_path)


SCORED_POINTS_SQL = f"""
WITH {DELIVERED_CTE}
SELECT member_id, model_name, x_scaled, y_scaled, cluster_id, x, y, x_center, y_center, distance
FROM scored
"""


def outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, distance statistics and threshold, ordered by model and ID."""
    members, _ = _load_scored_members(spark, data_dir)
    thresholds = outliers.compute_cluster_thresholds(members, CLUSTER_KEYS)
    return thresholds.withColumnRenamed("n_points", "n_members").orderBy(*CLUSTER_KEYS)


OUTLIER_THRESHOLDS_SQL = f"""
WITH {DELIVERED_CTE}
SELECT model_name, cluster_id, count(*) AS n_members, {THRESHOLD_COLUMNS}
FROM scored GROUP BY model_name, cluster_id ORDER BY model_name, cluster_id
"""


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every member with its cluster statistics, z-score and outlier flag."""
    flagged = outliers.flag_outliers(*_load_scored_members(spark, data_dir))
    return flagged.select(
        *_MEMBER_KEYS,
        "distance",
        "mean_distance",
        "std_distance",
        "z_score",
        "is_outlier",
    )


FLAG_OUTLIERS_SQL = f"""
WITH {DELIVERED_CTE}, {FLAGGED_CTE}
SELECT member_id, model_name, cluster_id, distance, mean_distance, std_distance, z_score, is_outlier
FROM flagged
"""


def outlier_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the outliers to a text report and return each outlier's report line."""
    flagged = outliers.flag_outliers(*_load_scored_members(spark, data_dir))
    outlier_points = materialize(
        outliers.select_outliers(flagged).select(*_MEMBER_KEYS, "x", "y")
    )
    exports.write_report(
        outlier_points, f"{output_dir or create_scratch_dir(spark)}/outliers"
    )
    return outlier_points.select("member_id", "model_name", exports.report_line())


OUTLIER_REPORT_SQL = f"""
WITH {DELIVERED_CTE}, {FLAGGED_CTE}
SELECT member_id, model_name,
    format('({{}}, {{}})', x::VARCHAR::DECIMAL(38, 5)::VARCHAR, y::VARCHAR::DECIMAL(38, 5)::VARCHAR)
        AS report_line
FROM flagged WHERE is_outlier
"""


def remove_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inliers to a table. Statistics are not recomputed after removing the outliers."""
    flagged = outliers.flag_outliers(*_load_scored_members(spark, data_dir))
    inliers = outliers.drop_outliers(flagged).select(
        *_MEMBER_KEYS, "x", "y", "distance"
    )
    return write_table(inliers, f"{output_dir or create_scratch_dir(spark)}/points")


REMOVE_OUTLIERS_SQL = f"""
WITH {DELIVERED_CTE}, {FLAGGED_CTE}
SELECT member_id, model_name, cluster_id, x, y, distance FROM flagged WHERE NOT is_outlier
"""


def small_cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members of clusters too small to flag any outlier, such as a distant singleton."""
    unflaggable = masking.select_small_cluster_points(
        *_load_scored_members(spark, data_dir)
    )
    return unflaggable.selectExpr(
        *_MEMBER_KEYS, "x", "y", "distance", "n_points AS n_members"
    )


SMALL_CLUSTER_POINTS_SQL = f"""
WITH {DELIVERED_CTE}, {FLAGGED_CTE}
SELECT member_id, model_name, cluster_id, x, y, distance, n_points AS n_members
FROM flagged WHERE n_points < 14
"""


def leave_one_out_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers using leave-one-out statistics, including those masked by their own distance."""
    outlier_points = masking.find_leave_one_out_outliers(
        *_load_scored_members(spark, data_dir)
    )
    return outlier_points.select(*_MEMBER_KEYS, "distance", "others_mean", "was_masked")


LEAVE_ONE_OUT_OUTLIERS_SQL = f"""
WITH {DELIVERED_CTE}, {FLAGGED_CTE}
SELECT member_id, model_name, cluster_id, distance,
    avg(distance) OVER rest AS others_mean, NOT is_outlier AS was_masked
FROM flagged WHERE n_points >= 5 AND std_distance > 0
WINDOW rest AS (
    PARTITION BY model_name, cluster_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY distance > others_mean + 3.5 * stddev_pop(distance) OVER rest
"""


def median_rule_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers using median and median absolute deviation (MAD) instead of mean and stddev."""
    outlier_points = masking.find_mad_outliers(*_load_scored_members(spark, data_dir))
    return outlier_points.select(
        *_MEMBER_KEYS, "distance", "median_distance", "mad", "threshold"
    )


MEDIAN_RULE_OUTLIERS_SQL = f"""
WITH {DELIVERED_CTE},
limits AS (
    SELECT model_name, cluster_id, median(distance) AS median_distance, mad(distance) AS mad
    FROM scored GROUP BY ALL
)
SELECT member_id, model_name, cluster_id, distance, median_distance, mad,
    median_distance + 3.5 * 1.4826 * mad AS threshold
FROM scored JOIN limits USING (model_name, cluster_id)
WHERE mad > 1e-9 * median_distance AND distance > threshold
"""


def clip_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members removed by iterative sigma clipping, with each removal's round and threshold."""
    removed = masking.sigma_clip(*_load_scored_members(spark, data_dir))
    return removed.select(*_MEMBER_KEYS, "distance", "round_no", "threshold")


CLIP_UNTIL_STABLE_SQL = f"""
WITH RECURSIVE {DELIVERED_CTE},
passes AS (
    SELECT member_id, model_name, cluster_id, distance,
        0 AS round_no, NULL::DOUBLE AS threshold, false AS removed
    FROM scored
    UNION ALL
    SELECT member_id, model_name, cluster_id, distance, round_no + 1, mean + 3.5 * spread,
        spread > 1e-9 * mean AND distance > mean + 3.5 * spread
    FROM (
        SELECT *, avg(distance) OVER cluster AS mean, stddev_pop(distance) OVER cluster AS spread
        FROM passes WHERE NOT removed AND round_no < 20
        WINDOW cluster AS (PARTITION BY model_name, cluster_id)
    )
)
SELECT * EXCLUDE (removed) FROM passes WHERE removed
"""
