"""Production model monitoring: drift, anomalies by day and source, and incremental updates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, to_date

from strayscan.jobs.corrections import ScoredPointTable
from strayscan.jobs.weekly_thresholds import WeeklyThresholds
from strayscan.operators import monitoring
from strayscan.operators.assignment import score
from strayscan.operators.regions import new_dense_regions
from strayscan.plans.inputs import load_current_model, typed_points
from strayscan.plans.shared_sql import (
    FLAGGED_CTE,
    SCORED_TYPED_POINTS_CTE,
    THRESHOLD_COLUMNS,
    build_scored_cte,
)
from strayscan.sources.scratch import create_scratch_dir
from strayscan.sources.tables import read_table


def _load_dated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = typed_points(spark, data_dir).filter("observed_at IS NOT NULL")
    return points.withColumn("observed_date", to_date("observed_at"))


def daily_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift metrics that indicate whether the model needs a refit."""
    model = load_current_model(spark, data_dir)
    scored = score(_load_dated_points(spark, data_dir), model)
    return monitoring.compute_daily_drift(scored, model.bounds, "observed_date")


DAILY_MODEL_DRIFT_SQL = f"""
WITH {SCORED_TYPED_POINTS_CTE},
dated AS (SELECT *, observed_at::DATE AS observed_date FROM scored WHERE observed_at IS NOT NULL),
dates AS (
    SELECT observed_date, count(*) AS n_points,
        count(*) FILTER (x < x_min OR x > x_max OR y < y_min OR y > y_max) AS n_outside,
        avg(distance) AS mean_distance
    FROM dated GROUP BY observed_date
),
usual AS (
    SELECT cluster_id, count(*) / (SELECT count(*) FROM dated) AS share
    FROM dated GROUP BY cluster_id
),
daily AS (SELECT observed_date, cluster_id, count(*) AS members FROM dated GROUP BY ALL)
SELECT dates.*, sum(abs(coalesce(members, 0) / n_points - share)) / 2 AS share_shift
FROM dates CROSS JOIN usual LEFT JOIN daily USING (observed_date, cluster_id) GROUP BY ALL
"""


def emerging_regions(
    spark: SparkSession, data_dir: str, end_date: date | None = None
) -> DataFrame:
    """Find new dense regions in the week ending on `end_date`. These warrant a refit, not alerts.

    Defaults to the last week with regular data volume, and includes any later points in that week.
    """
    # Event time may be null or ahead due to clock skew, so use arrival time as an upper bound.
    event_date = to_date(least("observed_at", "arrived_at"))
    points = typed_points(spark, data_dir)
    if end_date:
        points = points.filter(event_date <= end_date)
    end_date = (
        end_date or monitoring.find_last_regular_date(points, event_date) or date.max
    )
    return new_dense_regions(points, event_date > end_date - timedelta(weeks=1))


def rolling_baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers against the previous seven days, so anomalies cannot raise their own threshold."""
    scored = score(
        _load_dated_points(spark, data_dir), load_current_model(spark, data_dir)
    )
    return monitoring.find_rolling_baseline_outliers(
        scored, "observed_date"
    ).selectExpr(
        "point_id",
        "cluster_id",
        "observed_date",
        "distance",
        "n_points AS n_baseline",
        "threshold",
    )


ROLLING_BASELINE_OUTLIERS_SQL = f"""
WITH {SCORED_TYPED_POINTS_CTE},
dated AS (SELECT *, observed_at::DATE AS observed_date FROM scored),
baselines AS (
    SELECT cluster_id, observed_date + later::INTEGER AS observed_date, count(*) AS n_baseline,
        {THRESHOLD_COLUMNS}
    FROM dated, range(1, 8) AS days(later) GROUP BY 1, 2
)
SELECT point_id, cluster_id, observed_date, distance, n_baseline, threshold
FROM dated JOIN baselines USING (cluster_id, observed_date)
WHERE n_baseline >= 14 AND std_distance > 0 AND distance > threshold
"""


def outlier_rates_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rows and outliers per source, using the shared model and per-source multipliers."""
    return monitoring.compute_rates_by_source(
        read_table(spark, data_dir, "typed_points"),
        read_table(spark, data_dir, "source_settings"),
        load_current_model(spark, data_dir),
    )


OUTLIER_RATES_BY_SOURCE_SQL = f"""
WITH {SCORED_TYPED_POINTS_CTE}, {FLAGGED_CTE},
senders AS (
    SELECT source_id,
        CASE WHEN s.multiplier BETWEEN 2 AND 4 THEN s.multiplier ELSE 3.5 END AS multiplier,
        count(*) AS n_rows
    FROM typed_points LEFT JOIN source_settings s USING (source_id) GROUP BY ALL
)
SELECT s.source_id, multiplier, n_rows, count(point_id) AS n_points,
    count(*) FILTER (z_score > multiplier) AS n_outliers,
    n_outliers / nullif(count(point_id), 0) AS outlier_share
FROM senders s LEFT JOIN flagged f ON s.source_id IS NOT DISTINCT FROM f.source_id
GROUP BY s.source_id, multiplier, n_rows
"""


def incremental_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge points into stored statistics by arrival week and return the thresholds after each week."""
    statistics_dir = f"{output_dir or create_scratch_dir(spark)}/statistics"
    thresholds = WeeklyThresholds(
        spark, statistics_dir, load_current_model(spark, data_dir)
    )
    thresholds.catch_up(typed_points(spark, data_dir))
    return thresholds.read()


INCREMENTAL_THRESHOLDS_SQL = f"""
WITH {SCORED_TYPED_POINTS_CTE},
weeks AS (SELECT DISTINCT date_trunc('week', arrived_at)::DATE AS week_start FROM points)
SELECT week_start, cluster_id, count(*) AS n_points, {THRESHOLD_COLUMNS}
FROM weeks JOIN scored ON arrived_at < week_start + 7 GROUP BY week_start, cluster_id
"""


def upsert_scored_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scored points, merge in the corrections and recompute the outlier flags."""
    table_dir = f"{output_dir or create_scratch_dir(spark)}/points"
    table = ScoredPointTable(spark, table_dir, load_current_model(spark, data_dir))
    table.load(read_table(spark, data_dir, "typed_points"))
    table.apply(read_table(spark, data_dir, "point_fixes"))
    return table.read()


UPSERT_SCORED_POINTS_SQL = f"""
WITH latest AS (
    SELECT * FROM point_fixes
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY fixed_at DESC, fix_id DESC) = 1
),
corrected AS (
    SELECT point_id, x, y FROM typed_points ANTI JOIN latest USING (point_id)
    UNION SELECT point_id, x, y FROM latest WHERE NOT is_delete
),
points AS (SELECT * FROM corrected WHERE isfinite(x) AND isfinite(y)),
{build_scored_cte("current")}, {FLAGGED_CTE}
SELECT point_id, x, y, cluster_id, distance, is_outlier FROM flagged
"""
