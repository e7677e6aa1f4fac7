"""Cluster thresholds updated incrementally from each week's new points."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from strayscan.functions.rule import DEFAULT_MULTIPLIER
from strayscan.model import Model
from strayscan.operators.assignment import score
from strayscan.operators.moments import (
    MOMENT_COLUMNS,
    MOMENTS_SCHEMA,
    compute_distance_moments,
    merge_moments,
    with_threshold,
)
from strayscan.sources.scratch import checkpoint
from strayscan.sources.snapshots import DatedSnapshotTable


class WeeklyThresholds:
    """Persistent table of cumulative per-cluster statistics as of the end of each week.

    Weeks are merged chronologically, and each merge writes only that week. The latest week stays
    open until a later one begins, so it can be loaded in batches or reloaded with additional data.
    Replayed points are counted once.
    """

    def __init__(self, spark: SparkSession, table_dir: str, model: Model):
        self._model = model
        schema = f"week_start date, cluster_id bigint, {MOMENTS_SCHEMA}, last_at timestamp_ntz"
        self._table = DatedSnapshotTable(spark, table_dir, schema, "week_start")

    def last_week(self) -> date | None:
        """Return the start date (Monday) of the latest week, which is still open."""
        return max(self._table.days(), default=None)

    def catch_up(self, points_df: DataFrame) -> None:
        """Merge the open week and all later weeks from the valid `points_df` in a single scan."""
        weeks, is_known = self._table.days(), lit(False)
        if weeks:
            points_df = points_df.filter(f"arrived_at >= TIMESTAMP_NTZ '{weeks[-1]}'")
            is_known = (
                col("arrived_at")
                <= self._after(weeks[-1]).agg(F.max("last_at")).scalar()
            )
        scored_df = score(points_df, self._model).select(
            expr("trunc(date(arrived_at), 'week') AS week_start"),
            expr("bigint(cluster_id) AS cluster_id"),
            is_known.alias("is_known"),
            "arrived_at",
            "distance",
        )
        group_keys = ["week_start", "cluster_id", "is_known"]
        moments_df = checkpoint(
            compute_distance_moments(
                scored_df, group_keys, expr("max(arrived_at) AS last_at")
            )
        )
        for (week,) in sorted(moments_df.select("week_start").distinct().collect()):
            week_df = moments_df.filter(col("week_start") == week)
            base_df = self._after(
                max((start for start in weeks if start < week), default=None)
            )
            if week in weeks:
                # Rebuild the open week if the input covers everything stored for it. Otherwise
                # merge only the points after the high-water mark.
                stored_df = self._after(week)
                if _count_points(base_df) + _count_points(
                    week_df.filter("is_known")
                ) < _count_points(stored_df):
                    base_df = stored_df
                    week_df = week_df.filter("NOT is_known")
            self._commit(week, base_df.unionByName(week_df.drop("is_known")))
            weeks.append(week)

    def read(self, multiplier: float = DEFAULT_MULTIPLIER) -> DataFrame:
        """Return each cluster's statistics and threshold as of every merged week."""
        return with_threshold(self._table.read(), multiplier).drop("scatter", "last_at")

    def _after(self, week: date | None) -> DataFrame:
        """Return the statistics as of the end of `week`, or no rows if `week` is None."""
        return self._table.read(since=week or date.max).filter(
            col("week_start") == week
        )

    def _commit(self, week: date, partials_df: DataFrame) -> None:
        # There are at most three rows per center, so coalesce to avoid a shuffle.
        merged_df = merge_moments(
            partials_df.coalesce(1), ["cluster_id"], expr("max(last_at) AS last_at")
        )
        output_df = merged_df.select(
            lit(week).alias("week_start"), "cluster_id", *MOMENT_COLUMNS, "last_at"
        )
        self._table.commit(output_df, self._table.version() + 1, since=week)


def _count_points(moments_df: DataFrame) -> int:
    return moments_df.agg(F.sum("n_points")).first()[0] or 0
