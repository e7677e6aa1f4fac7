"""Detect outliers in a stream using fixed thresholds from a baseline period.

A duplicate row is classified the same way as its original. Deduplication therefore runs after
filtering, so the state store holds only the ids of the few flagged points.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, expr, window

from strayscan.functions.rule import DEFAULT_MULTIPLIER
from strayscan.model import Model
from strayscan.operators.assignment import score
from strayscan.operators.cleaning import deduplicate_points, filter_valid_points
from strayscan.operators.outliers import compute_cluster_thresholds
from strayscan.sources.scratch import checkpoint
from strayscan.sources.snapshots import DatedSnapshotTable, SnapshotTable
from strayscan.streaming.sinks import (
    StreamJob,
    append_to,
    commit_each_batch,
    use_rocksdb_state_store,
)

_EPISODES_SCHEMA = (
    "source_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    "n_outliers bigint, max_distance double"
)


def _with_baseline_threshold(
    rows: DataFrame,
    baseline_df: DataFrame,
    model: Model,
    multiplier: float,
    output_dir: str,
) -> DataFrame:
    """Score a stream and add each cluster's `threshold`, or null if its baseline has no variance.

    Thresholds are persisted before the first run and reused after a restart.
    """
    schema = "cluster_id bigint, threshold double"
    table = SnapshotTable(baseline_df.sparkSession, f"{output_dir}/thresholds", schema)
    if table.version() < 0:
        scored_df = score(deduplicate_points(baseline_df), model)
        thresholds_df = compute_cluster_thresholds(
            scored_df, ["cluster_id"], multiplier
        ).filter("std_distance > 0")
        table.commit(
            thresholds_df.selectExpr("bigint(cluster_id) AS cluster_id", "threshold"), 0
        )
    # Safe to broadcast: there is at most one threshold per center.
    return score(filter_valid_points(rows), model).join(
        broadcast(table.read()), "cluster_id", "left"
    )


def raise_alerts(
    rows: DataFrame,
    baseline_df: DataFrame,
    model: Model,
    output_dir: str,
    multiplier: float = DEFAULT_MULTIPLIER,
    interval: str | None = None,
) -> StreamJob:
    """Append to `alerts` each point above its threshold (`too_far`) or with none (`no_baseline`)."""
    alerts_df = (
        _with_baseline_threshold(rows, baseline_df, model, multiplier, output_dir)
        .filter("threshold IS NULL OR distance > threshold")
        .select("point_id", "cluster_id", "distance", "threshold")
        .dropDuplicates(["point_id"])
        .withColumn("reason", expr("IF(threshold IS NULL, 'no_baseline', 'too_far')"))
    )
    with use_rocksdb_state_store(rows.sparkSession):
        return append_to(alerts_df, output_dir, "alerts", interval)


def track_episodes(
    rows: DataFrame,
    baseline_df: DataFrame,
    model: Model,
    output_dir: str,
    max_gap: str = "30 minutes",
    multiplier: float = DEFAULT_MULTIPLIER,
    interval: str | None = None,
) -> StreamJob:
    """Sessionize each source's outliers into the `episodes` table, allowing gaps up to `max_gap`.

    Episodes never close, so a late outlier can still extend one or merge two. Outliers are
    pre-aggregated into tumbling windows of length `max_gap`, leaving few rows to sort even for the
    noisiest source. Each batch rewrites only the episodes that end late enough to be affected.
    """
    valid_df = rows.filter("source_id IS NOT NULL AND observed_at IS NOT NULL")
    outliers_df = (
        _with_baseline_threshold(valid_df, baseline_df, model, multiplier, output_dir)
        .filter("distance > threshold")
        .select("point_id", "source_id", "observed_at", "distance")
        .dropDuplicates(["point_id"])
    )
    table = DatedSnapshotTable(
        rows.sparkSession, f"{output_dir}/episodes", _EPISODES_SCHEMA, "last_at"
    )

    def update_episodes(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.groupBy("source_id", window("observed_at", max_gap)).agg(
            expr("min(observed_at) AS first_at"),
            expr("max(observed_at) AS last_at"),
            expr("count(*) AS n_outliers"),
            expr("max(distance) AS max_distance"),
        )
        new_episodes_df = checkpoint(windowed_df.drop("window"))
        ((min_affected_date,),) = new_episodes_df.selectExpr(
            f"date(min(first_at) - INTERVAL {max_gap})"
        ).collect()
        start_date = min_affected_date or date.max
        episodes_df = _merge_adjacent_episodes(
            table.read(start_date).unionByName(new_episodes_df), max_gap
        )
        table.commit(checkpoint(episodes_df), batch_id, start_date)

    with use_rocksdb_state_store(rows.sparkSession):
        return commit_each_batch(
            outliers_df, table, update_episodes, output_dir, "episodes", interval
        )


def _merge_adjacent_episodes(episodes_df: DataFrame, max_gap: str) -> DataFrame:
    source_window = Window.partitionBy("source_id").orderBy("first_at")
    max_prior_end = F.max("last_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes_df.withColumn("reached", max_prior_end)
        .withColumn("after_a_gap", expr(f"first_at > reached + INTERVAL {max_gap}"))
        .withColumn("episode", count_if("after_a_gap").over(source_window))
        .groupBy("source_id", "episode")
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("sum(n_outliers) AS n_outliers"),
            expr("max(max_distance) AS max_distance"),
        )
        .drop("episode")
    )
