"""Detect outliers against all earlier points in the same cluster, with no training period.

Keying state by cluster would send all of a hot cluster's points through one task. Instead, each
batch is aggregated into moments per cluster and arrival time, which are accumulated in order and
joined back to the points. For any cluster, a task processes at most one row per minute of a batch,
or the distinct timestamps within one minute.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest

from strayscan.functions import rule
from strayscan.functions.rule import DEFAULT_MULTIPLIER
from strayscan.model import Model
from strayscan.operators.assignment import score
from strayscan.operators.cleaning import filter_valid_points
from strayscan.operators.grouping import Grouping
from strayscan.operators.layout import cached
from strayscan.operators.moments import (
    MOMENT_COLUMNS,
    MOMENTS_SCHEMA,
    compute_distance_moments,
    accumulate_prior_moments,
    merge_moments,
    with_threshold,
)
from strayscan.sources import files
from strayscan.sources.scratch import checkpoint
from strayscan.streaming.order import handle_out_of_order
from strayscan.streaming.sinks import StreamJob, fold_into

_CLUSTER_ARRIVAL_GROUPING = Grouping(("cluster_id", "arrived_at"), nullable=False)
_ARRIVAL_MINUTE_EXPR = (
    "arrived_at - make_dt_interval(0, 0, 0, extract(SECOND FROM arrived_at))"
)
_HISTORY_SCHEMA = f"cluster_id bigint, arrived_at timestamp_ntz, {MOMENTS_SCHEMA}"
_OUTLIERS_SCHEMA = "point_id bigint, cluster_id bigint, distance double, n_history bigint, threshold double"


def flag_against_history(
    rows: DataFrame,
    model: Model,
    output_dir: str,
    multiplier: float = DEFAULT_MULTIPLIER,
    interval: str | None = None,
    strict: bool = False,
) -> StreamJob:
    """Append to `outliers` each point that exceeds the threshold computed from earlier arrivals.

    Batches must be ordered by `arrived_at`, but may be split anywhere, even within a timestamp.
    An out-of-order row is assigned the latest timestamp seen before its batch and is reported by
    `count_out_of_order`. With `strict`, it fails the stream instead.
    """
    spark = rows.sparkSession
    outliers_dir = f"{output_dir}/outliers"
    scored_df = score(filter_valid_points(rows), model).selectExpr(
        "point_id", "bigint(cluster_id) AS cluster_id", "arrived_at", "distance"
    )

    def process_batch(
        history_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        arrival_cols = {
            "is_late": col("arrived_at") < _max_arrival_time(history_df),
            "arrived_at": greatest("arrived_at", _max_arrival_time(history_df)),
        }
        with cached(batch_df.withColumns(arrival_cols)) as points_df:
            handle_out_of_order(
                spark, output_dir, batch_id, points_df.filter("is_late").count(), strict
            )
            # Keep the latest timestamp separate, because points in the next batch may tie with it.
            latest_arrival = coalesce(
                _max_arrival_time(points_df), _max_arrival_time(history_df)
            )
            bucket_cols = {
                "minute": expr(_ARRIVAL_MINUTE_EXPR),
                "is_latest": col("arrived_at") == latest_arrival,
            }
            points_df, history_df = points_df.withColumns(
                bucket_cols
            ), history_df.withColumns(bucket_cols)
            max_arrival_agg = expr("max(arrived_at) AS arrived_at")
            minute_moments_df = compute_distance_moments(
                points_df, ["cluster_id", *bucket_cols], max_arrival_agg
            )
            minute_moments_df = checkpoint(history_df.unionByName(minute_moments_df))
            # Idempotent: a replayed batch reads the same history and overwrites its own partition.
            outliers_df = _find_outliers(
                points_df, history_df, minute_moments_df, multiplier
            )
            outliers_df.write.mode("overwrite").parquet(
                f"{outliers_dir}/batch={batch_id}"
            )
        return merge_moments(
            minute_moments_df, ["cluster_id", "is_latest"], max_arrival_agg
        ).drop("is_latest")

    def read_outliers() -> DataFrame:
        if not files.exists(spark, outliers_dir):
            return spark.createDataFrame([], _OUTLIERS_SCHEMA)
        return spark.read.schema(_OUTLIERS_SCHEMA).parquet(outliers_dir).drop("batch")

    return replace(
        fold_into(
            scored_df, process_batch, _HISTORY_SCHEMA, output_dir, "history", interval
        ),
        read=read_outliers,
    )


def _max_arrival_time(df: DataFrame) -> Column:
    return df.agg(F.max("arrived_at")).scalar()


def _find_outliers(
    points_df: DataFrame,
    history_df: DataFrame,
    minute_moments_df: DataFrame,
    multiplier: float,
) -> DataFrame:
    """Find outliers using prior moments, accumulated across minutes and then within each minute."""
    minute_keys = ["cluster_id", "minute"]
    # Moments from earlier minutes get a null timestamp, so they sort first within each minute.
    prior_df = accumulate_prior_moments(minute_moments_df, ["cluster_id"], "minute")
    prior_df = prior_df.select(*minute_keys, *MOMENT_COLUMNS).distinct()
    extra_aggs = expr("count(*) AS n_own"), expr("max(distance) AS farthest")
    moments_df = compute_distance_moments(
        points_df, [*minute_keys, "arrived_at"], *extra_aggs
    )
    for earlier_df in (history_df, prior_df):
        moments_df = moments_df.unionByName(earlier_df, allowMissingColumns=True)
    thresholds_df = (
        with_threshold(
            accumulate_prior_moments(moments_df, minute_keys, "arrived_at"), multiplier
        )
        .filter(f"n_points >= {rule.smallest_flaggable_size(multiplier)}")
        .filter("std_distance > 0 AND farthest > threshold")
        .selectExpr(
            *_CLUSTER_ARRIVAL_GROUPING.keys,
            "n_own",
            "n_points AS n_history",
            "threshold",
        )
    )
    outliers_df = _CLUSTER_ARRIVAL_GROUPING.attach(
        points_df, thresholds_df, size="n_own"
    ).filter("distance > threshold")
    return outliers_df.select(
        "point_id", "cluster_id", "distance", "n_history", "threshold"
    )
