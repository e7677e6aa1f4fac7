"""Streaming K-means, with one update of the cluster centers per arrival date."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strayscan.model import Centers, Model
from strayscan.operators.cleaning import filter_valid_points
from strayscan.operators.lloyd import PointBlocks
from strayscan.streaming.order import handle_out_of_order
from strayscan.streaming.sinks import StreamJob, fold_into

# `day` is the latest date in days since the Unix epoch; `basis` is the center's position before it.
_STATE_SCHEMA = (
    "cluster_id bigint, n_points bigint, day int, "
    "position array<double>, basis array<double>, sums array<double>"
)


def update_centers_incrementally(
    rows: DataFrame,
    model: Model,
    output_dir: str,
    interval: str | None = None,
    strict: bool = False,
) -> StreamJob:
    """Maintain the `centers` table, where each center is the running mean of its assigned points.

    Points with the same `arrived_at` date are assigned using the centers from before that date, so
    results do not depend on batch boundaries. Batches must arrive in time order; a row from an
    earlier date is processed with the latest date and is reported by `count_out_of_order`. With
    `strict`, it fails the stream instead.
    """

    def update_state(
        state_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        state = state_df.toArrow().sort_by("cluster_id")
        if state.num_rows:
            latest_day = state["day"][0].as_py()
            counts = state["n_points"].to_numpy()
            positions, prior_positions, sums = (
                np.array(column.to_pylist()) for column in state.columns[3:]
            )
        else:
            latest_day = None
            counts = np.zeros(len(model.centers), dtype=np.int64)
            positions = prior_positions = model.centers.positions
            sums = np.zeros_like(positions)

        n_late = 0
        with PointBlocks(
            batch_df, model.bounds, expr("unix_date(date(arrived_at))")
        ) as blocks:
            for day in blocks.parts():
                if latest_day is None or day > latest_day:
                    latest_day, prior_positions = day, positions
                (totals,) = blocks.totals(
                    [Centers(model.centers.ids, prior_positions)], day
                )
                counts, sums = counts + totals.counts, sums + totals.sums
                positions = np.divide(
                    sums,
                    counts[:, None],
                    prior_positions.copy(),
                    where=counts[:, None] > 0,
                )
                n_late += int(totals.counts.sum()) if day < latest_day else 0
        handle_out_of_order(batch_df.sparkSession, output_dir, batch_id, n_late, strict)

        columns = {
            "cluster_id": model.centers.ids.astype(np.int64),
            "n_points": counts,
            "day": pa.array([latest_day] * len(counts), pa.int32()),
            "position": positions.tolist(),
            "basis": prior_positions.tolist(),
            "sums": sums.tolist(),
        }
        return batch_df.sparkSession.createDataFrame(pa.table(columns)).coalesce(1)

    points_df = filter_valid_points(rows, model.axes).select("arrived_at", *model.axes)
    job = fold_into(
        points_df, update_state, _STATE_SCHEMA, output_dir, "centers", interval
    )
    position_cols = [
        col("position")[index].alias(name)
        for index, name in enumerate(model.bounds.scaled_axes)
    ]
    return replace(
        job, read=lambda: job.read().select("cluster_id", *position_cols, "n_points")
    )
