"""Assign points to clusters from a stream of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strayscan.model import XY, Model
from strayscan.operators.assignment import score
from strayscan.operators.cleaning import parse_points, get_rejected_lines
from strayscan.streaming.sinks import StreamJob, append_to


def assign_arriving_lines(
    lines_df: DataFrame, model: Model, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Append valid lines to `points` with their cluster and distance, and the rest to `quarantine`.

    The job is stateless and needs no shuffle. Malformed lines never fail the stream.
    """
    points_df = score(parse_points(lines_df), model).select(
        *XY, "cluster_id", "distance"
    )
    quarantine_job = append_to(
        get_rejected_lines(lines_df), output_dir, "quarantine", interval
    )
    return append_to(points_df, output_dir, "points", interval).alongside(
        quarantine_job
    )
