"""Test streaming jobs over several micro-batches, with a simulated mid-batch crash and restart."""

import os
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from strayscan.plans.inputs import load_current_model
from strayscan.sources.models import load_model
from strayscan.sources.tables import SCHEMAS, read_table
from strayscan.streaming.adaptive import flag_against_history
from strayscan.streaming.centers import update_centers_incrementally
from strayscan.streaming.order import count_out_of_order
from tests.support import plain, tables
from tests.support.compare import assert_same_rows, collect_sorted_rows


class Feed:
    """Test harness that streams a table to a job as three files and tracks its output directory."""

    def __init__(self, spark, data_dir, work_dir):
        self.spark, self.data_dir = spark, data_dir
        self.inbox = work_dir / "inbox"
        self.output = work_dir / "out"
        self.inbox.mkdir()

    def run(self, table_name, start_job, order=None):
        table = pq.read_table(f"{self.data_dir}/{table_name}.parquet")
        table = table.sort_by(order) if order else table
        batch_size = table.num_rows // 3 + 1
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        return self.run_with_restart(
            lambda index, path: pq.write_table(
                table.slice(index * batch_size, batch_size), path
            ),
            lambda: start_job(reader.parquet(str(self.inbox)), str(self.output)),
        )

    def run_with_restart(self, write_file, start_job):
        for file_indices in ([0, 1], [2]):
            self._forget_that_the_last_batch_ended()
            for index in file_indices:
                write_file(index, self.inbox / f"file-{index}")
                os.utime(self.inbox / f"file-{index}", (index + 1, index + 1))
            result = start_job().wait()
        return result

    def _forget_that_the_last_batch_ended(self):
        """Delete each checkpoint's last commit to simulate a crash between write and commit."""
        for commits_dir in self.output.glob("_checkpoints/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return Feed(spark, awkward_dir, tmp_path)


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return load_current_model(spark, awkward_dir)


def test_flagging_uses_strictly_earlier_points_regardless_of_batch_boundaries(
    feed, model
):
    def start_job(stream_df, output_dir):
        return flag_against_history(stream_df, model, output_dir, multiplier=0.5)

    result = feed.run("typed_points", start_job, order="arrived_at").toPandas()
    points = plain.score_points(plain.typed_points(feed.data_dir), feed.data_dir)
    expected = []
    for _, members in points.groupby("cluster_id"):
        distances = members.distance.to_numpy()
        arrival_times = members.arrived_at.to_numpy()
        for point, arrived_at in zip(members.itertuples(), arrival_times):
            history = distances[arrival_times < arrived_at]
            if len(history) > 1 and history.std() > 1e-9 * history.mean():
                threshold = history.mean() + 0.5 * history.std()
                row = (
                    point.point_id,
                    point.cluster_id,
                    point.distance,
                    len(history),
                    threshold,
                )
                expected += [row] * bool(point.distance > threshold)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_centers_update_once_per_date_when_dates_span_batches(spark, feed):
    medium_model = load_model(spark, feed.data_dir, "medium")

    def start_job(stream_df, output_dir):
        return update_centers_incrementally(stream_df, medium_model, output_dir)

    result = (
        feed.run("typed_points", start_job, order="arrived_at")
        .orderBy("cluster_id")
        .toPandas()
    )
    low, high, centers = plain.load_stored_model(feed.data_dir, "medium")
    points = plain.typed_points(feed.data_dir)
    clusters = [[] for _ in centers]
    for _, daily_points in points.groupby(points.arrived_at.dt.date):
        scaled = plain.scale(plain.to_xy_array(daily_points), low, high)
        for point, label in zip(scaled, plain.nearest(scaled, centers)):
            clusters[label].append(point)
        centers = np.array(
            [
                np.mean(members or [center], axis=0)
                for members, center in zip(clusters, centers)
            ]
        )
    assert result.n_points.tolist() == [len(members) for members in clusters]
    np.testing.assert_allclose(
        plain.to_xy_array(result, "_scaled"), centers, rtol=1e-12
    )


def test_out_of_order_point_is_flagged_against_finalized_history(
    spark, model, tmp_path
):
    arrivals = [(minute, -9e4 - minute % 2) for minute in range(40)] + [(-5, -9.1e4)]
    rows = [
        (point_id, 1, None, tables.START + timedelta(minutes=minute), x, 0.0)
        for point_id, (minute, x) in enumerate(arrivals)
    ]
    feed = Feed(spark, tables.write_tables(tmp_path, {"typed_points": rows}), tmp_path)
    result = feed.run(
        "typed_points",
        lambda df, output_dir: flag_against_history(df, model, output_dir),
    )
    assert collect_sorted_rows(result, "point_id", "n_history") == [(40, 27)]
    assert count_out_of_order(spark, str(feed.output)) == 1


def _make_out_of_order_feed(spark, work_dir):
    rows = [
        (day, 1, None, tables.START + timedelta(days=day), 1.0, 1.0)
        for day in (3, 4, 1, 2, 5)
    ]
    return Feed(spark, tables.write_tables(work_dir, {"typed_points": rows}), work_dir)


def test_late_rows_for_finalized_dates_are_counted_once(spark, model, tmp_path):
    feed = _make_out_of_order_feed(spark, tmp_path)
    feed.run(
        "typed_points",
        lambda df, output_dir: update_centers_incrementally(df, model, output_dir),
    )
    assert count_out_of_order(spark, str(feed.output)) == 2


@pytest.mark.parametrize("job", [flag_against_history, update_centers_incrementally])
def test_strict_mode_rejects_out_of_order_rows(spark, model, tmp_path, job):
    feed = _make_out_of_order_feed(spark, tmp_path)
    with pytest.raises(StreamingQueryException, match="batch 1 holds 2 rows older"):
        feed.run(
            "typed_points",
            lambda df, output_dir: job(df, model, output_dir, strict=True),
        )
