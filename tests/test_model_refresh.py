from datetime import date, timedelta

import numpy as np
import pytest

from strayscan import ModelNotFoundError, NoPointsError, load_model
from strayscan.jobs.model_refresh import load_published, publish_model
from strayscan.plans.fitting import model_refresh_job
from strayscan.sources import files
from tests.support import plain, tables
from tests.support.compare import assert_good_clustering

CUTOFF = date(2024, 3, 17)


def test_refresh_trains_before_cutoff_and_selects_model_on_holdout(
    spark, awkward_dir, tmp_path
):
    result = model_refresh_job(
        spark, awkward_dir, str(tmp_path), cutoff=CUTOFF
    ).toPandas()
    points = plain.typed_points(awkward_dir).drop_duplicates("point_id")
    is_training = points.arrived_at.dt.date < CUTOFF
    training = plain.to_xy_array(points[is_training])

    low, high, centers = plain.load_stored_model(f"{tmp_path}/refit", "refit")
    assert (low == training.min(axis=0)).all() and (high == training.max(axis=0)).all()
    labels = plain.nearest(plain.scale(training), centers)
    assert_good_clustering(plain.scale(training), labels, centers[labels], 200)

    for name, model_dir in [("refit", f"{tmp_path}/refit"), ("current", awkward_dir)]:
        metrics = result[result.model_name == name].sort_values("cluster_id")
        holdout = plain.score_points(points[~is_training], model_dir, name)
        assert (
            metrics.n_test.tolist()
            == np.bincount(holdout.cluster_id, minlength=len(metrics)).tolist()
        )
        sum_squares = np.bincount(holdout.cluster_id, holdout.distance**2, len(metrics))
        np.testing.assert_allclose(metrics.sum_squares, sum_squares, atol=1e-9)
        assert set(metrics.is_active) == {name == "refit"}
    assert (load_published(spark, str(tmp_path)).centers.positions == centers).all()


def test_refresh_keeps_stored_model_on_tie(spark, tmp_path):
    rows = [(1, 1, None, tables.START, 5.0, 5.0)]
    data_dir = tables.write_tables(
        tmp_path, {**tables.make_tables_without_valid_points(), "typed_points": rows}
    )
    result = model_refresh_job(
        spark, data_dir, f"{tmp_path}/out", "coarse", CUTOFF
    ).collect()
    assert {(row.model_name, row.n_test, row.is_active) for row in result} == {
        ("coarse", 0, True),
        ("refit", 0, False),
    }
    assert len(load_published(spark, f"{tmp_path}/out").centers) == 5
    with pytest.raises(NoPointsError, match="before 2024-03-07"):
        model_refresh_job(
            spark, data_dir, f"{tmp_path}/out", cutoff=CUTOFF - timedelta(days=10)
        )


@pytest.mark.parametrize("step", ["write_text", "publish_text"])
def test_interrupted_publish_keeps_previous_model(
    spark, awkward_dir, tmp_path, monkeypatch, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    output_dir = str(tmp_path)
    medium_model = load_model(spark, awkward_dir, "medium")
    with pytest.raises(ModelNotFoundError, match="no model has been published"):
        load_published(spark, output_dir)
    publish_model(spark, load_model(spark, awkward_dir, "coarse"), output_dir, "coarse")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, step, raise_interrupted)
        publish_model(spark, medium_model, output_dir, "medium")
    assert len(load_published(spark, output_dir).centers) == 5
    publish_model(spark, medium_model, output_dir, "medium")
    assert len(load_published(spark, output_dir).centers) == 13
