import numpy as np
import pandas as pd
import pytest
from strayscan.cli import main
from strayscan.operators.scaling import find_bounds
from strayscan.sources.tables import read_table
from tests.support import tables

GRIDS, PLANTED = tables.make_grids_with_outliers()
HEADER = (
    "xScaled,yScaled,clusterId,xOriginal,yOriginal,"
    "xClusterCenter,yClusterCenter,euclideanDistanceFromCenter"
)


@pytest.fixture
def inbox(tmp_path):
    lines = [f"{x},{y}" for x, y in GRIDS + PLANTED] + tables.BAD_LINES
    (tmp_path / "data.csv").write_text("\n".join(lines))
    return str(tmp_path / "data.csv")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def _read_predictions(output_dir):
    parts = [pd.read_csv(part) for part in (output_dir / "predictions").glob("part-*")]
    return pd.concat([part for part in parts if len(part)])


def _read_report(output_dir):
    parts = sorted((output_dir / "outliers").glob("part-*"))
    return "".join(part.read_text() for part in parts).splitlines()


def test_cli_runs_job_and_reports_input_errors(
    spark, inbox, output, capsys, monkeypatch
):
    monkeypatch.setattr("strayscan.cli.build_session", lambda: spark)
    assert main([inbox, str(output), "--k", "5", "--remove"]) == 0
    assert len(_read_predictions(output)) == 245
    assert main([inbox, str(output), "--strict"]) == 1
    assert "malformed line" in capsys.readouterr().err
    assert main([f"{inbox}.missing", str(output)]) == 1
    assert "does not exist" in capsys.readouterr().err
