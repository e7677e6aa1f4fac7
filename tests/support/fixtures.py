"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from strayscan.session import build_session
from tests.support import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Results must not depend on the time zone. This one has a DST transition within the test dates.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of production-like sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, duplicates, ties, and a third of all points at one location."""
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def pointless_dir(tmp_path_factory):
    """Write tables that contain models but no valid points."""
    return tables.write_tables(
        tmp_path_factory.mktemp("pointless"), tables.make_tables_without_valid_points()
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    return plans
