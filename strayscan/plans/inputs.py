"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayscan.model import Model
from strayscan.operators.assignment import cluster_grouping, score
from strayscan.operators.cleaning import parse_points, filter_valid_points
from strayscan.operators.grouping import Grouping
from strayscan.operators.layout import ensure_parallelism
from strayscan.sources.models import load_model
from strayscan.sources.tables import read_table

# The production model, and the three models with the same k that are compared with each other.
CURRENT_MODEL = "current"
FINE_MODELS = ("current", "previous", "trial")


def typed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid points from `typed_points`, including duplicates."""
    return filter_valid_points(read_table(spark, data_dir, "typed_points"))


def load_line_points(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Parse points from the raw lines in `point_lines`, keeping `extra_columns`."""
    lines = read_table(spark, data_dir, "point_lines").select(
        *extra_columns, "raw_line"
    )
    return parse_points(ensure_parallelism(lines))


def load_current_model(spark: SparkSession, data_dir: str) -> Model:
    return load_model(spark, data_dir, CURRENT_MODEL)


def load_scored_typed_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Grouping]:
    """Return the typed points scored by the current model, and the model's cluster grouping."""
    model = load_current_model(spark, data_dir)
    return score(typed_points(spark, data_dir), model), cluster_grouping(model)
