"""Refit a deployed model and replace it only if the new one performs better on recent points."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from strayscan.errors import ModelNotFoundError, NoPointsError
from strayscan.functions.numeric import squared_distance
from strayscan.model import XY, Model, add_suffix
from strayscan.operators.assignment import score_with_models
from strayscan.operators.cleaning import deduplicate_points
from strayscan.operators.fitting import DEFAULT_K, DEFAULT_SEED, fit_model
from strayscan.sources.models import build_catalog_df, load_model, save_model
from strayscan.sources.progress import StepLog
from strayscan.sources.scratch import ScratchTables, checkpoint

REFIT = "refit"


def refresh_model(
    df: DataFrame,
    model_dir: str,
    model_name: str,
    cutoff: date,
    output_dir: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Refit on points that arrived before `cutoff` and evaluate both models on the rest.

    Points are deduplicated by `point_id`. The new model is saved in the `refit` directory, and the
    model with the lower sum of squared distances, in original units, is published for
    `load_published`. A tie keeps the existing model. Returns every center of both models with its
    `n_test`, `sum_squares` and `is_active`.
    """
    spark = df.sparkSession
    center_cols = add_suffix(XY, "center")
    if model_name == REFIT:
        raise ValueError(f"the name {REFIT!r} is kept for the new model")
    models = {model_name: load_model(spark, model_dir, model_name)}
    is_training = expr(f"arrived_at < TIMESTAMP_NTZ '{cutoff}'")
    with ScratchTables() as scratch:
        train_df = scratch.store(deduplicate_points(df.filter(is_training)).select(*XY))
        if train_df.isEmpty():
            raise NoPointsError(
                f"no valid point arrived before {cutoff}; nothing to refit on"
            )
        models[REFIT] = fit_model(train_df, k, seed=seed)
    save_model(spark, models[REFIT], f"{output_dir}/{REFIT}", REFIT)

    scored_test_df = score_with_models(
        deduplicate_points(df.filter(~is_training)), models
    )
    costs_df = scored_test_df.groupBy("center_no").agg(
        expr("count(*) AS n_test"),
        F.sum(squared_distance(XY, center_cols)).alias("sum_squares"),
    )
    centers_df = build_catalog_df(spark, models).join(costs_df, "center_no", "left")
    centers_df = checkpoint(centers_df.fillna({"n_test": 0, "sum_squares": 0.0}))
    cost_by_model = dict(centers_df.groupBy("model_name").sum("sum_squares").collect())
    active_name = (
        REFIT if cost_by_model[REFIT] < cost_by_model[model_name] else model_name
    )
    publish_model(spark, models[active_name], output_dir, active_name)
    return centers_df.select(
        "model_name",
        col("cluster_id").cast("bigint"),
        *center_cols,
        "n_test",
        "sum_squares",
        (col("model_name") == active_name).alias("is_active"),
    )


def publish_model(
    spark: SparkSession, model: Model, output_dir: str, name: str
) -> None:
    """Save a model to a new versioned directory, then atomically point readers to it."""
    release_log = StepLog(spark, f"{output_dir}/published")
    version = (release_log.last() or {"number": 0})["number"] + 1
    save_model(spark, model, f"{output_dir}/published/model-{version}", name)
    release_log.record(version, {"number": version, "name": name})


def load_published(spark: SparkSession, output_dir: str) -> Model:
    """Load the latest successfully published model."""
    release = StepLog(spark, f"{output_dir}/published").last()
    if not release:
        raise ModelNotFoundError(f"no model has been published in {output_dir}")
    return load_model(
        spark, f"{output_dir}/published/model-{release['number']}", release["name"]
    )
