"""Model persistence. A model directory contains the `model_bounds` and `model_centers` tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strayscan.errors import ModelNotFoundError
from strayscan.functions.numeric import sql
from strayscan.model import XY, Bounds, Centers, Model, add_suffix
from strayscan.sources import files
from strayscan.sources.tables import write_table

BOUNDS_TABLE = "model_bounds.parquet"
CENTERS_TABLE = "model_centers.parquet"

# Models are serialized with every task, so loading fails above this row limit.
MAX_MODEL_ROWS = 1_000_000


def _bounds_to_dict(bounds: Bounds) -> dict[str, float]:
    return {
        f"{axis}_{suffix}": float(value)
        for axis, low, high in bounds.per_axis()
        for suffix, value in (("min", low), ("max", high))
    }


def _center_columns(model: Model) -> dict[str, np.ndarray]:
    positions = model.centers.positions
    return {
        "cluster_id": model.centers.ids,
        **dict(zip(add_suffix(model.axes, "center_scaled"), positions.T)),
        **dict(
            zip(add_suffix(model.axes, "center"), model.bounds.unscale(positions).T)
        ),
    }


def build_centers_df(
    spark: SparkSession, model: Model, **extra: np.ndarray
) -> DataFrame:
    """Return one row per center: `cluster_id`, `<axis>_center_scaled`, `<axis>_center` and `extra`."""
    return spark.createDataFrame(pa.table({**_center_columns(model), **extra}))


def build_catalog_df(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Return one row per center across `models`, with `model_name` and the model's bounds.

    `center_no` is a sequential integer surrogate key for each (model, cluster) pair.
    """
    tables = []
    for name, model in models.items():
        metadata = {"model_name": name, **_bounds_to_dict(model.bounds)}
        metadata_columns = {
            key: pa.repeat(value, len(model.centers)) for key, value in metadata.items()
        }
        tables.append(pa.table({**metadata_columns, **_center_columns(model)}))
    catalog = pa.concat_tables(tables, promote_options="permissive")
    return spark.createDataFrame(
        catalog.append_column("center_no", [np.arange(catalog.num_rows)])
    )


def save_model(spark: SparkSession, model: Model, folder: str, name: str) -> None:
    """Save a model in the format `load_model` reads, overwriting all models in `folder`."""
    bounds = pa.Table.from_pylist(
        [{"model_name": name, **_bounds_to_dict(model.bounds)}]
    )
    centers = {
        "model_name": pa.array([name] * len(model.centers), pa.string()),
        "cluster_id": model.centers.ids.astype(np.int64),
        **dict(zip(model.bounds.scaled_axes, model.centers.positions.T)),
    }
    with files.track_output_status(spark, folder):
        for table, rows in ((BOUNDS_TABLE, bounds), (CENTERS_TABLE, pa.table(centers))):
            write_table(spark.createDataFrame(rows).coalesce(1), f"{folder}/{table}")


def load_model(
    spark: SparkSession, folder: str, name: str, axes: Sequence[str] = XY
) -> Model:
    """Load one model by name. Raises `ModelNotFoundError` if any part of it is missing."""
    return load_models(spark, folder, [name], axes)[name]


def load_models(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    axes: Sequence[str] = XY,
) -> dict[str, Model]:
    """Load the named models, or all models sorted by name, in a single Spark job."""
    if files.is_output_incomplete(spark, folder):
        raise ModelNotFoundError(
            f"the models in {folder} have not been written completely"
        )
    min_columns, max_columns, scaled_columns = (
        add_suffix(axes, suffix) for suffix in ("min", "max", "scaled")
    )

    def read_model_table(
        table: str, key_schema: str, double_columns: list[str]
    ) -> DataFrame:
        if not files.exists(spark, f"{folder}/{table}"):
            raise ModelNotFoundError(f"{folder} holds no {table}")
        schema = ", ".join(
            [key_schema, *(f"{sql(name)} double" for name in double_columns)]
        )
        return spark.read.schema(schema).parquet(f"{folder}/{table}")

    models_df = read_model_table(
        BOUNDS_TABLE, "model_name string", min_columns + max_columns
    ).unionByName(
        read_model_table(
            CENTERS_TABLE, "model_name string, cluster_id bigint", scaled_columns
        ),
        allowMissingColumns=True,
    )
    if names is not None:
        models_df = models_df.filter(col("model_name").isin(*names))
    rows = models_df.coalesce(1).limit(MAX_MODEL_ROWS + 1).toArrow().to_pylist()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(
            f"these models have over {MAX_MODEL_ROWS} centers; load fewer at a time"
        )

    bounds, centers = {}, {}
    for row in rows:
        if row["cluster_id"] is None:
            low, high = (
                tuple(row[column] for column in columns)
                for columns in (min_columns, max_columns)
            )
            bounds[row["model_name"]] = Bounds(tuple(axes), low, high)
        else:
            center = row["cluster_id"], [row[column] for column in scaled_columns]
            centers.setdefault(row["model_name"], []).append(center)

    models = {}
    for name in sorted({*bounds, *centers}) if names is None else names:
        for component, values_by_model in (("bounds", bounds), ("centers", centers)):
            if name not in values_by_model:
                raise ModelNotFoundError(
                    f"model {name!r} has no {component} in {folder}"
                )
        ids, positions = zip(*sorted(centers[name]))
        models[name] = Model(bounds[name], Centers(np.array(ids), np.array(positions)))
    return models


def save_bounds(spark: SparkSession, bounds: Bounds, path: str) -> None:
    """Save bounds to a standalone JSON file so that scaling can be inverted later."""
    ranges = {axis: {"min": low, "max": high} for axis, low, high in bounds.per_axis()}
    files.write_text(spark, path, json.dumps(ranges, indent=2))


def load_bounds(spark: SparkSession, path: str) -> Bounds:
    ranges = json.loads(files.read_text(spark, path))
    low, high = (
        tuple(axis_range[key] for axis_range in ranges.values())
        for key in ("min", "max")
    )
    return Bounds(tuple(ranges), low, high)
