"""Read and write a data directory's tables, each a file or directory named `NAME.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas avoid an inference job per read. The last three list only the columns in use.
SCHEMAS = {
    "point_lines": (
        "line_id bigint, source_id bigint, file_name string, line_no int, "
        "sent_at timestamp_ntz, raw_line string"
    ),
    "typed_points": (
        "point_id bigint, source_id bigint, observed_at timestamp_ntz, "
        "arrived_at timestamp_ntz, x double, y double"
    ),
    "clustered_points": (
        "member_id bigint, model_name string, cluster_id bigint, x_scaled double, y_scaled double"
    ),
    "wide_points": "vector_id bigint, features array<double>",
    "point_fixes": (
        "fix_id bigint, point_id bigint, fixed_at timestamp_ntz, is_delete boolean, "
        "x double, y double"
    ),
    "point_reviews": (
        "review_id bigint, point_id bigint, reviewed_at timestamp_ntz, marked_outlier boolean"
    ),
    "source_settings": (
        "source_id bigint, k int, multiplier double, detect_outliers boolean, "
        "remove_outliers boolean"
    ),
    "model_bounds": "model_name string, x_min double, x_max double, y_min double, y_max double",
    "model_centers": "model_name string, cluster_id bigint, x_scaled double, y_scaled double",
    "events": "event_id bigint, user_id bigint, event_type string, value double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": (
        "l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double, "
        "l_discount double, l_tax double"
    ),
}

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
MAX_BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in place as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    path_glob = f"{data_dir}/{{{table_name}.parquet}}"
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path_glob)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
