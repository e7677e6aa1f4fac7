"""Parse and validate raw lines and rows as points. Duplicates are kept unless explicitly removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, max_by

from strayscan.errors import MalformedInputError
from strayscan.functions.lines import (
    INCOMPLETE_REASONS,
    MALFORMED_REASONS,
    parse_coordinates,
    line_count_aggregates,
    rejection_reason,
)
from strayscan.functions.numeric import all_finite, is_finite_vector, sql
from strayscan.model import XY
from strayscan.operators.layout import repartition_by_keys

# Number of consecutive lines of a file kept in one partition so they can be aggregated cheaply.
_LINES_PER_CHUNK = 256


def filter_valid_points(df: DataFrame, axes: Sequence[str] = XY) -> DataFrame:
    """Return the rows that have a finite value on every axis."""
    return df.filter(all_finite(axes))


def deduplicate_points(df: DataFrame, id_col: str = "point_id") -> DataFrame:
    """Return the id and coordinates of valid points, deduplicated by id to handle redelivery."""
    return filter_valid_points(df).select(id_col, *XY).dropDuplicates([id_col])


def filter_valid_vectors(df: DataFrame, vector_col: str, n_dims: int) -> DataFrame:
    """Return the rows whose vector contains exactly `n_dims` values, all finite."""
    return df.filter(is_finite_vector(vector_col, n_dims))


def unpack_vectors(
    vectors_df: DataFrame, vector_col: str, n_dims: int
) -> tuple[DataFrame, list[str]]:
    """Add one column per element of valid vectors. Returns the DataFrame and the new column names."""
    axes = [f"{vector_col}_{index}" for index in range(n_dims)]
    element_exprs = [
        f"get({sql(vector_col)}, {index}) AS {sql(axis)}"
        for index, axis in enumerate(axes)
    ]
    return vectors_df.selectExpr("*", *element_exprs), axes


def parse_points(lines_df: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Replace the text column with parsed `x` and `y` columns, dropping invalid lines.

    A line is valid if it does not end with a comma and its first two comma-separated fields
    are finite numbers. Surrounding whitespace and any additional fields are ignored.
    """
    return filter_valid_points(lines_df.select("*", parse_coordinates(line_col))).drop(
        line_col
    )


def classify_lines(lines_df: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Add `x`, `y`, the rejection `reason` and error category flags, without dropping any lines.

    `reason` is null for exactly the lines that `parse_points` keeps.
    """
    reason = coalesce("reason", lit(""))
    error_flags = {
        "is_incomplete": reason.isin(*INCOMPLETE_REASONS),
        "is_malformed": reason.isin(*MALFORMED_REASONS),
    }
    parsed_df = lines_df.select("*", parse_coordinates(line_col))
    return parsed_df.withColumn("reason", rejection_reason(line_col)).withColumns(
        error_flags
    )


def get_rejected_lines(lines_df: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Return the invalid lines with their original columns and the rejection `reason`."""
    return (
        classify_lines(lines_df, line_col)
        .filter("reason IS NOT NULL")
        .select(*lines_df.columns, "reason")
    )


def require_well_formed(lines_df: DataFrame) -> None:
    """Raise `MalformedInputError` with a file name and line if any `raw_line` is malformed."""
    bad_row = (
        classify_lines(lines_df)
        .filter("is_malformed")
        .select("file_name", "raw_line")
        .first()
    )
    if bad_row:
        raise MalformedInputError(
            f"{bad_row.file_name} holds the malformed line {bad_row.raw_line!r}"
        )


def get_latest_lines(classified_df: DataFrame) -> DataFrame:
    """Deduplicate classified lines by `file_name` and `line_no`, keeping the highest `line_id`.

    Nearly every key is unique, so map-side aggregation would only buffer a whole input split in
    memory. Instead, the lines are counted and repartitioned into partitions of bounded size.
    """
    value_cols = [*XY, "is_incomplete", "is_malformed"]
    partition_keys = ["file_name", "stretch"]
    chunked_df = classified_df.withColumn(
        "stretch", floor(col("line_no") / _LINES_PER_CHUNK)
    )
    grouped = repartition_by_keys(
        chunked_df, partition_keys, classified_df.count()
    ).groupBy(*partition_keys, "line_no")
    return grouped.agg(
        F.max("line_id").alias("line_id"),
        *(max_by(name, "line_id").alias(name) for name in value_cols),
    ).drop("stretch")


def summarize_file_validity(classified_df: DataFrame) -> DataFrame:
    """Count each file's lines by category and flag whether the file is `accepted`.

    A file is accepted if it has at least one valid point and no malformed lines.
    """
    first_bad_line = expr("min(line_no) FILTER (WHERE is_malformed) AS first_bad_line")
    counts_df = classified_df.groupBy("file_name").agg(
        *line_count_aggregates(), first_bad_line
    )
    return counts_df.withColumn("accepted", expr("n_points > 0 AND n_malformed = 0"))
