"""Readers for corpus tables, each stored in the data directory as a `NAME.parquet` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayscan.sources import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Typical row group size. Parquet files can only be split at row group boundaries.
ROW_GROUP_BYTES = 128 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table as stored. It has at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_corpus_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table, repartitioning it if it has too few input splits to use most cores."""
    df = read_corpus(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > parallelism:
        return df
    file_system, path = files.resolve_hadoop_path(
        spark, f"{data_dir}/{table_name}.parquet"
    )
    n_row_groups = file_system.getContentSummary(path).getLength() / ROW_GROUP_BYTES
    return df if 2 * n_row_groups > parallelism else df.repartition(parallelism)
