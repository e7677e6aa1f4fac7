"""Five-stage pipeline that turns raw documents into a training mix, materializing each stage.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last preserve the input schema, including extra columns, and return no rows for empty input.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from strayscan.llm.boilerplate import drop_boilerplate_lines
from strayscan.llm.decontamination import drop_contaminated
from strayscan.llm.mixing import cyclic_weights, mix_sources
from strayscan.llm.near_duplicates import drop_near_duplicates
from strayscan.llm.quality import drop_low_quality
from strayscan.llm.tables import read_corpus, read_corpus_repartitioned
from strayscan.sources import files
from strayscan.sources.scratch import ScratchTables, write_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and recompute `n_chars`. No rows are dropped.

    Documents have no URL, so `source` is used as the site key. Null text stays null.
    """
    cleaned_df = drop_boilerplate_lines(docs, col("source"))
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Rows with null ids are kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in `sf_dir`. Null texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, with its `copy_no`. Texts without words are excluded."""
    return mix_sources(docs, cyclic_weights(docs))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. The result is valid until the application ends."""
    docs = read_corpus_repartitioned(spark, sf_dir, "documents")
    scratch = ScratchTables()
    for _, stage in STAGES:
        docs = scratch.replace(docs, stage(spark, docs, sf_dir))
    return docs


def run_resumably(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but write each stage's output to `output_dir` and return them by stage name.

    A restart resumes from the first incomplete stage. Each attempt writes to a new directory and
    then commits its name to the pointer file `_<stage>`, so nothing is overwritten and partial
    output is never read. An output directory is tied to one input, which must not change in the
    meantime; a different `sf_dir` raises `ValueError`.
    """
    _validate_output_dir(spark, output_dir, sf_dir)
    docs = read_corpus_repartitioned(spark, sf_dir, "documents")
    outputs = {}
    for name, stage in STAGES:
        pointer_path = f"{output_dir}/_{name}"
        if not files.exists(spark, pointer_path):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            write_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{attempt_dir}")
            files.publish_text(spark, pointer_path, attempt_dir)
        docs = outputs[name] = spark.read.parquet(
            f"{output_dir}/{files.read_text(spark, pointer_path)}"
        )
    return outputs


def _validate_output_dir(spark: SparkSession, output_dir: str, sf_dir: str) -> None:
    marker_path = f"{output_dir}/_INPUT"
    input_dir = sf_dir.rstrip("/")
    if not files.exists(spark, marker_path):
        files.publish_text(spark, marker_path, input_dir)
    elif (recorded_input_dir := files.read_text(spark, marker_path)) != input_dir:
        raise ValueError(
            f"{output_dir} holds the stages of {recorded_input_dir}, not of {input_dir}"
        )
