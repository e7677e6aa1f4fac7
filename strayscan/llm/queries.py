"""Queries that run the text operators with default settings on full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
)

from strayscan.llm import decontamination, frames
from strayscan.llm.boilerplate import extract_host, remove_boilerplate
from strayscan.llm.mixing import cyclic_weights, plan_mix
from strayscan.llm.near_duplicates import near_duplicate_groups
from strayscan.llm.quality import score_quality
from strayscan.llm.repeats import remove_repeats
from strayscan.llm.shared_sql import word_ngrams_sql, word_list_sql
from strayscan.llm.tables import read_corpus, read_corpus_repartitioned
from strayscan.sources.scratch import materialize

# Patterns for non-rendered markup, line-breaking tags and all remaining tags.
_HIDDEN_ELEMENTS = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
_LINE_TAGS = (
    r"(?i)</?(?:article|br|div|footer|h[1-6]|header|li|nav|p|section|title|tr)\b[^<>]*>"
)
_TAGS = r"<[A-Za-z/!][^<>]*>"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures, quality probability and filter decision."""
    scored = score_quality(
        read_corpus_repartitioned(spark, data_dir, "documents"), carry=["doc_id"]
    )
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *measures, "base_failed", "kept", "p_quality")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page and remove per-host boilerplate lines."""
    pages = read_corpus(spark, data_dir, "pages").select(
        "page_id",
        extract_host(col("url")).alias("host"),
        _extract_visible_text(col("html")).alias("text"),
    )
    return remove_boilerplate(materialize(pages), col("host"))


def _extract_visible_text(html: Column) -> Column:
    with_newlines = regexp_replace(
        regexp_replace(html, _HIDDEN_ELEMENTS, ""), _LINE_TAGS, "\n"
    )
    lines = split(regexp_replace(with_newlines, _TAGS, ""), "\n")
    return array_join(array_remove(lines, ""), "\n")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs = read_corpus_repartitioned(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        docs, read_corpus(spark, data_dir, "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH item_runs AS ({word_ngrams_sql("benchmark", "item_id", decontamination.WORD, 10)}),
runs AS ({word_ngrams_sql("documents", "doc_id", decontamination.WORD, 10)}),
windows AS (SELECT DISTINCT item_id, run FROM item_runs WHERE len(run) = least(n_words, 10)),
tried AS (SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width FROM runs),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word_no
    FROM tried JOIN windows ON tried.run[1:width] = windows.run
),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len({word_list_sql(decontamination.WORD)}) AS n_words,
    coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count per document in a mix of 150% of the corpus, with weights 5, 2, 1."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = plan_mix(docs, cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_copies"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal counts and a digest of the kept bytes."""
    return remove_repeats(
        read_corpus_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 75% Jaccard similarity on 5-word shingles."""
    return near_duplicate_groups(
        read_corpus_repartitioned(spark, data_dir, "documents")
    )


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE runs AS ({word_ngrams_sql("documents", "doc_id", frames.WORD, 5)}),
shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
          FROM runs WHERE len(run) = least(n_words, 5))
),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id
"""
