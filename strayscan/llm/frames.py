"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    to_json,
)

from strayscan.functions.numeric import sql
from strayscan.operators import grouping
from strayscan.sources.scratch import ScratchTables, materialize

# A word is a sequence of any characters except ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Row limit for broadcast tables, assuming narrow rows of a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(sql(name)), lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex as an array."""
    return regexp_extract_all(text, lit(pattern), 0)


def nest_columns(columns: Sequence[str]) -> Column:
    """Pack columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct(*(col(sql(name)) for name in columns)).alias("row")


def unnest_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def broadcast_if_small(df: DataFrame, weight: int = 1) -> DataFrame:
    """Count `df` and add a broadcast hint if it is small. Use only for join keys without skew.

    `weight` scales the row count for rows wider than a few numeric columns.
    """
    return broadcast(df) if df.count() * weight <= MAX_BROADCAST_ROWS else df


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    weight: int = 1,
    max_rows: int | None = None,
) -> DataFrame:
    """Join on a possibly skewed key, broadcasting `lookup_df` if it is small and salting otherwise.

    Pass a known upper bound as `max_rows` to skip counting `lookup_df`.
    """
    if (
        lookup_df.count() if max_rows is None else max_rows
    ) * weight <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how, df.select(key))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, keys: DataFrame
) -> DataFrame:
    """Run a shuffle join, salting hot keys. Key counts come from `keys`, one row per `df` row."""
    if keys.count() <= grouping.ROWS_PER_SALT:
        return df.join(lookup_df.hint("merge"), key, how)
    key_counts = keys.groupBy(key).agg(count("*").alias("_size"))
    salted, replicated = grouping.Grouping((key,)).salt(df, lookup_df, key_counts)
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one `row` struct per `doc_id`, keeping the row whose text sorts last.

    Only ids are counted, and only rows with duplicate ids are aggregated. All null-id rows are kept.
    """
    nested = docs.select("doc_id", nest_columns(docs.columns))
    id_counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return nested
    max_row = max_by("row", struct(col("row.text"), to_json("row"))).alias("row")
    deduplicated = (
        broadcast_or_salted_join(nested, duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return broadcast_or_salted_join(
        nested, duplicate_ids, "doc_id", "anti"
    ).unionByName(deduplicated)


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Run `deduplicate_by_id` on `doc_id` and `text`. Drop null ids and treat null text as empty."""
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return unnest_columns(deduplicate_by_id(texts.filter("doc_id IS NOT NULL")))


def with_first_id(digests: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each `doc_id` to `first_id`, the minimum id with the same `digest`, as a scratch table.

    Null digests never match.
    """
    digests = scratch.store(digests)
    groups = digests.groupBy("digest").agg(
        expr("min(doc_id) AS first_id"), expr("count(*) n")
    )
    duplicate_groups = scratch.store(groups.filter("n > 1").drop("n"))
    id_mapping = broadcast_or_salted_join(
        digests, duplicate_groups, "digest", "left", weight=2
    )
    id_mapping = id_mapping.withColumn("first_id", coalesce("first_id", "doc_id")).drop(
        "digest"
    )
    return scratch.replace(digests, id_mapping)


def drop_duplicate_texts(texts: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Drop duplicate texts, keeping the first of each group identified by `with_first_id`."""
    duplicates = id_mapping.filter("doc_id != first_id").select("doc_id")
    return texts.join(broadcast_if_small(duplicates), "doc_id", "anti")
