"""Group documents by the exact Jaccard similarity of their word n-gram (shingle) sets.

The sets form the rows of a sparse incidence matrix, which `overlaps` multiplies by its transpose.
Two steps first shrink the matrix without losing links: identical sets are deduplicated, and rows
that share too few shingles with other rows to reach the threshold are pruned.
Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from strayscan.llm.frames import (
    WORD,
    broadcast_if_small,
    broadcast_or_salted_join,
    deduplicate_by_id,
    deduplicate_texts_by_id,
    unnest_columns,
    with_first_id,
    drop_duplicate_texts,
)
from strayscan.llm.hashing import (
    WordHashes,
    segmented_arange,
    ngram_hashes,
    run_start_mask,
    iter_text_chunks,
)
from strayscan.llm.overlaps import OverlapProduct, JaccardThreshold
from strayscan.llm.singletons import summarize_singletons
from strayscan.sources.scratch import ScratchTables, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75


@dataclass(frozen=True, eq=False)
class JaccardJoin:
    """Links between distinct shingle sets, and the mapping from documents to sets.

    `links` has `doc_id`, the larger `other_id` and their `jaccard` similarity. Both ids refer to a
    set's `first_id` in `members`, which also holds each document's `doc_id` and `n_shingles`.
    """

    links: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`), linking pairs with Jaccard similarity >= `percent`.

    Returns one row per document with `doc_id`, `n_shingles` and `component_id`, the smallest id in
    its connected component. Matching is ASCII case-insensitive, and a text with fewer than
    `n_words` words forms a single shingle.

    Texts that are null or have no words have an empty set and are never linked. The threshold is
    inclusive. Rows with a null id are dropped, and duplicate ids resolve to the greatest text.
    Other columns are ignored. Empty input produces empty output.
    """
    with ScratchTables() as scratch:
        members, product = _build_overlap_product(
            docs, n_words, JaccardThreshold(percent), scratch
        )
        roots = product.components().withColumnRenamed("node", "first_id")
        joined = broadcast_or_salted_join(members, roots, "first_id", "left")
        component_id = coalesce("root", "first_id").alias("component_id")
        return materialize(joined.select("doc_id", "n_shingles", component_id))


def jaccard_join(
    docs: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> JaccardJoin:
    """Return the links underlying `near_duplicate_groups`, with the same edge case handling.

    A group of n near duplicates can have n² links, so prefer the groups unless pairs are needed.
    """
    with ScratchTables() as scratch:
        members, product = _build_overlap_product(
            docs, n_words, JaccardThreshold(percent), scratch
        )
        return JaccardJoin(materialize(product.links()), materialize(members))


def drop_near_duplicates(
    docs: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all columns.

    If several rows share that id, a single row with the greatest text is kept. Rows with a null id
    cannot be compared and are all kept.
    """
    groups = near_duplicate_groups(docs, n_words, percent)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    return unnest_columns(
        broadcast_or_salted_join(
            deduplicate_by_id(docs), duplicate_ids, "doc_id", "anti"
        )
    )


def _build_overlap_product(
    docs: DataFrame, n_words: int, threshold: JaccardThreshold, scratch: ScratchTables
) -> tuple[DataFrame, OverlapProduct]:
    """Return each document with its set's `first_id`, and the product of the candidate sets."""
    if n_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {n_words}")
    texts = deduplicate_texts_by_id(docs)
    schema = "doc_id bigint, n_shingles bigint, digest binary"
    members = with_first_id(
        texts.mapInArrow(partial(_iter_set_digests, n_words), schema), scratch
    )
    candidate_ids = scratch.store(
        _find_candidate_ids(texts, members, n_words, threshold)
    )
    entries = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "semi"
    ).mapInArrow(
        partial(_iter_matrix_entries, n_words),
        "doc_id bigint, size bigint, shingle bigint",
    )
    return members, OverlapProduct(scratch.store(entries), threshold, scratch)


def _find_candidate_ids(
    texts: DataFrame, members: DataFrame, n_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return the ids of distinct sets with enough non-unique shingles to reach the threshold."""
    distinct_sets = members.filter("doc_id = first_id AND n_shingles > 0")
    singleton_counts = summarize_singletons(
        drop_duplicate_texts(texts, members),
        partial(_iter_postings, n_words),
        distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0,
        lambda ids: pa.table(
            list(np.unique(ids, return_counts=True)), ["doc_id", "n_private"]
        ),
        "doc_id bigint, n_private bigint",
    )
    n_shared = col("n_shingles") - coalesce("n_private", lit(0))
    set_stats = distinct_sets.join(singleton_counts, "doc_id", "left")
    return set_stats.filter(n_shared >= threshold.least_overlap("n_shingles")).select(
        "doc_id"
    )


def _iter_shingle_sets(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, set sizes and concatenated sorted shingle sets for each chunk of texts."""
    for chunk in iter_text_chunks(batches):
        words = WordHashes.of(chunk["text"], WORD)
        # Zero-pad each text so shingles never span two texts and a short text still fills one.
        padded = np.zeros(len(words.hashes) + (n_words - 1) * chunk.num_rows, np.uint64)
        padded[np.arange(len(words.hashes)) + (n_words - 1) * words.text_of_each()] = (
            words.hashes
        )
        lengths = words.counts + n_words - 1
        counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
        starts = np.repeat(np.cumsum(lengths) - lengths, counts) + segmented_arange(
            counts
        )
        shingles = ngram_hashes(padded, n_words)[starts]
        offsets = np.append(0, np.cumsum(counts))
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        is_run_start = run_start_mask(shingles)
        is_run_start[offsets[:-1][counts > 0]] = True
        distinct_indices = np.flatnonzero(is_run_start)
        sizes = np.diff(distinct_indices.searchsorted(offsets))
        yield chunk["doc_id"].to_numpy(), sizes, shingles[distinct_indices]


def _iter_set_digests(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, sizes, shingles in _iter_shingle_sets(n_words, batches):
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        digests = [
            hashlib.sha256(hashes).digest() if len(hashes) else None for hashes in sets
        ]
        fields = {
            "doc_id": ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
        }
        yield pa.record_batch(fields)


def _iter_postings(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    for ids, sizes, shingles in _iter_shingle_sets(n_words, batches):
        yield [shingles, np.repeat(ids, sizes)]


def _iter_matrix_entries(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, sizes, shingles in _iter_shingle_sets(n_words, batches):
        doc_fields = {"doc_id": np.repeat(ids, sizes), "size": np.repeat(sizes, sizes)}
        yield pa.record_batch({**doc_fields, "shingle": shingles.view(np.int64)})
