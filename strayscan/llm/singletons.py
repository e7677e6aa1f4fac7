"""Find singleton hashes, which occur exactly once in the corpus.

Most of a corpus is unique. Identifying those parts lets duplicate detection skip them with no false
negatives: a hash collision can only cause a false positive, which adds work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strayscan.kernels.hashing import mix64
from strayscan.llm.hashing import run_start_mask
from strayscan.llm.parcels import (
    PARCEL_SCHEMA,
    to_parcel_batch,
    pack_by_target,
    unpack_parcels,
    concat_parts,
)

# Approximate number of postings per map-side batch and per hash block.
POSTINGS_PER_BLOCK = 2**20

PostingsFn = Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence[np.ndarray]]]


def summarize_singletons(
    texts: DataFrame,
    postings_fn: PostingsFn,
    n_postings: int,
    summary_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Summarize, per document, the postings whose hash occurs exactly once.

    `postings_fn` converts batches of `texts` to columns: uniformly distributed hashes, document ids
    and any payload columns. `n_postings` is the expected number of postings. `summary_fn` receives
    the ids and payload of the singletons, with all of a document's singletons in the same call.

    Each map-side batch emits at most two postings per hash. That is enough to mark the hash as a
    duplicate, and avoids skew even when it appears in every document.
    """
    n_blocks = np.uint64(max(1, math.ceil(n_postings / POSTINGS_PER_BLOCK)))

    def partition_by_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in _coalesce_parts(postings_fn(batches)):
            order = np.argsort(columns[0])
            sorted_hashes, keep_mask = columns[0][order], np.ones(len(order), bool)
            keep_mask[order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]] = False
            columns = [column[keep_mask] for column in columns]
            yield to_parcel_batch(pack_by_target(columns[0] % n_blocks, columns))

    def select_singletons(parcels: pa.Table) -> pa.Table:
        hashes, *columns = concat_parts(unpack_parcels(parcels))
        order = np.argsort(hashes)
        dup_idx = np.flatnonzero(~run_start_mask(hashes[order]))
        is_singleton = np.ones(len(order), bool)
        is_singleton[order[dup_idx]] = is_singleton[order[dup_idx - 1]] = False
        columns = [column[is_singleton] for column in columns]
        return pa.table(
            to_parcel_batch(
                pack_by_target(mix64(columns[0].view(np.uint64)) % n_blocks, columns)
            )
        )

    def summarize(parcels: pa.Table) -> pa.Table:
        return summary_fn(*concat_parts(unpack_parcels(parcels)))

    by_hash = texts.mapInArrow(partition_by_hash, PARCEL_SCHEMA).groupBy("target")
    return (
        by_hash.applyInArrow(select_singletons, PARCEL_SCHEMA)
        .groupBy("target")
        .applyInArrow(summarize, schema)
    )


def _coalesce_parts(
    parts: Iterator[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    buffer, n_buffered = [], 0
    for columns in parts:
        buffer.append(columns)
        n_buffered += len(columns[0])
        if n_buffered >= POSTINGS_PER_BLOCK:
            batch = concat_parts(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield concat_parts(buffer)
