"""Exact substring deduplication with a suffix array (Lee et al., 2022).

In the suffix array, all occurrences of a substring are adjacent, with the earliest first. A suffix
whose first `min_bytes` bytes match its predecessor's therefore starts a repeat, and any other
starts a first occurrence. A window is the substring of that length at a given position.

The array contains the first occurrence of every window that may have a duplicate. Two lossless
prefilters exclude the rest of the corpus from the many sort passes. First, equal windows have the
same minimizer (smallest n-gram hash), so a window whose minimizer occurs once in the corpus is
unique. Second, duplicate texts and pieces of text are reduced to their earliest copy, since only
that copy can contain a first occurrence.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from strayscan.kernels.hashing import MULTIPLIER, mix64
from strayscan.llm.frames import (
    MAX_BROADCAST_ROWS,
    deduplicate_texts_by_id,
    with_first_id,
    drop_duplicate_texts,
)
from strayscan.llm.hashing import (
    segmented_arange,
    sliding_uint64,
    run_start_mask,
    get_text_buffers,
    iter_text_chunks,
)
from strayscan.llm.naming import unpack_blocks
from strayscan.llm.parcels import pack, concat_parts
from strayscan.llm.singletons import summarize_singletons
from strayscan.llm.suffix_array import sort_suffixes
from strayscan.sources.scratch import ScratchTables, materialize

MIN_BYTES = 100
BLOCK_BYTES = 2**20
# Approximate piece length in windows. Content-defined chunking splits duplicates consistently.
PIECE_WINDOWS = 32
_MIN_PIECE_WINDOWS = 8
# Small enough that a chunk's hashes stay in the CPU cache across multiple passes.
_SCAN_BYTES = 2**15
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_RANGE_SCHEMA = "doc_id bigint, start bigint, end bigint"


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same `text`.
    Substrings never span documents, may overlap, and are matched against the original input.
    Returns one row per document with `doc_id`, `n_bytes`, the maximal `removed` byte ranges
    (zero-based `start`, exclusive `end`) and the `kept` bytes. `kept` is binary because a range can
    end inside a multibyte character.

    Null text is treated as empty, and text shorter than `min_bytes` is always kept. Rows with a
    null id are dropped, and the greatest text is used for duplicate ids. Other columns are ignored,
    and empty input yields empty output.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    texts = deduplicate_texts_by_id(docs)
    with ScratchTables() as scratch:
        digests = texts.selectExpr(
            "doc_id",
            "bigint(octet_length(text)) AS n_bytes",
            "unhex(sha2(text, 256)) AS digest",
        )
        doc_sizes = with_first_id(digests, scratch).filter(col("n_bytes") >= min_bytes)
        originals = doc_sizes.filter("doc_id = first_id")
        distinct_texts = drop_duplicate_texts(texts, doc_sizes)
        unique_ranges = scratch.store(
            _find_unique_windows(distinct_texts, originals, min_bytes)
        )
        candidates = scratch.store(
            _complement_ranges(unique_ranges, originals, min_bytes)
        )
        deduped = scratch.replace(
            candidates, _deduplicate_pieces(texts, candidates, min_bytes)
        )
        first_occurrences = _find_first_occurrences(texts, deduped, min_bytes, scratch)
        repeats = _complement_ranges(
            unique_ranges.union(first_occurrences), doc_sizes, min_bytes
        )
        removed = materialize(
            _merge_ranges(repeats.withColumn("end", repeats.end + min_bytes - 1))
        )
    texts_with_ranges = _with_ranges(texts, removed, "left")
    schema = (
        "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>"
    )
    return texts_with_ranges.mapInArrow(_remove_ranges, f"{schema}, kept binary")


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join each text to its sorted `ranges` from a materialized table, broadcasting it if small."""
    sorted_ranges = sort_array(collect_list(struct("start", "end"))).alias("ranges")
    doc_ranges = ranges.groupBy("doc_id").agg(sorted_ranges)
    doc_ranges = doc_ranges.hint(
        "broadcast" if ranges.count() <= MAX_BROADCAST_ROWS else "merge"
    )
    return texts.join(doc_ranges, "doc_id", how).withColumn(
        "ranges", coalesce("ranges", array())
    )


def _complement_ranges(
    ranges: DataFrame, doc_sizes: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the ranges of window offsets not covered by `ranges`, per document in `doc_sizes`."""
    n_windows = col("n_bytes") - min_bytes + 1
    with_sentinels = ranges.union(doc_sizes.select("doc_id", n_windows, n_windows))
    previous_end = lag("end", 1, 0).over(Window.partitionBy("doc_id").orderBy("start"))
    gaps = with_sentinels.select("doc_id", previous_end, "start").toDF(*ranges.columns)
    return gaps.filter("start < end")


def _find_unique_windows(
    texts: DataFrame, doc_sizes: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the ranges of start offsets whose windows are guaranteed to be unique."""
    gram = 1 << (max(1, 2 * min_bytes // 3).bit_length() - 1)
    n_runs = (
        2 * (doc_sizes.agg(F.sum("n_bytes")).first()[0] or 0) // (min_bytes - gram + 2)
    )
    postings_fn = partial(_minimizer_runs, gram, min_bytes)
    return summarize_singletons(
        texts, postings_fn, n_runs, _merge_adjacent_runs, _RANGE_SCHEMA
    )


def _minimizer_runs(
    gram: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield the hash, document id, start and length of each run of windows sharing a minimizer."""
    for chunk in iter_text_chunks(batches):
        data, offsets = get_text_buffers(chunk["text"])
        n_windows, parts = len(data) - window + 1, []
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        for base in range(0, n_windows, _SCAN_BYTES):
            hashes, minimizers = _compute_minimizers(
                data[base : base + _SCAN_BYTES + window - 1], gram, window
            )
            is_run_start = (
                run_start_mask(minimizers)
                | is_text_start[base : base + len(minimizers)]
            )
            recurrences = np.flatnonzero(
                (hashes[window - gram :] == minimizers) & ~is_run_start
            )
            starts = np.flatnonzero(is_run_start)
            parts.append([minimizers[starts], base + starts, base + recurrences])
        if not parts:
            continue
        minimizers, starts, recurrences = concat_parts(parts)
        row_idx = np.repeat(
            np.arange(chunk.num_rows), np.diff(starts.searchsorted(offsets))
        )
        ends = np.minimum(
            np.append(starts[1:], n_windows), offsets[row_idx + 1] - window + 1
        )
        # A run whose minimizer recurs within it may contain a repeat, so emit it twice.
        recurring = np.unique(starts.searchsorted(recurrences, side="right") - 1)
        run_idx = np.append(
            np.flatnonzero(starts < ends),
            recurring[starts[recurring] < ends[recurring]],
        )
        row_idx = row_idx[run_idx]
        starts = starts[run_idx]
        ends = ends[run_idx]
        yield [
            mix64(minimizers[run_idx]),
            chunk["doc_id"].to_numpy()[row_idx],
            (starts - offsets[row_idx]).astype(np.int32),
            (ends - starts).astype(np.int32),
        ]


def _compute_minimizers(
    data: np.ndarray, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of `gram` bytes (a power of two) and each window's minimum."""
    hashes = _BYTE_HASHES.take(data)
    width = 1
    factor = int(MULTIPLIER)
    while width < gram:
        combined = hashes[:-width] * np.uint64(factor)
        combined += hashes[width:]
        hashes = combined
        width = 2 * width
        factor = factor * factor % 2**64
    minimizers = hashes
    width = 1
    target_width = window - gram + 1
    while width < target_width:
        step = min(width, target_width - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    return hashes, minimizers


def _merge_adjacent_runs(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Merge adjacent ranges within each document."""
    id_starts = np.flatnonzero(run_start_mask(ids))
    doc_ranks = np.unique(ids[id_starts], return_inverse=True)[1].repeat(
        np.diff(id_starts, append=len(ids))
    )
    order = np.argsort(doc_ranks << 32 | starts)
    ids = ids[order]
    starts = starts[order].astype(np.int64)
    ends = starts + lengths[order]
    is_range_start = run_start_mask(ids)
    is_range_start[1:] |= starts[1:] != ends[:-1]
    bounds = {"start": starts[is_range_start], "end": ends[np.roll(is_range_start, -1)]}
    return pa.table({"doc_id": ids[is_range_start], **bounds})


def _deduplicate_pieces(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Keep the earliest copy of each candidate piece, as ranges no longer than `BLOCK_BYTES`."""
    pieces = _with_ranges(texts, candidates, "inner").mapInArrow(
        partial(_piece_digests, min_bytes), f"{_RANGE_SCHEMA}, digest binary"
    )
    earliest = pieces.groupBy("digest").agg(
        F.min(struct(*candidates.columns)).alias("piece")
    )
    ranges = _merge_ranges(earliest.select("piece.*"))
    starts = explode(sequence("start", col("end") - 1, lit(BLOCK_BYTES)))
    split_ranges = ranges.select("doc_id", starts.alias("start"), "end")
    return split_ranges.withColumn(
        "end", least(split_ranges.start + BLOCK_BYTES, "end")
    )


def _piece_digests(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for spans in _extract_range_bytes(min_bytes, batches):
        data, offsets = get_text_buffers(spans["text"])
        anchors = np.flatnonzero(
            sliding_uint64(data) * MULTIPLIER < 2**64 // PIECE_WINDOWS
        )
        splits = np.union1d(
            anchors[np.diff(anchors, prepend=0) >= _MIN_PIECE_WINDOWS], offsets
        )
        row_idx = offsets.searchsorted(splits[:-1], side="right") - 1
        ends = np.minimum(splits[1:], offsets[row_idx + 1] - min_bytes + 1)
        starts, ends, row_idx = (
            values[splits[:-1] < ends] for values in (splits[:-1], ends, row_idx)
        )
        content, bounds = data.tobytes(), zip(
            starts.tolist(), (ends + min_bytes - 1).tolist()
        )
        shift = (spans["start"].to_numpy() - offsets[:-1])[row_idx]
        fields = {
            "doc_id": spans["doc_id"].take(row_idx),
            "start": starts + shift,
            "end": ends + shift,
            "digest": [
                hashlib.sha256(content[start:end]).digest()[:16]
                for start, end in bounds
            ],
        }
        yield pa.record_batch(fields)


def _find_first_occurrences(
    texts: DataFrame, candidates: DataFrame, min_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Sort the candidate suffixes and return the ranges of those that start a first occurrence."""
    n_bytes = (
        candidates.agg(F.sum(col("end") - col("start") + min_bytes - 1)).first()[0] or 0
    )
    pieces = _with_ranges(texts, candidates, "inner").mapInArrow(
        partial(_extract_range_bytes, min_bytes),
        "doc_id bigint, start bigint, text binary",
    )
    pieces = scratch.store(pieces)
    n_partitions = max(1, math.ceil(n_bytes / (4 * BLOCK_BYTES)))
    partitioned = pieces.repartitionByRange(n_partitions, "doc_id", "start")
    blocks = partitioned.sortWithinPartitions("doc_id", "start").mapInArrow(
        partial(_build_blocks, min_bytes, BLOCK_BYTES),
        "block bigint, symbols binary, wanted binary, ids binary, starts binary, counts binary",
    )
    blocks = scratch.replace(pieces, blocks)
    flags = sort_suffixes(blocks, min_bytes, n_bytes, "repeated", scratch)
    flagged_blocks = blocks.drop("symbols", "wanted").join(flags.hint("merge"), "block")
    return flagged_blocks.mapInArrow(_unrepeated_runs, _RANGE_SCHEMA)


def _extract_range_bytes(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by the windows that start in each range."""
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "text": pa.binary()})
    for chunk in iter_text_chunks(batches):
        data, offsets = get_text_buffers(chunk["text"])
        row_idx = chunk["ranges"].value_parent_indices().to_numpy()
        starts, ends = (
            field.to_numpy() for field in chunk["ranges"].flatten().flatten()
        )
        bounds = zip(offsets[row_idx] + starts, offsets[row_idx] + ends + min_bytes - 1)
        pieces = [data[start:end].tobytes() for start, end in bounds]
        yield pa.record_batch(
            [chunk["doc_id"].take(row_idx), starts, pieces], schema=schema
        )


def _build_blocks(
    min_bytes: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate sorted pieces into blocks whose ids increase in corpus order."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, pieces in enumerate(
        iter_text_chunks(batches, block_bytes), first_block_id
    ):
        data, offsets = get_text_buffers(pieces["text"])
        lengths = np.diff(offsets)
        counts = lengths - min_bytes + 1
        arrays = {
            "symbols": data,
            "wanted": segmented_arange(lengths) < np.repeat(counts, lengths),
            "ids": pieces["doc_id"].to_numpy(),
            "starts": pieces["start"].to_numpy(),
            "counts": counts,
        }
        yield pa.record_batch(
            {"block": [block_id]} | {name: [pack(arrays[name])] for name in arrays}
        )


def _unrepeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the runs of suffixes not flagged as repeated, as document-relative ranges."""
    for _, block in unpack_blocks(batches):
        offsets = np.cumsum(block["counts"]) - block["counts"]
        is_first = np.pad(~block["repeated"], 1)
        continues_run = is_first[:-1] & is_first[1:]
        continues_run[offsets] = False
        starts = np.flatnonzero(is_first[1:] ^ continues_run)
        ends = np.flatnonzero(is_first[:-1] ^ continues_run)
        piece_idx = offsets.searchsorted(starts, side="right") - 1
        shift = (block["starts"] - offsets)[piece_idx]
        bounds = {"start": starts + shift, "end": ends + shift}
        yield pa.record_batch({"doc_id": block["ids"][piece_idx], **bounds})


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges per document. Assumes `end` increases with `start`."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    flagged = ranges.withColumn(
        "is_new", col("start") > lag("end", 1, -1).over(doc_window)
    )
    runs = flagged.withColumn("run", count_if("is_new").over(doc_window)).groupBy(
        "doc_id", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = get_text_buffers(chunk["text"])
        row_idx = chunk["ranges"].value_parent_indices().to_numpy()
        starts, ends = (
            field.to_numpy() for field in chunk["ranges"].flatten().flatten()
        )
        kept_spans = zip(
            [0, *(offsets[row_idx] + ends)], [*(offsets[row_idx] + starts), len(data)]
        )
        kept_bytes = b"".join(data[start:end] for start, end in kept_spans)
        n_ranges_before = row_idx.searchsorted(np.arange(len(offsets)))
        kept_offsets = offsets - np.append(0, np.cumsum(ends - starts))[n_ranges_before]
        fields = {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": chunk["ranges"],
            "kept": [
                kept_bytes[start:end]
                for start, end in zip(kept_offsets, kept_offsets[1:])
            ],
        }
        yield pa.record_batch(fields)
