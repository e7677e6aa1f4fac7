"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Identical
windows select the same k-gram, so joining documents and benchmark items on fingerprint finds every
shared window. Each candidate match is then extended word by word in both directions, and is kept if
it reaches the window length. Words are compared by their 64-bit hashes.

The corpus is scanned once and its text is not shuffled. A size-capped bitmap filters out most
non-matching fingerprints before the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from strayscan.llm.frames import (
    nest_columns,
    broadcast_if_small,
    broadcast_or_salted_join,
    text_or_empty,
    unnest_columns,
)
from strayscan.llm.hashing import WordHashes, ngram_hashes, iter_text_chunks
from strayscan.sources.scratch import ScratchTables, materialize

WINDOW_WORDS = 10
# Matches digits, letters and all non-ASCII characters in lowercased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Ratio of k-gram to window length. Shorter k-grams give fewer fingerprints but more false positives.
GRAM_WINDOW_RATIO = 0.6
BITS_PER_FINGERPRINT = 1024
MAX_BITMAP_BITS = 2**27

_DOC_KEYS = ["doc_id", "text_hash"]
_FINGERPRINT_SCHEMA = (
    "n_words bigint, fingerprints array<struct<fingerprint bigint, window bigint, "
    "position bigint, before array<bigint>, after array<bigint>>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find the word spans in each document (`doc_id`, `text`) that match a benchmark window.

    A window is `window_words` consecutive words of an item (`item_id`, `text`), or the entire item
    if it is shorter. ASCII case and punctuation are ignored. Returns per document `doc_id`,
    `n_words`, `n_hit`, the `spans` of matched words (zero-based `start`, exclusive `end`), the
    sorted `item_ids` and `contaminated`. Other input columns are ignored.

    Null text has no words. Rows are deduplicated by id and text, with null treated as a regular id.
    Items that share an id are listed once; items with a null id match but are not listed. Empty
    `docs` produce no rows, and an empty benchmark produces no matches.
    """
    word_counts, matches = _find_benchmark_matches(docs, benchmark, window_words)
    joined = word_counts.join(_prefix_doc_keys(matches), _same_document(), "left")
    positions = coalesce("hit", array().cast("array<bigint>"))
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        starts,
        inclusive_ends,
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )
    return joined.select(
        "doc_id",
        "n_words",
        size(positions).cast("bigint").alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        (size(positions) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving all columns unchanged."""
    _, matches = _find_benchmark_matches(docs, benchmark, window_words)
    keyed_docs = docs.select(
        nest_columns(docs.columns), "doc_id", xxhash64("text").alias("text_hash")
    )
    contaminated = broadcast_if_small(_prefix_doc_keys(matches.select(*_DOC_KEYS)))
    return unnest_columns(keyed_docs.join(contaminated, _same_document(), "anti"))


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, max_window: int
) -> tuple[DataFrame, DataFrame]:
    """Return `n_words` for all documents, and `hit` positions and `item_ids` for matching ones."""
    if max_window < 1:
        raise ValueError(f"a window needs at least one word, not {max_window}")
    text = text_or_empty().alias("text")
    with ScratchTables() as scratch:
        items = _fingerprint_texts(
            benchmark.select("item_id", text), range(1, max_window + 1)
        )
        items = items.select("item_id", "n_words", inline("fingerprints"))
        items = items.filter(col("window") == least("n_words", lit(max_window)))
        item_cols = [f"{name} AS item_{name}" for name in ("window", "before", "after")]
        items = scratch.store(
            items.selectExpr("fingerprint", "item_id", *item_cols).distinct()
        )
        windows = sorted(
            window for (window,) in items.select("item_window").distinct().collect()
        )

        keyed_docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), text)
        fingerprinted = materialize(
            _fingerprint_texts(
                keyed_docs, windows or [max_window], _build_fingerprint_bitmap(items)
            )
        )
        probes = fingerprinted.select(*_DOC_KEYS, inline("fingerprints"))
        candidates = broadcast_or_salted_join(
            probes, items, "fingerprint", weight=max_window
        ).filter("window = item_window")
        start = col("position") - _common_prefix_length("before", "item_before")
        end = col("position") + _common_prefix_length("after", "item_after")
        spans = candidates.withColumn(
            "span", struct(start.alias("first"), end.alias("end"))
        )
        spans = spans.filter("span.end - span.first >= window")
        positions = transform(
            collect_set("span"), lambda span: sequence(span.first, span.end - 1)
        )
        matches = spans.groupBy(*_DOC_KEYS).agg(
            sort_array(array_distinct(flatten(positions))).alias("hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return fingerprinted.select(*_DOC_KEYS, "n_words").distinct(), materialize(
            matches
        )


def _prefix_doc_keys(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in _DOC_KEYS})


def _same_document() -> Column:
    return expr("doc_id <=> other_doc_id AND text_hash = other_text_hash")


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the common prefix length of two arrays. Nulls (out-of-bounds padding) never match."""
    is_equal = zip_with(left, right, lambda a, b: coalesce(a == b, lit(False)))
    return array_position(array_append(is_equal, False), False) - 1


def _build_fingerprint_bitmap(items: DataFrame) -> np.ndarray:
    """Build a bitmap with a bit set for each fingerprint modulo its size, a power of two."""
    n_bits = min(MAX_BITMAP_BITS, BITS_PER_FINGERPRINT << items.count().bit_length())
    slots = items.select(pmod("fingerprint", lit(n_bits)).cast("int").alias("slot"))
    blocks = slots.groupBy(expr("slot div 64")).agg(
        expr("bit_or(shiftleft(1L, slot % 64))")
    )
    indices, bits = (column.to_numpy() for column in blocks.toArrow().columns)
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[indices] = bits
    return bitmap


def _fingerprint_texts(
    texts: DataFrame, windows: Sequence[int], bitmap: np.ndarray | None = None
) -> DataFrame:
    """Replace `text` with `n_words` and its `fingerprints` for each window length."""
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(
        np.array([-1]) if bitmap is None else bitmap
    )

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = WordHashes.of(chunk["text"], WORD)
            text_indices, fingerprints = zip(
                *(
                    _extract_fingerprints(words, window, bitmap_bc.value)
                    for window in windows
                )
            )
            text_indices = np.concatenate(text_indices)
            order = np.argsort(text_indices, kind="stable")
            offsets = text_indices[order].searchsorted(np.arange(chunk.num_rows + 1))
            fingerprint_lists = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays(fingerprints).take(order)
            )
            with_counts = chunk.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield with_counts.append_column("fingerprints", fingerprint_lists)

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    return texts.mapInArrow(
        fingerprint_partition, f"{passthrough_schema}, {_FINGERPRINT_SCHEMA}"
    )


def winnow(words: WordHashes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's minimum-hash k-gram (rightmost on ties)."""
    k = math.ceil(GRAM_WINDOW_RATIO * window)
    text_indices = words.text_of_each()
    kgram_hashes = ngram_hashes(words.hashes, k)
    n_windows = max(len(text_indices) - window + 1, 0)
    min_hashes = kgram_hashes[:n_windows].copy()
    offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, window - k + 1):
        candidates = kgram_hashes[offset : offset + n_windows]
        np.maximum(offsets, (candidates <= min_hashes) * np.int32(offset), out=offsets)
        np.minimum(min_hashes, candidates, out=min_hashes)
    valid_starts = np.flatnonzero(
        text_indices[:n_windows] == text_indices[window - 1 :]
    )
    is_selected = np.zeros(len(text_indices), bool)
    is_selected[valid_starts + offsets[valid_starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, kgram_hashes[positions].view(np.int64)


def _extract_fingerprints(
    words: WordHashes, window: int, bitmap: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return text indices and fingerprints, with their context words, filtered by the bitmap."""
    positions, hashes = winnow(words, window)
    slots = hashes & (64 * len(bitmap) - 1)
    bitmap_hits = np.flatnonzero(bitmap[slots >> 6] >> (slots & 63) & 1)
    positions, ends = positions[bitmap_hits], np.cumsum(words.counts)
    text_indices = ends.searchsorted(positions, side="right")
    text_starts = (ends - words.counts)[text_indices]
    text_ends = ends[text_indices]

    def gather_context(deltas: np.ndarray) -> pa.Array:
        indices = positions[:, None] + deltas
        out_of_bounds = (indices < text_starts[:, None]) | (
            indices >= text_ends[:, None]
        )
        values = words.hashes.view(np.int64).take(indices.ravel(), mode="clip")
        offsets = len(deltas) * np.arange(len(positions) + 1)
        return pa.ListArray.from_arrays(
            offsets, pa.array(values, mask=out_of_bounds.ravel())
        )

    fields = {
        "fingerprint": hashes[bitmap_hits],
        "window": np.full(len(positions), window),
        "position": positions - text_starts,
        "before": gather_context(
            -np.arange(1, window - math.ceil(GRAM_WINDOW_RATIO * window) + 1)
        ),
        "after": gather_context(np.arange(window)),
    }
    return text_indices, pa.record_batch(fields).to_struct_array()
