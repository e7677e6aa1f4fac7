"""Vectorized 64-bit word and n-gram hashing with NumPy, over size-bounded chunks of text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strayscan.kernels.hashing import MULTIPLIER, mix64

CHUNK_BYTES = 2**20
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about `chunk_bytes` of `text`, which must be non-null."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            run_start_mask((np.cumsum(sizes) - sizes) // chunk_bytes)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, and each text's start offset plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def segmented_arange(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of `n` hashes into one n-gram hash."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


@dataclass(frozen=True, eq=False)
class WordHashes:
    """Flattened word hashes for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_pattern: str) -> WordHashes:
        """Lowercase ASCII letters, tokenize with `word_pattern` and hash each word.

        The pattern must be a repeated character class that includes all non-ASCII characters.
        """
        data, offsets = get_text_buffers(texts)
        lowered = data.tobytes().lower()
        pattern = re.compile(word_pattern)
        byte_classes = bytes(bool(pattern.match(chr(byte))) for byte in range(256))
        in_word = np.frombuffer(b"\0" + lowered.translate(byte_classes) + b"\0", bool)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ continues_word)
        ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        hashes = _hash_slices(np.frombuffer(lowered, np.uint8), starts, ends - starts)
        return cls(hashes, np.diff(starts.searchsorted(offsets)))

    def text_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte slices in 8-byte lanes. Most words fit in the first lane."""
    uint64_view = sliding_uint64(data)

    def hash_lanes(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        lanes = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(lanes + remaining_bytes.astype(np.uint64) * MULTIPLIER)

    hashes = hash_lanes(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_slices] - 1) // 8
    slice_indices = np.repeat(long_slices, n_extra_lanes)
    offsets = 8 * (segmented_arange(n_extra_lanes) + 1)
    np.add.at(
        hashes,
        slice_indices,
        hash_lanes(starts[slice_indices] + offsets, lengths[slice_indices] - offsets),
    )
    return hashes
