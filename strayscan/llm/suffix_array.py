"""Distributed suffix sorting using the difference cover {1, 2} modulo 3.

Implements DC3 (Kärkkäinen, Sanders and Burkhardt, 2006), using `name_records` for every sort:

1. Sort the symbol triples at the sample positions, 1 and 2 modulo 3, and assign lexicographic names.
2. Recurse on the reduced text formed by those names to rank the sample suffixes.
3. Merge in the remaining suffixes. Any two suffixes are both in the sample after a shift of at most
   two positions, so a few symbols and one rank determine their order.

Suffixes are sorted by their first `depth` symbols only. Each level divides the depth by three, so
the recursion ends after a few levels regardless of repeat length. Each input block contains its
requested suffixes to that depth, so neither adjacent blocks nor sentinels are needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strayscan.llm.naming import (
    Block,
    RecordSpec,
    ResultKind,
    unpack_blocks,
    name_records,
    rank_tuples,
)
from strayscan.llm.parcels import pack
from strayscan.sources.scratch import ScratchTables

# Sort prefixes up to this length directly, since a merge key would be about the same size.
DIRECT_DEPTH = 10


def sort_suffixes(
    blocks_df: DataFrame,
    depth: int,
    n_symbols: int,
    result_kind: ResultKind,
    scratch: ScratchTables,
) -> DataFrame:
    """Sort the suffixes of a text of `n_symbols` bytes by their first `depth` bytes.

    `blocks_df` must be materialized, with a zero-based `block` id, packed `symbols`, and a packed
    `wanted` mask selecting the suffixes to sort. Returns a scratch table with `block` and the
    `name_records` column chosen by `result_kind`: `names` (the inverse suffix array, with ties) or
    `repeated`.
    """
    text_df = blocks_df.select("block", "symbols", "wanted")
    return _sort_recursively(
        text_df, depth, n_symbols, result_kind, scratch, are_bytes=True
    )


def _sort_recursively(
    blocks_df: DataFrame,
    depth: int,
    n_symbols: int,
    result_kind: ResultKind,
    scratch: ScratchTables,
    are_bytes: bool,
) -> DataFrame:
    if depth <= DIRECT_DEPTH:
        prefix_spec = RecordSpec(_wanted_positions, partial(_symbols_at, range(depth)))
        return scratch.store(
            name_records(blocks_df, prefix_spec, n_symbols, result_kind)
        )

    n_sampled = 2 * n_symbols // 3
    reduced_depth = (depth - 2) // 3
    named_df = blocks_df
    if not are_bytes:
        triple_spec = RecordSpec(_sample_positions, partial(_symbols_at, range(3)))
        named_df = _join_on_block(
            blocks_df.drop("symbols"), name_records(blocks_df, triple_spec, n_sampled)
        )
    reduced_df = scratch.store(
        named_df.mapInArrow(_build_reduced_text, blocks_df.schema)
    )

    sample_ranks_df = _sort_recursively(
        reduced_df, reduced_depth, n_sampled, "names", scratch, are_bytes=False
    )
    ranked_df = scratch.store(_join_on_block(blocks_df, sample_ranks_df))
    scratch.release(reduced_df, sample_ranks_df)

    suffix_spec = RecordSpec(
        _wanted_positions,
        partial(_build_merge_keys, 3 * reduced_depth, depth),
        _merged_ranks,
    )
    return scratch.replace(
        ranked_df, name_records(ranked_df, suffix_spec, n_symbols, result_kind)
    )


def _join_on_block(blocks_df: DataFrame, names_df: DataFrame) -> DataFrame:
    return blocks_df.join(names_df.hint("merge"), "block")


def _wanted_positions(block: Block) -> np.ndarray:
    return np.flatnonzero(block["wanted"])


def _sample_positions(block: Block) -> np.ndarray:
    """Return the sample positions in reduced-text order: 1 modulo 3, then 2 modulo 3."""
    length = len(block["wanted"])
    return np.concatenate([np.arange(1, length, 3), np.arange(2, length, 3)])


def _needs_rank(block: Block) -> np.ndarray:
    """Return a mask of the sample positions that are 0 to 2 symbols after a `wanted` position."""
    mask = block["wanted"].copy()
    mask[1:] |= block["wanted"][:-1]
    mask[2:] |= block["wanted"][:-2]
    return np.concatenate([mask[1::3], mask[2::3]])


def _symbols_at(
    offsets: Sequence[int], block: Block, positions: np.ndarray
) -> list[np.ndarray]:
    padded = np.pad(block["symbols"], (0, 2))
    return [padded[offset:].take(positions) for offset in offsets]


def _build_reduced_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the reduced text from the sample triples' names. Byte triples use their integer value."""
    for block_id, block in unpack_blocks(batches):
        if (names := block.get("names")) is None:
            first, second, third = _symbols_at(
                range(3), block, _sample_positions(block)
            )
            names = (first.astype(np.uint32) << 8 | second) << 8 | third
        fields = {"symbols": [pack(names)], "wanted": [pack(_needs_rank(block))]}
        yield pa.record_batch({"block": [block_id], **fields})


def _build_merge_keys(
    ranked_depth: int, depth: int, block: Block, positions: np.ndarray
) -> list[np.ndarray]:
    """Return each suffix's residue, sample ranks at shifts 0 to 2, and leading and trailing symbols."""
    ranks = np.zeros(len(block["wanted"]) + 2, block["names"].dtype)
    ranks[_sample_positions(block)[_needs_rank(block)]] = block["names"]
    return [
        (positions % 3).astype(np.uint8),
        *(ranks[shift:].take(positions) for shift in range(3)),
        *_symbols_at([0, 1, *range(ranked_depth, depth)], block, positions),
    ]


def _merged_ranks(columns: list[np.ndarray]) -> np.ndarray:
    """Rank each suffix by counting smaller suffixes across the three pairs of residue classes."""
    residues = columns[0]
    sample_ranks = columns[1:4]
    head = columns[4:6]
    tail = columns[6:]
    indices_by_residue = [np.flatnonzero(residues == residue) for residue in range(3)]
    n_smaller = np.zeros(len(residues), np.uint32)
    for shift in range(3):
        # Both residue classes are in the sample after this shift. Each is `left` exactly once.
        left = indices_by_residue[(1 - shift) % 3]
        right = indices_by_residue[(2 - shift) % 3]
        sort_key = [*head[:shift], sample_ranks[shift], *tail[shift:]]
        indices = np.concatenate([left, right])
        ranks = rank_tuples([column.take(indices) for column in sort_key])
        left_ranks, right_ranks = np.split(ranks, [len(left)])
        n_left_smaller = np.cumsum(
            np.bincount(left_ranks + 1, minlength=len(ranks)), dtype=np.uint32
        )
        n_smaller[left] += left_ranks
        n_smaller[right] += n_left_smaller[right_ranks]
    return n_smaller
