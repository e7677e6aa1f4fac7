"""Sort records across all blocks of a text and assign order-preserving integer names.

Implemented as a sample sort with two shuffles. Each block range-partitions its distinct records,
each range sorts the records it receives, and the names are sent back in request order. Because
blocks deduplicate first, a frequent record is sent to its range only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strayscan.llm.hashing import run_start_mask
from strayscan.llm.parcels import (
    PARCEL_SCHEMA,
    to_parcel_batch,
    unpack_parcels,
    pack,
    concat_parts,
    unpack,
)

# Target range size. Ranges shrink as far as the minimum if needed to fill the shuffle partitions.
RECORDS_PER_RANGE = 2**20
MIN_RECORDS_PER_RANGE = 2**14
SAMPLES_PER_RANGE = 32
# Limits the size of the sample collected to the driver and of the broadcast splitters.
MAX_RANGES = 2**16
# Each range reserves enough names for this multiple of its expected size.
_HEADROOM = 8

Block = dict[str, np.ndarray]
ResultKind = Literal["names", "repeated"]


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    """Yield each row's `block` id and the arrays unpacked from its other columns."""
    for batch in batches:
        column_names = [name for name in batch.schema.names if name != "block"]
        for index, block_id in enumerate(batch["block"].to_pylist()):
            yield block_id, {
                name: unpack(batch[name][index].as_buffer())[0] for name in column_names
            }


def rank_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Rank tuples of unsigned integers, where a rank is the number of smaller tuples.

    Sorts on a 64-bit prefix key, then re-sorts only the ties that differ in the remaining bits.
    """
    key = columns[0].astype(np.uint64)
    free_bits = 64 - _max_bit_length(columns[0])
    remaining = list(columns[1:])
    if remaining and _max_bit_length(remaining[0]) > free_bits:
        remaining[0] = rank_tuples(remaining[:1])
    while remaining and (width := _max_bit_length(remaining[0])) <= free_bits:
        key <<= np.uint64(width)
        key |= remaining.pop(0)
        free_bits -= width
    if remaining and free_bits:
        key <<= np.uint64(free_bits)
        key |= remaining[0] >> (width - free_bits)
    order = np.argsort(key)
    ranks = np.empty(len(key), np.uint32)
    is_run_start = run_start_mask(key.take(order))
    ranks[order] = offsets = _run_offsets(is_run_start)
    if remaining:
        repeats = np.flatnonzero(~is_run_start)
        needs_tiebreak = np.zeros(len(key), bool)
        current = order[repeats]
        previous = order[repeats - 1]
        for column in remaining:
            needs_tiebreak[
                offsets[repeats[column.take(current) != column.take(previous)]]
            ] = True
        if len(tied := order[needs_tiebreak.take(offsets)]):
            columns = [column.take(tied) for column in (ranks, *remaining)]
            ranks[tied] = (
                columns[0]
                + rank_tuples(columns)
                - _run_offsets(run_start_mask(columns[0]))
            )
    return ranks


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run."""
    return np.maximum.accumulate(
        np.arange(len(is_run_start), dtype=np.uint32) * is_run_start
    )


@dataclass(frozen=True)
class RecordSpec:
    """Defines how to locate, extract and rank the records in a block.

    `ranks` must assign equal ranks to equal records and lower ranks to smaller records. Every rank
    must be less than the number of records.
    """

    positions: Callable[[Block], np.ndarray]
    columns: Callable[[Block, np.ndarray], list[np.ndarray]]
    ranks: Callable[[list[np.ndarray]], np.ndarray] = rank_tuples


def name_records(
    blocks: DataFrame,
    spec: RecordSpec,
    max_records: int,
    result_kind: ResultKind = "names",
) -> DataFrame:
    """Sort the records of materialized blocks, which hold at most `max_records` in total.

    Returns one row per `block`, with packed per-position values in a column named after
    `result_kind`: either the records' `names`, or `repeated` flags marking records equal to their
    predecessor in sort order. Equal records are ordered by block id, then position.
    """
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(n_partitions, max_records // MIN_RECORDS_PER_RANGE)
    n_ranges = min(
        MAX_RANGES, max(1, parallelism, math.ceil(max_records / RECORDS_PER_RANGE))
    )
    range_bits = (_HEADROOM * max_records // n_ranges).bit_length()
    splitters = _sample_range_bounds(blocks, spec, max_records, n_ranges)
    splitters = blocks.sparkSession.sparkContext.broadcast(splitters)

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in unpack_blocks(batches):
            columns = spec.columns(block, spec.positions(block))
            ranks = spec.ranks(concat_parts([columns, *splitters.value]))
            ranks, splitter_ranks = np.split(ranks, [len(columns[0])])
            dense_ranks, first_indices = _to_dense_ranks(ranks)
            bounds = [
                0,
                *ranks[first_indices].searchsorted(splitter_ranks).tolist(),
                len(first_indices),
            ]
            columns = [column.take(first_indices) for column in columns]
            payloads = {
                target: pack(*(column[start:end] for column in columns))
                for target, (start, end) in enumerate(zip(bounds, bounds[1:]))
                if start < end
            }
            # A negative target routes the position-to-result mapping back to this block.
            yield to_parcel_batch({**payloads, ~block_id: pack(dense_ranks)}, block_id)

    def rank_range(key: tuple[pa.Scalar], parcels: pa.Table) -> pa.Table:
        if (target := key[0].as_py()) < 0:
            return pa.table(
                to_parcel_batch({~target: parcels["payload"][0].as_py()}, -1)
            )
        parcels = parcels.sort_by("origin")
        parts = unpack_parcels(parcels)
        dense_ranks, first_indices = _to_dense_ranks(spec.ranks(concat_parts(parts)))
        if len(first_indices) > 1 << range_bits:
            raise OverflowError(
                "a range of the sort is far larger than its sample suggested"
            )
        values = (
            dense_ranks
            if result_kind == "names"
            else _complement_mask(first_indices, len(dense_ranks))
        )
        payloads = map(
            pack, np.split(values, np.cumsum([len(columns[0]) for columns in parts]))
        )
        return pa.table(
            to_parcel_batch(dict(zip(parcels["origin"].to_pylist(), payloads)), target)
        )

    def merge_block_results(key: tuple[pa.Scalar], parcels: pa.Table) -> pa.Table:
        parcels = parcels.sort_by("origin")
        dense_ranks, *results = (values for (values,) in unpack_parcels(parcels))
        if not results:
            values = dense_ranks
        elif result_kind == "names":
            dtype = np.min_scalar_type(n_ranges << range_bits)
            ranges = zip(parcels["origin"].to_pylist()[1:], results)
            names = [
                ranks.astype(dtype) + (range_id << range_bits)
                for range_id, ranks in ranges
            ]
            values = np.concatenate(names).take(dense_ranks)
        else:
            values = np.concatenate(results).take(dense_ranks) | _complement_mask(
                _to_dense_ranks(dense_ranks)[1], len(dense_ranks)
            )
        return pa.table({"block": [key[0].as_py()], result_kind: [pack(values)]})

    range_results = (
        blocks.mapInArrow(partition_by_range, PARCEL_SCHEMA)
        .groupBy("target")
        .applyInArrow(rank_range, PARCEL_SCHEMA)
    )
    return range_results.groupBy("target").applyInArrow(
        merge_block_results, f"block bigint, {result_kind} binary"
    )


def _to_dense_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense ranks and the index of the first record with each rank."""
    count = np.uint32(len(ranks))
    first_indices = np.full(int(ranks.max(initial=0)) + 1, count)
    np.minimum.at(first_indices, ranks, np.arange(count, dtype=np.uint32))
    is_present = first_indices < count
    first_indices = first_indices.compress(is_present).astype(np.intp)
    return (np.cumsum(is_present, dtype=np.uint32) - np.uint32(1)).take(
        ranks
    ), first_indices


def _complement_mask(positions: np.ndarray, length: int) -> np.ndarray:
    mask = np.ones(length, bool)
    mask[positions] = False
    return mask


def _sample_range_bounds(
    blocks: DataFrame, spec: RecordSpec, max_records: int, n_ranges: int
) -> list[list[np.ndarray]]:
    """Sample sorted range splitters and return them as one part, or [] for a single range."""
    if n_ranges == 1:
        return []
    fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / max_records)

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in unpack_blocks(batches):
            positions = spec.positions(block)
            rng = np.random.default_rng(block_id)
            sampled_positions = rng.choice(
                positions, rng.binomial(len(positions), fraction)
            )
            if len(sampled_positions):
                yield pa.record_batch(
                    {"payload": [pack(*spec.columns(block, sampled_positions))]}
                )

    sample = concat_parts(
        unpack_parcels(blocks.mapInArrow(sample_records, "payload binary").toArrow())
    )
    if not sample:
        return []
    step = max(SAMPLES_PER_RANGE, math.ceil(len(sample[0]) / n_ranges))
    splitter_indices = np.argsort(spec.ranks(sample))[step::step]
    return [[column[splitter_indices] for column in sample]]
