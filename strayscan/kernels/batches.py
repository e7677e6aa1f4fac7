"""Helpers for converting and grouping Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_coordinate_array(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack numeric columns into an array of shape (n_dims, n_points)."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables of about `target_rows` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[slice]]]:
    """Yield tables of complete groups, with each group's row slice, from batches sorted by `keys`.

    This handles many small groups per call, whereas `applyInArrow` needs a round trip for each.
    """
    remainder = None
    for table in coalesce_batches(batches, 1):
        table = pa.concat_tables([remainder, table]) if remainder else table
        run_ends = [
            pc.run_end_encode(table[key].combine_chunks()).run_ends for key in keys
        ]
        *offsets, _ = [0, *np.unique(np.concatenate(run_ends)).tolist()]
        if offsets[-1]:
            yield table.slice(0, offsets[-1]), [
                slice(*bounds) for bounds in zip(offsets, offsets[1:])
            ]
        remainder = table.slice(offsets[-1])
    if remainder:
        yield remainder, [slice(0, remainder.num_rows)]


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct integer key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
