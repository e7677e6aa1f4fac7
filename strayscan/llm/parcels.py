"""Pack many small integer records into a single Spark row.

Shuffling one row per n-gram or suffix would cost several times the size of the record. Instead,
each task batches its records for a group into one compressed, columnar payload, called a parcel.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from strayscan.llm.hashing import run_start_mask

PARCEL_SCHEMA = "target bigint, origin bigint, payload binary"
_ARROW_SCHEMA = pa.schema(
    {"target": pa.int64(), "origin": pa.int64(), "payload": pa.binary()}
)
# Column header: type code, delta encoding flag, bytes per value, value count, compressed size.
_HEADER_FORMAT = "<c?BQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def pack(*columns: np.ndarray) -> bytes:
    """Serialize integer arrays using delta encoding (if ascending), byte shuffling and zstd."""
    codec, parts = pa.Codec("zstd", 1), []
    for column in columns:
        values = np.ascontiguousarray(column).view(f"u{column.itemsize}")
        is_ascending = bool((values[1:] >= values[:-1]).all())
        if is_ascending:
            values = np.diff(values, prepend=values.dtype.type(0))
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        byte_planes = (
            values.view(np.uint8).reshape(-1, column.itemsize)[:, :width].T.copy()
        )
        body = codec.compress(byte_planes.ravel(), asbytes=True)
        type_code = column.dtype.char.encode()
        parts += [
            struct.pack(
                _HEADER_FORMAT, type_code, is_ascending, width, len(values), len(body)
            ),
            body,
        ]
    return b"".join(parts)


def unpack(payload: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialize a payload created by `pack` into the original arrays."""
    codec = pa.Codec("zstd")
    buffer = memoryview(payload)
    columns = []
    while buffer:
        type_code, is_ascending, width, count, size = struct.unpack_from(
            _HEADER_FORMAT, buffer
        )
        body = buffer[_HEADER_BYTES : _HEADER_BYTES + size]
        buffer = buffer[_HEADER_BYTES + size :]
        byte_planes = np.frombuffer(codec.decompress(body, width * count), np.uint8)
        dtype = np.dtype(type_code.decode())
        values = np.zeros(count, f"u{dtype.itemsize}")
        for byte_index, plane in enumerate(byte_planes.reshape(width, count)):
            values.view(np.uint8)[byte_index :: dtype.itemsize] = plane
        columns.append(
            (values.cumsum(dtype=values.dtype) if is_ascending else values).view(dtype)
        )
    return columns


def to_parcel_batch(payloads: dict[int, bytes], origin: int = 0) -> pa.RecordBatch:
    """Build a record batch of parcels from payloads keyed by target."""
    fields = [list(payloads), [origin] * len(payloads), list(payloads.values())]
    return pa.record_batch(fields, schema=_ARROW_SCHEMA)


def pack_by_target(
    targets: np.ndarray, columns: Sequence[np.ndarray]
) -> dict[int, bytes]:
    """Pack records into one payload per target, preserving order. Targets must be non-negative."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    targets, columns = targets[order], [column[order] for column in columns]
    starts = np.flatnonzero(run_start_mask(targets)).tolist()
    return {
        int(targets[start]): pack(*(column[start:end] for column in columns))
        for start, end in zip(starts, [*starts[1:], len(targets)])
    }


def unpack_parcels(parcels: pa.Table) -> list[list[np.ndarray]]:
    """Unpack each parcel's payload into its columns."""
    return [unpack(payload.as_buffer()) for payload in parcels["payload"]]


def concat_parts(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the records of several parts that have the same columns."""
    return [np.concatenate(column) for column in zip(*parts)]
