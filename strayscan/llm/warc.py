"""Read and write WARC files (ISO 28500) in the standard layout of one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import from_arrow_schema

from strayscan.llm.frames import text_or_empty
from strayscan.llm.hashing import iter_text_chunks
from strayscan.llm.raw_files import list_file_blocks, open_input, write_partitions

SUFFIX = ".warc.gz"
BLOCK_BYTES = 8 * 2**20
UNKNOWN_URL = "about:blank"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# Enough compressed input to decompress the first few bytes of a gzip member.
_PEEK_BYTES = 1024
_DIGEST_METHODS = "md5", "sha1", "sha256", "sha512"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "intact": pa.bool_(),
        "target_uri": pa.string(),
        "content": pa.binary(),
    }
)


def write_warc(pages_df: DataFrame, output_dir: str, captured_at: datetime) -> None:
    """Write each row (`page_id`, `url`, `html`) as a WARC resource record to a new directory.

    Writes one file per partition, with deterministic output for the same rows in the same order.
    Null HTML becomes empty content, a null URL becomes `about:blank`, and whitespace in URLs is
    percent-encoded. Duplicate rows are preserved, other columns are ignored, and empty input
    produces no files.
    """
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for chunk in iter_text_chunks(batches):
            records = (
                _serialize_record(date, *row.values()) for row in chunk.to_pylist()
            )
            yield b"".join(
                gzip.compress(record, compresslevel=1, mtime=0) for record in records
            )

    url = coalesce("url", lit(UNKNOWN_URL))
    content = text_or_empty("html").cast("binary")
    records_df = pages_df.select("page_id", url.alias("url"), content.alias("text"))
    write_partitions(records_df, output_dir, SUFFIX, encode)


def _serialize_record(
    date: str, page_id: int | None, url: str, content: bytes
) -> bytes:
    digest = hashlib.sha256(content).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + content + _BLANK_LINE


def read_warc(
    spark: SparkSession,
    input_dir: str,
    with_content: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read all WARC records under a directory, splitting files by byte range without an index.

    The columns are `file`, the `offset`, `length` and `sha256` of the compressed bytes, `intact`,
    `target_uri` and, optionally, `content`. A record extends to the next gzip member that starts
    with `WARC/`, so every byte belongs to exactly one row and corruption never aborts the scan.
    Records that fail checksum, length or digest validation have `intact` set to false and a null
    URI and content. Empty files and directories produce no rows.
    """
    schema = (
        _RECORD_SCHEMA
        if with_content
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("content"))
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            rows = []
            with open_input(block["url"]) as file:
                for offset, raw_record in _read_raw_records(
                    file, block["start"], block["end"]
                ):
                    row = {
                        "file": block["file"],
                        "offset": offset,
                        "length": len(raw_record),
                    }
                    row |= {
                        "sha256": hashlib.sha256(raw_record).hexdigest(),
                        **_parse_record(raw_record),
                    }
                    rows.append({name: row.get(name) for name in schema.names})
            yield pa.RecordBatch.from_pylist(rows, schema)

    blocks_df = list_file_blocks(spark, input_dir, f"*{SUFFIX}", block_bytes)
    return blocks_df.mapInArrow(read_blocks, from_arrow_schema(schema))


def _read_raw_records(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, bytes) for each record starting in [start, end), reading past `end` if needed."""
    buffer = bytearray()
    bytes_to_eof = file.size() - start
    record_start, scan_pos = (0, 1) if start == 0 else (None, 0)
    while scan_pos < bytes_to_eof and (
        record_start is not None or start + scan_pos < end
    ):
        read_size = max(end - start - len(buffer), 0) + 64 * _PEEK_BYTES
        buffer += file.read_at(
            min(read_size, bytes_to_eof - len(buffer)), start + len(buffer)
        )
        limit = (
            bytes_to_eof if len(buffer) == bytes_to_eof else len(buffer) - _PEEK_BYTES
        )
        for next_start in _find_record_starts(buffer, scan_pos, limit):
            if record_start is not None:
                yield start + record_start, bytes(buffer[record_start:next_start])
            if start + next_start >= end:
                return
            record_start = next_start
        scan_pos = limit
    if record_start is not None:
        yield start + record_start, file.read_at(
            bytes_to_eof - record_start, start + record_start
        )


def _find_record_starts(buffer: bytearray, start: int, limit: int) -> Iterator[int]:
    offset = start - 1
    while 0 <= (offset := buffer.find(_GZIP_MAGIC, offset + 1)) < limit:
        member = buffer[offset : offset + _PEEK_BYTES]
        try:
            prefix = zlib.decompressobj(_GZIP_WBITS).decompress(
                member, len(_WARC_MAGIC)
            )
        except zlib.error:
            continue
        if prefix == _WARC_MAGIC:
            yield offset


def _parse_record(raw_record: bytes) -> dict[str, object]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        header, _, body = decompressor.decompress(raw_record).partition(_BLANK_LINE)
    except zlib.error:
        return {"intact": False}
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    content = body.removesuffix(_BLANK_LINE)
    is_single_member = decompressor.eof and not decompressor.unused_data
    is_complete = is_single_member and fields.get("content-length") == str(len(content))
    if not is_complete or _is_digest_mismatch(
        fields.get("warc-block-digest", ""), content
    ):
        return {"intact": False}
    return {
        "intact": True,
        "target_uri": fields.get("warc-target-uri"),
        "content": content,
    }


def _is_digest_mismatch(digest_header: str, content: bytes) -> bool:
    """Return whether a `method:value` digest uses a known algorithm and does not match the content.

    The value may be encoded as hex, base32 or base64.
    """
    label, _, value = digest_header.rstrip("=").partition(":")
    if (algorithm := label.lower().replace("-", "")) not in _DIGEST_METHODS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return (
        value.lower() != digest.hex()
        and value.upper() != base64.b32encode(digest).decode().rstrip("=")
        and value != base64.b64encode(digest).decode().rstrip("=")
    )
