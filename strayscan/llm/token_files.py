"""Flat token files: little-endian token ids, a separator after each document, and no index.

To count tokens per document, files are split into blocks and each block is scanned for separators
in one vectorized operation. A document may span any number of blocks. A prefix scan over per-block
summaries gives the start offset and document number of each block's first document.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from strayscan.llm.frames import text_or_empty
from strayscan.llm.hashing import iter_text_chunks
from strayscan.llm.raw_files import list_file_blocks, open_input, write_partitions
from strayscan.sources import files
from strayscan.sources.scratch import materialize

BLOCK_TOKENS = 2**22
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The tokenizer fails on very long whitespace or non-whitespace runs, so these are split first.
MAX_RUN_CHARS = 10_000
_LONG_RUN = re.compile(rf"(?<!\s)\s{{{MAX_RUN_CHARS},}}|(?<!\S)\S{{{MAX_RUN_CHARS},}}")


@dataclass(frozen=True)
class TokenFormat:
    """The document separator id and the byte width of each token id."""

    separator: int = 50256
    id_bytes: int = 2

    def __post_init__(self) -> None:
        if self.id_bytes not in (2, 4) or not 0 <= self.separator < 256**self.id_bytes:
            raise ValueError(
                "ids have two or four bytes, and the separator must fit in them"
            )

    @property
    def dtype(self) -> str:
        return f"<u{self.id_bytes}"


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    token_format: TokenFormat = TokenFormat(),
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in a directory of token files. The result also serves as an index.

    The columns are `file`, `doc_no` (zero-based), `first_token`, `n_tokens` (excluding the
    separator) and `terminated`. Consecutive separators delimit an empty document. Any bytes after
    a file's last separator, even a partial id, count as an unterminated document, which makes
    truncated files detectable. Empty files and directories produce no rows.
    """
    blocks_df = list_file_blocks(
        spark, input_dir, pattern, block_tokens * token_format.id_bytes
    )

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block in enumerate(batch.to_pylist()):
                with open_input(block["url"]) as file:
                    data = file.read_at(block["end"] - block["start"], block["start"])
                ids = np.frombuffer(
                    data, token_format.dtype, len(data) // token_format.id_bytes
                )
                offsets = (
                    np.flatnonzero(ids == token_format.separator)
                    + block["start"] // token_format.id_bytes
                )
                yield batch.slice(index, 1).append_column("ends", pa.array([offsets]))

    separators_df = blocks_df.mapInArrow(
        find_separators, f"{blocks_df.schema.toDDL()}, ends array<bigint>"
    )
    separators_df = materialize(
        separators_df.selectExpr(
            "*", "size(ends) AS n_ends", "try_element_at(ends, -1) AS last_end"
        )
    )

    file_window = Window.partitionBy("file").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_scan_df = separators_df.select(
        "file",
        "start",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("n_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    joined_df = separators_df.join(prefix_scan_df, ["file", "start"])

    first_token_expr = "coalesce(get(ends, index - 1), end_before) + 1"
    terminated_df = joined_df.selectExpr(
        "*", "posexplode(ends) AS (index, own_end)"
    ).selectExpr(
        "file",
        "n_before + index AS doc_no",
        f"{first_token_expr} AS first_token",
        f"own_end - ({first_token_expr}) AS n_tokens",
        "true AS terminated",
    )
    unterminated_df = joined_df.filter("end = file_bytes").withColumn(
        "first_token", coalesce("last_end", "end_before") + 1
    )
    unterminated_df = unterminated_df.filter(
        f"first_token * {token_format.id_bytes} < file_bytes"
    ).selectExpr(
        "file",
        "n_before + n_ends AS doc_no",
        "first_token",
        f"file_bytes div {token_format.id_bytes} - first_token AS n_tokens",
        "false AS terminated",
    )
    return terminated_df.unionByName(unterminated_df)


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    vocab_path: str,
    token_format: TokenFormat = TokenFormat(),
) -> None:
    """Tokenize each row's full `text` and write one flat file per partition to a new directory.

    `vocab_path` points to a tiktoken rank file. Null text is written as an empty document,
    duplicate rows are preserved, and no input text can encode to the separator id.
    """
    spark = docs_df.sparkSession
    vocab_entries = map(str.split, files.read_text(spark, vocab_path).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in vocab_entries}
    if (
        token_format.separator in ranks.values()
        or max(ranks.values()) >= 256**token_format.id_bytes
    ):
        raise ValueError(
            f"the ids of {vocab_path} include the separator or are too wide"
        )
    broadcast_ranks = spark.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        encoding = tiktoken.Encoding(
            "flat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        separator = np.array([token_format.separator], token_format.dtype)
        for chunk in iter_text_chunks(batches):
            token_arrays = []
            for text in chunk["text"].to_pylist():
                for segment in _split_long_runs(text):
                    token_arrays.append(
                        encoding.encode_to_numpy(segment, disallowed_special=())
                    )
                token_arrays.append(separator)
            yield np.concatenate(token_arrays).astype(token_format.dtype).tobytes()

    write_partitions(
        docs_df.select(text_or_empty().alias("text")), output_dir, ".bin", encode
    )


def _split_long_runs(text: str) -> list[str]:
    runs = _LONG_RUN.finditer(text) if len(text) > MAX_RUN_CHARS else ()
    split_offsets = [
        offset for run in runs for offset in range(*run.span(), MAX_RUN_CHARS)[1:]
    ]
    return [
        text[start:end]
        for start, end in zip([0, *split_offsets], [*split_offsets, len(text)])
    ]
