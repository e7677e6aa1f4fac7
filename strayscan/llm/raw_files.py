"""I/O on shared storage for binary formats that have no splittable Spark source or sink.

Spark lists the files and assigns byte ranges to tasks. Tasks open the files through PyArrow, which
supports local and mounted directories, HDFS and the common object stores.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    nullif,
    regexp_extract,
    sequence,
    substring_index,
)

from strayscan.sources import files

BYTES_PER_TASK = 128 * 2**20


def _resolve_file_system(url: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(url, safe="/:@").replace("s3a://", "s3://", 1))


def open_input(url: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(url)
    return file_system.open_input_file(path)


@contextmanager
def open_output(folder_url: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or retried tasks never expose partial output."""
    file_system, folder = _resolve_file_system(folder_url)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its qualified URL. An existing folder must be empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return _qualified_url(spark, folder)


def _qualified_url(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URL of an existing path, as it appears in Spark file listings."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getPath().toString()


def write_partitions(
    df: DataFrame,
    folder: str,
    suffix: str,
    encode: Callable[[Iterator[pa.RecordBatch]], Iterator[bytes]],
) -> None:
    """Stream each non-empty partition through `encode` into its own file in a new folder."""
    url = create_output_folder(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():08d}{suffix}"
        chunks = encode(batches)
        if (first_chunk := next(chunks, None)) is not None:
            with open_output(url, name) as stream:
                for chunk in chain([first_chunk], chunks):
                    stream.write(chunk)
            yield pa.record_batch({"file": [name]})

    with files.track_output_status(df.sparkSession, url):
        df.mapInArrow(write_partition, "file string").write.format("noop").mode(
            "append"
        ).save()


def list_file_blocks(
    spark: SparkSession, folder: str, pattern: str, block_bytes: int
) -> DataFrame:
    """Return one row per byte range of each file: `url`, `file`, `file_bytes`, `start` and `end`.

    The listing is recursive, and `file` is the path relative to `folder`. Ranges are repartitioned
    so that even a single large file is read in parallel. Empty files produce no rows.
    """
    if files.is_output_incomplete(spark, folder):
        raise OSError(f"{folder} was not written to its end")
    listing = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    relative_path = nullif(
        regexp_extract("path", rf"^\Q{_qualified_url(spark, folder)}\E/?(.*)", 1),
        lit(""),
    )
    blocks = listing.filter("length > 0").select(
        col("path").alias("url"),
        coalesce(relative_path, substring_index("path", "/", -1)).alias("file"),
        col("length").alias("file_bytes"),
        explode(sequence(lit(0), col("length") - 1, lit(block_bytes))).alias("start"),
    )
    n_bytes = listing.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / BYTES_PER_TASK)
    )
    end = least(col("start") + block_bytes, "file_bytes")
    return blocks.withColumn("end", end).repartition(n_tasks)
