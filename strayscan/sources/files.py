"""I/O for small control files on any Hadoop-compatible file system. Data I/O uses Spark instead."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

STATUS_FILE = "_STATUS"
_WRITING, _COMPLETE = "writing\n", "complete\n"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if `folder` does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path, glob_filter)
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to `path`, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.partial", text)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path.suffix(".partial"), hadoop_path):
        raise OSError(f"could not publish {path}")


@contextmanager
def track_output_status(spark: SparkSession, output_dir: str) -> Iterator[None]:
    """Mark `output_dir` as in progress on entry, and as complete if the block succeeds.

    A job overwrites its outputs sequentially. The status file tells readers whether they all
    belong to the same run.
    """
    write_text(spark, f"{output_dir}/{STATUS_FILE}", _WRITING)
    yield
    write_text(spark, f"{output_dir}/{STATUS_FILE}", _COMPLETE)


def is_output_incomplete(spark: SparkSession, folder: str) -> bool:
    """Return whether a job has started writing to `folder` but has not completed."""
    status_path = f"{folder}/{STATUS_FILE}"
    return exists(spark, status_path) and read_text(spark, status_path) != _COMPLETE
