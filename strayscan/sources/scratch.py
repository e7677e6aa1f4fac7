"""Intermediate results stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strayscan.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_WRITE_SETTINGS = {
    # Delete shuffle files right after the write instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the Arrow batch size: a batch of large rows is copied several times on its way to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_PARQUET_OPTIONS = {
    # Coordinates and hashes rarely repeat, and trying dictionary encoding costs a third of the
    # write time.
    "parquet.enable.dictionary": False,
    # Small row groups, size-checked from the first row, keep memory low even for very large rows.
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="strayscan-")
        fs, hadoop_path = resolve_hadoop_path(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/strayscan-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a new table with low memory use, even for very large rows, and delete shuffle files."""
    with _use_write_settings(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)


class ScratchTables:
    """Context manager for temporary Parquet tables, all of which are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and read it back, dropping its lineage and shuffle files."""
        spark = df.sparkSession
        scratch_dir = create_scratch_dir(spark)
        write_parquet(df, f"{scratch_dir}/rows")
        stored_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
        self._folders[stored_df] = scratch_dir
        return stored_df

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Store the new version of a table, then release the old one."""
        stored_df = self.store(new_df)
        self.release(old_df)
        return stored_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete tables returned by `store`. Other DataFrames are ignored."""
        for df in dfs:
            if scratch_dir := self._folders.pop(df, None):
                fs, hadoop_path = resolve_hadoop_path(df.sparkSession, scratch_dir)
                fs.cancelDeleteOnExit(hadoop_path)
                fs.delete(hadoop_path, True)


_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


@contextmanager
def _use_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `_WRITE_SETTINGS` until all of the session's concurrent writes have finished."""
    with _lock:
        if not _active_writers[spark]:
            _original_settings[spark] = {
                key: spark.conf.get(key) for key in _WRITE_SETTINGS
            }
            _apply_settings(spark, _WRITE_SETTINGS)
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)


def materialize(df: DataFrame) -> DataFrame:
    """Store a DataFrame that backs a returned result, keeping it until the application exits."""
    return ScratchTables().store(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute an aggregate once and truncate its lineage, so all consumers see the same values."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
