"""Exactly-once sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from strayscan.sources.snapshots import DatedSnapshotTable, SnapshotTable

# Computes the next version of a table from its current rows, a micro-batch and the batch id.
FoldStep = Callable[[DataFrame, DataFrame, int], DataFrame]

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A group of running streaming queries and a reader for their current main output."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, stop them all."""
        try:
            running = self.queries
            while running:
                running = tuple(
                    query for query in running if not query.awaitTermination(1)
                )
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def alongside(self, other: StreamJob) -> StreamJob:
        """Return a job that manages both jobs' queries and reads this job's output."""
        return StreamJob(self.queries + other.queries, self.read)


@contextmanager
def use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, so state can exceed memory.

    Existing session settings are not overridden.
    """
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_to(
    stream_df: DataFrame, output_dir: str, name: str, interval: str | None
) -> StreamJob:
    """Append rows to the Parquet table `name`."""
    spark = stream_df.sparkSession
    schema = stream_df.schema
    path = f"{output_dir}/{name}"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    query = _start_query(writer, output_dir, name, interval)
    return StreamJob((query,), lambda: spark.read.schema(schema).parquet(path))


def commit_each_batch(
    stream_df: DataFrame,
    table: SnapshotTable | DatedSnapshotTable,
    commit_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamJob:
    """Commit each micro-batch to `table` via `commit_fn`, using the batch id as the table version.

    This makes commits idempotent: a batch replayed after a restart is applied only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = table.version()
        if batch_id > version:
            commit_fn(batch_df, batch_id)
        elif batch_id == version:
            # Spark commits the query's state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{output_dir}/{name} is ahead of its stream's checkpoint"
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob((_start_query(writer, output_dir, name, interval),), table.read)


def fold_into(
    stream_df: DataFrame,
    update_fn: FoldStep,
    schema: StructType | str,
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamJob:
    """Overwrite the snapshot table `name` with the result of `update_fn` for each micro-batch."""
    table = SnapshotTable(stream_df.sparkSession, f"{output_dir}/{name}", schema)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(update_fn(table.read(), batch_df, batch_id), batch_id)

    return commit_each_batch(stream_df, table, commit_batch, output_dir, name, interval)


def upsert_into(
    agg_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    name: str,
    interval: str | None,
) -> StreamJob:
    """Upsert the updated rows of a streaming aggregate into the snapshot table `name`."""
    value_cols = [col for col in agg_df.columns if col not in keys]

    def upsert(
        target_df: DataFrame, updates_df: DataFrame, _batch_id: int
    ) -> DataFrame:
        union_df = target_df.selectExpr("*", "0 AS _age").union(
            updates_df.selectExpr("*", "-1 AS _age")
        )
        return union_df.groupBy(*keys).agg(
            *(min_by(col, "_age").alias(col) for col in value_cols)
        )

    return fold_into(agg_df, upsert, agg_df.schema, output_dir, name, interval)


def _start_query(
    writer: DataStreamWriter, output_dir: str, name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{output_dir}/_checkpoints/{name}"
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
