"""Helpers for caching, repartitioning and sorting DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

# Maximum number of partial results merged by a single task.
MAX_PARTIAL_RESULTS = 10_000
# Target rows per task, low enough to sort or aggregate without spilling.
ROWS_PER_TASK = 500_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits for the cluster, such as one gzipped file."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * scan.rdd.getNumPartitions() > parallelism:
        return scan
    return scan.repartition(parallelism)


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partitions of a scan whose partial results, such as top rows, merge in one task."""
    return rows.coalesce(MAX_PARTIAL_RESULTS)


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by `keys` into the configured shuffle partitions, or more for large `n_rows`."""
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(min_partitions, math.ceil(n_rows / ROWS_PER_TASK)), *keys
    )


def repartition_and_sort(
    rows: DataFrame, keys: Sequence[str], *order: str, n_rows: int = 0
) -> DataFrame:
    """Repartition by `keys` and sort each group by `order`. Groups must be of bounded size.

    This is meant for compute-heavy stages, so small partitions are not coalesced. If `n_rows` is
    given, the partition count also scales with it.
    """
    return repartition_by_keys(rows, keys, n_rows).sortWithinPartitions(*keys, *order)
