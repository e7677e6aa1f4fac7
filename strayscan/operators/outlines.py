"""Convex hulls of clusters.

The hull of a point set equals the hull of its partitions' hulls. So each task reduces its points to
hull vertices, and only those vertices are shuffled, in two merge stages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id

from strayscan.kernels.batches import (
    to_coordinate_array,
    coalesce_batches,
    group_indices_by_key,
)
from strayscan.kernels.hull import convex_hull

ROWS_PER_STEP = 1_000_000
# The first merge stage spreads one cluster's partial hulls over this many tasks.
MERGE_WIDTH = 256

_HULL_VERTEX_SCHEMA = "cluster_id bigint, corner_no int, x double, y double"


def compute_convex_hulls(assigned: DataFrame) -> DataFrame:
    """Return each cluster's hull vertices, numbered counterclockwise from the lowest (x, y)."""
    salt = pmod(spark_partition_id(), lit(MERGE_WIDTH))
    return (
        assigned.selectExpr("bigint(cluster_id) AS cluster_id", "x", "y")
        .mapInArrow(_compute_hull_vertices, _HULL_VERTEX_SCHEMA)
        .withColumn("lane", salt)
        .repartition("cluster_id", "lane")
        .mapInArrow(_compute_hull_vertices, _HULL_VERTEX_SCHEMA)
        .repartition("cluster_id")
        .mapInArrow(_compute_hull_vertices, _HULL_VERTEX_SCHEMA)
    )


def _compute_hull_vertices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hulls: dict[int, np.ndarray] = {}
    for table in coalesce_batches(batches, ROWS_PER_STEP):
        points = to_coordinate_array([table["x"], table["y"]])
        for cluster_id, indices in group_indices_by_key(table["cluster_id"].to_numpy()):
            partial_hull = hulls.get(cluster_id, points[:, :0])
            hulls[cluster_id] = convex_hull(
                np.hstack([partial_hull, points.take(indices, axis=1)])
            )
    if hulls:
        sizes = [hull.shape[1] for hull in hulls.values()]
        ordinals = np.concatenate(
            [np.arange(1, size + 1, dtype=np.int32) for size in sizes]
        )
        x, y = np.hstack(list(hulls.values()))
        cluster_ids = np.repeat(list(hulls), sizes)
        yield pa.record_batch(
            {"cluster_id": cluster_ids, "corner_no": ordinals, "x": x, "y": y}
        )
