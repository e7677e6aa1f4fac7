"""Uniform per-cluster sampling for peer-distance scoring and plotting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from strayscan.functions.numeric import as_double
from strayscan.kernels.batches import to_coordinate_array, group_indices_by_key
from strayscan.kernels.nearest import iter_chunk_slices, squared_distances
from strayscan.model import Model
from strayscan.operators.assignment import cluster_grouping
from strayscan.operators.fitting import DEFAULT_SEED
from strayscan.operators.grouping import Grouping
from strayscan.operators.outliers import drop_outliers, select_outliers

DEFAULT_SAMPLE_SIZE = 100


def sample_each_group(
    df: DataFrame,
    grouping: Grouping,
    sample_size: int,
    id_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `sample_size` rows per group, or all of a smaller group, and add a sampling `weight`.

    Selects the rows with the lowest hashes of the unique `id_col`, so the sample is deterministic
    across reruns and task retries. Only a candidate set of several times `sample_size` per group
    is shuffled; the probability that it is too small is below 1e-80.
    """
    group_sizes = df.groupBy(*grouping.keys).agg(expr("count(*) AS _size"))
    uniform_hash = shiftrightunsigned(xxhash64(id_col, lit(seed)), 11) / 2.0**53
    hash_rank = row_number().over(
        Window.partitionBy(*grouping.keys).orderBy(uniform_hash, id_col)
    )
    return (
        grouping.attach(df, group_sizes, size="_size")
        .filter(uniform_hash * col("_size") < 4 * sample_size + 200)
        .withColumn("_place", hash_rank)
        .filter(f"_place <= {sample_size}")
        .withColumn("weight", expr(f"_size / least(_size, {sample_size})"))
        .drop("_size", "_place")
    )


def downsample_for_plotting(
    flagged: DataFrame,
    grouping: Grouping,
    id_col: str,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Return all outliers with weight 1, plus a weighted sample of each cluster's inliers."""
    inlier_sample = sample_each_group(
        drop_outliers(flagged), grouping, sample_size, id_col
    )
    return (
        select_outliers(flagged)
        .withColumn("weight", lit(1.0))
        .unionByName(inlier_sample)
    )


def score_against_peers(
    assigned: DataFrame, model: Model, id_col: str, n_peers: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Add `is_peer` and `distance`, the mean distance to peers sampled from the same cluster.

    Unlike distance to the center, this does not penalize the far side of a cluster whose center is
    offset. The peers, at most `n_peers` per cluster, are sent to executors in the UDF closure.
    """
    sampled = sample_each_group(assigned, cluster_grouping(model), n_peers, id_col)
    peers = sampled.select(id_col, "cluster_id", *model.axes).toArrow().sort_by(id_col)
    positions = to_coordinate_array(peers.select(model.axes).columns).T
    peers_by_cluster = {
        key: positions[indices]
        for key, indices in group_indices_by_key(peers["cluster_id"].to_numpy())
    }
    peer_ids = assigned.sparkSession.createDataFrame(peers.select([id_col]))
    return (
        assigned.withColumn(
            "distance", _mean_distance_to_peers(peers_by_cluster, model)
        )
        .join(broadcast(peer_ids.withColumn("is_peer", lit(True))), id_col, "left")
        .fillna({"is_peer": False})
    )


def _mean_distance_to_peers(
    peers_by_cluster: dict[int, np.ndarray], model: Model
) -> Column:
    @arrow_udf(DoubleType())
    def mean_peer_distance(*columns: pa.Array) -> pa.Array:
        points = to_coordinate_array(columns[1:])
        means = np.empty(len(columns[0]))
        for cluster_id, indices in group_indices_by_key(columns[0].to_numpy()):
            for chunk in iter_chunk_slices(
                len(indices), len(peers_by_cluster[cluster_id])
            ):
                sq_distances = squared_distances(
                    points.take(indices[chunk], axis=1), peers_by_cluster[cluster_id]
                )
                means[indices[chunk]] = np.sqrt(sq_distances).mean(axis=1)
        return pa.array(means)

    return mean_peer_distance("cluster_id", *map(as_double, model.axes))
