"""Check data sets against the method's assumptions: a few clusters, similar density, few outliers.

Spark aggregates each data set into counts on a fixed-size raster, so a task receives a bounded
number of cells per data set regardless of its size. The task then runs DBSCAN-style clustering
(Ester et al., 1996) with a radius adapted to the data set's density.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from strayscan.functions.numeric import min_max_scale
from strayscan.kernels.batches import iter_complete_groups
from strayscan.kernels.linking import cells_within, components
from strayscan.model import XY
from strayscan.operators.grouping import Grouping
from strayscan.operators.layout import repartition_and_sort
from strayscan.operators.raster import (
    RASTER_SIDE,
    compute_robust_bounds_by_group,
    is_in_core_grid,
    raster_cell_id,
)
from strayscan.sources.scratch import checkpoint

# The method's assumptions about a data set.
CLUSTER_COUNT_RANGE = (3, 6)
MAX_DENSITY_RATIO = 3.0
MAX_OUTLIER_SHARE = 0.05
# With fewer points, gaps between clusters are hard to distinguish from gaps within them.
MIN_POINTS_FOR_CONFIDENCE = 150
# A dense region counts as a cluster if it covers at least this fraction of the dense cells. A region
# entirely outside the core grid instead needs roughly `MIN_FAR_LOCATIONS` distinct locations, which
# rules out repeated placeholder values.
MIN_CLUSTER_SHARE = 0.03
MIN_FAR_LOCATIONS = 8

# Use the smallest radius at which the median cell has this many points in its neighborhood.
# The target is lower for small data sets, whose clusters may not contain that many points.
TYPICAL_NEIGHBORS = 12
_RADII = 1.5 * 1.2 ** np.arange(16)
_ASSESSMENT_SCHEMA = pa.schema(
    [
        ("n_clusters", pa.int32()),
        ("density_ratio", pa.float64()),
        ("n_clustered", pa.int64()),
    ]
)


def assess_data_sets(points: DataFrame, key: str) -> DataFrame:
    """Return cluster metrics, a `verdict` and `is_suitable` for each data set of 2-D points.

    The verdict is `suitable` or the first failed check. Every data set is assessed without
    sampling; `is_confident` indicates whether it has enough points for a reliable verdict.
    """
    bounds = checkpoint(compute_robust_bounds_by_group(points, [key]))
    points_with_bounds = Grouping((key,)).counted_in(bounds).attach(points, bounds)
    cell_id = raster_cell_id(
        [min_max_scale(axis, f"{axis}_min", f"{axis}_max") for axis in XY]
    )
    raster = points_with_bounds.groupBy(key, "n_points", cell_id.alias("cell")).agg(
        expr("count(*) AS count"),
        expr("bit_or(shiftleft(1L, hash(x, y))) AS locations"),
    )

    def assess_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group_slices in iter_complete_groups(batches, [key]):
            columns = [
                table[name].to_numpy() for name in ("cell", "count", "locations")
            ]
            metrics = [
                _find_clusters(*(column[group] for column in columns))
                for group in group_slices
            ]
            result = table.select([key, "n_points"]).take(
                [group.start for group in group_slices]
            )
            for field, values in zip(_ASSESSMENT_SCHEMA, zip(*metrics)):
                result = result.append_column(field, pa.array(values, field.type))
            yield from result.to_batches()

    schema = StructType([raster.schema[key], raster.schema["n_points"]])
    schema.add("n_clusters", "integer").add("density_ratio", "double").add(
        "n_clustered", "long"
    )
    assessments = repartition_and_sort(raster, [key]).mapInArrow(
        assess_partition, schema
    )
    verdict_expr = f"""
        CASE WHEN n_clusters < {min(CLUSTER_COUNT_RANGE)} THEN 'too_few_clusters'
             WHEN n_clusters > {max(CLUSTER_COUNT_RANGE)} THEN 'too_many_clusters'
             WHEN density_ratio > {MAX_DENSITY_RATIO} THEN 'uneven_density'
             WHEN outlier_share > {MAX_OUTLIER_SHARE} THEN 'too_many_outliers'
             ELSE 'suitable' END
    """
    return (
        assessments.withColumn("outlier_share", expr("1 - n_clustered / n_points"))
        .withColumn("verdict", expr(verdict_expr))
        .withColumn("is_suitable", expr("verdict = 'suitable'"))
        .withColumn("is_confident", col("n_points") >= MIN_POINTS_FOR_CONFIDENCE)
        .drop("n_clustered")
    )


def _find_clusters(
    cell_ids: np.ndarray, counts: np.ndarray, location_bitmaps: np.ndarray
) -> tuple[int, float, int]:
    """Return the cluster count, max-to-min density ratio and number of points in dense regions.

    Each distinct location in a cell hashes to one bit of its `location_bitmaps` entry. Clusters
    outside the core grid occupy wider cells, so they are excluded from the density ratio.
    """
    target_neighbors = min(TYPICAL_NEIGHBORS, 0.8 * np.sqrt(counts.sum()))
    for radius in _RADII:
        cell_idx, neighbor_idx = cells_within(cell_ids, RASTER_SIDE, radius)
        neighbor_counts = np.bincount(cell_idx, counts[neighbor_idx])
        if np.median(neighbor_counts) >= target_neighbors:
            break
    # Weight cells by the square root of their count so that neither sparse noise nor one heavily
    # duplicated location dominates the median density.
    median_density = np.quantile(
        neighbor_counts, 0.5, weights=np.sqrt(counts), method="inverted_cdf"
    )
    is_dense = neighbor_counts >= max(
        np.clip(median_density / 2, 2, TYPICAL_NEIGHBORS / 3), median_density / 12
    )
    is_linked = is_dense[cell_idx] & is_dense[neighbor_idx]
    labels = components(len(cell_ids), cell_idx[is_linked], neighbor_idx[is_linked])

    in_bounds = np.bincount(labels, is_dense & is_in_core_grid(cell_ids)) > 0
    is_large = np.bincount(labels, is_dense) >= MIN_CLUSTER_SHARE * is_dense.sum()
    densities = [
        np.median(neighbor_counts[labels == label])
        for label in np.flatnonzero(in_bounds & is_large)
    ]
    region_bitmaps = np.zeros(len(in_bounds), np.uint64)
    np.bitwise_or.at(
        region_bitmaps, labels[is_dense], location_bitmaps[is_dense].view(np.uint64)
    )
    n_far_clusters = np.count_nonzero(
        ~in_bounds & (np.bitwise_count(region_bitmaps) >= MIN_FAR_LOCATIONS)
    )

    has_dense_neighbor = np.bincount(cell_idx, is_dense[neighbor_idx]) > 0
    density_ratio = max(densities, default=1.0) / min(densities, default=1.0)
    return (
        len(densities) + int(n_far_clusters),
        density_ratio,
        int(counts[has_dense_neighbor].sum()),
    )
