"""An exact nearest-neighbor join in two dimensions, with no limit on the distance.

Targets are partitioned into a grid, and dense cells are split recursively. At each level a probe
visits only the cells whose bounding box can still contain its nearest target (Roussopoulos, Kelley
and Vincent, 1995). Distances to individual targets are computed only in leaf cells, and targets in
cells that no probe visits are pruned. Every join is on a cell id, and a cell that
many probes visit is broadcast or salted.

The first level prunes very few targets because its cells are few and large. So the first two levels
are built in one pass, and the first level's bounding boxes are merged from those of the second.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, sqrt, xxhash64

from strayscan.functions.numeric import squared_distance
from strayscan.model import XY
from strayscan.operators.grouping import Grouping
from strayscan.operators.layout import repartition_and_sort
from strayscan.operators.regions import grid_cell
from strayscan.operators.scaling import (
    compute_axis_bounds,
    find_bounds,
    scale,
    scale_by_row_bounds,
)
from strayscan.sources.scratch import ScratchTables, materialize

SPLITS_PER_AXIS = 16
MAX_LEAF_POINTS = 512

_SCALED_COLUMNS = ["x_scaled", "y_scaled"]
_POSITION_COLUMNS = ["probe_x", "probe_y"]
_PROBE_COLUMNS = ["probe", *_POSITION_COLUMNS, "n_copies"]
_CELL_GROUPING = Grouping(("cell",), nullable=False)


def with_nearest_neighbor_distance(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `gap`, the distance from each probe to its nearest target. `targets` must not be empty.

    Both inputs must have the columns `x` and `y`, and are read more than once.
    """
    targets = scale(targets.selectExpr(*XY, "0L AS cell"), find_bounds(targets))
    targets = _split_cells(
        _split_cells(targets, SPLITS_PER_AXIS, *_SCALED_COLUMNS), SPLITS_PER_AXIS**2
    )
    locations = (
        probes.groupBy(*XY)
        .count()
        .select(monotonically_increasing_id(), "*")
        .toDF(*_PROBE_COLUMNS)
    )
    with ScratchTables() as scratch:
        locations = scratch.store(
            locations.selectExpr("*", "0L AS cell", "double('inf') AS reach")
        )
        boxes = scratch.store(_compute_bounding_boxes(targets))
        top_boxes = scratch.store(_compute_top_level_boxes(boxes))
        probe_cells = _descend_to_child_cells(locations, top_boxes, SPLITS_PER_AXIS**2)
        previous_tables, leaf_results = [locations, top_boxes], []
        while True:
            grouping = _CELL_GROUPING.counted_in(boxes)
            probe_cells = scratch.store(
                _descend_to_child_cells(probe_cells, boxes, grouping.max_groups)
            )
            visited_boxes = boxes.drop("parent").join(
                probe_cells.select("cell").distinct(), "cell"
            )
            visited_boxes = scratch.store(visited_boxes)
            n_leaf_targets, n_non_leaf_targets = _count_targets(visited_boxes)
            candidates = grouping.attach(targets.select(*XY, "cell"), visited_boxes)
            targets = scratch.store(
                _split_cells(scale_by_row_bounds(candidates), SPLITS_PER_AXIS, "leaf")
            )
            leaf_results.append(
                scratch.store(
                    _find_nearest_in_leaves(probe_cells, targets, n_leaf_targets)
                )
            )
            scratch.release(*previous_tables, boxes, visited_boxes)
            if not n_non_leaf_targets:
                break
            previous_tables = [probe_cells, targets]
            probe_cells, targets = probe_cells.filter("NOT leaf"), targets.filter(
                "NOT leaf"
            )
            boxes = scratch.store(_compute_bounding_boxes(targets))
        distances = (
            reduce(DataFrame.union, leaf_results)
            .groupBy(*_PROBE_COLUMNS)
            .agg(sqrt(F.min("square")))
        )
        distances = materialize(distances.drop("probe").toDF(*XY, "n_copies", "gap"))
    location_grouping = Grouping(XY, nullable=False).counted_in(distances)
    return location_grouping.attach(probes, distances, size="n_copies").drop("n_copies")


def join_on_cell(
    probe_cells: DataFrame, cell_rows: DataFrame, max_rows: int
) -> DataFrame:
    """Join probes to `cell_rows` on `cell`. `max_rows` bounds the row count of `cell_rows`."""
    probe_counts = probe_cells.groupBy("cell").agg(expr("count(*) AS n_probes"))
    grouping = replace(_CELL_GROUPING, max_groups=max_rows)
    with_counts = cell_rows.join(probe_counts, "cell")
    # Only a salted join needs the probe counts, which cost another pass over `probe_cells`.
    if grouping.can_broadcast(with_counts):
        return grouping.attach(probe_cells, cell_rows)
    return grouping.attach(probe_cells, with_counts, size="n_probes").drop("n_probes")


def _compute_bounding_boxes(targets: DataFrame) -> DataFrame:
    """Compute each cell's minimum bounding box and whether it is a `leaf` (not split further)."""
    is_leaf = expr(
        f"n_points <= {MAX_LEAF_POINTS} OR (x_min = x_max AND y_min = y_max)"
    )
    return compute_axis_bounds(targets, by=["parent", "cell"]).withColumn(
        "leaf", is_leaf
    )


def _compute_top_level_boxes(child_boxes: DataFrame) -> DataFrame:
    """Merge `child_boxes` into the minimum bounding boxes of the first level."""
    bounds = [
        expr(f"{agg}({axis}_{agg}) AS {axis}_{agg}")
        for axis in XY
        for agg in ("min", "max")
    ]
    merged = (
        child_boxes.groupBy("parent").agg(*bounds).withColumnRenamed("parent", "cell")
    )
    return merged.selectExpr("*", "0L AS parent", "false AS leaf")


def _count_targets(boxes: DataFrame) -> tuple[int, int]:
    """Return the number of targets in leaf cells and in non-leaf cells."""
    sums = boxes.selectExpr(
        "sum(IF(leaf, n_points, 0))", "sum(IF(leaf, 0, n_points))"
    ).first()
    return sums[0] or 0, sums[1] or 0


def _find_nearest_in_leaves(
    probe_cells: DataFrame, targets: DataFrame, n_leaf_targets: int
) -> DataFrame:
    """Compute each probe's minimum squared distance (`square`) to targets in its leaf cells."""
    leaf_targets = targets.filter("leaf").selectExpr("parent AS cell", *XY)
    pairs = join_on_cell(
        probe_cells.filter("leaf"), leaf_targets.distinct(), n_leaf_targets
    )
    return pairs.groupBy(*_PROBE_COLUMNS).agg(
        F.min(squared_distance(_POSITION_COLUMNS, XY)).alias("square")
    )


def _split_cells(targets: DataFrame, n_splits: int, *kept: str) -> DataFrame:
    """Assign targets, scaled to their cell's box, to child cells. A minimal box always splits."""
    child_index = grid_cell([col(name) for name in _SCALED_COLUMNS], n_splits)
    cell = xxhash64("cell", child_index).alias("cell")
    return targets.select(*XY, *kept, expr("cell AS parent"), cell)


def _descend_to_child_cells(
    probe_cells: DataFrame, boxes: DataFrame, n_boxes: int
) -> DataFrame:
    """Replace each probe's cells with the child cells that lie within its `reach`.

    `reach` is an upper bound on the squared distance to the nearest target (MINMAXDIST). It holds
    because every edge of a minimum bounding box touches a target.
    """

    def squared_edge_distance(func: str, axis: str) -> str:
        distance = (
            f"{func}(abs(probe_{axis} - {axis}_min), abs(probe_{axis} - {axis}_max))"
        )
        return f"{distance} * {distance}"

    def squared_box_distance(axis: str) -> str:
        distance = f"greatest({axis}_min - probe_{axis}, probe_{axis} - {axis}_max, 0)"
        return f"{distance} * {distance}"

    upper_bound = f"""least(
        reach,
        {squared_edge_distance("least", "x")} + {squared_edge_distance("greatest", "y")},
        {squared_edge_distance("greatest", "x")} + {squared_edge_distance("least", "y")})
    """
    lower_bound = f"{squared_box_distance('x')} + {squared_box_distance('y')}"
    child_boxes = boxes.withColumnRenamed("cell", "part").withColumnRenamed(
        "parent", "cell"
    )
    bounds = f"{lower_bound} AS at_least", f"{upper_bound} AS at_most"
    by_probe = repartition_and_sort(probe_cells.drop("leaf"), ["probe"])
    candidates = join_on_cell(by_probe, child_boxes, n_boxes).filter(
        f"{lower_bound} <= reach"
    )
    candidates = candidates.selectExpr(*_PROBE_COLUMNS, "part AS cell", "leaf", *bounds)
    with_reach = candidates.withColumn(
        "reach", F.min("at_most").over(Window.partitionBy("probe"))
    )
    return with_reach.filter("at_least <= reach").drop("at_least", "at_most")
