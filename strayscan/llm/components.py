"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, least

from strayscan.llm.frames import broadcast_or_salted_join
from strayscan.sources.scratch import ScratchTables


def find_connected_components(
    edge_list: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Map each `node` in a two-column edge list to its component's `root`, as a scratch table.

    The root is the smallest id and has no row of its own. The edge count never grows, and even long
    chains converge in a few iterations. Neighborhoods are only aggregated, and no join sends all
    edges of a high-degree node to a single task.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = scratch.store(edges.filter("node != root").distinct())
    while n_edges := _count_edges_unless_converged(edges):
        edges = scratch.replace(
            edges, _small_star(_large_star(edges, n_edges), n_edges).distinct()
        )
    return edges


def _min_neighbor_by_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbors to the minimum id in its neighborhood."""
    min_neighbors = _min_neighbor_by_node(edges).withColumnRenamed("node", "root")
    joined = broadcast_or_salted_join(
        edges, min_neighbors, "root", "left", max_rows=n_edges
    )
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum id among them."""
    joined = broadcast_or_salted_join(
        edges, _min_neighbor_by_node(edges), "node", max_rows=n_edges
    )
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _count_edges_unless_converged(edges: DataFrame) -> int:
    """Return the edge count, or 0 once every node with a smaller neighbor has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_larger)")
    degrees = endpoints.groupBy("id").agg(
        count_if("is_larger").alias("n_down"), count("*").alias("n")
    )
    return degrees.selectExpr("if(any(n_down > 0 AND n > 1), sum(n_down), 0)").first()[
        0
    ]
