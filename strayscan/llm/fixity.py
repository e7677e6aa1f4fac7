"""Audit two replicas of a web archive with Merkle trees (Merkle, 1987).

Each file has a tree whose leaves are the hashes of its stored records. A first-level node hashes,
in order, the records that start in one offset range, and each higher node covers `FANOUT` ranges.
Because the ranges are fixed, corruption changes only its ancestor nodes, even if it merges or splits
records. The audit compares the roots and descends only where hashes differ, so records in matching
ranges are never compared. Every node has a bounded number of children.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    every,
    expr,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from strayscan.llm.frames import broadcast_if_small
from strayscan.llm.warc import read_warc
from strayscan.sources.scratch import ScratchTables, materialize

RANGE_BYTES = 2**16
FANOUT = 32

_SIDES = "primary", "replica"
_NODE_KEYS = ["file", "node"]


@dataclass(frozen=True, eq=False)
class AuditResult:
    """The result of a replica audit.

    `files` has one row per `file`, with its `primary_root`, `replica_root` and an `agrees` flag.

    `damage` has one row per `file` and `offset` at which the records differ, with the larger
    `length`, the `target_uri` if readable on either side, the `finding` and the `unreadable` side.
    The finding is `changed`, `only_in_primary`, `only_in_replica`, or `moved` for intact records
    shifted to another offset by deleted or inserted bytes. The unreadable side is `primary`,
    `replica`, `both` or null.
    """

    files: DataFrame
    damage: DataFrame


def audit_replicas(
    spark: SparkSession,
    primary_dir: str,
    replica_dir: str,
    range_bytes: int = RANGE_BYTES,
) -> AuditResult:
    """Compare archives with the same relative path in two directories and locate every mismatch.

    A file that is missing or empty on one side has a null root there, and all its records are
    reported. Identical records at different offsets are separate leaves. Two empty directories
    produce an empty result.
    """
    side_dfs = [
        read_warc(spark, directory, with_content=False).withColumn("side", lit(side))
        for side, directory in zip(_SIDES, (primary_dir, replica_dir))
    ]
    records = DataFrame.union(*side_dfs).withColumnsRenamed(
        {"offset": "node", "sha256": "hash"}
    )
    with ScratchTables() as scratch:
        levels = _build_merkle_levels(records, range_bytes, scratch)
        roots = materialize(_compare_nodes(levels.pop(), "hash"))
        mismatches = roots.filter("NOT agrees")
        for level in reversed(levels):
            parents = mismatches.selectExpr("file", "node AS parent")
            children = level.join(
                broadcast_if_small(parents, weight=4), ["file", "parent"], "semi"
            )
            value_cols = [
                name
                for name in level.columns
                if name not in (*_NODE_KEYS, "side", "parent")
            ]
            mismatches = scratch.store(
                _compare_nodes(children, *value_cols).filter("NOT agrees")
            )
        findings = materialize(_classify_mismatches(mismatches))
    root_hashes = [col(side).hash.alias(f"{side}_root") for side in _SIDES]
    return AuditResult(roots.select("file", *root_hashes, "agrees"), findings)


def _build_merkle_levels(
    leaves: DataFrame, range_bytes: int, scratch: ScratchTables
) -> list[DataFrame]:
    """Build one scratch table per tree level, from leaves to roots, with each node's `parent`."""
    levels = [
        scratch.store(leaves.withColumn("parent", expr(f"node div {range_bytes}")))
    ]
    max_node = levels[0].agg(F.max("parent")).first()[0] or 0
    while True:
        children = sort_array(collect_list(struct("node", "hash")))
        serialized = transform(
            children, lambda child: concat_ws(":", child.node, child.hash)
        )
        # Include the level number so that hashes from different levels cannot be confused.
        digest = sha2(concat_ws(",", lit(len(levels)), serialized), 256).alias("hash")
        nodes = levels[-1].groupBy("side", "file", "parent").agg(digest)
        nodes = nodes.withColumnRenamed("parent", "node")
        levels.append(
            scratch.store(nodes.withColumn("parent", expr(f"node div {FANOUT}")))
        )
        if max_node == 0:
            return levels
        max_node //= FANOUT


def _compare_nodes(nodes: DataFrame, *value_cols: str) -> DataFrame:
    """Pivot each node to one struct of `value_cols` per side, and set `agrees` if hashes match."""
    side_structs = [
        F.max(when(nodes.side == side, struct(*value_cols))).alias(side)
        for side in _SIDES
    ]
    pivoted = nodes.groupBy(*_NODE_KEYS).agg(*side_structs)
    return pivoted.withColumn("agrees", expr("primary.hash <=> replica.hash"))


def _classify_mismatches(leaves: DataFrame) -> DataFrame:
    records = leaves.selectExpr(
        *_NODE_KEYS,
        "stack(2, 'primary', primary, 'replica', replica) AS (side, record)",
    )
    records = records.filter("record IS NOT NULL").select(
        *_NODE_KEYS, "side", "record.*"
    )
    hash_window = Window.partitionBy("file", "hash")
    on_both_sides = F.min("side").over(hash_window) != F.max("side").over(hash_window)

    def summarize_sides(side: Column) -> Column:
        return when(count(side) == 2, "both").otherwise(F.max(side))

    finding = (
        when(every("is_elsewhere"), "moved")
        .when(count("*") == 2, "changed")
        .otherwise(concat(lit("only_in_"), F.max("side")))
    )
    by_offset = records.withColumn("is_elsewhere", on_both_sides).groupBy(*_NODE_KEYS)
    return by_offset.agg(
        F.max("length").alias("length"),
        min_by("target_uri", when(col("intact"), col("side"))).alias("target_uri"),
        finding.alias("finding"),
        summarize_sides(when(~col("intact"), col("side"))).alias("unreadable"),
    ).withColumnRenamed("node", "offset")
