"""Persistent table of scored points that supports upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from strayscan.functions.numeric import all_finite
from strayscan.functions.rule import DEFAULT_MULTIPLIER
from strayscan.model import XY, Model
from strayscan.operators.assignment import cluster_grouping, score
from strayscan.operators.cleaning import deduplicate_points
from strayscan.operators.outliers import flag_outliers
from strayscan.sources.scratch import ScratchTables
from strayscan.sources.snapshots import SnapshotTable

_SCHEMA = (
    "point_id bigint, x double, y double, cluster_id bigint, distance double, "
    "is_outlier boolean, fixed_at timestamp_ntz, fix_id bigint"
)
_FIX_ORDER_COLUMNS = ("fixed_at", "fix_id")


class ScoredPointTable:
    """Table of scored points that tracks the latest fix applied to each.

    Deleted points are kept as tombstones with null coordinates. A stale or replayed fix is thus
    always compared with the latest one, so applying fixes is idempotent and order-independent.
    Readers see the previous snapshot until a change is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        model: Model,
        multiplier: float = DEFAULT_MULTIPLIER,
    ):
        self._table = SnapshotTable(spark, table_dir, _SCHEMA)
        self._model, self._multiplier = model, multiplier

    def read(self) -> DataFrame:
        """Return the non-deleted points with their cluster, distance and outlier flag."""
        return (
            self._table.read()
            .filter("cluster_id IS NOT NULL")
            .drop(*_FIX_ORDER_COLUMNS)
        )

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with the valid points in `df`, deduplicated by `point_id`."""
        points_df = deduplicate_points(df).selectExpr(
            "*", "cast(NULL AS timestamp_ntz) AS fixed_at", "bigint(NULL) AS fix_id"
        )
        with ScratchTables() as scratch:
            self._commit(self._flag(scratch.store(self._score(points_df))))

    def apply(self, fixes_df: DataFrame) -> None:
        """Apply the latest fix for each point and recompute all outlier flags.

        Only points that have a fix are rescored, and the table is joined to the fixes only once.
        """
        current_df = self._table.read()
        applied_fixes_df = current_df.filter("fix_id IS NOT NULL").select(
            "point_id", *_FIX_ORDER_COLUMNS, *XY
        )
        is_valid_upsert = ~col("is_delete") & all_finite(XY)
        coord_cols = [when(is_valid_upsert, col(axis)).alias(axis) for axis in XY]
        latest_df = (
            applied_fixes_df.union(
                fixes_df.select("point_id", *_FIX_ORDER_COLUMNS, *coord_cols)
            )
            .groupBy("point_id")
            .agg(F.max(struct(*_FIX_ORDER_COLUMNS, *XY)).alias("fix"))
            .select("point_id", "fix.*")
        )
        with ScratchTables() as scratch:
            latest_df = scratch.store(latest_df)
            unchanged_df = current_df.drop("is_outlier").join(
                latest_df, "point_id", "left_anti"
            )
            upserts_df = self._score(latest_df.filter("x IS NOT NULL"))
            tombstones_df = latest_df.filter("x IS NULL")
            active_df = scratch.store(unchanged_df.unionByName(upserts_df))
            self._commit(
                self._flag(active_df).unionByName(
                    tombstones_df, allowMissingColumns=True
                )
            )

    def _score(self, points_df: DataFrame) -> DataFrame:
        scored_df = score(points_df, self._model)
        return scored_df.selectExpr(
            *points_df.columns, "bigint(cluster_id) AS cluster_id", "distance"
        )

    def _flag(self, scored_df: DataFrame) -> DataFrame:
        flagged_df = flag_outliers(
            scored_df, cluster_grouping(self._model), self._multiplier
        )
        return flagged_df.select(*scored_df.columns, "is_outlier")

    def _commit(self, df: DataFrame) -> None:
        self._table.commit(df, self._table.version() + 1)
