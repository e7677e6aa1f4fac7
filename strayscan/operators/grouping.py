"""Skew-aware joins of per-group aggregates back to their rows, for any number of groups.

A window partitioned by the group keys would give the same result, but would sort a third of all
rows in one task if one cluster or source holds that many. Aggregating and joining back avoids this.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from strayscan.functions.numeric import sql
from strayscan.sources.scratch import checkpoint

# Maximum size of a broadcast table, in values (rows times columns).
MAX_BROADCAST_VALUES = 5_000_000
# Larger tables use a salted join, with one salt bucket per this many rows of a group.
ROWS_PER_SALT = 500_000
MAX_SALTED_GROUPS = 500_000


@dataclass(frozen=True)
class Grouping:
    """Grouping key columns, with a guaranteed upper bound on the number of groups if known.

    Joins are null-safe by default. Set `nullable=False` for non-null keys, because Spark has a much
    faster join for a single integer key that does not need null-safe equality.
    """

    keys: tuple[str, ...]
    max_groups: int | None = None
    nullable: bool = True

    def counted_in(self, summary: DataFrame) -> Grouping:
        """Return a copy with `max_groups` set to the row count of a materialized `summary`."""
        return replace(self, max_groups=summary.count())

    def can_broadcast(self, summary: DataFrame, per_group: int = 1) -> bool:
        """Return whether `max_groups` guarantees that `summary` is small enough to broadcast."""
        if self.max_groups is None:
            return False
        return (
            self.max_groups * per_group * len(summary.columns) <= MAX_BROADCAST_VALUES
        )

    def attach(
        self,
        df: DataFrame,
        summary: DataFrame,
        *,
        size: str = "n_points",
        per_group: int = 1,
    ) -> DataFrame:
        """Inner-join `df` to a `summary` that has up to `per_group` rows for each group.

        If `max_groups` or a row count shows that the summary is small, it is broadcast to avoid
        shuffling `df`. Otherwise both sides are shuffled, and groups that are large according to
        the summary's `size` column are salted.
        """
        join_grouping, df, summary = self._align(df, summary, size, per_group)
        return join_grouping._join(df, summary)

    def exclude(
        self, df: DataFrame, summary: DataFrame, condition: str, *, per_group: int = 1
    ) -> DataFrame:
        """Anti-join `df` to `summary` on the keys and `condition`, with the `attach` strategy."""
        join_grouping, df, summary = self._align(df, summary, "n_points", per_group)
        return join_grouping._join(df, summary, "left_anti", condition)

    def _align(
        self, df: DataFrame, summary: DataFrame, size: str, per_group: int
    ) -> tuple[Grouping, DataFrame, DataFrame]:
        """Return the join grouping and both sides, broadcast or salted to avoid skewed tasks."""
        if not self.can_broadcast(summary, per_group):
            summary = checkpoint(summary)
            if not self.counted_in(summary).can_broadcast(summary, per_group):
                salted = self.salt(
                    df, summary, summary.withColumnRenamed(size, "_size")
                )
                return replace(self, keys=(*self.keys, "_salt")), *salted
        return self, df, broadcast(summary)

    def _join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        condition: str = "true",
    ) -> DataFrame:
        equals = " <=> " if self.nullable else " = "
        aliases = {key: f"_key_{index}" for index, key in enumerate(self.keys)}
        keys_match = " AND ".join(
            sql(key) + equals + alias for key, alias in aliases.items()
        )
        join_expr = expr(f"{keys_match} AND ({condition})")
        return left.join(right.withColumnsRenamed(aliases), join_expr, how).drop(
            *aliases.values()
        )

    def salt(
        self, df: DataFrame, summary: DataFrame, sizes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Add a `_salt` join key to both sides to split groups with a large `_size`."""
        hot_keys = broadcast(
            sizes.filter(col("_size") > ROWS_PER_SALT)
            .groupBy(*self.keys)
            .agg(ceil(F.max("_size") / ROWS_PER_SALT).alias("_salts"))
            .orderBy(desc("_salts"), *self.keys)
            .limit(MAX_SALTED_GROUPS)
        )
        n_salts = coalesce("_salts", lit(1))
        # Hashing the values spreads rows within a partition, and the partition id spreads identical
        # rows from different partitions. Both are stable across task retries.
        hash_columns = [sql(name) for name, dtype in df.dtypes if "map<" not in dtype]
        salt = pmod(xxhash64(spark_partition_id(), *hash_columns), n_salts)
        all_salts = explode(sequence(lit(0), n_salts - 1))
        salted = (
            self._join(df, hot_keys, "left").withColumn("_salt", salt).drop("_salts")
        )
        replicated = (
            self._join(summary, hot_keys, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        return salted, replicated
