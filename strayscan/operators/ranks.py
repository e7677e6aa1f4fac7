"""Exact order statistics for groups of any size.

Spark's exact `percentile` holds all of a group's values in one task. This module instead uses a
quantile sketch to narrow a bracket around the target rank, by about 250x per scan, until the values
strictly inside it are few enough to sort. A trillion values need four such scans, none of which
shuffles the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, explode, expr

from strayscan.operators.grouping import Grouping
from strayscan.operators.quantiles import estimate_quantiles
from strayscan.sources.scratch import checkpoint

MAX_SORTED_VALUES = 50_000
_QUANTILE_STEPS = 1000
_SKETCH_ACCURACY = 4 * _QUANTILE_STEPS
# Expressions to count values relative to a bracket's bounds and select those strictly inside it.
_COUNT_CONDITIONS = {
    "n_below": "value < low",
    "n_before": "value <= low",
    "n_up_to_high": "value <= high",
}
_VALUE_IN_BRACKET_EXPR = "IF(value > low AND value < high, value, NULL) AS inside"
# Validate each bracket with exact counts so correctness does not rely on the sketch's error bound.
_RANK_IN_BRACKET_EXPR = """
    IF(rank > n_below AND rank <= n_up_to_high, rank - n_before,
       raise_error('a rank lies outside its bracket; did the input change between scans?'))
"""


def find_values_at_ranks(
    df: DataFrame,
    grouping: Grouping,
    value: str,
    targets: DataFrame,
    ranks_per_group: int,
    largest_group: int,
) -> DataFrame:
    """Return the `value` at each target rank and `n_smaller`, the number of values below it.

    `targets` contains the group keys, the group's `n_points` and a 1-based ascending `rank`.
    `ranks_per_group` and `largest_group` are upper bounds on the targets per group and `n_points`.
    """
    target_cols = [*grouping.keys, "n_points", "rank"]
    bracket_cols = [*grouping.keys, "n_points", "low", "high"]
    values = df.select(*grouping.keys, col(value).alias("value"))

    def compare_to_brackets(brackets: DataFrame) -> DataFrame:
        """Compare values to each distinct bracket, once for all `ranks` that share it."""
        distinct_brackets = brackets.groupBy(*bracket_cols).agg(
            expr("sort_array(collect_set(rank)) AS ranks")
        )
        joined = grouping.attach(
            values, distinct_brackets, per_group=ranks_per_group
        ).filter("value <= high")
        flags = (
            f"{condition} AS {name}" for name, condition in _COUNT_CONDITIONS.items()
        )
        return joined.selectExpr(*bracket_cols, "ranks", _VALUE_IN_BRACKET_EXPR, *flags)

    brackets = targets.selectExpr(
        *target_cols, "double('-inf') AS low", "double('inf') AS high"
    )
    keys = [*bracket_cols, "ranks"]
    probabilities = [step / _QUANTILE_STEPS for step in range(_QUANTILE_STEPS + 1)]
    max_bracket_size = largest_group
    while max_bracket_size > MAX_SORTED_VALUES:
        sketches = estimate_quantiles(
            compare_to_brackets(brackets),
            keys,
            ["inside"],
            probabilities,
            _SKETCH_ACCURACY,
            list(_COUNT_CONDITIONS),
        ).withColumnsRenamed({"n_values": "n_inside", "inside_quantiles": "digest"})
        brackets = checkpoint(
            _narrow_brackets(_explode_bracket_ranks(sketches), target_cols)
        )
        max_bracket_size = 4 * max_bracket_size // _QUANTILE_STEPS

    exact_digests = (
        compare_to_brackets(brackets)
        .groupBy(*keys)
        .agg(
            *(count_if(name).alias(name) for name in _COUNT_CONDITIONS),
            expr("count(inside) AS n_inside"),
            expr("sort_array(collect_list(inside)) AS digest"),
        )
    )
    return _explode_bracket_ranks(exact_digests).selectExpr(
        *target_cols,
        """CASE WHEN place <= 0 THEN low WHEN place > n_inside THEN high
                ELSE digest[place - 1] END AS value""",
        """CASE WHEN place <= 0 THEN n_below WHEN place > n_inside THEN n_before + n_inside
                ELSE n_before + array_position(digest, digest[place - 1]) - 1 END AS n_smaller""",
    )


def _explode_bracket_ranks(digests: DataFrame) -> DataFrame:
    """Explode to one row per `rank` and add `place`, its position within the bracket."""
    return digests.withColumn("rank", explode("ranks")).withColumn(
        "place", expr(_RANK_IN_BRACKET_EXPR)
    )


def _narrow_brackets(sketches: DataFrame, target: Sequence[str]) -> DataFrame:
    """Narrow each bracket to the quantiles one step beyond the rank on either side.

    One step exceeds the sketch's error. If the rank falls among values equal to a bound, the
    bracket collapses to that bound.
    """
    quantile_index = f"{_QUANTILE_STEPS} * try_divide(place, n_inside)"
    boundary_cases = "WHEN place <= 0 THEN low WHEN place > n_inside THEN high"
    return sketches.selectExpr(
        *target,
        f"CASE {boundary_cases} ELSE coalesce(get(digest, int(floor({quantile_index})) - 1), low) END AS low",
        f"CASE {boundary_cases} ELSE coalesce(get(digest, int(ceil({quantile_index})) + 1), high) END AS high",
    )


def compute_exact_medians(
    df: DataFrame,
    grouping: Grouping,
    value: str,
    group_sizes: DataFrame,
    largest_group: int,
) -> DataFrame:
    """Compute each group's exact `median`, given its `n_points` in `group_sizes`.

    For even-sized groups, this is the mean of the two middle values.
    """
    middle_ranks = expr("explode(sequence((n_points + 1) DIV 2, n_points DIV 2 + 1))")
    ranked = find_values_at_ranks(
        df,
        grouping,
        value,
        group_sizes.withColumn("rank", middle_ranks),
        2,
        largest_group,
    )
    return ranked.groupBy(*grouping.keys, "n_points").agg(avg("value").alias("median"))
