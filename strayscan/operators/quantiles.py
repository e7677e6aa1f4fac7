"""Approximate quantiles with a two-stage sketch merge that scales to any number of scan tasks.

`percentile_approx` alone merges all of a group's sketches in a single task. Here each bundle of
tasks merges its own sketches and emits evenly spaced quantiles as samples of its rows. The final
quantiles are the weighted percentiles of those samples.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    percentile,
    percentile_approx,
    sequence,
    split,
    struct,
    transform,
    when,
)

# With a million scan tasks, each merge in either stage handles a thousand partial results.
TASKS_PER_BUNDLE = 1000


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Estimate `<column>_quantiles` per group, with a relative rank error of at most 1/`accuracy`.

    The same scan computes the exact `n_values`, `<column>_min` and `<column>_max`, and counts each
    of the boolean `flags` under its own name. The `columns` may be null, but only in the same rows.
    """
    bundle_id = expr(f"spark_partition_id() DIV {TASKS_PER_BUNDLE} AS _bundle")
    # The sketch and the sample spacing each use half of the error budget.
    midpoints = _double_array_literal(
        (step + 0.5) / accuracy for step in range(accuracy)
    )
    partials = (
        df.select(*keys, *columns, *flags, bundle_id)
        .groupBy(*keys, "_bundle")
        .agg(
            count(columns[0]).alias("n_values"),
            *(count_if(flag).alias(flag) for flag in flags),
            *(F.min(name).alias(f"{name}_min") for name in columns),
            *(F.max(name).alias(f"{name}_max") for name in columns),
            *(
                percentile_approx(name, midpoints, 2 * accuracy).alias(name)
                for name in columns
            ),
        )
    )
    sampled = partials.withColumn("_stand_ins", _stand_ins(columns, accuracy)).drop(
        *columns
    )
    exploded = sampled.select(
        *sampled.drop("_stand_ins").columns, inline_outer("_stand_ins")
    )
    percentages = _double_array_literal(probabilities)
    weight = greatest("n_values", lit(accuracy))
    is_first = col("_index") == 0
    return exploded.groupBy(*keys).agg(
        *(
            F.sum(when(is_first, col(name))).alias(name)
            for name in ("n_values", *flags)
        ),
        *(F.min(f"{name}_min").alias(f"{name}_min") for name in columns),
        *(F.max(f"{name}_max").alias(f"{name}_max") for name in columns),
        *(
            percentile(name, percentages, weight).alias(f"{name}_quantiles")
            for name in columns
        ),
    )


def _stand_ins(columns: Sequence[str], accuracy: int) -> Column:
    """Return a bundle's quantile samples with their `_index`, downsampled so no row repeats."""
    n_samples = greatest(least("n_values", lit(accuracy)), lit(1))

    def sample_at(index: Column) -> Column:
        step = ((index + 0.5) * accuracy / n_samples).cast("int")
        return struct(
            index.alias("_index"), *(col(name)[step].alias(name) for name in columns)
        )

    return transform(sequence(lit(0), n_samples - 1), sample_at)


def _double_array_literal(values: Iterable[float]) -> Column:
    """Build an array of doubles from one literal, which plans far faster than thousands of them."""
    return split(lit(",".join(map(str, values))), ",").cast("array<double>")
