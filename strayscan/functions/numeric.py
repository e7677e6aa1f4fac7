"""Column expressions for coordinate arithmetic in any number of dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt

# A column name or a numeric literal.
Term = str | float

CONSTANT_AXIS_POSITION = 0.5


def sql(term: Term) -> str:
    """Render a column name as an escaped SQL identifier, or a number as a double literal."""
    if isinstance(term, str):
        return "`" + term.replace("`", "``") + "`"
    return f"({float(term)!r}D)"


def as_double(name: str) -> Column:
    """Cast a numeric column of any type to double."""
    return expr(f"double({sql(name)})")


def all_finite(names: Sequence[str]) -> Column:
    """Return true if every column is finite, and false or null otherwise.

    Spark orders NaN above infinity, so the two comparisons reject it too. Unlike `isnan`, they are
    pushed down to the Parquet scan.
    """
    predicates = (
        f"{sql(name)} > double('-inf') AND {sql(name)} < double('inf')"
        for name in names
    )
    return expr(" AND ".join(predicates))


def is_finite_vector(name: str, length: int) -> Column:
    """Return true if an array has exactly `length` elements, all finite; false or null otherwise."""
    array_sql = sql(name)
    # With no match, `array_contains` is null if the array has a null, so it covers both NaN and null.
    return expr(f"""
        size({array_sql}) = {length} AND NOT array_contains({array_sql}, float('nan'))
        AND array_min({array_sql}) > double('-inf') AND array_max({array_sql}) < double('inf')
    """)


def min_max_scale(value: str, low: Term, high: Term) -> Column:
    """Min-max scale a value without clipping. Returns 0.5 if the bounds are equal."""
    value, low, high = sql(value), sql(low), sql(high)
    # The last branch halves all operands when the range would overflow a double.
    return expr(f"""
        CASE WHEN {low} = {high} THEN {sql(CONSTANT_AXIS_POSITION)}
             WHEN {high} - {low} < double('inf') THEN ({value} - {low}) / ({high} - {low})
             ELSE ({value} / 2 - {low} / 2) / ({high} / 2 - {low} / 2) END
    """)


def min_max_unscale(value: str, low: Term, high: Term) -> Column:
    """Convert a min-max scaled value back to its original units."""
    return expr(f"{sql(value)} * ({sql(high)} - {sql(low)}) + {sql(low)}")


def squared_distance(left: Sequence[Term], right: Sequence[Term]) -> Column:
    """Return the squared Euclidean distance between two points."""
    diffs = [f"({sql(a)} - {sql(b)})" for a, b in zip(left, right, strict=True)]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def euclidean(left: Sequence[Term], right: Sequence[Term]) -> Column:
    """Return the Euclidean distance between two points."""
    return sqrt(squared_distance(left, right))
