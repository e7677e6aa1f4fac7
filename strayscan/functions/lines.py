"""Column expressions for parsing and validating `x,y` text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, when

from strayscan.functions.numeric import all_finite, sql
from strayscan.model import XY

# Rejection reasons. Missing values are expected; malformed lines suggest a faulty producer.
INCOMPLETE_REASONS = ("empty", "leading_comma", "trailing_comma")
MALFORMED_REASONS = ("one_field", "bad_number")

# All characters that a cast to double accepts in a finite number, including padding. They are listed
# individually because the JVM uses a lookup table for single characters but tests ranges sequentially.
_PADDING = "".join(rf"\x{code:02x}" for code in range(0x21))
_NUMBER_LIKE = rf"[0123456789.+\-abcdefABCDEFxXpP{_PADDING}]++"
_TWO_NUMBER_LIKE_FIELDS = rf"^{_NUMBER_LIKE},{_NUMBER_LIKE}(?:,|\z)"


def parse_coordinates(line_col: str) -> Column:
    """Return a generator expression that parses the first two fields into `x` and `y`, or nulls.

    A failed cast costs as much as dozens of successful ones, so clearly invalid lines skip the cast.
    The generator prevents predicate pushdown from re-parsing each line in downstream filters.
    """
    line_sql = sql(line_col)
    is_candidate = expr(f"NOT endswith({line_sql}, ',')") & expr(line_sql).rlike(
        _TWO_NUMBER_LIKE_FIELDS
    )
    fields = expr(f"""named_struct(
        'x', try_cast(substring_index({line_sql}, ',', 1) AS double),
        'y', try_cast(substring_index(substring_index({line_sql}, ',', 2), ',', -1) AS double))
    """)
    return inline(array(when(is_candidate, fields)))


def rejection_reason(line_col: str) -> Column:
    """Return a line's rejection reason, or null if it is valid. Requires the parsed `x` and `y`."""
    line_sql = sql(line_col)
    reason = expr(f"""
        CASE WHEN {line_sql} IS NULL OR {line_sql} = '' THEN 'empty'
             WHEN startswith({line_sql}, ',') THEN 'leading_comma'
             WHEN endswith({line_sql}, ',') THEN 'trailing_comma'
             WHEN NOT contains({line_sql}, ',') THEN 'one_field'
             ELSE 'bad_number' END
    """)
    return when(all_finite(XY), None).otherwise(reason)


def line_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count classified lines by category."""
    return [
        expr("count(*) AS n_lines"),
        expr("count_if(is_incomplete) AS n_incomplete"),
        expr("count_if(NOT is_incomplete AND NOT is_malformed) AS n_points"),
        expr("count_if(is_malformed) AS n_malformed"),
    ]
