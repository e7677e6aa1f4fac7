"""Common table expressions shared by the queries' reference SQL.

They favor clarity over performance: every point is compared with every center, and statistics are
window aggregates.
"""

from __future__ import annotations


def _parse_number_sql(field_position: int) -> str:
    number_pattern = (
        r"^[\x00- ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[dDfF]?[\x00- ]*$"
    )
    return f"try_cast(regexp_extract(split_part(raw_line, ',', {field_position}), '{number_pattern}', 1) AS DOUBLE)"


LINES_CTE = f"""
lines AS (
    SELECT *, {_parse_number_sql(1)} AS x, {_parse_number_sql(2)} AS y,
        CASE WHEN coalesce(raw_line, '') = '' THEN 'empty'
             WHEN raw_line LIKE ',%' THEN 'leading_comma'
             WHEN raw_line LIKE '%,' THEN 'trailing_comma'
             WHEN raw_line NOT LIKE '%,%' THEN 'one_field'
             WHEN (isfinite(x) AND isfinite(y)) IS NOT TRUE THEN 'bad_number' END AS reason
    FROM point_lines
)"""

LINE_COUNT_COLUMNS = """
    count(*) AS n_lines,
    count(*) FILTER (reason IN ('empty', 'leading_comma', 'trailing_comma')) AS n_incomplete,
    count(*) FILTER (reason IS NULL) AS n_points,
    count(*) FILTER (reason IN ('one_field', 'bad_number')) AS n_malformed"""

# Three alternative definitions of the `points` CTE.
LINE_POINTS_CTE = f"{LINES_CTE}, points AS (SELECT * FROM lines WHERE reason IS NULL)"
TYPED_POINTS_CTE = (
    "points AS (SELECT * FROM typed_points WHERE isfinite(x) AND isfinite(y))"
)
DISTINCT_POINTS_CTE = TYPED_POINTS_CTE.replace("SELECT", "SELECT DISTINCT")


def scale_sql(value: str, low: str, high: str) -> str:
    return f"CASE WHEN {low} = {high} THEN 0.5 ELSE ({value} - {low}) / ({high} - {low}) END"


def scale_over_window_sql(value: str, window: str = "") -> str:
    """Build SQL that min-max scales `value` over `window`, or over all rows by default."""
    return scale_sql(
        value, f"min({value}) OVER ({window})", f"max({value}) OVER ({window})"
    )


def stddev_pop_sql(value: str = "distance", over: str = "") -> str:
    """Build SQL for the population standard deviation, treating floating-point noise as zero."""
    stddev = f"stddev_pop({value}) {over}"
    return f"CASE WHEN {stddev} > 1e-9 * avg({value}) {over} THEN {stddev} ELSE 0 END"


CENTERS_CTE = """
centers AS (
    SELECT model_bounds.*, cluster_id, x_scaled AS x_center_scaled, y_scaled AS y_center_scaled,
        x_scaled * (x_max - x_min) + x_min AS x_center,
        y_scaled * (y_max - y_min) + y_min AS y_center
    FROM model_centers JOIN model_bounds USING (model_name)
)"""

DISTANCE_EXPR = (
    "sqrt((x - x_center) * (x - x_center) + (y - y_center) * (y - y_center))"
)


def build_scored_cte(*model_names: str) -> str:
    """Build the `scored` CTE, which scores `points` with each named model (all models by default)."""
    model_filter = (
        f"WHERE model_name IN ({', '.join(map(repr, model_names))})"
        if model_names
        else ""
    )
    return f"""{CENTERS_CTE},
models AS (
    SELECT model_name, x_min, x_max, y_min, y_max,
        list(cluster_id ORDER BY cluster_id) AS ids,
        list(struct_pack(a := x_center_scaled, b := y_center_scaled) ORDER BY cluster_id) AS places
    FROM centers {model_filter} GROUP BY ALL
),
positioned AS (
    SELECT points.*, model_name, ids, places,
        {scale_sql("x", "x_min", "x_max")} AS x_scaled, {scale_sql("y", "y_min", "y_max")} AS y_scaled
    FROM points, models
),
compared AS (
    SELECT * EXCLUDE (places),
        [(x_scaled - c.a) * (x_scaled - c.a) + (y_scaled - c.b) * (y_scaled - c.b) FOR c IN places]
            AS squares
    FROM positioned
),
assigned AS (
    SELECT * EXCLUDE (ids, squares), list_min(squares) AS squared_error,
        ids[list_position(squares, list_min(squares))] AS cluster_id
    FROM compared
),
scored AS (
    SELECT *, {DISTANCE_EXPR} AS distance FROM assigned JOIN centers USING (model_name, cluster_id)
)"""


# The `scored` CTE for the precomputed cluster assignments in `clustered_points`.
DELIVERED_CTE = f"""{CENTERS_CTE},
scored AS (
    SELECT *, x_scaled * (x_max - x_min) + x_min AS x, y_scaled * (y_max - y_min) + y_min AS y,
        {DISTANCE_EXPR} AS distance
    FROM clustered_points JOIN centers USING (model_name, cluster_id)
    WHERE isfinite(x_scaled) AND isfinite(y_scaled)
)"""

FLAGGED_CTE = f"""
measured AS (
    SELECT *, count(*) OVER cluster AS n_points, avg(distance) OVER cluster AS mean_distance,
        {stddev_pop_sql(over="OVER cluster")} AS std_distance
    FROM scored WINDOW cluster AS (PARTITION BY model_name, cluster_id)
),
flagged AS (
    SELECT *, (distance - mean_distance) / nullif(std_distance, 0) AS z_score,
        coalesce(z_score > 3.5, false) AS is_outlier
    FROM measured
)"""

THRESHOLD_COLUMNS = f"""
    avg(distance) AS mean_distance, {stddev_pop_sql()} AS std_distance,
    mean_distance + 3.5 * std_distance AS threshold"""

SCORED_TYPED_POINTS_CTE = f"{TYPED_POINTS_CTE}, {build_scored_cte('current')}"
SCORED_DISTINCT_POINTS_CTE = f"{DISTINCT_POINTS_CTE}, {build_scored_cte('current')}"
SCORED_LINE_POINTS_CTE = f"{LINE_POINTS_CTE}, {build_scored_cte('current')}"
