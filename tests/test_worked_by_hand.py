"""Test queries on small tables against hand-calculated results.

Most use one cluster of 17 points: 16 at distance 1 and one at 18. The distances have mean 2 and
standard deviation 4, so the threshold is 16 and the outlier's z-score is exactly 4.
"""

from datetime import date, timedelta
from math import nan, sqrt

import pytest

from strayscan.plans import (
    monitoring,
)
from tests.support import tables

AROUND_ORIGIN = [(1.0, 0.0), (-1.0, 0.0), (0.0, 1.0), (0.0, -1.0)] * 4 + [(18.0, 0.0)]
# Points 17 and 18 lie at the second center of the model `current`.
POINTS = [*AROUND_ORIGIN, (64.0, 0.0), (64.0, 0.0)]
# Center x-coordinates per model, all at y = 0. Every model has bounds [0, 64] on x and [0, 2] on y.
CENTERS = {"current": [0, 64], "previous": [0, 32], "trial": [0, 48], "medium": [0, 64]}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    start = tables.START
    next_day = tables.START + timedelta(days=1)
    narrow_range_xs = [1, 2, 3, 4, 20]
    wide_range_xs = [1.1, 2.2, 3.3, 4.4, 1e18]
    assignments = [("current", 0, x / 64, 0.0) for x in narrow_range_xs]
    assignments += [("trial", 0, x / 64, 0.0) for x in wide_range_xs]
    assignments += [("current", 1, 1.0, 0.0)] * 14
    assignments += [("current", 7, 0.0, 0.0), ("current", 0, nan, 0.0)]
    assignments += [("medium", 0, 0.75, 0.0)]
    rows_by_table = {
        "model_bounds": [(name, 0.0, 64.0, 0.0, 2.0) for name in CENTERS],
        "model_centers": [
            (name, i, x / 64, 0.0)
            for name, xs in CENTERS.items()
            for i, x in enumerate(xs)
        ],
        "typed_points": [
            (i, 1 + i // 16, start if i < 16 else next_day, next_day, *point)
            for i, point in enumerate([*POINTS, (nan, 0.0)])
        ],
        "point_lines": [
            (i, 1, "f", i, start, f"{x},{y}") for i, (x, y) in enumerate(POINTS)
        ],
        "clustered_points": [
            (i, *assignment) for i, assignment in enumerate(assignments)
        ],
        "embeddings": [
            (i, [x] + [0.0] * 63, 1) for i, x in enumerate([0.0] * 16 + [17.0])
        ],
        "wide_points": [
            (i, [x] + [5.0] * 7) for i, x in enumerate([2.0, 4.0, 10.0, nan])
        ],
        "point_reviews": [
            (1, 16, start, False),
            (2, 16, next_day, True),
            (3, 0, start, True),
        ],
        "source_settings": [(1, 5, 9.0, True, True), (2, 5, 3.75, True, True)],
    }
    return tables.write_tables(tmp_path_factory.mktemp("by_hand"), rows_by_table)


def test_rolling_baseline_uses_seven_day_window_excluding_current_day(spark, tmp_path):
    # Distances of 1 and 3 have mean 2 and standard deviation 1, giving a threshold of 2 + 3.5.
    observations = [(0, 1.0), (0, 3.0)] * 7 + [
        (7, 5.25),
        (7, 6.0),
        (7, 30.0),
        (8, 31.0),
    ]
    rows_by_table = {
        "model_bounds": [("current", 0.0, 64.0, 0.0, 2.0)],
        "model_centers": [("current", 0, 0.0, 0.0)],
        "typed_points": [
            (i, 1, tables.START + timedelta(days=day), tables.START, x, 0.0)
            for i, (day, x) in enumerate(observations)
        ],
    }
    outliers_df = monitoring.rolling_baseline_outliers(
        spark, tables.write_tables(tmp_path, rows_by_table)
    )
    expected = [
        (15, 0, date(2024, 3, 14), 6, 14, 5.5),
        (16, 0, date(2024, 3, 14), 30, 14, 5.5),
    ]
    assert sorted(map(tuple, outliers_df.collect())) == [
        pytest.approx(row) for row in expected
    ]
