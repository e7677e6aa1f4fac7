"""Builders for small test datasets. All rows, including the corrupt ones, are synthetic."""

from datetime import datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from strayscan.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

START = datetime(2024, 3, 7)
ELLIPSE_CENTERS = np.array([[0, 0], [1000, 0], [0, 100], [1000, 100], [500, 50]])
STUCK_SENSOR_POINT = (510.5, 52.25)
BAD_LINES = [
    "",
    ",3",
    "4,",
    ",",
    "8,9,",
    "10",
    " ",
    "x,y",
    "1,,2",
    "4, ",
    '"1","2"',
    "NaN,1",
]


def write_rows(path, name, rows):
    """Write tuples as one Parquet file with the schema of the table `name`."""
    fields = [field.split(" ") for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def generate_ellipse_points(rng, n, centers=ELLIPSE_CENTERS, radii=(120, 12)):
    """Sample points uniformly from ellipses around the given centers."""
    angle = rng.uniform(0, 2 * np.pi, n)
    radius = np.sqrt(rng.random(n))
    offsets = np.column_stack([np.cos(angle), np.sin(angle)]) * radius[:, None] * radii
    return (np.asarray(centers)[np.arange(n) % len(centers)] + offsets).round(3)


def generate_point_cloud(rng, n):
    """Generate five elliptical clusters plus noise, with a third of all points from a stuck sensor."""
    points = generate_ellipse_points(rng, n)
    draws = rng.random(n)
    points[draws < 0.025] = rng.uniform((-300, -30), (1300, 130), (n, 2)).round(3)[
        draws < 0.025
    ]
    points[draws > 2 / 3] = STUCK_SENSOR_POINT
    return points


def is_noise_point(points):
    return (
        np.linalg.norm((points[:, None] - ELLIPSE_CENTERS) / (120, 12), axis=2) > 1.01
    ).all(axis=1)


def make_grids_with_outliers():
    """Return the points of five 7 x 7 grids in round-robin order, and one outlier per grid."""
    centers = [(0, 0), (100, 0), (0, 100), (100, 100), (50, 50)]
    offsets = range(-3, 4)
    grids = [(x + dx, y + dy) for dx in offsets for dy in offsets for x, y in centers]
    return grids, [(x + 12, y) for x, y in centers]


def _random_source_id(rng):
    return [1, 1, 1, 2, 3, 4, 5, 6, None][rng.integers(9)]


def _random_timestamp(rng):
    return START + timedelta(minutes=30 * int(rng.integers(14 * 48)))


def _models(rng):
    bounds, centers = [], []
    k_by_model = {
        "current": 20,
        "previous": 20,
        "trial": 20,
        "medium": 13,
        "coarse": 5,
        "flat": 3,
    }
    for shift, (name, k) in enumerate(k_by_model.items()):
        low = np.array([-150.0 - shift, -15.0])
        high = np.array([1150.0, 115.0 + shift])
        scaled_centers = (generate_ellipse_points(rng, k, radii=(80, 8)) - low) / (
            high - low
        )
        if name == "flat":
            low[1] = high[1] = 50.0
            scaled_centers[:, 1] = 0.5
        if name == "current":
            scaled_centers = np.vstack(
                [scaled_centers, scaled_centers[3], [9.0, 9.0], [0.5, 1.05]]
            )
        bounds.append((name, low[0], high[0], low[1], high[1]))
        centers += [
            (name, cluster_id, x, y)
            for cluster_id, (x, y) in enumerate(scaled_centers.tolist())
        ]
    return {"model_bounds": bounds, "model_centers": centers[::-1]}


def _generate_point_lines(rng):
    texts = [f"{x},{y}" for x, y in generate_point_cloud(rng, 3000).tolist()]
    texts += [
        "0,-0",
        "-0.0,0e5",
        " 0 ,\t0.",
        "+1E1,.5,note",
        "5,6, ",
        "3d,4F",
        "",
        "7,",
        None,
    ]
    rng.shuffle(texts)
    lines = [(f"file-{i % 9}", i // 9 + 1, text) for i, text in enumerate(texts)]
    lines += [("file-0", 1000 + i, text) for i, text in enumerate(BAD_LINES)]
    lines += [
        ("FILE-1", 1, "x,y"),
        ("FILE-1", 1, "1,2"),
        ("blank", 1, None),
        *lines[:40],
    ]
    rows = [
        (
            line_id,
            _random_source_id(rng),
            file_name,
            line_no,
            _random_timestamp(rng) if line_id % 50 else None,
            text,
        )
        for line_id, (file_name, line_no, text) in enumerate(lines)
    ]
    return [*rows[::-1], (-1, 7, "single", 1, START, "3,4")]


def _generate_typed_points(rng):
    rows = []
    coordinates = generate_point_cloud(rng, 3000).tolist() + [
        (None, 1.0),
        (nan, 2.0),
        (9e9, inf),
        (-inf, None),
    ]
    for point_id, (x, y) in enumerate(coordinates):
        event_time = _random_timestamp(rng)
        arrival_time = event_time + timedelta(
            hours=[0, 0, 0, 1, -2, 24, 25][rng.integers(7)]
        )
        rows.append(
            (
                point_id,
                _random_source_id(rng),
                event_time if point_id % 40 else None,
                arrival_time,
                x,
                y,
            )
        )
    return rows + rows[::17] + rows[::51] + [(-5, 99, START, START, None, None)]


def _generate_clustered_points(rng, centers):
    rows = [
        (name, cluster_id, *(rng.standard_t(3, 2) * 0.02 + (x, y)).tolist())
        for name, cluster_id, x, y in centers
        for _ in range([0, 1, 4, 5, 13, 14, 60, 121][cluster_id % 8])
    ]
    rows += [("current", 0, 0.3, 0.7)] * 1000 + [("current", 8, 0.1, 0.1)] * 30
    rows += [
        ("current", 8, 0.9, 0.9),
        ("Current", 1, 0.1, 0.1),
        ("current ", 1, 0.1, 0.1),
    ]
    rows += [(None, 1, 0.1, 0.1), ("flat", None, 0.1, 0.1), ("flat", 77, 0.1, 0.1)]
    rows += [("coarse", 1, nan, 0.1), ("coarse", 1, 0.1, None), (None, None, inf, 0.1)]
    rows_with_ids = [(member_id, *row) for member_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::97]


def _generate_vectors(rng, n, n_dims):
    """Generate vectors around five centers with uneven scales and one constant dimension, plus invalid vectors."""
    values = rng.normal(size=(5, n_dims))[np.arange(n) % 5] * 4 + rng.normal(
        size=(n, n_dims)
    )
    values[::150] *= 3
    values *= rng.uniform(0.1, 50, n_dims)
    values[:, 2] = 7
    valid = values.tolist()
    padding = [1.0] * (n_dims - 1)
    invalid = [
        None,
        [],
        padding,
        [*padding, 9e9, 9e9],
        [None, *padding],
        [nan, *padding],
        [*padding, -inf],
    ]
    return valid + valid[:10] + invalid


def _generate_fixes(rng):
    rows = []
    for fix_id, (x, y) in enumerate(generate_point_cloud(rng, 200).tolist()):
        is_withdrawn = fix_id % 5 == 0
        point_id = int(rng.integers(2940, 3040))
        position = (
            (None, None) if fix_id % 10 == 0 else (nan if fix_id % 13 == 0 else x, y)
        )
        rows.append(
            (
                fix_id,
                point_id,
                START + timedelta(days=fix_id % 3),
                is_withdrawn,
                *position,
            )
        )
    return rows + rows[::9]


def _generate_reviews(rng, typed_points):
    is_noise = is_noise_point(np.array([row[4:] for row in typed_points[:3000]]))
    reviews = [
        (i, 1, bool(is_noise[i])) for i in range(3000) if is_noise[i] or i % 7 == 0
    ]
    reviews += [
        (point_id, int(rng.integers(3)), not label)
        for point_id, _, label in reviews[::60]
    ]
    reviews += [(point_id, 5, None) for point_id, _, _ in reviews[::11]] + [
        (3001, 1, True),
        (9999, 1, True),
    ]
    return [
        (review_id, point_id, START + timedelta(days=day), label)
        for review_id, (point_id, day, label) in enumerate(reviews)
    ]


def make_edge_case_tables():
    rng = np.random.default_rng(7)
    models = _models(rng)
    typed_points = _generate_typed_points(rng)
    events = [(i // 2, i % 30, "view", float(rng.exponential(20))) for i in range(900)]
    line_items = [
        (i // 3, 1, float(i % 7), i % 5 * 1e3, 0.0, float(i % 2)) for i in range(70)
    ]
    return {
        **models,
        "point_lines": _generate_point_lines(rng),
        "typed_points": typed_points,
        "clustered_points": _generate_clustered_points(rng, models["model_centers"]),
        "wide_points": list(enumerate(_generate_vectors(rng, 4000, 8))),
        "point_fixes": _generate_fixes(rng),
        "point_reviews": _generate_reviews(rng, typed_points),
        "source_settings": [
            (1, 20, 2.0, True, True),
            (2, 1, nan, None, None),
            (3, None, 4.5, False, True),
            (4, 3, 4.0, True, False),
            (5, 500, None, True, True),
            (42, 5, 3.0, True, True),
        ],
        "events": events
        + [(1, None, "view", 1.0), (2, 3, None, 2.0), (3, 4, "view", nan)],
        "embeddings": [
            (i, vector, i % 5 if i % 101 else None)
            for i, vector in enumerate(_generate_vectors(rng, 400, 64))
        ],
        "lineitem": line_items
        + [(1, None, 1.0, 1.0, 0.0, 1.0), (2, 1, 99.0, None, 5.0, 1.0)],
    }


def make_tables_without_valid_points():
    return {
        **dict.fromkeys(SCHEMAS, []),
        **_models(np.random.default_rng(7)),
        "point_lines": [
            (i, 1, "bad", i, START, text) for i, text in enumerate(BAD_LINES)
        ],
        "typed_points": [
            (1, 1, START, START, nan, 1.0),
            (2, None, None, START, 1.0, None),
        ],
        "wide_points": [(1, None), (2, [1.0])],
    }
