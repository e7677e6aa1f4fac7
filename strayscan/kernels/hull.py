"""Convex hull of a block of 2-D points, with exact orientation tests."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

import numpy as np

Point = tuple[float, float]

# A cross product smaller than this fraction of its two terms may have the wrong sign.
_ORIENTATION_TOLERANCE = 1e-14
_ANGLES = np.linspace(0, 2 * np.pi, 16, endpoint=False)


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the hull vertices counterclockwise, starting from the lowest x, then y.

    Uses the monotone chain algorithm (Andrew, 1979).
    """
    vertices = sorted(set(zip(*_drop_interior_points(points).tolist())))
    if len(vertices) > 2:
        vertices = (
            _build_half_hull(vertices)[:-1] + _build_half_hull(reversed(vertices))[:-1]
        )
    return np.array(vertices).T


def _drop_interior_points(points: np.ndarray) -> np.ndarray:
    """Drop points well inside the polygon of the extreme points (Akl and Toussaint, 1978)."""
    x, y = points
    extremes = [
        (x * cos + y * sin).argmax()
        for cos, sin in zip(np.cos(_ANGLES), np.sin(_ANGLES))
    ]
    edges = [(a, b) for a, b in zip(extremes, extremes[1:] + extremes[:1]) if a != b]
    is_interior = np.full(len(x), len(edges) > 2)
    for a, b in edges:
        left = (x[b] - x[a]) * (y - y[a])
        right = (y[b] - y[a]) * (x - x[a])
        is_interior &= left - right > _ORIENTATION_TOLERANCE * np.abs(left + right)
    return points[:, ~is_interior]


def _build_half_hull(sorted_points: Iterable[Point]) -> list[Point]:
    vertices: list[Point] = []
    for point in sorted_points:
        while len(vertices) > 1 and not _turns_left(vertices[-2], vertices[-1], point):
            vertices.pop()
        vertices.append(point)
    return vertices


def _turns_left(a: Point, b: Point, c: Point) -> bool:
    left = (b[0] - a[0]) * (c[1] - a[1])
    right = (b[1] - a[1]) * (c[0] - a[0])
    if abs(left - right) > _ORIENTATION_TOLERANCE * abs(left + right):
        return left > right
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)
