from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayscan.kernels.batches import iter_complete_groups
from strayscan.kernels.hull import convex_hull
from strayscan.kernels.kmeans import ClusterTotals, compute_block_totals, fit_block
from strayscan.kernels.nearest import CenterIndex
from tests.support import plain
from tests.support.compare import assert_good_clustering

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
# A small lattice makes ties, duplicates and collinear points common.
lattice_points = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=40
)


@pytest.mark.parametrize("n_axes", [1, 2, 3, 8])
@pytest.mark.parametrize("k", [1, 5, 200])
def test_index_matches_brute_force_for_near_and_far_points(n_axes, k):
    rng = np.random.default_rng(k)
    centers = rng.random((k, n_axes))
    centers[-1] = centers[0]
    multiscale_points = rng.normal(0.5, 1, (4000, n_axes)) * 10.0 ** rng.integers(
        -1, 12, (4000, 1)
    )
    midpoints = (centers + np.roll(centers, 1, axis=0)) / 2
    points = np.vstack(
        [rng.random((4000, n_axes)), multiscale_points, centers, midpoints]
    )
    assert (
        CenterIndex(centers).nearest(points.T) == plain.nearest(points, centers)
    ).all()


@hypothesis_settings
@given(
    lattice_points, st.sampled_from([1e-9, 0.1, 1.0, 1e7]), st.sampled_from([0.0, 1e6])
)
def test_index_tie_breaking_matches_brute_force(centers, scale, offset):
    centers = np.array(centers * 3) * scale + offset
    points = np.mgrid[-9:9:0.5, -9:9:0.5].reshape(2, -1) * scale + offset
    assert (
        CenterIndex(centers).nearest(points) == plain.nearest(points.T, centers)
    ).all()


def test_index_handles_cell_where_all_centers_are_candidates():
    angles = np.linspace(0, 2 * np.pi, 300, endpoint=False)
    ring = np.column_stack([np.cos(angles), np.sin(angles)])
    points = np.random.default_rng(0).normal(0, 0.02, (2000, 2))
    assert (CenterIndex(ring).nearest(points.T) == plain.nearest(points, ring)).all()


def test_cluster_totals_are_independent_of_partitioning():
    rng = np.random.default_rng(1)
    points = rng.random((2, 50_000))
    index = CenterIndex(rng.random((20, 2)))
    expected = ClusterTotals.read(compute_block_totals(points, index))
    blocks = np.array_split(rng.permutation(points, axis=1), 37, axis=1)
    merged = ClusterTotals.read(
        sum(compute_block_totals(block, index) for block in blocks)
    )
    assert (expected.counts == merged.counts).all() and (
        expected.sums == merged.sums
    ).all()


@hypothesis_settings
@given(lattice_points, st.integers(1, 50))
def test_block_fit_uses_its_centers_even_with_few_distinct_points(points, k):
    points = np.array(points, dtype=float)
    centers, labels = fit_block(
        points.T, np.ones(len(points)), k, seed=22, iterations=20
    )
    assert_good_clustering(points, labels, centers[labels], k)


@hypothesis_settings
@given(lattice_points, st.sampled_from([1.0, 0.1]))
def test_hull_is_strictly_convex_and_contains_all_points(points, scale):
    def cross_product(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def to_fractions(array):
        return [tuple(map(Fraction, point)) for point in array.T.tolist()]

    points = np.array(points).T * scale
    vertices, points = to_fractions(convex_hull(points)), to_fractions(points)
    edges = list(zip(vertices, vertices[1:] + vertices[:1]))
    assert vertices[0] == min(points) and max(points) in vertices
    assert len(set(vertices)) == len(vertices) and set(vertices) <= set(points)
    assert all(cross_product(a, b, point) >= 0 for a, b in edges for point in points)
    assert all(cross_product(*triple) > 0 for triple in combinations(vertices, 3))


@hypothesis_settings
@given(lattice_points, st.integers(1, 9))
def test_groups_are_not_split_at_batch_boundaries(keys, batch_size):
    rows = [
        {"a": a or None, "b": b % 2}
        for a, b in sorted(keys, key=lambda k: (k[0], k[1] % 2))
    ]
    schema = pa.schema({"a": pa.int64(), "b": pa.int64()})
    batches = pa.Table.from_pylist(rows, schema).to_batches(batch_size)
    actual = [
        table[group].to_pylist()
        for table, groups in iter_complete_groups(batches, "ab")
        for group in groups
    ]
    assert actual == [list(group) for _, group in groupby(rows)]
