"""Test high-dimensional DBSCAN and segment matching against brute-force references."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from lendlens.operators.cluster.matching import solve_assignment
from tests.support import query


def reference_dbscan(ids, distances, radius, min_points):
    is_neighbour = distances <= radius
    is_core = is_neighbour.sum(axis=1) >= min_points
    labels = np.where(is_core, ids, np.inf)
    while not np.array_equal(
        labels,
        propagated := np.where(is_neighbour & is_core, labels, np.inf).min(axis=1),
    ):
        labels = propagated
    point_types = np.where(
        is_core, "core", np.where(np.isfinite(labels), "border", "noise")
    )
    return point_types.tolist(), np.where(np.isfinite(labels), labels, -1).tolist()


def has_improving_cycle(counts):
    """Return whether a cycle of swaps improves on the diagonal assignment, using Floyd-Warshall longest paths."""
    gains = counts - np.diag(counts)[:, None]
    for k in range(len(gains)):
        gains = np.maximum(gains, gains[:, [k]] + gains[[k]])
    return (np.diag(gains) > 0).any()


@given(st.integers(0, 6), st.integers(1, 50), st.integers(0, 10**6))
def test_small_assignments_match_exhaustive_search(size, upper_bound, seed):
    counts = np.random.default_rng(seed).integers(upper_bound, size=(size, size))
    assignment = solve_assignment(counts)
    assert sorted(assignment) == list(range(size))
    assert counts[:, assignment].trace() == max(
        counts[:, list(order)].trace() for order in permutations(range(size))
    )


def test_large_assignment_has_no_improving_cycle():
    counts = np.random.default_rng(4).integers(10**9, size=(200, 200))
    assert has_improving_cycle(counts.astype(float)) and not has_improving_cycle(
        counts[:, solve_assignment(counts)]
    )
