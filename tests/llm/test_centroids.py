import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lendlens.llm.centroids import fit_centroids, find_nearest_centroids
from lendlens.llm.queries import embedding_clusters
from tests.llm.embeddings import (
    embeddings,
    is_valid_vector,
    numbered,
    make_invalid_vectors,
    steps,
)


def reference_kmeans(rows, dims, k, rounds):
    """Run Lloyd's algorithm on Python integers, computing the distance to every centroid."""
    points = [
        (vec_id, steps(vector, 64))
        for vec_id, vector, _ in rows
        if is_valid_vector(vector) and len(vector) == dims
    ]
    shuffled = sorted(
        points,
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
        ),
    )
    centroids = [point for _, point in shuffled[:k]]

    def find_nearest(point):
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        assignments = [find_nearest(point)[1] for _, point in points]
        for i in set(assignments):
            members = [
                point
                for (_, point), cluster in zip(points, assignments)
                if cluster == i
            ]
            centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    return centroids, [(vec_id, *find_nearest(point)[::-1]) for vec_id, point in points]


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(13, 30), st.integers(1, 5)),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 12),
    st.sampled_from([0, 10**7, 4 * 10**8]),
)
def test_nearest_centroids_match_brute_force_including_ties(points, k, offset):
    rows = points[k:] + offset
    centroids = points[:k] + offset
    distances = ((rows[:, None] - centroids) ** 2).sum(axis=2)
    result = find_nearest_centroids(rows, centroids)
    assert result.cluster.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == distances.min(axis=1).tolist()


@pytest.mark.parametrize(
    "direction", [np.ones(16), np.tile([1, -1], 8)], ids=["means", "deviations"]
)
def test_each_bound_prunes_most_distance_computations(direction):
    rng = np.random.default_rng(1)
    centroids = (100 * rng.permutation(64)[:, None] * direction).astype(np.int64)
    rows = rng.choice(centroids, 1_000) + rng.integers(-9, 10, (1_000, 16))
    assert find_nearest_centroids(rows, centroids).measured < 0.1 * 64 * 1_000


def test_clusters_match_reference_with_edge_cases_and_skew(spark, store):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(200, 6)) + rng.integers(-2, 3, (200, 1))).tolist()
    rows = numbered(
        [
            *vectors,
            *[vectors[0]] * 100,
            *make_invalid_vectors(6),
            [],
            [1.0] * 5,
            [1.0] * 50_000,
            [0.0] * 6,
        ]
    )
    rows += [rows[5], (None, vectors[7], 3)]
    expected_centroids, expected = reference_kmeans(rows, dims=6, k=9, rounds=3)
    assert len({tuple(centroid) for centroid in reference_kmeans(rows, 6, 9, 0)[0]}) < 9

    store.save_model(
        "centroids", fit_centroids(embeddings(spark, rows), dims=6, k=9, rounds=3)
    )
    model = store.load_model("centroids")
    assert model.components == expected_centroids
    assert Counter(
        map(tuple, model.assign(embeddings(spark, rows, 7)).collect())
    ) == Counter(expected)
    assert model.inertias == [
        sum(dist for _, cluster, dist in expected if cluster == i) for i in range(9)
    ]


def test_cluster_report_matches_reference(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    centroids, assignments = reference_kmeans(rows, dims=64, k=16, rounds=3)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    inertias = [
        sum(dist for _, cluster, dist in assignments if cluster == i) for i in range(16)
    ]
    expected = [
        (vec_id, i, dist, inertias[i], sum(inertias), digests[i])
        for vec_id, i, dist in assignments
    ]
    assert sorted(
        map(tuple, embedding_clusters(spark, sample_dir).collect())
    ) == sorted(expected)


def test_handles_fewer_vectors_than_k_and_empty_input(spark):
    two_vectors_df = embeddings(spark, numbered([[0.5, 0.0], [-0.01, 1.0]]))
    assert sorted(fit_centroids(two_vectors_df, dims=2, k=16, rounds=2).components) == [
        [-1, 64],
        [32, 0],
    ]
    empty_model = fit_centroids(embeddings(spark, []), dims=2, k=16, rounds=2)
    assert (
        empty_model.assign(two_vectors_df).collect()
        == empty_model.table(spark).collect()
        == []
    )


def test_extreme_outlier_is_clustered_without_precision_loss(spark):
    rows = numbered(
        [*np.random.default_rng(3).normal(size=(30, 2)).tolist(), [9e6 + 1 / 64, -5e6]]
    )
    model = fit_centroids(embeddings(spark, rows), dims=2, k=1, rounds=2)
    expected = reference_kmeans(rows, dims=2, k=1, rounds=2)[1]
    assert (
        sorted(map(tuple, model.assign(embeddings(spark, rows)).collect())) == expected
    )
    assert (
        model.inertias == [sum(distance for *_, distance in expected)]
        and model.inertias[0] > 2**53
    )


def test_vector_outside_exact_integer_range_raises_overflow(spark):
    with pytest.raises(OverflowError):
        fit_centroids(embeddings(spark, numbered([[1e30]])), dims=1, k=1, rounds=1)
