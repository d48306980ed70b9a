from collections import Counter

import numpy as np
import pytest

from lendlens.llm.cliques import NO_CLIQUE, find_clique_centres, assign_cliques
from lendlens.llm.embedding_duplicates import partition_cells, find_embedding_duplicates
from lendlens.llm.subspaces import Subspaces, encode_unit_vectors, find_candidate_leaves
from lendlens.operators.core import joins
from tests.llm.embeddings import (
    embeddings,
    is_valid_vector,
    numbered,
    make_invalid_vectors,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_duplicate_groups(rows):
    valid = {
        i: np.array(row[1])
        for i, row in enumerate(rows)
        if is_valid_vector(row[1]) and any(row[1])
    }
    valid = {
        i: normalize_vectors(vector / np.abs(vector).max())
        for i, vector in valid.items()
    }
    adjacency = np.eye(len(rows), dtype=bool)
    for i, vector in valid.items():
        adjacency[
            i,
            [
                j
                for j, other in valid.items()
                if len(other) == len(vector) and vector @ other >= 0.95
            ],
        ] = 1
    reachable = adjacency
    for _ in range(len(rows).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    ids = np.array([vec_id for vec_id, *_ in rows], object)
    min_ids = [
        min(set(ids[component]) - {None}, default=None) for component in reachable
    ]
    nodes = zip(ids, adjacency.sum(axis=1) - 1, min_ids)
    return Counter(
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, degree, min_id in nodes
    )


@pytest.mark.parametrize(
    "dims, block_dims, cuts",
    [(64, 8, 0), (64, 8, 5), (21, 4, 9), (3, 8, 4), (200, 16, 2)],
)
def test_every_similar_pair_is_a_candidate_in_exactly_one_cell(dims, block_dims, cuts):
    rng = np.random.default_rng(dims)
    # Axis-aligned vectors are the worst case for the rotation to spread across dimensions.
    base = np.vstack([normalize_vectors(rng.normal(size=(300, dims))), np.eye(dims)])
    vectors = np.vstack([base, rotate_to_cosine(base, 0.95 + 1e-12, rng)])
    spaces = Subspaces(dims, 0.95, block_dims, cuts)
    codes = encode_unit_vectors(vectors, seed=1)
    pairs = Counter()
    no_cliques = np.full(len(codes), NO_CLIQUE)
    for block in range(spaces.blocks):
        rows, cells = spaces.cells(codes, block)
        for cell in np.unique(cells):
            for left, right, mask in spaces.candidates(
                codes, no_cliques, rows[cells == cell], None, block, cell
            ):
                pairs.update(
                    frozenset((left[i], right[j])) for i, j in np.argwhere(mask)
                )
    cosines = np.triu(vectors @ vectors.T, 1)
    assert set(pairs.values()) == {1}
    assert (
        {*map(frozenset, np.argwhere(cosines >= 0.95))}
        <= {*pairs}
        <= {*map(frozenset, np.argwhere(cosines > 0.93))}
    )


def test_cells_separate_most_unrelated_vectors():
    codes = encode_unit_vectors(
        normalize_vectors(np.random.default_rng(5).normal(size=(4_000, 64))), seed=1
    )
    sizes = np.unique_counts(
        Subspaces(64, 0.95, 8, cuts=16).cells(codes, block=0)[1]
    ).counts
    assert sizes @ (sizes - 1) < 0.25 * 4_000**2 and sizes.max() < 40


def count_compared_pairs(vectors, cliques):
    leaves = find_candidate_leaves(
        encode_unit_vectors(vectors, seed=1)[:, :8],
        cliques,
        np.arange(len(vectors)),
        None,
        budget=990,
    )
    return sum(len(left) * len(right) for left, right in leaves)


def test_fraction_of_unrelated_pairs_compared_shrinks_with_input_size():
    vectors = normalize_vectors(np.random.default_rng(7).normal(size=(64_000, 64)))
    small, large = (
        count_compared_pairs(vectors[:n], np.full(n, NO_CLIQUE)) / (n * n / 2)
        for n in (8_000, 64_000)
    )
    assert large < 0.5 * small and large < 0.15


@pytest.mark.parametrize("size", [5_000, 80_000])
def test_dense_cluster_comparisons_scale_linearly_within_a_task(size):
    rng = np.random.default_rng(8)
    background = normalize_vectors(rng.normal(size=(200, 64)))
    vectors = np.vstack(
        [rotate_to_cosine(np.tile(background[0], (size, 1)), 0.995, rng), background]
    )
    cliques = assign_cliques(vectors, find_clique_centres(vectors[-1_000:], 0.95), 0.95)
    assert cliques.tolist() == [0] * (size + 1) + [NO_CLIQUE] * 199
    assert count_compared_pairs(vectors, cliques) < 200 * size


def test_dense_cluster_is_replicated_once_regardless_of_tile_count(spark):
    cells_df = spark.range(10_050).selectExpr(
        "64 AS dims", "0 AS block", "0 AS cell", "if(id < 50, -1, 0) AS clique"
    )
    layout = {
        row.clique: (row.first, row.own, row.parts - row.skip)
        for row in partition_cells(cells_df, 100).collect()
    }
    assert layout == {NO_CLIQUE: (0, 1, 101), 0: (1, 100, 1)}


@pytest.fixture(scope="module")
def rows():
    """Return pairs around the threshold, a long chain, loose and dense clusters, exact duplicates and edge cases."""
    rng = np.random.default_rng(6)
    base = normalize_vectors(rng.normal(size=(120, 24)))
    chain = [base[0]]
    for _ in range(25):
        chain.append(rotate_to_cosine(chain[-1], 0.951, rng))
    similar = [
        rotate_to_cosine(base[1:30], 0.95 + 1e-9, rng) * 7,
        rotate_to_cosine(base[30:60], 0.95 - 1e-9, rng),
        base[60:62] * 1e200,
    ]
    cluster = rotate_to_cosine(np.tile(base[70], (90, 1)), 0.975, rng)
    centres = np.repeat(
        [base[80], rotate_to_cosine(base[80], 0.93, rng), base[81]],
        [130, 50, 12],
        axis=0,
    )
    similar += [
        rotate_to_cosine(centres, 0.995, rng),
        rotate_to_cosine(centres[::9], 0.96, rng),
    ]
    vectors = np.vstack(
        [
            base,
            chain[1:],
            *similar,
            cluster,
            np.tile(cluster[0], (160, 1)),
            base[62:64] * 1e-200,
        ]
    ).tolist()
    vectors += [*make_invalid_vectors(24), [], [0.0] * 24] * 2 + [
        [1.0, 0.0],
        [2.0, 0.1],
        [1.0, -0.0],
        [-1.0],
        [1.0] * 300,
    ]
    rows = list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            vectors,
            rng.choice([1, None], len(vectors)),
        )
    )
    return rows + [
        rows[100],
        (None, vectors[101], 1),
        (None, None, 1),
        (-5, [1.0] * 299 + [2.0], 1),
    ]


def test_duplicate_groups_match_all_pairs_comparison(spark, rows):
    result_df = find_embedding_duplicates(embeddings(spark, rows))
    assert Counter(map(tuple, result_df.collect())) == reference_duplicate_groups(rows)


def test_results_unchanged_with_small_tiles_and_shuffle_joins(spark, rows, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    result_df = find_embedding_duplicates(
        embeddings(spark, rows), block_dims=6, tile_rows=70, seed=9
    )
    assert Counter(map(tuple, result_df.collect())) == reference_duplicate_groups(rows)


@pytest.mark.parametrize("vectors", [[], [None, [0.0]]])
def test_empty_input_and_null_or_zero_vectors_have_no_duplicates(spark, vectors):
    result_df = find_embedding_duplicates(embeddings(spark, numbered(vectors)))
    assert sorted(map(tuple, result_df.collect())) == [
        (i, 0, i, True) for i in range(len(vectors))
    ]
