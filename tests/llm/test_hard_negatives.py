import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from lendlens.llm.hard_negatives import mine_hard_negatives
from lendlens.llm.vertical_scan import ColumnBlock
from tests.llm.embeddings import (
    embeddings,
    is_valid_vector,
    make_invalid_vectors,
    steps,
)


def reference_hard_negatives(rows, every):
    valid = [
        (i, steps(vec, 256), label)
        for i, vec, label in rows
        if None not in (i, label) and is_valid_vector(vec)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid if row[0] % every == 0
    ):
        candidates = [
            row for row in valid if row[0] != anchor_id and len(row[1]) == len(anchor)
        ]
        ranking = sorted(
            (-sum(a * x for a, x in zip(anchor, vec)), i, label == anchor_label)
            for i, vec, label in candidates
        )
        positives, negatives = (
            [(-negated, i) for negated, i, same_label in ranking if same_label == flag]
            for flag in (True, False)
        )
        for pos_rank, (pos_score, pos_id) in enumerate(positives[:5], start=1):
            hard = [
                (score, i)
                for score, i in negatives
                if 80 * pos_score <= 100 * score <= 100 * pos_score
            ][:5]
            triplets += [
                (anchor_id, pos_id, rank, i, pos_score, score, pos_rank)
                for rank, (score, i) in enumerate(hard, start=1)
            ]
    return sorted(triplets)


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(2, 40), st.integers(0, 27)),
        elements=st.integers(-3, 3),
    ),
    arrays(np.int64, (3, 2), elements=st.integers(-40, 40)),
    st.integers(1, 4),
)
def test_vertical_scan_matches_brute_force(vectors, windows, k):
    query = vectors[0]
    rows = vectors[1:]
    eligible = np.arange(len(vectors) - 1) % 5 > 0
    windows, ranking = np.vstack([windows, [-np.inf, np.inf]]), sorted(
        zip(-rows @ query, range(len(rows)))
    )
    expected = [
        hit
        for i, (lower, upper) in enumerate(windows)
        for hit in [
            (i, row, -negated)
            for negated, row in ranking
            if eligible[row] and lower <= -negated <= upper
        ][:k]
    ]
    assert (
        list(
            zip(
                *ColumnBlock.of(rows, query).best_within(query, eligible, windows, k)[
                    :3
                ]
            )
        )
        == expected
    )


def test_skewed_query_prunes_most_reads():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 100, (5_000, 64))
    query = rng.permutation((1_000 * 0.6 ** np.arange(64)).astype(int))
    hits = ColumnBlock.of(rows, query).best_within(
        query, np.ones(5_000, bool), np.array([[-np.inf, np.inf]]), 5
    )
    assert (
        hits.score.tolist() == sorted(rows @ query)[:-6:-1]
        and hits.read < 0.15 * rows.size
    )


@pytest.mark.parametrize("block_values", [1_200, 2**22])
def test_hard_negatives_match_reference_for_any_block_size(spark, block_values):
    rng = np.random.default_rng(4)
    vectors = (rng.integers(-4, 5, (240, 19)) / 64).tolist()
    vectors += (
        [vectors[0]] * 120
        + make_invalid_vectors(19) * 4
        + [[], [0.0] * 19] * 12
        + rng.random((12, 300)).tolist()
    )
    labels = rng.choice([0, 0, 1, 2, None], len(vectors)).tolist()
    rows = list(zip(range(-20, len(vectors)), vectors, labels))
    rows += [
        rows[20],
        rows[21],
        (None, vectors[0], 1),
        (5_000, vectors[3], 9),
        (6_000, [1.0], 1),
        (6_001, [-1.0], 1),
    ]
    rows += [(6_002, [-1.0], 2)]
    result_df = mine_hard_negatives(
        embeddings(spark, rows), F.col("vec_id") % 10 == 0, block_values=block_values
    )
    expected = reference_hard_negatives(rows, every=10)
    assert sorted(map(tuple, result_df.collect())) == expected and len(expected) > 500


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79}
    rows = [(0, [1 / 256], 0)] + [
        (vec_id, [score / 256], int(vec_id > 1)) for vec_id, score in scores.items()
    ]
    result_df = mine_hard_negatives(embeddings(spark, rows), F.col("vec_id") == 0)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 3, 100, 100, 1),
        (0, 1, 2, 4, 100, 80, 1),
    ]


@pytest.mark.parametrize("size", [2**11, 2**13, 2**29])
def test_scores_are_exact_for_large_magnitude_vectors(spark, size):
    noise = np.random.default_rng(5).integers(-3, 4, (60, 11)) / 256
    rows = [
        (vec_id, [(size + 1) / 256, *values], vec_id % 3)
        for vec_id, values in enumerate(noise.tolist())
    ]
    result_df = mine_hard_negatives(embeddings(spark, rows), F.col("vec_id") % 10 == 0)
    assert (
        sorted(map(tuple, result_df.collect()))
        == reference_hard_negatives(rows, every=10)
        != []
    )


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(embeddings(spark, []), F.lit(True)).collect() == []
