"""Test rank correlations against brute-force pairwise counts."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendlens.operators.explore.ranks import count_concordance, rank_correlations


def count_concordant_discordant_pairs(x, y):
    signs = np.sign(np.subtract.outer(x, x)) * np.sign(np.subtract.outer(y, y))
    return int((signs > 0).sum()) // 2, int((signs < 0).sum()) // 2


@given(st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 40)), max_size=60))
def test_concordance_counts_match_brute_force(points):
    x, y = np.array(points, float).reshape(-1, 2).T
    assert count_concordance(x, y) == count_concordant_discordant_pairs(x, y)


@pytest.mark.parametrize("stripe_rows", [30, 10_000])
def test_correlations_are_independent_of_stripe_size_with_ties_and_missing_values(
    spark, stripe_rows
):
    rng = np.random.default_rng(1)
    base = rng.normal(size=700)
    df = pd.DataFrame(
        {
            "smooth": np.exp(9 * base),
            "row": np.where(
                rng.random(700) < 0.2, np.nan, np.round(rng.normal(size=700) - base, 1)
            ),
            "hot": np.where(
                rng.random(700) < 0.4,
                rng.choice([0.0, -0.0], 700),
                base + rng.normal(size=700),
            ),
            "few": (base > 0) + rng.integers(2, size=700),
            "constant": 1.0,
            "lonely": np.where(np.arange(700) == 3, 1.0, np.nan),
        }
    )
    result = rank_correlations(
        spark.createDataFrame(df), list(df), stripe_rows
    ).collect()
    assert len(result) == 15
    for row in result:
        pair = df[[row.column_a, row.column_b]].dropna()
        concordant, discordant = count_concordant_discordant_pairs(*pair.to_numpy().T)
        assert (row.n, row.concordant, row.discordant) == (
            len(pair),
            concordant,
            discordant,
        )
        assert row.kendall_tau_a == (
            pytest.approx((concordant - discordant) / row.n / (row.n - 1) * 2)
            if row.n > 1
            else None
        )
        assert row.spearman == (
            pytest.approx(pair.rank().corr().iloc[0, 1])
            if pair.nunique().min() > 1
            else None
        )


def test_correlations_match_hand_computed_example(spark):
    df = spark.createDataFrame(
        [(1, 10), (2, 30), (2, 20), (3, 20), (4, 5)], "x int, y int"
    )
    [row] = rank_correlations(df, ["x", "y"]).collect()
    assert (row.concordant, row.discordant, row.kendall_tau_a) == (3, 5, -0.2)
    assert row.spearman == pytest.approx(-2.75 / 9.5)
