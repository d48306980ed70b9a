"""Tests for per-column preprocessing of wide tables before model fitting, using synthetic data."""

import numpy as np
from lendlens.operators.core import quantiles
from lendlens.runtime import create_small_df

MIXED_TYPES_CSV = """id,amount,word,when,blank,mixed,huge,bad
1, 2.5,nAn,2024-01-02 03:04,NULL,7,1,0
1,2.5 ,,2024-01-02 03:04,n/A,7,1,0
2,Na,nano,,,2024-01-02 03:04,1e999,1
3,-1e3,7,2024-01-02T03:04:05Z, ,8,2,1
"""


def test_medians_are_exact_without_a_sketch(spark, monkeypatch):
    wide, tied = np.random.default_rng(4).normal(size=(2, 400))
    edge_cases = [None, np.inf, np.nan, -np.inf, -1e-300, -0.0, 3.0, -7.0] * 50
    rows = zip(
        wide * 1e200,
        tied.round().astype(int),
        edge_cases,
        [None] * 400,
        [-4.0] + [None] * 399,
    )
    df = create_small_df(
        spark, rows, "wide double, tied int, odd double, none double, one double"
    ).repartition(3)
    expected = {
        name: median
        for name, (median,) in quantiles.exact_quantiles(df, df.columns, [0.5]).items()
    }
    monkeypatch.setattr(quantiles, "_sketch", None)
    assert (
        quantiles.exact_medians(df, df.columns) == expected and "none" not in expected
    )
    assert quantiles.exact_medians(df.limit(0), df.columns) == {}
