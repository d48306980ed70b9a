"""Compare random forests whose trees are distributed across tasks with MLlib's, on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from lendlens.operators.models import trees
from lendlens.operators.models.base import Examples, score_all
from lendlens.runtime import create_small_df
from tests.support import to_pandas


def test_forest_on_large_input_approximates_mllib_regardless_of_partitioning(
    spark, monkeypatch
):
    x, y, z, noise = np.random.default_rng(3).normal(size=(4, 20_000))
    rows = zip(
        range(20_000),
        x,
        y.round(),
        z,
        np.ones(20_000),
        (x + y * (x > 0) + noise > 0.5).astype(int),
    )
    df = create_small_df(
        spark, rows, "id long, x double, y double, z double, same double, bad int"
    )
    examples = Examples(df, "id", ["x", "y", "z", "same"], "bad")
    forest = trees.RandomForest(50, 200, max_depth=6)
    with monkeypatch.context() as patch:
        patch.setattr(trees, "RandomForestRegressor", None)
        model = forest.fit(examples)
        repartitioned_model = forest.fit(replace(examples, rows=df.repartition(5)))
    monkeypatch.setattr(trees, "LEAST_ROWS_FOR_BAGGING", 10**6)
    mllib_model = forest.fit(examples)
    scored = to_pandas(
        score_all(df, found=model, again=repartitioned_model, expected=mllib_model)
    )
    assert len(model.grove["trees"]) == 50 and scored.found.equals(scored.again)
    assert (scored.found - scored.expected).abs().mean() < 0.025
    assert model.importances() == pytest.approx(mllib_model.importances(), abs=0.04)
