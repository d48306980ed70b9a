"""Tests of general learner behaviour on a synthetic dataset independent of the lending tables."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from lendlens.errors import ConvergenceError
from lendlens.operators.cluster import mixture
from lendlens.operators.core.blocks import Blocks
from lendlens.operators.models import logistic
from lendlens.operators.models.base import Examples
from lendlens.operators.models.logistic import LogisticLearner
from lendlens.operators.models.trees import (
    BoostedTrees,
    RandomForest,
    EarlyStoppingBoostedTrees,
)
from lendlens.runtime import create_small_df
from tests.brute_force import auc
from tests.support import to_pandas


@pytest.fixture(scope="module")
def examples(spark):
    signal, jitter, noise, label_noise = np.random.default_rng(11).normal(size=(4, 400))
    rows = zip(
        range(400),
        signal,
        signal + 0.1 * jitter,
        noise,
        (signal + 0.5 * label_noise > 0.5).astype(int),
    )
    df = create_small_df(
        spark, rows, "id long, signal double, twin double, noise double, bad int"
    )
    return Examples(df, "id", ["signal", "twin", "noise"], "bad").arranged()


def test_random_forest_is_deterministic_across_parallelism_levels(
    spark, monkeypatch, examples
):
    scores = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        repartitioned = replace(examples, rows=examples.rows.repartition(cores))
        scores.append(
            to_pandas(RandomForest(trees=100).fit(repartitioned).score(examples.rows))
            .sort_values("id")
            .pd.tolist()
        )
    assert scores[0] == scores[1]


def test_random_forest_size_is_limited_only_by_max_rows(examples):
    noise_only = examples.using(["noise"])
    full, capped = (
        RandomForest(trees=3, min_leaf=1, max_rows=n).fit(noise_only).groves[0].fitted
        for n in (400, 40)
    )
    assert max(tree.depth for tree in full.trees) > 8
    assert capped.totalNumNodes < 0.7 * full.totalNumNodes


def test_boosting_fits_all_trees_unless_early_stopping_is_enabled(examples):
    booster = BoostedTrees(rate=0.5, trees=8, min_leaf=2)
    noise_only = examples.using(["noise"])
    assert booster.fit(noise_only).fitted.getNumTrees == 8
    assert (
        EarlyStoppingBoostedTrees(booster, validation_share=0.4)
        .fit(noise_only)
        .fitted.getNumTrees
        < 8
    )


@pytest.mark.parametrize(
    ("module", "fit"),
    [
        (logistic, LogisticLearner().fit),
        (
            mixture,
            lambda dataset: mixture.MixtureModel.fit(
                dataset.rows, dataset.key, dataset.features, 3
            ),
        ),
    ],
)
def test_fit_raises_convergence_error_after_max_steps(
    monkeypatch, examples, module, fit
):
    monkeypatch.setattr(module, "MAX_STEPS", 2)
    with pytest.raises(ConvergenceError):
        fit(examples)
