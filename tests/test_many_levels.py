"""Tests for high-cardinality categorical features: sparse encoding, model fitting and CSV batch scoring."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from lendlens.sources.store import Store
from tests import brute_force
from tests.support import command, to_pandas


def count_messages(layers):
    return sum(
        math.prod(layer) * next_layer[1] // layer[1]
        for layer, next_layer in pairwise(layers)
    )


def loans(n_rows, n_levels, seed):
    rng = np.random.default_rng(seed)
    shop = rng.integers(n_levels, size=n_rows)
    debt = rng.normal(size=n_rows)
    shop_effects = np.random.default_rng(0).normal(size=2 * n_levels)
    return pd.DataFrame(
        {
            "id": np.arange(n_rows),
            "debt": 50 * debt + 400,
            "shop": np.where(
                rng.random(n_rows) < 0.05, None, [f"s:{code}" for code in shop]
            ),
            "town": [f"t{code}" for code in (shop + rng.integers(3, size=n_rows)) // 8],
            "bad": (rng.logistic(size=n_rows) < debt + shop_effects[shop] - 1).astype(
                int
            ),
        }
    )


def fit_single_category_reference(z, levels, labels, penalty):
    """Fit logistic regression by Newton half-steps, eliminating level weights as their Hessian block is diagonal."""
    design = brute_force.add_intercept(z)
    filled_levels = levels.fillna("")
    dense_weights = np.zeros(design.shape[1])
    level_weights = 0 * penalty
    for _ in range(400):
        probabilities = 1 / (
            1
            + np.exp(
                -(design @ dense_weights + filled_levels.map(level_weights).fillna(0))
            )
        )
        residuals, variances = probabilities - labels, probabilities * (
            1 - probabilities
        )
        level_gradient, level_hessian = (
            values.groupby(levels).sum() for values in (residuals, variances)
        )
        level_gradient = level_gradient + penalty * level_weights
        level_hessian = level_hessian + penalty
        cross_hessian = (
            pd.DataFrame(design * variances.to_numpy()[:, None], levels.index)
            .groupby(levels)
            .sum()
            .to_numpy()
        )
        is_penalised = np.arange(len(dense_weights)) > 0
        scaled_cross = cross_hessian.T / level_hessian.to_numpy()
        schur_complement = (
            (design.T * variances.to_numpy()) @ design
            + np.diag(is_penalised)
            - scaled_cross @ cross_hessian
        )
        dense_step = np.linalg.solve(
            schur_complement,
            residuals @ design
            + is_penalised * dense_weights
            - scaled_cross @ level_gradient,
        )
        level_step = (level_gradient - cross_hessian @ dense_step) / level_hessian
        dense_weights = dense_weights - dense_step / 2
        level_weights = level_weights - level_step.clip(-1, 1) / 2
        if level_step.abs().max() < 1e-8:
            return dense_weights, level_weights
    raise AssertionError("The plain fit has not settled.")


def test_study_uses_categorical_column_with_five_thousand_levels(spark, tmp_path):
    df = loans(30_000, 5_400, 4).drop(columns="town")
    df.to_csv(tmp_path / "loans.csv", index=False)
    command(
        spark,
        "study",
        tmp_path / "loans.csv",
        "--key",
        "id",
        "--target",
        "bad",
        "--out",
        tmp_path,
    )
    decisions = to_pandas(Store(spark, str(tmp_path)).read("decisions")).astype(
        {"row_id": int}
    )
    decisions = decisions.sort_values("row_id", ignore_index=True)
    train = df[decisions.side == "train"]
    test = decisions[decisions.side == "test"]

    frequencies = train.shop.value_counts().sort_index() / len(train)
    z = brute_force.standardised(df[["debt"]], like=train[["debt"]])
    dense_weights, level_weights = fit_single_category_reference(
        z[train.index], train.shop, train.bad, frequencies * (1 - frequencies)
    )
    margins = brute_force.add_intercept(z) @ dense_weights + df.shop.map(
        level_weights
    ).fillna(0)
    assert len(level_weights) > 5_000
    assert_allclose(decisions.pd_logistic, 1 / (1 + np.exp(-margins)), atol=1e-4)
    assert (
        brute_force.auc(test.outcome, test.pd_boosted)
        > brute_force.auc(test.outcome, df.debt[test.index]) + 0.01
    )


def test_batch_scoring_matches_columns_by_header_and_uses_saved_model(
    spark, store, tmp_path
):
    history = loans(900, 200, 5)
    batch = loans(300, 260, 6)
    history.loc[::7, "debt"], history.loc[:20, "bad"], batch.loc[::2, "debt"] = (
        np.nan,
        9,
        np.nan,
    )
    pd.concat([history, history[::3]]).assign(leak=lambda df: df.bad).to_csv(
        tmp_path / "history.csv", index=False
    )
    dirty_batch = batch.assign(
        shop=" " + batch.shop.str.upper(), debt=batch.debt.astype(object).fillna("20d")
    )
    pd.concat([dirty_batch, dirty_batch[:9]])[["town", "shop", "debt", "id"]].to_csv(
        tmp_path / "delivery.csv", index=False
    )
    cli_args = "--key", "id", "--target", "bad", "--ignore", "leak"
    command(
        spark, "train", tmp_path / "history.csv", *cli_args, "--out", tmp_path / "model"
    )
    command(
        spark,
        "score",
        tmp_path / "delivery.csv",
        "--model",
        tmp_path / "model",
        "--out",
        store.root,
    )

    train = history[history.bad < 2]
    combined = pd.concat([train, batch])
    numeric_features = np.column_stack(
        [combined.debt.fillna(train.debt.median()), combined.debt.isna()]
    )
    z = brute_force.standardised(numeric_features, like=numeric_features[: len(train)])
    design = np.column_stack([z, pd.get_dummies(combined[["shop", "town"]])])
    coefficients = brute_force.fit_logistic_newton(design[: len(train)], train.bad)
    scores = (
        to_pandas(store.read("scores"))
        .astype({"row_id": int})
        .sort_values("row_id", ignore_index=True)
    )
    assert_allclose(
        scores.pd,
        brute_force.probabilities(design[len(train) :], coefficients),
        rtol=1e-4,
    )

    unseen = {
        name: batch[name].notna() & ~batch[name].isin(train[name])
        for name in ("shop", "town")
    }
    assert (scores.n_unseen == sum(unseen.values())).all() and (
        scores.declined == (scores.pd >= 0.26)
    ).all()
    feature_gaps = to_pandas(store.read("feature_gaps")).set_index("feature")
    assert feature_gaps.loc["debt"].tolist() == pytest.approx(
        [0.5, 0, history.debt.isna().mean(), 0]
    )
    assert (
        feature_gaps.unseen_share["shop"] == pytest.approx(unseen["shop"].mean())
        and unseen["town"].any()
    )
