"""Test the linear regression, logistic regression and SVM jobs against single-machine reference fits."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from lendlens.operators.core.sampling import held_out
from lendlens.plans.cards.features import SCORING_FEATURES, accounts
from lendlens.plans.cards.payments import PAYMENT_FEATURES
from lendlens.sources.tables import BILL_COLUMNS, PAYMENT_COLUMNS
from tests import brute_force
from tests.brute_force import standardised, add_intercept
from tests.support import to_pandas, query


@pytest.fixture(scope="module")
def runs(run_jobs):
    return run_jobs(
        "unsupervised_feature_comparison",
        "kernel_svm_scores",
        "linear_svm_margins",
        "feature_selection_stability",
        "feature_selection_consensus",
        "default_baseline_model",
        "baseline_feature_variants",
        "logistic_odds_path",
        "decline_reasons",
        "stratified_split_folds",
        "payment_elasticity_model",
        "payment_slope_comparison",
        "ridge_path",
        "lasso_path",
        "polynomial_ridge_curve",
        "variance_inflation",
    )


@pytest.fixture(scope="module")
def cards(data_dir):
    return brute_force.load_complete_accounts(data_dir)


@pytest.fixture(scope="module")
def stored(data_dir):
    return (
        query("FROM card_accounts", data_dir)
        .set_index("account_id")
        .replace([np.inf, -np.inf], np.nan)
    )


@pytest.fixture(scope="module")
def payments(cards, stored):
    payers = stored.loc[cards.index].query("pay_amt_sep > 0 and bill_amt_aug > 0")
    features = cards.loc[payers.index].assign(
        log_bill_aug=np.log10(payers.bill_amt_aug),
        log_limit=np.log10(payers.limit_bal),
        months_delayed=cards.months_delayed_6m,
    )
    return features[PAYMENT_FEATURES].to_numpy(float), np.log10(
        payers.pay_amt_sep.to_numpy()
    )


def index_by_account(df):
    return df.set_index("account_id").sort_index()


def test_split_is_exactly_stratified_with_balanced_folds(runs, stored):
    split = runs["stratified_split_folds"]
    assert sorted(split.account_id) == sorted(stored.index)
    assert (split.fold.isna() == (split.side == "test")).all()
    for _, stratum in split.groupby("defaulted"):
        assert (stratum.side == "test").sum() == (3 * len(stratum) + 5) // 10
        assert sorted(stratum.fold.dropna().unique()) == [1, 2, 3, 4, 5]
        assert np.ptp(stratum.fold.value_counts()) <= 1
    lower_half = split[split.account_id < split.account_id.median()]
    assert (lower_half.side == "test").mean() == pytest.approx(
        0.3, abs=2.5 / np.sqrt(len(lower_half))
    )


def test_elasticity_model_matches_least_squares_on_training_payers(runs, stored):
    result = index_by_account(runs["payment_elasticity_model"]).join(stored)
    is_payer = (result.pay_amt_sep > 0) & (result.bill_amt_aug > 0)
    assert (
        result[~is_payer][["log_payment", "predicted", "residual"]]
        .isna()
        .all(axis=None)
    )
    payers = result[is_payer]
    train = result[is_payer & ~result.is_test]
    coefficients = np.polyfit(
        np.log10(train.bill_amt_aug), np.log10(train.pay_amt_sep), 1
    )
    assert_allclose(
        payers.predicted, np.polyval(coefficients, np.log10(payers.bill_amt_aug))
    )
    assert_allclose(
        runs.report("payment_elasticity_model", "line").iloc[0], coefficients
    )
    errors = runs.report("payment_elasticity_model", "test_errors").iloc[0]
    assert errors.mse == pytest.approx((payers[payers.is_test].residual ** 2).mean())


def test_ridge_path_solves_normal_equations(runs, payments):
    z, target = standardised(payments[0]), payments[1]
    assert len(runs["ridge_path"]) == 280
    for alpha, step in runs["ridge_path"].groupby("alpha"):
        expected = np.linalg.solve(z.T @ z + alpha * np.eye(7), z.T @ target)
        assert_allclose(
            step.set_index("feature").coefficient[PAYMENT_FEATURES],
            expected,
            atol=1e-10,
        )


def test_lasso_path_satisfies_kkt_conditions(runs, payments):
    z, target = standardised(payments[0]), payments[1]
    assert len(runs["lasso_path"]) == 560
    for (penalty, alpha), step in runs["lasso_path"].groupby(["penalty", "alpha"]):
        weights = step.set_index("feature").coefficient[PAYMENT_FEATURES].to_numpy()
        l1_ratio = 1 if penalty == "lasso" else 0.5
        neg_gradient = (
            z.T @ (target - z @ weights) / len(z) - alpha * (1 - l1_ratio) * weights
        )
        assert_allclose(
            neg_gradient[weights != 0],
            alpha * l1_ratio * np.sign(weights[weights != 0]),
            atol=1e-9,
        )
        assert (np.abs(neg_gradient) <= alpha * l1_ratio + 1e-9).all()


def test_polynomial_ridge_training_error_increases_with_penalty(runs, payments):
    curve, (features, target) = (
        runs["polynomial_ridge_curve"].sort_values("step"),
        payments,
    )
    assert (np.diff(curve.train_mse) > -1e-12).all()
    assert curve[curve.is_best].step.tolist() == [curve.valid_mse.argmin()]
    design = add_intercept(
        np.hstack([features, *(features[:, [i]] * features[:, i:] for i in range(7))])
    )
    ols_mse = np.mean((target - design @ np.linalg.lstsq(design, target)[0]) ** 2)
    assert curve.train_mse.iloc[0] == pytest.approx(ols_mse, rel=0.1)
    assert curve.valid_mse.min() == pytest.approx(ols_mse, rel=0.25)


def test_vif_equals_diagonal_of_inverse_correlation_matrix(runs, stored):
    features = stored[["limit_bal", "age", *BILL_COLUMNS, *PAYMENT_COLUMNS]].dropna()
    result = runs["variance_inflation"].set_index("feature").loc[features.columns]
    assert (result.n == len(features)).all()
    assert_allclose(result.vif, np.diag(np.linalg.inv(features.corr())))


def test_baseline_matches_reference_fit_on_training_rows(runs, cards):
    result = index_by_account(runs["default_baseline_model"])
    train = cards[~result.is_test]
    z = standardised(cards[SCORING_FEATURES], like=train[SCORING_FEATURES])
    coefficients = brute_force.logistic(z[~result.is_test], train.defaulted)
    assert_allclose(result.pd, brute_force.probabilities(z, coefficients), atol=1e-8)


def test_baseline_reports_match_test_set_scores(runs, cards, stored):
    test = runs["default_baseline_model"].query("is_test")
    assert runs.report("default_baseline_model", "coverage").n_left_out[0] == len(
        stored
    ) - len(cards)
    [reported_auc] = runs.report("default_baseline_model", "test_auc").auc
    assert reported_auc == pytest.approx(brute_force.auc(test.defaulted, test.pd))
    confusion = runs.report("default_baseline_model", "test_confusion").set_index(
        "threshold"
    )
    assert confusion.tp[0.3] == len(test.query("pd >= 0.3 and defaulted == 1"))


def test_reloaded_baseline_reproduces_scores(spark, runs, data_dir):
    result = index_by_account(runs["default_baseline_model"])
    rescored_df = (
        runs.store("default_baseline_model")
        .load_model("model")
        .score(accounts(spark, data_dir))
    )
    assert (
        index_by_account(to_pandas(rescored_df)).pd[result.index].tolist()
        == result.pd.tolist()
    )


def test_feature_variants_are_derived_from_baseline(runs):
    variants = runs["baseline_feature_variants"].set_index("variant")
    assert variants.auc["baseline"] == pytest.approx(
        runs.report("default_baseline_model", "test_auc").auc[0]
    )
    assert variants.n_features[
        ["baseline", "without_delays", "with_raw_bills"]
    ].tolist() == [10, 9, 16]
    assert variants.auc.nunique() == 5


def test_odds_path_matches_reference_fit_for_each_setting(runs, cards):
    z = standardised(cards[SCORING_FEATURES])
    base_rate = cards.defaulted.mean()
    assert len(runs["logistic_odds_path"]) == 80
    for (weighting, c), group in runs["logistic_odds_path"].groupby(["weighting", "c"]):
        sample_weights = (
            0.5 / np.where(cards.defaulted == 1, base_rate, 1 - base_rate)
            if weighting == "balanced"
            else None
        )
        coefficients = brute_force.logistic(z, cards.defaulted, c, sample_weights)
        group = group.set_index("feature").loc[SCORING_FEATURES]
        probabilities = brute_force.probabilities(z, coefficients)
        assert_allclose(group.odds_ratio, np.exp(coefficients[1:]))
        assert_allclose(
            group.marginal_effect,
            coefficients[1:] * np.mean(probabilities * (1 - probabilities)),
            atol=1e-8,
        )
        assert_allclose(
            group.effect_at_base,
            coefficients[1:] * base_rate * (1 - base_rate),
            atol=1e-8,
        )


def test_unscaled_slopes_match_least_squares_on_training_payers(
    spark, runs, stored, cards, payments
):
    ids_df = spark.createDataFrame(
        stored.loc[cards.index]
        .query("pay_amt_sep > 0 and bill_amt_aug > 0")
        .index.to_frame()
    )
    is_test = index_by_account(
        to_pandas(ids_df.withColumn("test", held_out(ids_df, "account_id", None)))
    ).test.to_numpy()
    for n_features, group in runs["payment_slope_comparison"].groupby("n_features"):
        design = add_intercept(payments[0][:, :n_features])
        target = payments[1]
        coefficients = np.linalg.lstsq(design[~is_test], target[~is_test])[0]
        assert_allclose([group.intercept.iloc[0], *group.slope], coefficients)
        assert_allclose(
            group.test_r2,
            1
            - np.mean((target - design @ coefficients)[is_test] ** 2)
            / target[is_test].var(),
        )


def test_decline_reasons_sum_to_log_odds_and_are_ranked(runs, cards):
    reasons = runs["decline_reasons"]
    z = standardised(cards[SCORING_FEATURES])
    contributions = reasons.pivot(
        index="account_id", columns="feature", values="contribution"
    )[SCORING_FEATURES]
    assert_allclose(
        contributions, z * brute_force.logistic(z, cards.defaulted)[1:], atol=1e-7
    )
    scores = reasons.groupby("account_id").first()
    assert_allclose(
        contributions.sum(axis=1) + scores.intercept,
        np.log(scores.pd / (1 - scores.pd)),
        atol=1e-7,
    )
    expected = (
        reasons.contribution.where(reasons.contribution > 0)
        .groupby(reasons.account_id)
        .rank(ascending=False)
    )
    assert_allclose(reasons.reason_rank, expected)


def test_linear_svm_objective_is_within_one_percent_of_minimum(runs, cards):
    result = index_by_account(runs["linear_svm_margins"])
    z = standardised(cards[SCORING_FEATURES])
    signed_labels = 2 * cards.defaulted - 1
    coefficients = np.linalg.lstsq(add_intercept(z), result.margin)[0]
    assert_allclose(add_intercept(z) @ coefficients, result.margin, atol=1e-9)
    min_objective = brute_force.svm_objective(
        z, signed_labels, brute_force.fit_linear_svm(z, signed_labels, 10), 10
    )
    assert (
        brute_force.svm_objective(z, signed_labels, coefficients, 10)
        <= 1.01 * min_objective
    )
    assert (result.is_support == (signed_labels * result.margin <= 1)).all()


def test_kernel_svm_is_nonlinear_with_hinge_loss_comparable_to_linear_svm(runs, cards):
    result = index_by_account(runs["kernel_svm_scores"])
    signed_labels = 2 * cards.defaulted - 1
    is_test = result.is_test.to_numpy()
    design = add_intercept(
        standardised(cards[SCORING_FEATURES], like=cards[SCORING_FEATURES][~is_test])
    )
    assert (
        np.std(result.margin - design @ np.linalg.lstsq(design, result.margin)[0])
        > 0.05
    )
    linear_margin = design @ brute_force.fit_linear_svm(
        design[~is_test, 1:], signed_labels[~is_test], 1
    )
    kernel_loss, linear_loss = (
        np.maximum(0, 1 - signed_labels * margin)[is_test].mean()
        for margin in (result.margin, linear_margin)
    )
    assert kernel_loss <= linear_loss + 0.6 / np.sqrt(is_test.sum())


def test_unsupervised_variants_use_same_folds(runs, cards):
    result = runs["unsupervised_feature_comparison"]
    assert (result.groupby("variant").n_scored.sum() == len(cards)).all()
    assert (result.groupby("fold").n_scored.nunique() == 1).all()
    z = standardised(cards[SCORING_FEATURES])
    for variant, features in {
        "raw": z,
        "components": z @ np.linalg.eigh(z.T @ z)[1][:, -4:],
        "segments": z,
    }.items():
        in_sample_auc = brute_force.auc(
            cards.defaulted,
            features @ brute_force.logistic(features, cards.defaulted)[1:],
        )
        assert result[result.variant == variant].auc.mean() == pytest.approx(
            in_sample_auc, abs=0.02
        )


def test_most_correlated_feature_is_selected_by_every_method(runs, cards):
    top_feature = cards[SCORING_FEATURES].corrwith(cards.defaulted).abs().idxmax()
    stability = runs["feature_selection_stability"]
    consensus = runs["feature_selection_consensus"]
    assert stability.groupby("method").n_selected.sum().to_dict() == {
        "embedded": 25,
        "filter": 25,
        "forward": 25,
    }
    assert (stability[stability.feature == top_feature].survival == 1).all()
    assert (consensus.groupby("method").selected.sum() == 5).all()
    assert (consensus[consensus.feature == top_feature].n_methods == 8).all()


def test_forward_selection_greedily_minimises_log_loss(runs, cards):
    z = pd.DataFrame(standardised(cards[SCORING_FEATURES]), columns=SCORING_FEATURES)

    def compute_log_loss(features):
        probabilities = brute_force.probabilities(
            z[features], brute_force.logistic(z[features], cards.defaulted)
        )
        return -np.log(
            np.where(cards.defaulted == 1, probabilities, 1 - probabilities)
        ).sum()

    selected = []
    for _ in range(5):
        selected = min(
            ([*selected, name] for name in SCORING_FEATURES if name not in selected),
            key=compute_log_loss,
        )
    assert set(
        runs["feature_selection_consensus"]
        .query("method == 'forward' and selected")
        .feature
    ) == set(selected)
