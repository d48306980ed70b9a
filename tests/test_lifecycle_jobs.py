"""Tests for model lifecycle jobs: behavioural scoring, segment refresh and drift-triggered retraining."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from lendlens.plans.complaints.retraining import drift_triggered_retraining
from lendlens.plans.customers.behavioural import FEATURES
from lendlens.sources.tables import COMPLAINTS, PAY_STATUS_COLUMNS
from tests import brute_force
from tests.support import SQL_QUERIES, assert_same_rows, to_pandas, query, write_table

RECENT_BEHAVIOUR_SQL = """
WITH moments AS (SELECT customer_id, month_start AS scored, min(known_at) AS as_of FROM customer_months GROUP BY ALL),
history AS (
    SELECT customer_id, scored, month_start = scored AS own, days_past_due,
           if(isfinite(balance), balance, NULL) AS owed, if(isfinite(payment), payment, NULL) AS paid
    FROM moments JOIN customer_months USING (customer_id)
    WHERE date_diff('month', month_start, scored) BETWEEN 0 AND 5 AND known_at <= as_of
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, scored, month_start ORDER BY known_at DESC, snapshot_id DESC) = 1
)
SELECT customer_id, scored AS month_start, max(owed) FILTER (own) AS balance, max(paid) FILTER (own) AS payment,
       max(days_past_due) FILTER (own) AS days_past_due, count(*) FILTER (days_past_due > 0) AS months_late,
       max(days_past_due) AS max_days_past_due, avg(owed) AS mean_balance
FROM history GROUP BY customer_id, scored
"""


@pytest.fixture(scope="module")
def runs(run_jobs):
    return run_jobs(
        "quarterly_segment_refresh",
        "behavioural_scoring_model",
        "account_segmentation",
        "customer_group_split",
    )


def compute_behaviour_features(cards):
    limit = cards.limit_bal.where(cards.limit_bal > 0)
    bill = cards.bill_amt_sep
    months_delayed = (
        (cards[PAY_STATUS_COLUMNS] > 0)
        .sum(axis=1)
        .where(cards[PAY_STATUS_COLUMNS].notna().all(axis=1))
    )
    pay_ratio = cards.pay_amt_sep / bill.clip(lower=1)
    bill_trend = (bill - cards.bill_amt_apr) / limit
    features = [
        np.log10(limit),
        cards.age,
        (bill / limit).clip(-0.5, 2),
        months_delayed,
        pay_ratio.clip(0, 2),
        bill_trend.clip(-2, 2),
    ]
    return pd.concat(features, axis=1, ignore_index=True)


def test_behavioural_features_are_point_in_time_correct(runs, data_dir):
    result = runs["behavioural_scoring_model"]
    keys = ["customer_id", "month_start"]
    assert_same_rows(result[keys + FEATURES], query(RECENT_BEHAVIOUR_SQL, data_dir))
    labels = query(SQL_QUERIES["behavioural_default_labels"], data_dir).drop(
        columns="snapshot_id"
    )
    assert_same_rows(result[labels.columns], labels)
    split_by_customer = runs["customer_group_split"].groupby("customer_id").side.first()
    assert result.side.tolist() == split_by_customer[result.customer_id].tolist()
    assert runs.report("behavioural_scoring_model", "split_checks").passed.all()


def test_behavioural_scores_match_reference_fit_on_matured_training_months(runs):
    result = runs["behavioural_scoring_model"]
    months = pd.to_datetime(result.month_start)
    is_matured = months <= months.max() - pd.DateOffset(months=12)
    is_train, is_test = (
        is_matured & (result.side == split) for split in ("train", "test")
    )
    design = np.hstack(
        [
            result[FEATURES].fillna(result[FEATURES][is_train].median()),
            result[FEATURES].isna(),
        ]
    )
    z = brute_force.standardised(design, like=design[is_train])
    coefficients = brute_force.logistic(
        z[is_train], result.defaults_next_year[is_train]
    )
    assert_allclose(result.pd, brute_force.probabilities(z, coefficients), atol=1e-5)
    reported_auc = runs.report("behavioural_scoring_model", "test_auc").auc[0]
    assert reported_auc == pytest.approx(
        brute_force.auc(result.defaults_next_year[is_test], result.pd[is_test])
    )


def test_latest_record_per_quarter_is_assigned_to_nearest_base_centroid(runs, data_dir):
    result = runs["quarterly_segment_refresh"]
    base = result[result.period == "base"].set_index("account_id")
    assert_same_rows(
        base.reset_index()[["account_id", "segment", "distance"]],
        runs["account_segmentation"],
    )
    base_features = compute_behaviour_features(
        query("FROM card_accounts", data_dir).set_index("account_id").loc[base.index]
    )
    centroids = (
        pd.DataFrame(brute_force.standardised(base_features))
        .groupby(base.segment.to_numpy())
        .mean()
        .to_numpy()
    )

    latest = query(
        f"""SELECT *, year(exported_at) || '-Q' || quarter(exported_at) AS period
        FROM ({SQL_QUERIES["card_portfolio_load"]})
        JOIN (SELECT DISTINCT record_id, exported_at FROM card_feed) USING (record_id)
        WHERE account_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_id, period ORDER BY exported_at DESC, record_id DESC) = 1
        ORDER BY record_id""",
        data_dir,
    )
    refreshed = result[result.period != "base"].sort_values("record_id")
    assert (
        refreshed[["record_id", "period"]].to_numpy().tolist()
        == latest[["record_id", "period"]].to_numpy().tolist()
    )
    distances = np.linalg.norm(
        brute_force.standardised(
            compute_behaviour_features(latest), like=base_features
        )[:, None]
        - centroids,
        axis=2,
    )
    assert_allclose(refreshed.distance, distances.min(axis=1), atol=0.01)
    is_assigned = refreshed.segment.notna().to_numpy()
    assert (
        0 < is_assigned.mean() < 1
        and (refreshed.segment == distances.argmin(axis=1))[is_assigned].mean() > 0.99
    )


def test_segment_transitions_and_shares_match_assignments(runs):
    result = (
        runs["quarterly_segment_refresh"]
        .replace({"period": {"base": "0"}})
        .sort_values("period")
    )
    assert_allclose(
        result.previous_segment, result.groupby("account_id").segment.shift()
    )
    assert (
        runs.report("quarterly_segment_refresh", "segment_moves")["count"].sum()
        == (result.period != "0").sum()
    )
    assert_allclose(
        runs.report("quarterly_segment_refresh", "segment_shares")
        .groupby("period")
        .share.sum(),
        1,
    )
    assert (
        runs.report("quarterly_segment_refresh", "fresh_agreement")
        .agreement.between(0.25, 1)
        .all()
    )


def test_retrains_only_when_drift_exceeds_threshold(spark, store, tmp_path):
    # Twenty synthetic complaints per month: (fee complaints, app complaints, fee complaints labelled as app).
    monthly_counts = {
        "2024-12": (10, 10, 0),
        "2025-01": (10, 10, 0),
        "2025-02": (10, 9, 1),
        "2025-03": (12, 8, 0),
    }
    monthly_counts |= {
        "2025-05": (10, 10, 0),
        "2025-06": (8, 10, 2),
        "2025-07": (20, 0, 0),
    }
    templates = [
        ("hidden fee", "fees"),
        ("frozen screen", "app"),
        ("hidden fee", "app"),
    ]
    rows = [
        (pd.Timestamp(month), *templates[i])
        for month, counts in monthly_counts.items()
        for i in np.repeat(range(3), counts)
    ]
    complaints = pd.DataFrame(rows, columns=["received_at", "text", "category"])
    input_dir = write_table(
        tmp_path,
        COMPLAINTS,
        complaints.reset_index(names="complaint_id").to_dict("records"),
    )
    result = (
        to_pandas(drift_triggered_retraining(spark, input_dir, store.root))
        .set_index("complaint_id")
        .sort_index()
    )
    assert (
        result.trained_before.map(str).tolist()
        == ["2025-01-01"] * 60 + ["2025-04-01"] * 40 + ["2025-07-01"] * 20
    )

    for trained_before, predictions in result.groupby("trained_before"):
        train = complaints[complaints.received_at < pd.Timestamp(trained_before)]
        parameters, _ = brute_force.fit_softmax_regression(
            brute_force.tfidf(train.text)[0], train.category
        )
        features, _ = brute_force.tfidf(complaints.text[predictions.index], train.text)
        probabilities = brute_force.class_probabilities(features, parameters)
        assert_allclose(predictions.confidence, probabilities.max(axis=1), atol=0.005)
        assert store.has(f"router_{trained_before}")
    reasons = to_pandas(store.read("retraining_reasons"))
    actual = sorted(zip(reasons.month_start.map(str), reasons.measure))
    assert actual == [
        ("2025-03-01", "share of app"),
        ("2025-03-01", "share of fees"),
        ("2025-06-01", "accuracy"),
    ]
