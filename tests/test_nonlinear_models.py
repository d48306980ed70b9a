"""Tests for the tree, ensemble and neural network jobs: holdout accuracy and output invariants."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from lendlens.plans.cards.features import SCORING_FEATURES
from lendlens.sources.tables import CARD_ACCOUNTS
from tests import brute_force
from tests.brute_force import auc
from tests.support import to_pandas, query, write_table


@pytest.fixture(scope="module")
def cards(data_dir):
    return brute_force.load_complete_accounts(data_dir)


@pytest.fixture(scope="module")
def useful(cards):
    """Return the minimum acceptable AUC: that of the latest payment delay alone, minus a sampling error margin."""
    return auc(cards.defaulted, cards.pay_delay_recent) - 1.5 / np.sqrt(len(cards))


def score_rows(spark, model, rows):
    features = pd.DataFrame(rows, columns=SCORING_FEATURES).reset_index()
    return (
        to_pandas(model.score(spark.createDataFrame(features)))
        .sort_values("index")
        .pd.to_numpy()
    )


def filter_by_rule(cards, rule):
    return cards.query(rule.replace(" AND ", " and "))


@pytest.mark.parametrize(("name", "n_rows"), [("unsupervised_feature_comparison", 15)])
def test_single_class_input_reports_counts_with_null_auc(
    run_jobs, data_dir, cards, tmp_path, name, n_rows
):
    non_defaulted = pq.read_table(
        CARD_ACCOUNTS.path(data_dir), filters=[("defaulted", "=", 0)]
    )
    result = run_jobs(name, on=write_table(tmp_path, CARD_ACCOUNTS, non_defaulted))[
        name
    ]
    assert len(result) == n_rows and result.auc.isna().all()
    assert (
        result.groupby(result.columns[0]).n_scored.sum() == (cards.defaulted == 0).sum()
    ).all()
