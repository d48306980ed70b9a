"""Compare histogram-based gradient boosting with MLlib's gradient-boosted trees, on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.classification import GBTClassifier
from lendlens.operators.models import boosting
from lendlens.operators.models.base import Examples, MllibModel, score_all
from lendlens.operators.models.trees import BoostedTrees, impurity_importances, leaves
from lendlens.plans.cards.pricing import calibrated_default_model
from lendlens.runtime import create_small_df
from tests.stages import count_tasks_per_stage
from tests.support import to_pandas

BOOSTER = BoostedTrees(rate=0.3, trees=5, min_leaf=25)


@pytest.fixture(scope="module")
def examples(spark):
    continuous, discrete, flag, noise = np.random.default_rng(5).normal(size=(4, 1_500))
    labels = (continuous * (flag > 0) + 0.5 * discrete + noise > 0.7).astype(int)
    rows = zip(
        range(1_500),
        continuous,
        discrete.round(),
        (flag > 0).astype(int),
        np.ones(1_500),
        labels,
    )
    df = create_small_df(
        spark,
        rows,
        "id long, smooth double, stepped double, flag int, same double, bad int",
    )
    return Examples(df, "id", ["smooth", "stepped", "flag", "same"], "bad").arranged()


def test_trees_match_mllib(examples):
    gbt = GBTClassifier(
        stepSize=0.3, maxIter=5, maxDepth=3, minInstancesPerNode=25, maxBins=64
    )
    expected = MllibModel(examples.features, gbt.fit(examples.vectors()))
    actual = BOOSTER.fit(examples)
    scored = to_pandas(score_all(examples.rows, expected=expected, found=actual))
    assert_allclose(scored.found, scored.expected, atol=1e-11)
    assert sorted(leaf.rule for leaf in leaves(actual)) == sorted(
        leaf.rule for leaf in leaves(expected)
    )
    assert impurity_importances(actual) == pytest.approx(impurity_importances(expected))
    assert_allclose(
        2 * actual.round_losses(examples) / 1_500,
        expected.fitted.evaluateEachIteration(examples.vectors()),
    )


def test_distributed_fit_matches_single_task_fit(monkeypatch, examples):
    single_task_model = BOOSTER.fit(examples)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(boosting, "UPDATES", 3)
    assert leaves(
        BOOSTER.fit(replace(examples, rows=examples.rows.repartition(5)))
    ) == leaves(single_task_model)


def test_small_input_runs_fewer_jobs_than_trees(spark, examples):
    spark.sparkContext.setJobGroup("boosting", "Counted jobs")
    try:
        replace(BOOSTER, trees=20).fit(examples)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")) < 20
    )


def test_tasks_are_sized_by_bin_count_and_aggregated_in_one_stage(
    spark, monkeypatch, examples
):
    stump = replace(BOOSTER, trees=2, max_depth=1)
    expected = leaves(stump.fit(examples))
    original_total = boosting.Blocks.total
    task_counts = []

    def spy_total(self, *args):
        task_counts.append(
            count_tasks_per_stage(
                spark, lambda: task_counts.append(original_total(self, *args))
            )
        )
        return task_counts.pop(-2)

    monkeypatch.setattr(boosting, "BINS_PER_TASK", 500)
    monkeypatch.setattr(boosting.Blocks, "total", spy_total)
    assert leaves(stump.fit(examples)) == expected
    assert task_counts[-1] == [12]


def test_root_row_counts_are_computed_only_for_first_tree(monkeypatch, examples):
    stump = replace(BOOSTER, trees=3, max_depth=1)
    expected = leaves(stump.fit(examples))
    original_total = boosting.Blocks.total
    row_counts = []

    def spy_total(*args):
        histogram = original_total(*args)
        row_counts.append(histogram[0, 0].sum())
        return histogram

    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 800)
    monkeypatch.setattr(boosting.Blocks, "total", spy_total)
    assert leaves(stump.fit(examples)) == expected
    assert row_counts == [1_500, 0, 0]
