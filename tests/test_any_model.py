"""Tests for model-agnostic explanation and validation."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lendlens.operators.evaluate.attribution import ScoreExplainer
from lendlens.operators.models.base import Examples
from lendlens.operators.models.logistic import LogisticLearner
from lendlens.operators.models.stages import StagePipeline, LearnerStage
from lendlens.plans.cards.features import SCORING_FEATURES
from tests import brute_force
from tests.support import to_pandas


class FormulaModel:
    """A model with a three-way interaction, a categorical feature and a nullable feature."""

    def score(self, df, output="pd"):
        interaction = F.col("x") * F.coalesce("y", F.lit(2.0)) * F.length("kind")
        return df.withColumn(output, F.tanh(interaction) + F.col("same"))

    @staticmethod
    def plainly(pdf):
        return np.tanh(pdf.x * pdf.y.fillna(2.0) * pdf.kind.str.len()) + pdf.same


def exact_shapley_values(score, row, background):
    features = list(background)
    subsets = [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]
    samples = pd.concat([background] * len(subsets), ignore_index=True)
    for name in features:
        samples.loc[
            np.repeat([name in subset for subset in subsets], len(background)), name
        ] = row[name]
    mean_scores = dict(
        zip(subsets, np.asarray(score(samples)).reshape(len(subsets), -1).mean(axis=1))
    )
    weights = {
        subset: 1 / len(features) / math.comb(len(features) - 1, len(subset))
        for subset in subsets[:-1]
    }
    return {
        name: sum(
            (mean_scores[subset | {name}] - mean_scores[subset]) * weights[subset]
            for subset in weights
        )
        for name in features
    }


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(2, 60))
    columns = {
        "x": x,
        "y": np.where(y > 1, np.nan, y.round()),
        "kind": rng.choice(["a", "bb"], 60),
        "same": 1.0,
    }
    return pd.DataFrame(
        {
            "id": range(60),
            **columns,
            "bad": (x + rng.logistic(size=60) / 3 > 0).astype(int),
        }
    )


@pytest.fixture(scope="module")
def cards(data_dir):
    return brute_force.load_complete_accounts(data_dir)


def test_all_permutations_give_exact_shapley_values(spark, table):
    features = ["x", "y", "kind", "same"]
    df = spark.createDataFrame(table)
    explainer = ScoreExplainer.fit(
        Examples(df, "id", features, "bad"), FormulaModel(), 7, orders_per_row=24
    )
    actual = to_pandas(explainer.explain(df))
    background = table[table.id.isin(actual.id[actual.in_background])][features]
    expected = pd.DataFrame(
        [
            exact_shapley_values(FormulaModel.plainly, row, background)
            for _, row in table.iterrows()
        ]
    )
    attributions = actual.pivot(index="id", columns="feature", values="attribution")
    assert_allclose(attributions[features], expected, atol=1e-12)
    assert len(background) == 7 and not attributions.same.any()


def reference_pca_naive_bayes(train, test):
    z = brute_force.standardised(train[SCORING_FEATURES])
    components = np.linalg.svd(z, full_matrices=False)[2][:4].T
    projected = (
        brute_force.standardised(test[SCORING_FEATURES], like=train[SCORING_FEATURES])
        @ components
    )
    log_joint = []
    for label in (0, 1):
        class_points = z[train.defaulted == label] @ components
        log_joint.append(
            np.log(len(class_points))
            - (
                np.log(class_points.var(0))
                + (projected - class_points.mean(0)) ** 2 / class_points.var(0)
            ).sum(1)
            / 2
        )
    return 1 / (1 + np.exp(log_joint[0] - log_joint[1]))


def test_pipeline_with_custom_encoding_scores_identically_after_reload(
    spark, store, table
):
    df = spark.createDataFrame(table).withColumns(
        {"features": F.lit("mine"), "prediction": F.lit("mine too")}
    )
    stages = [
        StringIndexer(inputCol="kind", outputCol="code"),
        VectorAssembler(inputCols=["x", "code"], outputCol="features"),
        LinearSVC(maxIter=5),
    ]
    model = StagePipeline(stages, vector=None).fit(
        Examples(df, "id", ["x", "kind"], "bad")
    )
    store.save_model("model", model)
    scored = to_pandas(model.score(df))
    assert (
        list(scored) == [*df.columns, "pd"]
        and brute_force.auc(scored.bad, scored.pd) > 0.8
    )
    pd.testing.assert_frame_equal(
        to_pandas(store.load_model("model").score(df)), scored
    )


def test_stage_cannot_read_non_feature_column(spark, table):
    examples = Examples(spark.createDataFrame(table), "id", ["x"], "bad")
    with pytest.raises(AnalysisException, match="kind"):
        StagePipeline(
            [
                SQLTransformer(statement="SELECT *, kind AS leak FROM __THIS__"),
                LinearSVC(),
            ]
        ).fit(examples)


def test_learner_stage_supports_mllib_persistence(spark, table, tmp_path):
    df = spark.createDataFrame(table)
    stage = LearnerStage(LogisticLearner(), labelCol="bad", predictionCol="risk")
    Pipeline(
        stages=[VectorAssembler(inputCols=["x"], outputCol="features"), stage]
    ).fit(df).save(f"{tmp_path}/model")
    scored = to_pandas(
        PipelineModel.load(f"{tmp_path}/model").transform(df).drop("features")
    )
    z = brute_force.standardised(table[["x"]])
    assert_allclose(
        scored.risk,
        brute_force.probabilities(z, brute_force.logistic(z, table.bad)),
        atol=1e-6,
    )
