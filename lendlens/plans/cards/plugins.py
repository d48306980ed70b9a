"""Validation of user-supplied models with the same procedure as the built-in ones."""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.jobs import job
from lendlens.operators.core.sampling import TEST_FOLD, assign_folds
from lendlens.operators.evaluate.ranking import auc_by
from lendlens.operators.models.base import Examples
from lendlens.operators.models.levels import SparseLogistic
from lendlens.operators.models.stages import StagePipeline, Stage
from lendlens.operators.models.validation import (
    fold_aucs,
    fold_summary,
    out_of_fold_scores,
)
from lendlens.plans.cards.features import load_card_examples
from lendlens.plans.policy import FOLDS, TEST_SHARE
from lendlens.runtime import parallel_map, run_in_parallel
from lendlens.sources.store import Store


def validate_pipeline(
    examples: Examples, pipeline: StagePipeline, out: str | None = None
) -> DataFrame:
    """Cross-validate a pipeline, evaluate it once on the test set and save it as ``model``.

    Returns each row's ``fold`` and out-of-sample ``pd``, and writes them as ``scores``. The test set (fold 0)
    is scored by the reloaded model. Also writes ``test_auc`` and ``fold_summary``, which includes the logistic
    baseline on the same folds. Raises ``NotEnoughData`` if a fold is missing a class.
    """
    store = Store(examples.rows.sparkSession, out)
    key = examples.key
    label = examples.label
    examples_with_folds = examples.with_columns(
        fold=assign_folds(examples.rows, key, label, len(FOLDS), TEST_SHARE)
    ).arranged()
    is_test = F.col("fold") == TEST_FOLD
    train = examples_with_folds.where(~is_test)
    learners = {"chain": pipeline, "logistic": SparseLogistic()}
    parallel_map(lambda fold: train.where(F.col("fold") == fold).class_sizes(), FOLDS)
    out_of_fold_df, _ = run_in_parallel(
        lambda: out_of_fold_scores(train, learners, "fold", FOLDS),
        lambda: store.save_model("model", pipeline.fit(train)),
    )
    test_scores_df = (
        store.load_model("model")
        .score(examples_with_folds.rows.where(is_test))
        .select(key, "fold", label, "pd")
    )
    scores_df = store.write(
        "scores",
        test_scores_df.unionByName(
            out_of_fold_df.where(F.col("model") == "chain").drop("model")
        ),
    )
    store.write_all(
        fold_summary=fold_summary(fold_aucs(out_of_fold_df, label, learners, FOLDS)),
        test_auc=auc_by(scores_df.where(is_test), "pd", label),
    )
    return scores_df


def pca_naive_bayes_stages(n_components: int = 4) -> list[Stage]:
    """Build MLlib stages that standardise the features, apply PCA and fit Gaussian naive Bayes."""
    return [
        StandardScaler(inputCol="features", outputCol="standardised", withMean=True),
        PCA(k=n_components, inputCol="standardised", outputCol="components"),
        NaiveBayes(featuresCol="components", modelType="gaussian"),
    ]


@job("account_id bigint, fold int, defaulted int, pd double")
def plugin_model_validation(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    stages: Sequence[Stage] | None = None,
) -> DataFrame:
    """Cross-validate user-supplied ``pyspark.ml`` stages on the card accounts without leakage, then test them once.

    ``stages`` defaults to ``pca_naive_bayes_stages()``. See ``validate_pipeline`` for the artifacts written.
    """
    return validate_pipeline(
        load_card_examples(spark, data_dir),
        StagePipeline(stages or pca_naive_bayes_stages()),
        out,
    )
