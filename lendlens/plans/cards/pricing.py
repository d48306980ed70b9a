"""Calibrated default probabilities for pricing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.jobs import job
from lendlens.operators.core.reshape import melt
from lendlens.operators.core.sampling import TEST_FOLD
from lendlens.operators.evaluate.calibration import (
    CalibratedModel,
    monotone_curve,
    reliability,
)
from lendlens.operators.evaluate.ranking import auc_by
from lendlens.operators.models.network import Network
from lendlens.operators.models.trees import BoostedTrees
from lendlens.operators.models.validation import out_of_fold_scores
from lendlens.plans.cards.features import KEY, load_examples_with_folds
from lendlens.plans.policy import FOLDS, TARGET, TEST_SHARE
from lendlens.runtime import cached, parallel_map, materialize, run_in_parallel
from lendlens.sources.store import Store


@job(
    "account_id bigint, fold int, defaulted int, pd_boosted double, pd_calibrated double, pd_network double"
)
def calibrated_default_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Calibrate the boosted trees on out-of-fold scores and compare their reliability with a neural network's.

    ``pd_boosted`` is out-of-fold for training accounts. The test set (fold 0) is never used for fitting. Writes
    ``test_reliability`` and ``test_auc`` for all three probabilities, and saves the calibrated trees as ``model``.
    """
    store = Store(spark, out)
    examples = load_examples_with_folds(spark, data_dir, TEST_SHARE).arranged()
    is_test = F.col("fold") == TEST_FOLD
    train = examples.where(~is_test)
    # Cache the accounts: each of the seven fits scans them several times, usually for only a few columns.
    with cached(examples.rows):
        parallel_map(
            lambda fold: train.where(F.col("fold") == fold).class_sizes(), FOLDS
        )
        out_of_fold_df, boosted_model, network_model = run_in_parallel(
            lambda: out_of_fold_scores(
                train, {"boosted": BoostedTrees()}, "fold", FOLDS
            ),
            lambda: BoostedTrees().fit(train),
            lambda: Network().fit(train),
        )
        model = CalibratedModel(
            boosted_model, monotone_curve(out_of_fold_df, "pd", TARGET)
        )
        store.save_model("model", model)

        uncalibrated_df = out_of_fold_df.select(KEY, "pd").union(
            boosted_model.score(examples.rows.where(is_test)).select(KEY, "pd")
        )
        calibrated_df = model.calibrate(
            uncalibrated_df.withColumnRenamed("pd", "pd_boosted"),
            "pd_boosted",
            "pd_calibrated",
        )
        network_scores_df = network_model.score(examples.rows, "pd_network").select(
            KEY, "fold", TARGET, "pd_network"
        )
        scored_df = materialize(network_scores_df.join(calibrated_df, KEY))
    test_df = melt(
        scored_df.where(is_test),
        ["pd_boosted", "pd_calibrated", "pd_network"],
        [TARGET],
        "model",
        "pd",
    )
    store.write_all(
        test_reliability=reliability(test_df, "pd", TARGET, ["model"]),
        test_auc=auc_by(test_df, "pd", TARGET, ["model"]),
    )
    return scored_df
