"""Logistic regression and SVM models of credit card default."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.numeric import is_true
from lendlens.jobs import job
from lendlens.operators.cluster.features import PrincipalComponents, SegmentFeatures
from lendlens.operators.core.reshape import alias_columns, union_all
from lendlens.operators.evaluate.explanations import (
    contributions,
    marginal_effects,
    odds_ratios,
)
from lendlens.operators.evaluate.losses import margin_losses
from lendlens.operators.evaluate.ranking import auc_by
from lendlens.operators.evaluate.thresholds import confusion
from lendlens.operators.models.base import NullFallbackLearner, PreprocessedLearner
from lendlens.operators.models.logistic import LogisticLearner, logistic_fits
from lendlens.operators.models.svm import KernelSvm, LinearSvm
from lendlens.operators.models.validation import (
    fold_aucs,
    score_long_format,
    out_of_fold_scores,
)
from lendlens.operators.prepare.encoding import OneHot
from lendlens.plans.cards.features import (
    KEY,
    SCORING_FEATURES,
    load_card_examples,
    load_examples_with_folds,
    is_complete,
    load_split_examples,
    split_train_test,
    utilisation,
)
from lendlens.plans.policy import FOLDS, TARGET
from lendlens.runtime import create_small_df, materialize
from lendlens.sources.store import Store
from lendlens.sources.tables import BILL_COLUMNS, CARD_ACCOUNTS


@job("account_id bigint, is_test boolean, defaulted int, pd double")
def default_baseline_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit the baseline logistic regression for default and score all complete accounts.

    The scaler and coefficients are fitted on the training set only and saved together as ``model``.
    Writes ``scored_accounts``, ``coverage``, ``odds_ratios``, ``test_auc`` and ``test_confusion``, which
    compares accuracy at thresholds 0.3 and 0.5 with that of always predicting non-default.
    """
    store = Store(spark, out)
    examples = load_split_examples(spark, data_dir)
    model = LogisticLearner().fit(split_train_test(examples)[0])
    store.save_model("model", model)
    scored_df = store.write(
        "scored_accounts",
        model.score(examples.rows).select(KEY, "is_test", TARGET, "pd"),
    )
    coverage_aggs = alias_columns(
        n_accounts=F.count("*"), n_left_out=F.count_if(~is_true(is_complete()))
    )
    store.write_all(
        coverage=CARD_ACCOUNTS.read(spark, data_dir).agg(*coverage_aggs),
        odds_ratios=odds_ratios(spark, model),
        test_confusion=confusion(scored_df.where("is_test"), "pd", TARGET, [0.3, 0.5]),
        test_auc=auc_by(scored_df.where("is_test"), "pd", TARGET),
    )
    return scored_df


@job("variant string, n_features int, auc double, accuracy double")
def baseline_feature_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the logistic baseline on alternative feature sets and compare them on the test set.

    The variants one-hot encode education, drop the count of delayed months, measure utilisation
    in the oldest month instead of the latest, or add the six raw bill amounts.
    """
    examples = load_split_examples(spark, data_dir, *BILL_COLUMNS).with_columns(
        oldest_utilisation=utilisation(BILL_COLUMNS[-1])
    )
    encoder = OneHot.fit(
        split_train_test(examples)[0].rows, ["education"], drop_first=True
    )
    train, test = split_train_test(examples.prepared(encoder))
    feature_sets = {
        "baseline": SCORING_FEATURES,
        "education_levels": [*examples.without("education").features, *encoder.outputs],
        "without_delays": examples.without("months_delayed_6m").features,
        "oldest_utilisation": [
            *examples.without("utilisation").features,
            "oldest_utilisation",
        ],
        "with_raw_bills": [*SCORING_FEATURES, *BILL_COLUMNS],
    }
    with logistic_fits(
        train.using(sorted(set().union(*feature_sets.values())))
    ) as fitter:
        models = dict(
            zip(
                feature_sets,
                fitter.fit(
                    [
                        (LogisticLearner(), features)
                        for features in feature_sets.values()
                    ]
                ),
            )
        )
    scores_df = score_long_format(test.rows, models, [TARGET])
    feature_counts_df = create_small_df(
        spark,
        [(name, len(features)) for name, features in feature_sets.items()],
        "model string, n_features int",
    )
    metrics_df = auc_by(scores_df, "pd", TARGET, ["model"]).join(
        confusion(scores_df, "pd", TARGET, [0.5], ["model"]), "model"
    )
    return feature_counts_df.join(metrics_df, "model", "left").withColumnRenamed(
        "model", "variant"
    )


@job(
    "weighting string, c double, feature string, coefficient double, odds_ratio double, marginal_effect double, "
    "effect_at_base double"
)
def logistic_odds_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute odds ratios and marginal effects at four regularisation strengths, with and without class weights.

    A smaller ``c`` means stronger regularisation. Effects whose ranking is stable along the path are reliable.
    """
    examples = load_card_examples(spark, data_dir)
    learners = [
        LogisticLearner(c, balanced)
        for balanced, c in product([False, True], [0.01, 0.1, 1.0, 10.0])
    ]
    with logistic_fits(examples) as fitter:
        models = fitter.fit([(learner, examples.features) for learner in learners])
    return union_all(
        effects_df.withColumns(
            {
                "weighting": F.lit("balanced" if learner.balanced else "plain"),
                "c": F.lit(learner.c),
            }
        )
        for learner, effects_df in zip(
            learners, marginal_effects(examples.rows, models, TARGET)
        )
    )


@job(
    "account_id bigint, feature string, contribution double, intercept double, pd double, reason_rank int"
)
def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each account's logistic score into feature contributions and rank them as adverse action reasons."""
    examples = load_card_examples(spark, data_dir)
    return contributions(examples.rows, LogisticLearner().fit(examples), KEY)


@job("account_id bigint, defaulted int, margin double, is_support boolean")
def linear_svm_margins(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a linear SVM (C = 10) to predict default and flag its support vectors.

    Support vectors lie on or inside the margin, or are misclassified. Writes ``coefficients`` and ``losses``.
    """
    examples = load_card_examples(spark, data_dir).arranged()
    model = LinearSvm(c=10.0).fit(examples)
    scored_df = model.score(examples.rows, "margin")
    coefficient_rows = [
        *zip(model.features, model.coefficients),
        ("intercept", model.intercept),
    ]
    Store(spark, out).write_all(
        coefficients=create_small_df(
            spark, coefficient_rows, "feature string, coefficient double"
        ),
        losses=scored_df.agg(*margin_losses(F.col("margin"), F.col(TARGET))).select(
            "hinge_loss", "error_rate"
        ),
    )
    return scored_df.withColumn(
        "is_support", (2 * F.col(TARGET) - 1) * F.col("margin") <= 1
    )


@job("account_id bigint, is_test boolean, defaulted int, margin double")
def kernel_svm_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score accounts with an RBF-kernel SVM fitted on the full training set.

    A positive margin predicts default. Writes ``test_auc``.
    """
    examples = load_split_examples(spark, data_dir).arranged()
    scored_df = materialize(
        KernelSvm().fit(split_train_test(examples)[0]).score(examples.rows, "margin")
    )
    Store(spark, out).write(
        "test_auc", auc_by(scored_df.where("is_test"), "margin", TARGET)
    )
    return scored_df


@job("variant string, fold int, n_scored bigint, auc double")
def unsupervised_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic model on raw features, on four principal components, and with four segments.

    All preprocessing, including PCA and segmentation, is refitted within each fold.
    """
    unscaled_learner = LogisticLearner(standardise=False)
    learners = {
        "raw": LogisticLearner(),
        "components": PreprocessedLearner(
            lambda train: PrincipalComponents.fit(train.rows, train.features, 4),
            unscaled_learner,
        ),
        "segments": PreprocessedLearner(
            lambda train: SegmentFeatures.fit(train.rows, KEY, train.features, 4),
            unscaled_learner,
        ),
    }
    fallback_learners = {
        name: NullFallbackLearner(learner) for name, learner in learners.items()
    }
    scores_df = out_of_fold_scores(
        load_examples_with_folds(spark, data_dir).arranged(),
        fallback_learners,
        "fold",
        FOLDS,
    )
    return fold_aucs(scores_df, TARGET, learners, FOLDS).withColumnRenamed(
        "model", "variant"
    )
