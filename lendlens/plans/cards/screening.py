"""Feature selection and target leakage screening for card accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.jobs import job
from lendlens.operators.explore.leakage import screen_target_leakage
from lendlens.operators.models import selection
from lendlens.operators.prepare.evidence import find_best_splits
from lendlens.plans.cards.features import (
    LEAKY_FEATURE,
    load_card_examples,
    load_examples_with_folds,
)
from lendlens.plans.policy import FOLDS, TARGET
from lendlens.runtime import parallel_map, create_small_df
from lendlens.sources.tables import CARD_ACCOUNTS, CARD_VALUE_COLUMNS

FEATURES_TO_KEEP = 5


def _load_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return CARD_ACCOUNTS.read(spark, data_dir).where(F.col(TARGET).isin(0, 1))


@job("feature string, n bigint, auc double, gini double, iv double, suspicious boolean")
def leak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw columns whose univariate predictive power is high enough to suggest target leakage."""
    return screen_target_leakage(
        _load_labelled_accounts(spark, data_dir),
        [*CARD_VALUE_COLUMNS, LEAKY_FEATURE],
        TARGET,
    )


@job(
    "feature string, impurity string, cut double, gain double, n_left bigint, n_right bigint"
)
def best_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all values of each raw column for the split threshold that best separates defaulters."""
    return find_best_splits(
        _load_labelled_accounts(spark, data_dir), CARD_VALUE_COLUMNS, TARGET
    )


@job("method string, feature string, n_selected int, survival double")
def feature_selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five features per fold with filter, wrapper and embedded methods, and count how often each is selected.

    A feature selected in only some folds is likely to have been selected by chance.
    """
    selectors = {
        "filter": selection.by_correlation,
        "forward": selection.forward,
        "embedded": selection.by_forest,
    }
    examples = load_examples_with_folds(spark, data_dir).arranged()
    return selection.selection_stability(
        examples, selectors, FEATURES_TO_KEEP, "fold", FOLDS
    )


@job("method string, feature string, selected boolean, n_methods int")
def feature_selection_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five features with each of eight methods, and count how many methods select each feature."""
    selectors = {
        "correlation": selection.by_correlation,
        "mutual_information": selection.by_mutual_information,
        "information_value": selection.by_information_value,
        "forward": selection.forward,
        "backward": selection.backward,
        "recursive": selection.recursive,
        "lasso": selection.by_lasso,
        "forest": selection.by_forest,
    }
    examples = load_card_examples(spark, data_dir).arranged()
    feature_sets = parallel_map(
        lambda selector: selector(examples, FEATURES_TO_KEEP), selectors.values()
    )
    rows = [
        (
            method,
            feature,
            feature in selected,
            sum(feature in feature_set for feature_set in feature_sets),
        )
        for method, selected in zip(selectors, feature_sets)
        for feature in examples.features
    ]
    return create_small_df(spark, rows, feature_selection_consensus.schema)
