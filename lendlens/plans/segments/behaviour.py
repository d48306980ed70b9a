"""Behaviour features for account segmentation, and their principal components.

Sex, marital status and outcomes are deliberately excluded: segments should reflect customer behaviour, and the
default rate can only validate a segmentation if it was not a clustering input.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.errors import NotEnoughData
from lendlens.jobs import job
from lendlens.operators.cluster.features import PrincipalComponents
from lendlens.operators.core.reshape import alias_columns
from lendlens.operators.prepare.scaling import Scaler
from lendlens.plans.cards.features import KEY, accounts, is_usable
from lendlens.plans.policy import TARGET
from lendlens.runtime import create_small_df, materialize_for_fit
from lendlens.sources.store import Store

BEHAVIOUR_FEATURES = [
    "log_limit",
    "age",
    "utilisation",
    "months_delayed",
    "pay_ratio",
    "bill_trend",
]


def add_behaviour_features(df: DataFrame) -> DataFrame:
    """Add the remaining ``BEHAVIOUR_FEATURES`` to accounts or feed records that already have the scoring features."""
    return df.withColumns(
        {
            "log_limit": F.log10("limit_bal"),
            "months_delayed": F.col("months_delayed_6m"),
        }
    )


def load_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable accounts with their unscaled ``BEHAVIOUR_FEATURES`` and the target."""
    return add_behaviour_features(accounts(spark, data_dir).where(is_usable())).select(
        KEY, *BEHAVIOUR_FEATURES, TARGET
    )


def load_scaled_behaviour(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scaler]:
    """Materialize ``load_behaviour`` for repeated scans, and return it with z-score columns and the fitted scaler."""
    features_df = materialize_for_fit(load_behaviour(spark, data_dir), KEY)
    scaler = Scaler.fit(features_df, BEHAVIOUR_FEATURES)
    return scaler.transform(features_df), scaler


def profile() -> list[Column]:
    """Return aggregate expressions that profile a group of accounts in unscaled business units."""
    means = {f"mean_{feature}": F.avg(feature) for feature in BEHAVIOUR_FEATURES}
    return alias_columns(
        n=F.count("*"),
        **means,
        typical_limit=F.pow(10, F.avg("log_limit")),
        default_rate=F.avg(TARGET),
    )


@job(
    f"account_id bigint, {', '.join(f'{feature} double' for feature in BEHAVIOUR_FEATURES)}"
)
def card_segment_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Standardise the six behaviour features, so that none dominates distances because of its scale. Saves ``scaler``."""
    features_df = load_behaviour(spark, data_dir)
    scaler = Scaler.fit(features_df, BEHAVIOUR_FEATURES)
    Store(spark, out).save_model("scaler", scaler)
    return features_df.withColumns(dict(zip(BEHAVIOUR_FEATURES, scaler.scores())))


@job(
    "component int, feature string, loading double, variance_ratio double, cumulative_ratio double"
)
def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loadings and explained variance ratio of each principal component of the behaviour features."""
    pca = PrincipalComponents.fit(load_behaviour(spark, data_dir), BEHAVIOUR_FEATURES)
    if not pca.variance_ratios.any():
        raise NotEnoughData("All features are constant.")
    components = zip(pca.loadings, pca.variance_ratios, np.cumsum(pca.variance_ratios))
    rows = [
        (component, feature, loading, ratio, cumulative_ratio)
        for component, (loadings, ratio, cumulative_ratio) in enumerate(
            components, start=1
        )
        for feature, loading in zip(BEHAVIOUR_FEATURES, loadings)
    ]
    return create_small_df(spark, rows, principal_components.schema)


@job("account_id bigint, pc1 double, pc2 double, reconstruction_error double")
def component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each account onto the first two principal components and compute its reconstruction error."""
    features_df = load_behaviour(spark, data_dir)
    pca = PrincipalComponents.fit(features_df, BEHAVIOUR_FEATURES, 2)
    return pca.transform(features_df).withColumn(
        "reconstruction_error", pca.reconstruction_error()
    )
