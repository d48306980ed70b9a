"""Card account feature definitions shared by training, batch scoring and streaming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.numeric import (
    all_not_null,
    clip_lower,
    clipped_ratio,
    count_where,
    is_true,
    indicator,
)
from lendlens.jobs import job
from lendlens.operators.core.sampling import TEST_FOLD, assign_folds, held_out
from lendlens.operators.models.base import Examples
from lendlens.plans.policy import FEMALE, FOLDS, TARGET, TEST_SHARE
from lendlens.sources.tables import CARD_ACCOUNTS, PAY_STATUS_COLUMNS

KEY = CARD_ACCOUNTS.key
MARRIED = 1
# Known only after the outcome, so it must never be used as a feature.
LEAKY_FEATURE = "collections_contact"

SCORING_FEATURES = [
    "limit_bal",
    "age",
    "female",
    "education",
    "married",
    "pay_delay_recent",
    "months_delayed_6m",
    "utilisation",
    "pay_ratio",
    "bill_trend",
]


def utilisation(bill_column: str) -> Column:
    """Return the ratio of a month's bill to the credit limit, clipped to [-0.5, 2.0]."""
    return clipped_ratio(F.col(bill_column), F.col("limit_bal"), -0.5, 2.0)


def add_scoring_features(accounts_df: DataFrame) -> DataFrame:
    """Add the ``SCORING_FEATURES`` that are derived from source columns."""
    latest_bill = F.col("bill_amt_sep")
    return accounts_df.withColumns(
        {
            "female": indicator(F.col("sex") == FEMALE),
            "married": indicator(F.col("marriage") == MARRIED),
            "pay_delay_recent": F.col("pay_status_sep"),
            "months_delayed_6m": count_where(
                PAY_STATUS_COLUMNS, lambda status: status > 0
            ),
            "utilisation": utilisation("bill_amt_sep"),
            "pay_ratio": clipped_ratio(
                F.col("pay_amt_sep"), clip_lower(latest_bill, 1.0), 0.0, 2.0
            ),
            "bill_trend": clipped_ratio(
                latest_bill - F.col("bill_amt_apr"), F.col("limit_bal"), -2.0, 2.0
            ),
        }
    )


def is_usable() -> Column:
    """Return whether an account has no null source columns and a positive credit limit."""
    return all_not_null(CARD_ACCOUNTS.columns) & (F.col("limit_bal") > 0)


def is_complete() -> Column:
    """Return whether an account is usable and has a valid label for training."""
    return is_usable() & F.col(TARGET).isin(0, 1)


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all accounts with their source columns and derived features."""
    return add_scoring_features(CARD_ACCOUNTS.read(spark, data_dir))


def load_card_examples(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> Examples:
    """Load the complete accounts as examples with the scoring features and any ``extra_columns``."""
    complete_df = (
        accounts(spark, data_dir)
        .where(is_complete())
        .select(KEY, *SCORING_FEATURES, TARGET, *extra_columns)
    )
    return Examples(complete_df, KEY, SCORING_FEATURES, TARGET)


def load_split_examples(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> Examples:
    """Load card examples with an ``is_test`` flag. All jobs share the same holdout, so results are comparable."""
    examples = load_card_examples(spark, data_dir, *extra_columns)
    return examples.with_columns(
        is_test=held_out(examples.rows, KEY, TARGET, TEST_SHARE)
    )


def load_examples_with_folds(
    spark: SparkSession, data_dir: str, test_share: float = 0.0, *extra_columns: str
) -> Examples:
    """Load card examples with a stratified ``fold`` column."""
    examples = load_card_examples(spark, data_dir, *extra_columns)
    return examples.with_columns(
        fold=assign_folds(examples.rows, KEY, TARGET, len(FOLDS), test_share)
    )


def split_train_test(examples: Examples) -> tuple[Examples, Examples]:
    """Split the output of ``load_split_examples`` into train and test sets."""
    return examples.where(~F.col("is_test")), examples.where(F.col("is_test"))


@job(
    "account_id bigint, limit_bal double, age int, female int, education int, married int, pay_delay_recent int, "
    "months_delayed_6m int, utilisation double, pay_ratio double, bill_trend double, defaulted int, complete boolean"
)
def card_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten scoring features for every account and flag the accounts eligible for training."""
    return accounts(spark, data_dir).withColumn("complete", is_true(is_complete()))


@job("account_id bigint, defaulted int, side string, fold int")
def stratified_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 30% of each outcome class to the test set and split the rest into five equal folds.

    The assignment depends only on IDs and labels, never on feature values, row order or file layout.
    """
    df = CARD_ACCOUNTS.read(spark, data_dir, TARGET)
    folds_df = df.withColumn(
        "fold", assign_folds(df, KEY, TARGET, len(FOLDS), TEST_SHARE)
    )
    is_test = F.col("fold") == TEST_FOLD
    split_name = F.when(is_test, "test").otherwise("train")
    return folds_df.withColumns(
        {"side": split_name, "fold": F.when(~is_test, F.col("fold"))}
    )
