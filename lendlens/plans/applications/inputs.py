"""Column groups, filters and loaders shared by the application jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.dates import before
from lendlens.functions.text import normalize_category
from lendlens.plans.policy import TARGET, TRAINING_END
from lendlens.sources.tables import APPLICATIONS

KEY = APPLICATIONS.key
INCOME = "monthly_income_pln"
EMPLOYMENT = "employment_length_years"
DELINQUENCY = "months_since_last_delinquency"

NUMERIC_COLUMNS = [
    "age",
    INCOME,
    EMPLOYMENT,
    "loan_amount_pln",
    "credit_utilization",
    "debt_to_income",
    "savings_balance_pln",
    "num_existing_loans",
]
CATEGORICAL_COLUMNS = ["housing", "purpose", "region", "checking_status"]
# Maps each frequently null column to the name of its missing indicator.
MISSING_FLAGS = {
    INCOME: "income_missing",
    EMPLOYMENT: "employment_missing",
    DELINQUENCY: "delinquency_missing",
}


def in_training_period() -> Column:
    """Return whether an application was made before the training cutoff."""
    return before("applied_at", TRAINING_END)


def has_known_outcome() -> Column:
    """Return whether an application's outcome is known."""
    return F.col(TARGET).isin(0, 1)


def normalize_categories(df: DataFrame) -> DataFrame:
    """Normalise the spelling of levels in any ``CATEGORICAL_COLUMNS`` present in ``df``."""
    return df.withColumns(
        {
            column: normalize_category(column)
            for column in CATEGORICAL_COLUMNS
            if column in df.columns
        }
    )


def applications(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load deduplicated applications with normalised categories, selecting the given columns (default: all)."""
    return normalize_categories(APPLICATIONS.read(spark, data_dir, *columns))


def load_labelled_applications(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the ``applications`` with a known outcome, selecting the target and the given columns."""
    return applications(spark, data_dir, *columns, TARGET).where(has_known_outcome())
