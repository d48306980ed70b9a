"""Missing-value analysis and imputation for applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.numeric import all_not_null, indicator
from lendlens.jobs import job
from lendlens.operators.core.moments import Moments
from lendlens.operators.core.sampling import sample_rows
from lendlens.operators.explore.gaps import (
    compare_by_missingness,
    gap_patterns,
    gaps_by_group,
    audit_mean_imputation,
)
from lendlens.operators.models.linear import fit_ridge
from lendlens.operators.prepare.imputation import GroupImputer, Imputer
from lendlens.plans.applications.inputs import (
    CATEGORICAL_COLUMNS,
    DELINQUENCY,
    EMPLOYMENT,
    MISSING_FLAGS,
    INCOME,
    KEY,
    applications,
    in_training_period,
    load_labelled_applications,
)
from lendlens.plans.policy import TARGET
from lendlens.runtime import materialize, run_in_parallel
from lendlens.sources.store import Store
from lendlens.sources.tables import APPLICATIONS

# Proxies for wealth, used to check whether applicants with missing values differ systematically from the rest.
PROXY_COLUMNS = ["savings_balance_pln", "loan_amount_pln"]
SAMPLE_SIZE = 300


def missingness_by_category(df: DataFrame) -> DataFrame:
    """Summarise missing values by category level. Expects normalised categories."""
    return gaps_by_group(df, list(MISSING_FLAGS), CATEGORICAL_COLUMNS)


def missingness_comparison(df: DataFrame) -> DataFrame:
    """Compare applications with and without missing values, per ``MISSING_FLAGS`` column and for any of them."""
    missing_conditions = {column: F.isnull(column) for column in MISSING_FLAGS} | {
        "any": ~all_not_null(MISSING_FLAGS)
    }
    return compare_by_missingness(df, missing_conditions, PROXY_COLUMNS, TARGET)


def imputation_experiment(labelled_df: DataFrame) -> DataFrame:
    """Measure the signal that mean imputation would remove from labelled applications."""
    return audit_mean_imputation(labelled_df, [DELINQUENCY, EMPLOYMENT], TARGET)


@job("pattern string, n_columns int, n bigint, share double")
def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by missingness pattern, to show which columns tend to be null together."""
    return gap_patterns(APPLICATIONS.read(spark, data_dir))


@job(
    "feature string, dimension string, level string, n bigint, missing_rate double, group_mean double, "
    "naive_mean double, reweighted_mean double"
)
def missingness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing rates by category level, and each column's mean reweighted to correct for them."""
    return missingness_by_category(
        applications(spark, data_dir, *MISSING_FLAGS, *CATEGORICAL_COLUMNS)
    )


@job(
    "gap string, proxy string, missing_rate double, median_all double, median_missing double, "
    "median_present double, bad_rate_missing double, bad_rate_present double"
)
def missingness_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wealth and default rate with and without missing values, to check if dropping rows would add bias."""
    return missingness_comparison(
        materialize(
            applications(spark, data_dir, *MISSING_FLAGS, *PROXY_COLUMNS, TARGET)
        )
    )


@job(
    "feature string, fill_value double, n_filled bigint, bad_rate_filled double, n_near bigint, "
    "bad_rate_near double, corr_filled double, corr_flag double"
)
def mean_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the risk signal that mean imputation would remove and a missing indicator would preserve.

    For example, imputing months since delinquency makes never-delinquent applicants look previously delinquent.
    """
    return imputation_experiment(
        materialize(
            load_labelled_applications(spark, data_dir, DELINQUENCY, EMPLOYMENT)
        )
    )


@job(
    "application_id bigint, months_since_last_delinquency double, employment_length_years double, "
    "monthly_income_pln double, housing string, delinquency_missing int, employment_missing int, "
    "income_missing int, housing_missing int"
)
def impute_with_indicators(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Add missing indicators to all applications and impute nulls with values fitted on the training period.

    Uses the mean for delinquency, the median for employment, the mode for housing, and the regional median for
    income, falling back to the overall median. Saves the models ``fill_values`` and ``regional_incomes``.
    """
    flag_columns = MISSING_FLAGS | {"housing": "housing_missing"}
    df = materialize(
        applications(spark, data_dir, "applied_at", "region", *flag_columns)
    )
    train_df = df.where(in_training_period())
    global_imputer, regional_imputer = run_in_parallel(
        lambda: Imputer.fit(
            train_df, mean=[DELINQUENCY], median=[EMPLOYMENT, INCOME], mode=["housing"]
        ),
        lambda: GroupImputer.fit(train_df, INCOME, "region"),
    )
    store = Store(spark, out)
    store.save_model("fill_values", global_imputer)
    store.save_model("regional_incomes", regional_imputer)
    flagged_df = df.withColumns(
        {flag: indicator(F.isnull(column)) for column, flag in flag_columns.items()}
    )
    return regional_imputer.fill(flagged_df).withColumns(
        {column: global_imputer.filled(column) for column in flag_columns}
    )


@job("application_id bigint, monthly_income_pln double, income_missing int")
def regression_imputed_income(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Impute missing incomes by regression on savings balance and loan amount.

    Income is mostly missing for high earners, so a constant fill value would underestimate it. The model
    is a least-squares fit of log income on the log of both proxies over the training period. Income stays
    null where a proxy is missing or not positive. Saves the model ``income_model``.
    """
    log_columns = {
        f"log_{column}": F.log(column) for column in [*PROXY_COLUMNS, INCOME]
    }
    df = materialize(
        applications(spark, data_dir, "applied_at", *PROXY_COLUMNS, INCOME)
    ).withColumns(log_columns)
    model = fit_ridge(Moments.of(df.where(in_training_period()), list(log_columns)))
    Store(spark, out).save_model("income_model", model)
    return df.withColumns(
        {
            INCOME: F.coalesce(INCOME, F.exp(model.margin())),
            MISSING_FLAGS[INCOME]: indicator(F.isnull(INCOME)),
        }
    )


@job(
    "application_id bigint, income_missing boolean, employment_missing boolean, delinquency_missing boolean"
)
def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 300 applications for manual review of missing values."""
    sample_df = sample_rows(
        applications(spark, data_dir, *MISSING_FLAGS), KEY, SAMPLE_SIZE
    )
    return sample_df.withColumns(
        {flag: F.isnull(column) for column, flag in MISSING_FLAGS.items()}
    )
