"""Feature preparation for applications that avoids temporal and target leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.credit import debt_to_income_ratio, instalment
from lendlens.functions.numeric import first_match
from lendlens.functions.text import normalize_category
from lendlens.jobs import job
from lendlens.operators.core.reshape import explode_cases
from lendlens.operators.explore.leakage import audit_split
from lendlens.operators.prepare.encoding import CommonLevels, TargetEncoder, ordinal
from lendlens.operators.prepare.evidence import Binning, weights_of_evidence
from lendlens.operators.prepare.scaling import AmountTransforms
from lendlens.plans.applications.inputs import (
    CATEGORICAL_COLUMNS,
    DELINQUENCY,
    INCOME,
    KEY,
    NUMERIC_COLUMNS,
    applications,
    in_training_period,
    has_known_outcome,
    load_labelled_applications,
)
from lendlens.plans.policy import FOLDS, TARGET
from lendlens.runtime import materialize, run_in_parallel
from lendlens.sources.store import Store
from lendlens.sources.tables import APPLICATIONS

AMOUNT_COLUMNS = [INCOME, "savings_balance_pln", "loan_amount_pln"]
NOMINAL_COLUMNS = ["housing", "purpose", "region"]
CHECKING_ORDER = ["none", "low", "medium", "high"]
BINNED_COLUMNS = [*NUMERIC_COLUMNS, DELINQUENCY]

MAX_DEBT_BURDEN = 0.5
MAX_UTILIZATION = 0.9


@job("metric string, n bigint")
def out_of_time_split_audit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split applications into train and test sets by date, and audit the split for leakage and drift.

    Counts customers and duplicate applications present in both sets, and test values unseen in training.
    Writes the two sets as ``train`` and ``test``.
    """
    store = Store(spark, out)
    df = APPLICATIONS.read(spark, data_dir)
    train_df, test_df = run_in_parallel(
        lambda: store.write("train", df.where(in_training_period())),
        lambda: store.write("test", df.where(~in_training_period())),
    )
    return audit_split(
        train_df,
        test_df,
        entities={"customer": "customer_id"},
        content=[column for column in df.columns if column not in (KEY, "applied_at")],
        numeric=[INCOME, "savings_balance_pln", "debt_to_income", "credit_utilization"],
        levels={column: normalize_category(column) for column in ("purpose", "broker")},
    )


@job("application_id bigint, instalment double, burden double, decision string")
def affordability_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject applicants whose debt-to-income ratio would exceed 50% or whose credit utilisation exceeds 90%.

    A missing input makes the affected ratio null, and a null ratio never triggers a rejection.
    """
    input_columns = [
        "loan_amount_pln",
        "loan_term_months",
        "num_existing_loans",
        INCOME,
        "credit_utilization",
    ]
    amount, term, existing_loans, income, utilization = map(F.col, input_columns)
    # Round to nine decimals so floating-point error cannot reject a ratio of exactly 0.5.
    exceeds_limits = (F.round("burden", 9) > MAX_DEBT_BURDEN) | (
        utilization > MAX_UTILIZATION
    )
    return (
        applications(spark, data_dir, *input_columns)
        .withColumn("instalment", instalment(amount, term))
        .withColumn(
            "burden", debt_to_income_ratio(F.col("instalment"), existing_loans, income)
        )
        .withColumn(
            "decision", first_match({"reject": exceeds_limits}, otherwise="accept")
        )
    )


@job("application_id bigint, feature string, code int")
def category_encoding(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Encode categorical columns as a sparse matrix: one-hot for nominal columns, ordinal for checking status.

    Unseen levels and those under 1% of training rows map to 'other'. Saves the model ``kept_levels``.
    """
    df = materialize(applications(spark, data_dir, "applied_at", *CATEGORICAL_COLUMNS))
    common_levels = CommonLevels.fit(df.where(in_training_period()), NOMINAL_COLUMNS)
    Store(spark, out).save_model("kept_levels", common_levels)
    one_hot_cases = [
        {
            "feature": F.concat(F.lit(f"{column}_"), common_levels.folded(column)),
            "code": 1,
        }
        for column in NOMINAL_COLUMNS
    ]
    ordinal_case = {
        "feature": "checking_ord",
        "code": ordinal(F.col("checking_status"), CHECKING_ORDER),
    }
    return explode_cases(df, [*one_hot_cases, ordinal_case], keep=[KEY]).dropna()


@job(
    "application_id bigint, feature string, log_value double, capped double, z_score double, bin int, is_high boolean"
)
def fitted_numeric_transforms(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Log-transform, cap, standardise and bin the skewed monetary columns, and flag high values.

    All statistics are fitted on the training period. Saves the model ``amount_statistics``.
    """
    df = materialize(applications(spark, data_dir, "applied_at", *AMOUNT_COLUMNS))
    transforms = AmountTransforms.fit(df.where(in_training_period()), AMOUNT_COLUMNS)
    Store(spark, out).save_model("amount_statistics", transforms)
    return transforms.long(df, [KEY])


@job("application_id bigint, fold int, n_evidence bigint, encoding double")
def broker_target_encoding(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Target-encode the high-cardinality broker column with a smoothed out-of-fold default rate.

    Folds are grouped by customer, so a customer's outcomes cannot leak into their other applications.
    Saves the model ``broker_encoding``.
    """
    fold = F.when(
        in_training_period() & has_known_outcome(),
        F.pmod("customer_id", len(FOLDS)).cast("int"),
    )
    df = applications(spark, data_dir, "customer_id", "applied_at", "broker", TARGET)
    df = materialize(df.select(KEY, "broker", TARGET, fold.alias("fold")))
    encoder = TargetEncoder.fit(
        df.dropna(subset=["fold"]), "broker", TARGET, "fold", len(FOLDS)
    )
    Store(spark, out).save_model("broker_encoding", encoder)
    return encoder.transform(df, "fold")


@job("feature string, bin string, n_good bigint, n_bad bigint, woe double, iv double")
def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence (WoE) per quintile or level, and the information value (IV) per feature.

    Positive WoE favours repayment. Missing values get their own bin, since missingness can be predictive.
    """
    labelled_df = materialize(
        load_labelled_applications(
            spark, data_dir, *BINNED_COLUMNS, *CATEGORICAL_COLUMNS
        )
    )
    return weights_of_evidence(
        Binning.fit(labelled_df, BINNED_COLUMNS, CATEGORICAL_COLUMNS).long(
            labelled_df, [TARGET]
        ),
        TARGET,
    )
