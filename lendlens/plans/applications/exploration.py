"""Exploratory analysis of the applications table: data quality, distributions and association with default."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.text import normalize_category
from lendlens.jobs import job
from lendlens.operators.explore import association, checks, profile, ranks, rates
from lendlens.plans.applications import gaps
from lendlens.plans.applications.inputs import (
    CATEGORICAL_COLUMNS,
    EMPLOYMENT,
    INCOME,
    KEY,
    NUMERIC_COLUMNS,
    applications,
    has_known_outcome,
    load_labelled_applications,
    normalize_categories,
)
from lendlens.plans.policy import TARGET
from lendlens.runtime import parallel_map, create_small_df, materialize, run_in_parallel
from lendlens.sources.store import Store
from lendlens.sources.tables import APPLICATIONS

QUANTILE_BINS = {
    "debt_to_income": 5,
    "loan_amount_pln": 5,
    "credit_utilization": 10,
    "num_existing_loans": 10,
}
HISTOGRAM_COLUMNS = [
    "age",
    INCOME,
    "debt_to_income",
    "credit_utilization",
    "loan_amount_pln",
    EMPLOYMENT,
]


def _run_quality_checks(raw_df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    violation_rules = {
        "age_range": ~F.col("age").between(18, 100),
        "negative_income": F.col(INCOME) < 0,
        "sentinel_income": F.col(INCOME) >= 999_999,
        "high_utilization": F.col("credit_utilization") > 1.5,
    }
    n_duplicate_rows, n_duplicate_customers, rule_counts, constant_columns = (
        run_in_parallel(
            lambda: checks.count_duplicates(raw_df, [KEY]),
            lambda: checks.count_duplicates(deduplicated_df, ["customer_id"]),
            lambda: checks.count_rule_violations(deduplicated_df, violation_rules),
            lambda: checks.constant_columns(raw_df),
        )
    )
    violations = {
        "repeated_rows": n_duplicate_rows,
        "repeated_customers": n_duplicate_customers,
        **rule_counts,
        "constant_columns": len(constant_columns),
    }
    return checks.build_check_report(raw_df.sparkSession, violations)


def _segment_rates(labelled_df: DataFrame) -> DataFrame:
    is_renter = F.col("housing") == "rent"
    has_no_checking = F.col("checking_status") == "none"
    segments = {
        "all": F.lit(True),
        "renter": is_renter,
        "no_checking": has_no_checking,
        "renter_no_checking": is_renter & has_no_checking,
    }
    segment_rates_df = materialize(
        rates.rate_by_segment(labelled_df, segments, TARGET).withColumnRenamed(
            "segment", "level"
        )
    )
    overall_rate = segment_rates_df.where(F.col("level") == "all").first()["rate"]
    level_rates_df = rates.rate_by_level(labelled_df, CATEGORICAL_COLUMNS, TARGET)
    report_df = level_rates_df.unionByName(
        segment_rates_df.withColumn("dimension", F.lit("segment"))
    )
    return report_df.withColumn("overall_rate", F.lit(overall_rate).cast("double"))


@job(
    "column_name string, n_present bigint, missing_rate double, n_distinct bigint, mean double, sd double, "
    "minimum double, q1 double, median double, q3 double, maximum double, skewness double, top_level string, "
    "top_count bigint"
)
def application_eda_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the full EDA report and return the profile of every column except the IDs and ``applied_at``.

    The profile uses unnormalised text and keeps implausible values, since its purpose is to expose them.
    The report also covers key and value checks, class balance, level shares, default rates by level and
    quintile, correlations, outlier fences, missingness analysis and the mean-imputation experiment.
    """
    store = Store(spark, out)
    df = materialize(APPLICATIONS.read(spark, data_dir))
    labelled_df = normalize_categories(df).where(has_known_outcome())
    profiled_columns = [
        column
        for column in df.columns
        if column not in (KEY, "customer_id", "applied_at")
    ]
    class_counts_df = profile.level_counts(df, [TARGET])

    def write_profile_and_compute_fences() -> DataFrame:
        profile_df = store.write(
            "column_profile", profile.describe(df, profiled_columns)
        )
        return profile.outlier_fences(df, NUMERIC_COLUMNS, described=profile_df)

    report_builders = {
        "outlier_fences": write_profile_and_compute_fences,
        "quality_checks": lambda: _run_quality_checks(
            APPLICATIONS.delivered(spark, data_dir), df
        ),
        "target_balance": lambda: class_counts_df.withColumn(
            "share", F.col("n") / F.sum("n").over(Window.partitionBy("column_name"))
        ),
        "level_shares": lambda: profile.audit_levels(df, CATEGORICAL_COLUMNS),
        "default_rate_by_level": lambda: _segment_rates(labelled_df),
        "default_rate_by_quintile": lambda: rates.rate_by_quantile(
            labelled_df, dict.fromkeys(NUMERIC_COLUMNS, 5), TARGET
        ),
        "correlations": lambda: association.correlations(
            df, [*NUMERIC_COLUMNS, TARGET]
        ),
        "missingness_by_group": lambda: gaps.missingness_by_category(
            normalize_categories(df)
        ),
        "missingness_evidence": lambda: gaps.missingness_comparison(df),
        "imputation_experiment": lambda: gaps.imputation_experiment(labelled_df),
    }
    parallel_map(
        lambda name: store.write(name, report_builders[name]()), report_builders
    )
    return store.read("column_profile")


@job("check_name string, violations bigint, passed boolean")
def application_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a data refresh for duplicate rows, repeat customers, implausible values and constant columns.

    The data is not modified; failed checks should be raised with the data owner.
    """
    deduplicated_df = APPLICATIONS.read(
        spark, data_dir, "customer_id", "age", INCOME, "credit_utilization"
    )
    return _run_quality_checks(
        APPLICATIONS.delivered(spark, data_dir), materialize(deduplicated_df)
    )


@job(
    "column_name string, level string, n bigint, share double, rare boolean, canonical string, "
    "n_spellings bigint, distinct_share double"
)
def category_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw category levels to detect spelling variants, rare levels (under 1%) and ID-like columns."""
    columns = [*CATEGORICAL_COLUMNS, "broker"]
    return profile.audit_levels(APPLICATIONS.read(spark, data_dir, *columns), columns)


@job("series string, bin int, bin_lo double, bin_hi double, n bigint, n_bad bigint")
def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications and defaults in equal-width bins of the main numeric columns.

    Income is also binned on a log scale, because its long tail puts most rows into a single linear bin.
    """
    df = materialize(applications(spark, data_dir, *HISTOGRAM_COLUMNS, TARGET))
    series = {column: F.col(column) for column in HISTOGRAM_COLUMNS} | {
        "log10_income": F.log10(INCOME)
    }
    return profile.histograms(
        df, series, dict.fromkeys(HISTOGRAM_COLUMNS, 30) | {"log10_income": 50}, TARGET
    )


@job(
    "dimension string, level string, n bigint, n_bad bigint, rate double, std_error double, overall_rate double"
)
def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default rate of each category level and named risk segment with the portfolio rate.

    The standard error helps distinguish real differences from sampling noise in small groups.
    """
    return _segment_rates(
        materialize(load_labelled_applications(spark, data_dir, *CATEGORICAL_COLUMNS))
    )


@job(
    "feature string, bin int, bin_lo double, bin_hi double, midpoint double, n bigint, n_bad bigint, rate double"
)
def default_rate_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per quantile bin of debt-to-income, loan amount, utilisation and loan count."""
    labelled_df = materialize(
        load_labelled_applications(spark, data_dir, *QUANTILE_BINS)
    )
    return rates.rate_by_quantile(labelled_df, QUANTILE_BINS, TARGET)


@job("column_a string, column_b string, n bigint, pearson double, redundant boolean")
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric features and target, flagging |r| > 0.8 as redundant."""
    columns = [*NUMERIC_COLUMNS, TARGET]
    return association.correlations(applications(spark, data_dir, *columns), columns)


@job(
    "feature string, n bigint, pearson double, spearman double, kendall_tau_a double, strength_rank int"
)
def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by their correlation with default.

    Rank correlations much stronger than Pearson's indicate that outliers are masking a real association.
    """
    labelled_df = materialize(
        load_labelled_applications(spark, data_dir, *NUMERIC_COLUMNS)
    )
    return association.target_correlations(labelled_df, NUMERIC_COLUMNS, TARGET)


@job(
    "column_a string, column_b string, n bigint, concordant bigint, discordant bigint, kendall_tau_a double, "
    "spearman double"
)
def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Kendall and Spearman correlations, both robust to outliers, for each numeric feature pair."""
    return ranks.rank_correlations(
        applications(spark, data_dir, *NUMERIC_COLUMNS), sorted(NUMERIC_COLUMNS)
    )


@job(
    "column_a string, column_b string, n bigint, levels_a bigint, levels_b bigint, chi2 double, cramers_v double"
)
def categorical_association(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute Cramer's V for each pair among the categorical columns and target. Writes ``contingency_counts``."""
    columns = [*CATEGORICAL_COLUMNS, "broker", TARGET]
    pairs = list(combinations(sorted(columns), 2))
    df = applications(spark, data_dir, *columns).withColumn(
        "broker", normalize_category("broker")
    )
    counts_df = Store(spark, out).write(
        "contingency_counts", association.contingency_counts(df, pairs)
    )
    pairs_df = create_small_df(spark, pairs, "column_a string, column_b string")
    report_df = pairs_df.join(
        association.contingency_measures(counts_df), association.PAIR_COLUMNS, "left"
    )
    return report_df.fillna(0, ["n", "levels_a", "levels_b"])


@job(
    "feature string, n bigint, q1 double, q3 double, lower_fence double, upper_fence double, n_below bigint, "
    "n_above bigint, share_below double, share_above double"
)
def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the lower and upper IQR fences for each numeric feature."""
    return profile.outlier_fences(
        materialize(applications(spark, data_dir, *NUMERIC_COLUMNS)), NUMERIC_COLUMNS
    )


@job(
    "pooled boolean, purpose string, n bigint, slope double, intercept double, r2 double, reversed boolean"
)
def group_trend_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress default on loan amount, per purpose and pooled, and flag slope reversals (Simpson's paradox)."""
    labelled_df = load_labelled_applications(
        spark, data_dir, "purpose", "loan_amount_pln"
    )
    return association.group_trends(labelled_df, "loan_amount_pln", TARGET, "purpose")
