"""Regressions of this month's payment on last month's bill and other account features."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.errors import NotEnoughData
from lendlens.functions.aggregates import intercept, slope
from lendlens.functions.numeric import bin_index, number
from lendlens.jobs import job
from lendlens.operators.core.moments import Moments, safe_reciprocal
from lendlens.operators.core.quantiles import bin_quantile_levels, exact_quantiles
from lendlens.operators.core.reshape import alias_columns, explode_cases
from lendlens.operators.core.sampling import held_out
from lendlens.operators.evaluate.losses import regression_errors
from lendlens.operators.models.linear import (
    collinearity,
    elastic_net,
    mean_squared_error,
    fit_ridge,
)
from lendlens.operators.prepare.scaling import polynomial_terms
from lendlens.plans.cards.features import KEY, accounts, is_usable
from lendlens.plans.policy import TARGET, TEST_SHARE
from lendlens.runtime import parallel_map, create_small_df, run_in_parallel
from lendlens.sources.store import Store
from lendlens.sources.tables import BILL_COLUMNS, CARD_ACCOUNTS, PAYMENT_COLUMNS

PAYMENT, BILL = "pay_amt_sep", "bill_amt_aug"
PAYMENT_FEATURES = [
    "log_bill_aug",
    "log_limit",
    "age",
    "education",
    "female",
    "married",
    "months_delayed",
]


def _is_payer() -> Column:
    return (F.col(PAYMENT) > 0) & (F.col(BILL) > 0)


def _load_usable_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usable accounts with a positive bill and payment, including ``PAYMENT_FEATURES`` and ``log_payment``."""
    derived_columns = {
        "log_bill_aug": F.log10(BILL),
        "log_limit": F.log10("limit_bal"),
        "months_delayed": F.col("months_delayed_6m"),
        "log_payment": F.log10(PAYMENT),
    }
    return (
        accounts(spark, data_dir)
        .where(is_usable() & _is_payer())
        .withColumns(derived_columns)
    )


@job(
    "account_id bigint, is_test boolean, log_payment double, predicted double, residual double"
)
def payment_elasticity_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Regress log payment on log bill for paying training accounts, and predict it for all paying accounts.

    The slope is the elasticity: the percentage change in payment for a 1% increase in the bill. Writes
    the slope and intercept as ``line``, and the test set error metrics as ``test_errors``.
    """
    df = CARD_ACCOUNTS.read(spark, data_dir, PAYMENT, BILL, TARGET)
    log_bill, log_payment = (
        F.when(_is_payer(), F.log10(column)) for column in (BILL, PAYMENT)
    )
    df = df.withColumns(
        {"is_test": held_out(df, KEY, TARGET, TEST_SHARE), "log_payment": log_payment}
    )
    regression_aggs = intercept(log_bill, log_payment), slope(log_bill, log_payment)
    fitted_intercept, elasticity = (
        df.where(~F.col("is_test")).agg(*regression_aggs).first()
    )
    scored_df = df.withColumn(
        "predicted", number(fitted_intercept) + number(elasticity) * log_bill
    )
    Store(spark, out).write_all(
        line=create_small_df(
            spark,
            [(elasticity, fitted_intercept)],
            "elasticity double, intercept double",
        ),
        test_errors=scored_df.where("is_test").agg(
            *regression_errors(F.col("log_payment"), F.col("predicted"))
        ),
    )
    return scored_df.withColumn("residual", F.col("log_payment") - F.col("predicted"))


@job("n_features int, feature string, slope double, intercept double, test_r2 double")
def payment_slope_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the slopes and test R2 of OLS regressions of log payment on log bill, with and without log limit.

    Slopes are unstandardised, so each is an elasticity. The bill's slope changes after controlling for the limit.
    """
    payers_df = _load_usable_payers(spark, data_dir)
    is_test = held_out(payers_df, KEY, None, TEST_SHARE)

    def fit_ols(n_features: int) -> list[tuple]:
        moments = Moments.of(
            payers_df.where(~is_test), [*PAYMENT_FEATURES[:n_features], "log_payment"]
        )
        model = fit_ridge(moments)
        slopes = model.coefficients * safe_reciprocal(moments.sd[:-1])
        r2 = (
            payers_df.where(is_test)
            .agg(*regression_errors(F.col("log_payment"), model.margin()))
            .first()["r2"]
        )
        fitted_intercept = model.intercept - slopes @ moments.mean[:-1]
        return [
            (n_features, feature, fitted_slope, fitted_intercept, r2)
            for feature, fitted_slope in zip(model.features, slopes)
        ]

    bill_only_rows, with_limit_rows = parallel_map(fit_ols, (1, 2))
    return create_small_df(
        spark, bill_only_rows + with_limit_rows, payment_slope_comparison.schema
    )


@job(
    "target string, bin int, n bigint, mean_fitted double, mean_residual double, sd_residual double"
)
def payment_residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the payment regression's residuals by bill decile, for both raw and log payment.

    Non-linearity in the means or heteroscedasticity indicates that the target is on the wrong scale.
    """
    payers_df = CARD_ACCOUNTS.read(spark, data_dir, PAYMENT, BILL).where(_is_payer())
    log_bill = F.log10(BILL)
    targets = {"raw": F.col(PAYMENT), "log": F.log10(PAYMENT)}
    deciles, coefficients = run_in_parallel(
        lambda: exact_quantiles(payers_df, [BILL], bin_quantile_levels(10)),
        payers_df.agg(
            *(
                F.array(intercept(log_bill, y), slope(log_bill, y))
                for y in targets.values()
            )
        ).first,
    )
    if None in coefficients[0]:
        raise NotEnoughData("A line needs two distinct bills.")
    cases = [
        {
            "target": name,
            "fitted": fitted_intercept + fitted_slope * log_bill,
            "actual": actual,
        }
        for (name, actual), (fitted_intercept, fitted_slope) in zip(
            targets.items(), coefficients
        )
    ]
    residual = F.col("actual") - F.col("fitted")
    summary_aggs = alias_columns(
        n=F.count("*"),
        mean_fitted=F.avg("fitted"),
        mean_residual=F.avg(residual),
        sd_residual=F.stddev_samp(residual),
    )
    binned_df = payers_df.withColumn("bin", bin_index(F.col(BILL), deciles[BILL]))
    return (
        explode_cases(binned_df, cases, keep=["bin"])
        .groupBy("target", "bin")
        .agg(*summary_aggs)
    )


@job("step int, feature string, alpha double, coefficient double")
def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standardised coefficients of the log-payment model for L2 penalties from 0.01 to 10,000."""
    moments = Moments.of(
        _load_usable_payers(spark, data_dir), [*PAYMENT_FEATURES, "log_payment"]
    )
    rows = [
        (step, feature, alpha, coefficient)
        for step, alpha in enumerate(np.logspace(-2, 4, 40))
        for feature, coefficient in zip(
            PAYMENT_FEATURES, fit_ridge(moments, alpha).coefficients
        )
    ]
    return create_small_df(spark, rows, ridge_path.schema)


@job("penalty string, step int, feature string, alpha double, coefficient double")
def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-payment model's lasso and elastic-net paths, showing which coefficients shrink to zero."""
    moments = Moments.of(
        _load_usable_payers(spark, data_dir), [*PAYMENT_FEATURES, "log_payment"]
    )
    rows = [
        (penalty, step, feature, alpha, coefficient)
        for penalty, l1_ratio in (("lasso", 1.0), ("elastic_net", 0.5))
        for step, alpha in enumerate(np.logspace(-4, 0, 40))
        for feature, coefficient in zip(
            PAYMENT_FEATURES, elastic_net(moments, alpha, l1_ratio).coefficients
        )
    ]
    return create_small_df(spark, rows, lasso_path.schema)


@job("step int, alpha double, train_mse double, valid_mse double, is_best boolean")
def polynomial_ridge_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the ridge penalty of a degree-two polynomial log-payment model by MSE on a 30% validation set."""
    payers_df = _load_usable_payers(spark, data_dir)
    terms = polynomial_terms(PAYMENT_FEATURES)
    is_validation = held_out(payers_df, KEY, None, TEST_SHARE)
    columns = [*PAYMENT_FEATURES, *terms, "log_payment"]
    expanded_df = payers_df.withColumns(terms)
    train_moments, validation_moments = parallel_map(
        lambda condition: Moments.of(expanded_df.where(condition), columns),
        [~is_validation, is_validation],
    )

    alphas = np.logspace(-4, 4, 60)
    errors = np.array(
        [
            [
                mean_squared_error(fit_ridge(train_moments, alpha), moments)
                for moments in (train_moments, validation_moments)
            ]
            for alpha in alphas
        ]
    )
    best_step = int(errors[:, 1].argmin())
    rows = [
        (step, alpha, *errors[step], step == best_step)
        for step, alpha in enumerate(alphas)
    ]
    return create_small_df(spark, rows, polynomial_ridge_curve.schema)


@job("feature string, n bigint, r2 double, vif double")
def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw numeric feature's variance inflation factor; a high VIF means an unstable coefficient."""
    features = ["limit_bal", "age", *BILL_COLUMNS, *PAYMENT_COLUMNS]
    try:
        moments = Moments.of(CARD_ACCOUNTS.read(spark, data_dir), features)
        rows = [
            (feature, moments.n, *metrics)
            for feature, metrics in collinearity(moments).items()
        ]
    except NotEnoughData:
        rows = [(feature, 0, None, None) for feature in features]
    return create_small_df(spark, rows, variance_inflation.schema)
