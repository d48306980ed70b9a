"""Leakage-free model inputs built from the monthly customer panel and the product event log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.dates import month_index
from lendlens.jobs import job
from lendlens.operators.core.joins import asof_join
from lendlens.operators.core.ordering import first_per_group
from lendlens.operators.core.reshape import alias_columns
from lendlens.operators.core.sampling import is_holdout_group
from lendlens.operators.prepare.history import (
    event_within_horizon,
    add_recency_features,
)
from lendlens.plans.policy import TARGET, TEST_SHARE
from lendlens.runtime import materialize
from lendlens.sources.store import Store
from lendlens.sources.tables import (
    APPLICATIONS,
    CREDIT_DECISIONS,
    CUSTOMER_MONTHS,
    PRODUCT_EVENTS,
)

CUSTOMER_KEY = "customer_id"
HORIZON_MONTHS = 12


def _get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest version of each customer-month, which also deduplicates redelivered rows."""
    return first_per_group(
        snapshots,
        [CUSTOMER_KEY, "month_start"],
        [F.desc("known_at"), F.desc("snapshot_id")],
    )


def assign_customer_split() -> Column:
    """Return a column that assigns a random 30% of customers to 'test' and the rest to 'train'."""
    return F.when(is_holdout_group(CUSTOMER_KEY, TEST_SHARE), "test").otherwise("train")


@job("snapshot_id bigint, customer_id bigint, side string")
def customer_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel by customer, so that no customer appears in both the training and test sets."""
    return CUSTOMER_MONTHS.read(spark, data_dir, CUSTOMER_KEY).withColumn(
        "side", assign_customer_split()
    )


@job(
    "application_id bigint, snapshot_id bigint, month_start date, balance double, payment double, days_past_due int"
)
def point_in_time_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each application to the customer's latest monthly snapshot known before the application time.

    A restatement takes effect at its load time, and a late-arriving older month never replaces a newer one.
    """
    return asof_join(
        APPLICATIONS.read(spark, data_dir, CUSTOMER_KEY, "applied_at"),
        CUSTOMER_MONTHS.delivered(spark, data_dir).drop(TARGET),
        by=CUSTOMER_KEY,
        at="applied_at",
        known_at="known_at",
        newest=["month_start", "known_at", "snapshot_id"],
    )


@job(
    "decision_id bigint, n_events bigint, n_products bigint, tenure_days int, days_since_last int"
)
def point_in_time_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's event count, product count, tenure and recency as of each credit decision."""
    decisions = CREDIT_DECISIONS.read(spark, data_dir, CUSTOMER_KEY, "decided_at")
    events = PRODUCT_EVENTS.read(
        spark, data_dir, CUSTOMER_KEY, "product", "occurred_at"
    )
    features_df = add_recency_features(
        decisions, events, CUSTOMER_KEY, "decided_at", "occurred_at", "product"
    )
    return features_df.withColumnRenamed("n_items", "n_products")


@job(
    "customer_id bigint, n_months bigint, first_month date, last_month date, mean_balance double, "
    "total_payment double, max_days_past_due int, n_bad_months bigint, ever_defaulted int"
)
def panel_to_customer_grain(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Resolve restatements and aggregate the panel to one row per customer.

    Writes ``default_rates``, which compares the default rate per customer with the rate per customer-month.
    """
    customer_aggs = alias_columns(
        n_months=F.count("*"),
        first_month=F.min("month_start"),
        last_month=F.max("month_start"),
        mean_balance=F.avg("balance"),
        total_payment=F.sum("payment"),
        max_days_past_due=F.max("days_past_due"),
        n_known_months=F.count(TARGET),
        n_bad_months=F.count_if(F.col(TARGET) == 1),
        ever_defaulted=F.max(TARGET),
    )
    customers = materialize(
        _get_latest_snapshots(CUSTOMER_MONTHS.delivered(spark, data_dir))
        .groupBy(CUSTOMER_KEY)
        .agg(*customer_aggs)
    )
    rate_aggs = alias_columns(
        per_customer_month=F.try_divide(F.sum("n_bad_months"), F.sum("n_known_months")),
        per_customer=F.avg("ever_defaulted"),
    )
    Store(spark, out).write("default_rates", customers.agg(*rate_aggs))
    return customers


@job("customer_id bigint, month_start date, snapshot_id bigint, defaults_next_year int")
def behavioural_default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer-month by whether the customer defaults within the following twelve months.

    The label is null when the outcome window is incomplete (right-censored), unless a default has already occurred.
    """
    snapshots = CUSTOMER_MONTHS.delivered(spark, data_dir)
    last_month = snapshots.agg(F.max(month_index("month_start"))).first()[0]
    label = event_within_horizon(
        F.col(TARGET) == 1, CUSTOMER_KEY, "month_start", HORIZON_MONTHS, last_month
    )
    return _get_latest_snapshots(snapshots).withColumn("defaults_next_year", label)
