"""Usage pattern mining on the product event log, and campaign uplift measurement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.dates import period_start
from lendlens.jobs import job
from lendlens.operators.baskets.itemsets import (
    Itemsets,
    build_baskets,
    format_itemset,
    mine_adoption_sequences,
)
from lendlens.operators.baskets.rules import mine_pair_rules
from lendlens.operators.core.joins import lookup
from lendlens.operators.core.ordering import first_per_group
from lendlens.operators.explore.profile import approx_profile
from lendlens.operators.explore.rates import uplift
from lendlens.plans.products.affinities import MIN_CONFIDENCE, MIN_SUPPORT, format_rules
from lendlens.sources.store import Store
from lendlens.sources.tables import CAMPAIGN_CONTACTS, PRODUCT_CATALOG, PRODUCT_EVENTS

CUSTOMER_KEY = "customer_id"
# Minimum support count, so that a single customer never forms a frequent pattern in a small dataset.
MIN_CUSTOMERS = 2


def _load_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events with a non-null customer and product. They are collected into sets, so need no deduplication."""
    return PRODUCT_EVENTS.delivered(spark, data_dir).where(
        F.isnotnull(CUSTOMER_KEY) & F.isnotnull("product")
    )


@job(
    "overall boolean, product string, n_rows bigint, n_amounts bigint, n_customers bigint, p25 double, p50 double, "
    "p75 double, p99 double"
)
def approximate_product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw product event log in one pass, with approximate customer counts and amount percentiles."""
    report = approx_profile(
        PRODUCT_EVENTS.delivered(spark, data_dir),
        "product",
        CUSTOMER_KEY,
        "amount",
        [25, 50, 75, 99],
    )
    return report.withColumnsRenamed(
        {"n_values": "n_amounts", "n_entities": "n_customers"}
    )


@job("customer_id bigint, month_start date, basket string, n_items int")
def monthly_baskets(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate product events into one basket of distinct products per customer and month. Writes ``baskets``."""
    month = period_start("occurred_at", "month").alias("month_start")
    baskets = build_baskets(
        _load_usage_events(spark, data_dir), [CUSTOMER_KEY, month], "product"
    )
    formatted_df = baskets.withColumns(
        {"basket": format_itemset("items"), "n_items": F.size("items")}
    )
    return Store(spark, out).write("baskets", formatted_df)


@job(
    "itemset string, n_items int, n_baskets bigint, support double, is_closed boolean, is_maximal boolean"
)
def condensed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product itemsets used by at least 3% of customers, and flag the closed and maximal ones.

    Closed itemsets preserve all support counts and maximal itemsets determine which sets are frequent, in far fewer rows.
    """
    baskets = build_baskets(
        _load_usage_events(spark, data_dir), [CUSTOMER_KEY], "product"
    )
    return Itemsets.mine(baskets, MIN_SUPPORT, MIN_CUSTOMERS).condensed().report()


@job(
    "quarter_start date, antecedent string, consequent string, n_both bigint, support double, confidence double, "
    "lift double"
)
def quarterly_family_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between product families separately for each quarter.

    Rolling up to families lets rare products reach minimum support, and quarterly results reveal stale rules.
    """
    enriched_events = lookup(
        _load_usage_events(spark, data_dir),
        PRODUCT_CATALOG.read(spark, data_dir),
        ["product"],
    )
    quarter = period_start("occurred_at", "quarter").alias("quarter_start")
    baskets = build_baskets(
        enriched_events.fillna({"family": "unlisted"}),
        [CUSTOMER_KEY, quarter],
        "family",
    )
    return format_rules(
        mine_pair_rules(baskets, ["quarter_start"], MIN_SUPPORT, MIN_CONFIDENCE)
    )


@job("pattern string, n_items int, n_customers bigint, support double")
def product_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product adoption sequences shared by at least 3% of customers, to identify likely next products."""
    sequences = mine_adoption_sequences(
        _load_usage_events(spark, data_dir),
        CUSTOMER_KEY,
        "product",
        "occurred_at",
        MIN_SUPPORT,
        MIN_CUSTOMERS,
    )
    formatted_df = sequences.withColumns(
        {"pattern": F.array_join("items", " > "), "n_items": F.size("items")}
    )
    return formatted_df.withColumnRenamed("n", "n_customers")


@job(
    "campaign string, n_pending bigint, n_treated bigint, n_control bigint, treated_rate double, "
    "control_rate double, uplift double"
)
def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each campaign's uplift over its randomised control group, since many responders would have bought anyway.

    Only a customer's first assignment in each campaign is used, because only that one is randomised.
    """
    contacts = CAMPAIGN_CONTACTS.delivered(spark, data_dir)
    assignments = first_per_group(
        contacts, ["campaign", CUSTOMER_KEY], ["assigned_at", "contact_id"]
    )
    return uplift(assignments, ["campaign"], "treated", "responded")
