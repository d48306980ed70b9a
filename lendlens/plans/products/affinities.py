"""Association rule mining on product holdings, and cross-sell recommendations based on the rules."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.aggregates import share
from lendlens.functions.numeric import is_true, ratio_at_least
from lendlens.jobs import job
from lendlens.operators.baskets.itemsets import (
    Itemsets,
    basket_from_flags,
    format_itemset,
)
from lendlens.operators.baskets.rules import (
    RULE_SIDES,
    generate_association_rules,
    lift_at_least,
    recommend_items,
    prune_redundant_rules,
)
from lendlens.operators.core.ordering import top_k_per_group, top_k_rows
from lendlens.operators.core.reshape import explode_cases, melt
from lendlens.operators.core.sampling import random_flags
from lendlens.runtime import create_small_df, run_in_parallel
from lendlens.sources.store import Store
from lendlens.sources.tables import PRODUCT_HOLDINGS, PRODUCTS

KEY = PRODUCT_HOLDINGS.key
MIN_SUPPORT = 0.03
MIN_CONFIDENCE = 0.3
MIN_REPORTED_SUPPORT = 0.05
MAX_REPORTED_RULES = 10
MIN_CALL_LIST_LIFT = 1.2
SUPPORT_PERCENTS = [1, 3, 5, 15]


def _build_baskets(holdings: DataFrame) -> DataFrame:
    return holdings.select(KEY, basket_from_flags(PRODUCTS).alias("items"))


def _mine_rules(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    return generate_association_rules(
        Itemsets.mine(baskets, min_support), MIN_CONFIDENCE
    )


def _mine_reportable_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules that are frequent and short enough to report to a product manager."""
    rules = _mine_rules(
        _build_baskets(PRODUCT_HOLDINGS.read(spark, data_dir)), MIN_REPORTED_SUPPORT
    )
    return rules.where((F.size("antecedent") <= 2) & (F.size("consequent") == 1))


def format_rules(rules: DataFrame) -> DataFrame:
    """Format each rule's antecedent and consequent as strings."""
    return rules.withColumns({side: format_itemset(side) for side in RULE_SIDES})


@job(
    "antecedent string, consequent string, n_both bigint, support double, confidence double, lift double, "
    "leverage double, conviction double"
)
def basket_rule_mining(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Mine all association rules between held products with at least 3% support and 30% confidence.

    Confidence overrates rules with a very common consequent; lift corrects for this. Writes each
    product's ``penetration``, the frequent ``itemsets`` and the ``rules``.
    """
    store = Store(spark, out)
    holdings = PRODUCT_HOLDINGS.read(spark, data_dir)
    itemsets = Itemsets.mine(_build_baskets(holdings), MIN_SUPPORT)
    shares = holdings.agg(
        *(share(is_true(F.col(product))).alias(product) for product in PRODUCTS)
    )
    store.write_all(
        penetration=melt(shares, PRODUCTS, name="product", value="share"),
        itemsets=itemsets.report(),
        rules=format_rules(generate_association_rules(itemsets, MIN_CONFIDENCE)),
    )
    return store.read("rules")


@job(
    "rule_rank int, antecedent string, consequent string, support double, confidence double, lift double"
)
def top_pruned_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten short rules by lift, after pruning reversed duplicates and redundant longer rules."""
    pruned_rules = format_rules(
        prune_redundant_rules(_mine_reportable_rules(spark, data_dir))
    )
    return top_k_rows(
        pruned_rules, [F.desc("lift"), *RULE_SIDES], MAX_REPORTED_RULES, "rule_rank"
    )


@job(
    "ranked_by string, rule_rank int, antecedent string, consequent string, support double, confidence double, "
    "lift double"
)
def confidence_versus_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top ten short rules by confidence with the top ten by lift.

    High-confidence rules mostly predict a product that nearly every customer holds, so they are uninformative.
    """
    rules = format_rules(_mine_reportable_rules(spark, data_dir))
    metric_cases = [
        {"ranked_by": metric, "value": F.col(metric)}
        for metric in ("confidence", "lift")
    ]
    rules_by_metric = explode_cases(rules, metric_cases, keep=rules.columns)
    return top_k_per_group(
        rules_by_metric,
        ["ranked_by"],
        [F.desc("value"), *RULE_SIDES],
        MAX_REPORTED_RULES,
        "rule_rank",
    )


@job("support_percent int, n_itemsets bigint, n_rules bigint, best_lift double")
def rule_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itemsets and rules at 1, 3, 5 and 15% support, mining only once at the lowest threshold."""
    min_supports = [Fraction(percent, 100) for percent in SUPPORT_PERCENTS]
    itemsets = Itemsets.mine(
        _build_baskets(PRODUCT_HOLDINGS.read(spark, data_dir)), min(min_supports)
    )

    def build_support_filters(count_col: str) -> list[Column]:
        return [
            ratio_at_least(F.col(count_col), F.lit(itemsets.n_baskets), min_support)
            for min_support in min_supports
        ]

    rule_aggs = (
        F.struct(F.count_if(is_frequent), F.max(F.when(is_frequent, F.col("lift"))))
        for is_frequent in build_support_filters("n_both")
    )
    itemset_counts, rule_stats = run_in_parallel(
        itemsets.table.agg(*map(F.count_if, build_support_filters("n"))).first,
        generate_association_rules(itemsets, MIN_CONFIDENCE).agg(*rule_aggs).first,
    )
    rows = [
        (percent, n, *stats)
        for percent, n, stats in zip(SUPPORT_PERCENTS, itemset_counts, rule_stats)
    ]
    return create_small_df(spark, rows, rule_support_sweep.schema)


@job(
    "n_baskets bigint, real_held bigint, real_rules bigint, real_best_lift double, shuffled_held bigint, "
    "shuffled_rules bigint, shuffled_best_lift double"
)
def rule_null_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rules mined from the real holdings with a null baseline that assigns each product to random customers.

    Random data also yields hundreds of high-confidence rules, but none with a lift far from 1.
    """
    holdings = PRODUCT_HOLDINGS.read(spark, data_dir)
    n_baskets, *holder_counts = holdings.agg(
        F.count("*"), *map(F.count_if, PRODUCTS)
    ).first()

    def compute_rule_stats(flags_df: DataFrame) -> tuple:
        baskets = _build_baskets(flags_df)
        n_held = baskets.agg(F.sum(F.size("items"))).first()[0] or 0
        return n_held, *_mine_rules(baskets).agg(F.count("*"), F.max("lift")).first()

    real_stats, shuffled_stats = run_in_parallel(
        lambda: compute_rule_stats(holdings),
        lambda: compute_rule_stats(
            holdings.withColumns(
                random_flags(holdings, KEY, dict(zip(PRODUCTS, holder_counts)))
            )
        ),
    )
    return create_small_df(
        spark, [(n_baskets, *real_stats, *shuffled_stats)], rule_null_test.schema
    )


@job(
    "customer_id bigint, product string, antecedent string, confidence double, lift double"
)
def cross_sell_prospects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recommend products that customers do not yet hold, using rules with a lift of at least 1.2.

    Each recommendation includes its best rule as a sales talking point. Writes the ``call_list``.
    """
    baskets = _build_baskets(PRODUCT_HOLDINGS.read(spark, data_dir))
    recommendations = recommend_items(
        baskets, _mine_rules(baskets).where(lift_at_least(MIN_CALL_LIST_LIFT))
    )
    call_list = (
        recommendations.withColumn("antecedent", format_itemset("antecedent"))
        .withColumnRenamed("item", "product")
        .drop("items")
    )
    return Store(spark, out).write("call_list", call_list)
