"""Association rule mining, pruning and rule-based recommendations.

A rule table contains the sorted arrays ``antecedent`` and ``consequent``, the counts ``n_antecedent``,
``n_consequent``, ``n_both`` and ``n_baskets``, and the metrics derived from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import ratio_at_least, wide
from lendlens.operators.baskets.itemsets import Itemsets, format_itemset
from lendlens.operators.core.joins import lookup
from lendlens.operators.core.ordering import first_per_group
from lendlens.operators.core.reshape import alias_columns
from lendlens.runtime import materialize

RULE_SIDES = ["antecedent", "consequent"]


def _proper_subsets(items_col: str) -> Column:
    """Return all non-empty proper subsets of an itemset."""
    masks = F.sequence(F.lit(1), F.pow(2, F.size(items_col)).cast("long") - 2)
    subsets = F.transform(
        masks,
        lambda mask: F.filter(items_col, lambda _, index: F.getbit(mask, index) == 1),
    )
    return F.when(F.size(items_col) > 1, subsets)


def _lift_terms() -> tuple[Column, Column]:
    return wide(F.col("n_both")) * F.col("n_baskets"), wide(
        F.col("n_antecedent")
    ) * F.col("n_consequent")


def lift_at_least(min_lift: float) -> Column:
    """Return whether a rule's lift is at least ``min_lift``."""
    return ratio_at_least(*_lift_terms(), min_lift)


def _split_into_rules(
    itemsets: DataFrame, min_confidence: float, by: Sequence[str] = ()
) -> DataFrame:
    """Generate rules from ``items``, ``n`` and ``n_baskets``. All subsets of each itemset must also be present."""
    splits = itemsets.withColumn("antecedent", F.explode(_proper_subsets("items")))
    rule_cols = alias_columns(
        consequent=F.array_except("items", "antecedent"), n_both=F.col("n")
    )
    rules = splits.select(*by, "antecedent", *rule_cols, "n_baskets")
    for side in RULE_SIDES:
        rules = rules.join(
            itemsets.select(*by, "items", "n").toDF(*by, side, f"n_{side}"), [*by, side]
        )

    n_both, n_antecedent, n_consequent, n_baskets = map(
        F.col, ["n_both", "n_antecedent", "n_consequent", "n_baskets"]
    )
    numerator, denominator = _lift_terms()
    metrics = {
        "support": n_both / n_baskets,
        "confidence": n_both / n_antecedent,
        # Use a single division of exact products so that equal lifts (e.g. A -> B and B -> A) tie exactly.
        "lift": numerator.cast("double") / denominator.cast("double"),
        "leverage": (numerator - denominator).cast("double") / n_baskets / n_baskets,
        "conviction": F.try_divide(
            (n_baskets - n_consequent) / n_baskets,
            (n_antecedent - n_both) / n_antecedent,
        ),
    }
    return rules.where(
        ratio_at_least(n_both, n_antecedent, min_confidence)
    ).withColumns(metrics)


def generate_association_rules(itemsets: Itemsets, min_confidence: float) -> DataFrame:
    """Generate all rules that meet ``min_confidence``. Unlike MLlib, this supports multi-item consequents."""
    return _split_into_rules(
        itemsets.table.withColumn("n_baskets", F.lit(itemsets.n_baskets)),
        min_confidence,
    )


def mine_pair_rules(
    baskets: DataFrame, by: Sequence[str], min_support: float, min_confidence: float
) -> DataFrame:
    """Mine two-item rules per group of baskets (e.g. per quarter) in a single pass.

    Intended for small item catalogues: identical baskets are aggregated before being exploded into pairs.
    """
    basket_counts = materialize(
        baskets.groupBy(*by, "items").agg(F.count("*").alias("n"))
    )
    group_sizes = basket_counts.groupBy(*by).agg(F.sum("n").alias("n_baskets"))
    pairs = (
        basket_counts.withColumn("a", F.explode("items"))
        .withColumn("b", F.explode("items"))
        .where("a <= b")
    )
    counts = pairs.groupBy(*by, F.array_distinct(F.array("a", "b")).alias("items")).agg(
        F.sum("n").alias("n")
    )
    frequent = counts.join(group_sizes, list(by)).where(
        ratio_at_least(F.col("n"), F.col("n_baskets"), min_support)
    )
    return _split_into_rules(materialize(frequent), min_confidence, by)


def prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop redundant rules.

    A rule is redundant if a proper subset of its antecedent predicts the same consequent with equal or higher
    lift. If both A -> B and B -> A remain, the one with higher confidence is kept.
    """
    rules = materialize(rules)
    general_rules = rules.select(*RULE_SIDES, "n_both", "n_antecedent").toDF(
        "part", "consequent", "both", "base"
    )
    rule_pairs = rules.withColumn(
        "part", F.explode(_proper_subsets("antecedent"))
    ).join(general_rules, ["part", "consequent"])
    redundant_rules = rule_pairs.where(
        wide(F.col("both")) * F.col("n_antecedent")
        >= wide(F.col("n_both")) * F.col("base")
    )
    remaining_rules = rules.join(
        redundant_rules.select(*RULE_SIDES), RULE_SIDES, "left_anti"
    )
    return first_per_group(
        remaining_rules,
        [F.sort_array(F.array(*RULE_SIDES))],
        ["n_antecedent", format_itemset("antecedent")],
    )


def recommend_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each basket and each ``item`` not in it, return the best rule whose antecedent is a subset of the basket.

    Rules are ranked by highest confidence, then shortest antecedent, then antecedent name. They are matched once
    per distinct basket, using an equi-join on the antecedent's first item.
    """
    key_cols = alias_columns(first=F.col("antecedent")[0], item=F.col("consequent")[0])
    candidate_rules = rules.where(F.size("consequent") == 1).select(
        *key_cols, "antecedent", "confidence", "lift"
    )
    basket_items = (
        baskets.select("items").distinct().withColumn("first", F.explode("items"))
    )
    is_applicable = (
        F.size(F.array_except("antecedent", "items")) == 0
    ) & ~F.array_contains("items", F.col("item"))
    matched = (
        lookup(basket_items, materialize(candidate_rules), ["first"], "inner")
        .where(is_applicable)
        .drop("first")
    )
    order_by = [
        F.desc("confidence"),
        F.size("antecedent"),
        format_itemset("antecedent"),
    ]
    best_rules = first_per_group(matched, ["items", "item"], order_by)
    return lookup(baskets, materialize(best_rules), ["items"], "inner")
