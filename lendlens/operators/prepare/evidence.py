"""Binning, weight of evidence and split search, to measure how features separate good (0) from bad (1) outcomes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import bin_index
from lendlens.operators.core.ordering import first_per_group, add_running_aggregates
from lendlens.operators.core.quantiles import bin_quantile_levels, exact_quantiles
from lendlens.operators.core.reshape import alias_columns, melt
from lendlens.runtime import materialize

# Added to both counts of a bin that lacks a class, to keep its weight of evidence finite.
EMPTY_CLASS_CORRECTION = 0.5
GAIN_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Binning:
    """Maps features to string bin labels: the bin index if numeric, the value itself if categorical."""

    edges: Mapping[str, Sequence[float]]
    categories: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categories: Sequence[str] = (),
        bins: int = 5,
    ) -> Self:
        """Compute quantile bin edges for the numeric features. For fixed bins, construct with ``edges`` instead."""
        quantiles = exact_quantiles(df, numeric, bin_quantile_levels(bins))
        return cls(
            {feature: sorted(set(quantiles.get(feature, []))) for feature in numeric},
            list(categories),
        )

    def bins(self) -> dict[str, Column]:
        """Return a bin expression for each feature. Null values get a null bin."""
        numeric_bins = {
            name: bin_index(F.col(name), edges).cast("string")
            for name, edges in self.edges.items()
        }
        return numeric_bins | {
            name: F.col(name).cast("string") for name in self.categories
        }

    def long(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot to one row per input row and ``feature``, with its ``bin``."""
        return melt(df, self.bins(), keep, value="bin", dtype="string")


def weights_of_evidence(binned_df: DataFrame, target: str) -> DataFrame:
    """Compute ``woe``, log(share of goods / share of bads), per ``feature`` and ``bin``, plus each feature's ``iv``."""
    outcome = F.col(target)
    class_counts = alias_columns(
        n_good=F.count_if(outcome == 0), n_bad=F.count_if(outcome == 1)
    )
    counts_df = materialize(binned_df.groupBy("feature", "bin").agg(*class_counts))
    totals_df = counts_df.groupBy("feature").agg(
        *alias_columns(goods=F.sum("n_good"), bads=F.sum("n_bad"))
    )

    correction = F.when(
        F.least("n_good", "n_bad") == 0, EMPTY_CLASS_CORRECTION
    ).otherwise(0.0)
    good_share = F.try_divide(F.col("n_good") + correction, "goods")
    bad_share = F.try_divide(F.col("n_bad") + correction, "bads")
    woe_df = counts_df.join(F.broadcast(totals_df), "feature").withColumn(
        "woe", F.log(good_share / bad_share)
    )
    iv_df = woe_df.groupBy("feature").agg(
        F.sum((good_share - bad_share) * F.col("woe")).alias("iv")
    )
    return woe_df.drop("goods", "bads").join(F.broadcast(iv_df), "feature")


def _entropy(rate: Column) -> Column:
    return F.coalesce(-rate * F.log2(rate) - (1 - rate) * F.log2(1 - rate), F.lit(0.0))


IMPURITY_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "gini": lambda rate: 2 * rate * (1 - rate),
    "entropy": _entropy,
}


def find_best_splits(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Find the highest-gain split ``value <= cut`` per feature and impurity measure. Ties go to the smallest ``cut``."""
    long_df = melt(df, features, [target], value="cut").dropna()
    counts_df = long_df.groupBy("feature", "cut").agg(
        *alias_columns(n=F.count("*"), bad=F.count_if(F.col(target) == 1))
    )
    splits_df = (
        add_running_aggregates(
            counts_df,
            ["cut"],
            ["feature"],
            totals=True,
            n_left=("sum", "n"),
            bad_left=("sum", "bad"),
        )
        .withColumn("n_right", F.col("n_left_total") - F.col("n_left"))
        .where(F.col("n_right") > 0)
    )
    n = F.col("n_left_total")
    n_bad = F.col("bad_left_total")
    child_counts = [
        (F.col("n_left"), F.col("bad_left")),
        (F.col("n_right"), n_bad - F.col("bad_left")),
    ]
    gain_exprs = {
        name: impurity(n_bad / n)
        - sum(
            child_n / n * impurity(child_bad / child_n)
            for child_n, child_bad in child_counts
        )
        for name, impurity in IMPURITY_FUNCTIONS.items()
    }
    gains_df = materialize(
        melt(
            splits_df,
            gain_exprs,
            ["feature", "cut", "n_left", "n_right"],
            "impurity",
            "gain",
        )
    )

    keys = ["feature", "impurity"]
    max_gain_df = gains_df.groupBy(*keys).agg(F.max("gain").alias("largest"))
    best_splits_df = gains_df.join(F.broadcast(max_gain_df), keys).where(
        F.col("gain") >= F.col("largest") - GAIN_TOLERANCE
    )
    return first_per_group(best_splits_df, keys, ["cut"]).select(
        *keys, "cut", "gain", "n_left", "n_right"
    )
