"""Event rates of a binary target by level, segment, quantile bin and experiment arm."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.aggregates import share
from lendlens.functions.numeric import bin_index
from lendlens.operators.core.quantiles import bin_quantile_levels, exact_quantiles
from lendlens.operators.core.reshape import (
    ColumnSpec,
    alias_columns,
    explode_cases,
    melt,
)
from lendlens.runtime import create_small_df


def _count_aggregates(target: str) -> list[Column]:
    return alias_columns(n=F.count("*"), n_bad=F.count_if(F.col(target) == 1))


def _add_rate(counts_df: DataFrame) -> DataFrame:
    rate = F.try_divide("n_bad", "n")
    return counts_df.withColumns(
        {"rate": rate, "std_error": F.sqrt(F.try_divide(rate * (1 - rate), "n"))}
    )


def rate_by_level(df: DataFrame, dimensions: ColumnSpec, target: str) -> DataFrame:
    """Compute the target rate and its standard error per ``dimension`` and ``level``. Null is treated as a level."""
    levels_df = melt(
        df, dimensions, [target], name="dimension", value="level", dtype="string"
    )
    return _add_rate(
        levels_df.groupBy("dimension", "level").agg(*_count_aggregates(target))
    )


def rate_by_segment(
    df: DataFrame, segments: Mapping[str, Column], target: str
) -> DataFrame:
    """Compute the target rate and its standard error for named segments, which may overlap or be empty."""
    is_bad = F.col(target) == 1
    counts_df = df.agg(
        *(
            F.array(F.count_if(condition), F.count_if(condition & is_bad)).alias(name)
            for name, condition in segments.items()
        )
    )
    cases = [
        {"segment": name, "n": F.col(name)[0], "n_bad": F.col(name)[1]}
        for name in segments
    ]
    return _add_rate(explode_cases(counts_df, cases))


def rate_by_quantile(df: DataFrame, bins: Mapping[str, int], target: str) -> DataFrame:
    """Compute the target rate in each non-empty quantile bin, given the number of ``bins`` per feature.

    Bin edges are deduplicated, so equal values always share a bin and a feature may get fewer bins than requested.
    """
    quantiles = exact_quantiles(
        df,
        list(bins),
        {feature: [0, *bin_quantile_levels(n), 1] for feature, n in bins.items()},
    )
    edges_by_feature = {
        feature: sorted(set(quantiles.get(feature, []))) for feature in bins
    }
    bounds_df = create_small_df(
        df.sparkSession,
        [
            (feature, bin_idx, low, high, (low + high) / 2)
            for feature, edges in edges_by_feature.items()
            for bin_idx, (low, high) in enumerate(
                pairwise(edges * 2 if len(edges) == 1 else edges)
            )
        ],
        "feature string, bin int, bin_lo double, bin_hi double, midpoint double",
    )
    bin_exprs = {
        feature: bin_index(F.col(feature), edges[1:-1])
        for feature, edges in edges_by_feature.items()
    }
    counts_df = (
        melt(df, bin_exprs, [target], value="bin", dtype="int")
        .groupBy("feature", "bin")
        .agg(*_count_aggregates(target))
    )
    return bounds_df.join(counts_df, ["feature", "bin"]).withColumn(
        "rate", F.col("n_bad") / F.col("n")
    )


def uplift(df: DataFrame, by: Sequence[str], treated: str, responded: str) -> DataFrame:
    """Compute the treatment response rate minus the control response rate. Null responses are counted as pending."""
    is_treated = F.col(treated)
    response = F.col(responded)
    agg_exprs = alias_columns(
        n_pending=F.count_if(response.isNull()),
        n_treated=F.count_if(is_treated & response.isNotNull()),
        n_control=F.count_if(~is_treated & response.isNotNull()),
        treated_rate=share(response, among=is_treated),
        control_rate=share(response, among=~is_treated),
    )
    return (
        df.groupBy(*by)
        .agg(*agg_exprs)
        .withColumn("uplift", F.col("treated_rate") - F.col("control_rate"))
    )
