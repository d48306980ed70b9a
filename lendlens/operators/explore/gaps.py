"""Missing value diagnostics.

These reports do not classify values as missing at random or not, because observed data alone cannot determine that.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.aggregates import mean_where, pearson, share
from lendlens.functions.numeric import indicator, number
from lendlens.operators.core.quantiles import exact_medians
from lendlens.operators.core.reshape import (
    ColumnSpec,
    alias_columns,
    explode_cases,
    melt,
)
from lendlens.runtime import create_small_df, materialize, run_in_parallel


def gap_patterns(df: DataFrame) -> DataFrame:
    """Count the rows with each missingness ``pattern``, given as the sorted names of the null columns."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(column), column) for column in sorted(df.columns)))
    )
    patterns = (
        df.select(null_columns.alias("missing"))
        .groupBy("missing")
        .agg(F.count("*").alias("n"))
    )
    counts = materialize(patterns)
    total_rows = number(counts.agg(F.sum("n")).first()[0])
    return counts.select(
        *alias_columns(
            pattern=F.array_join("missing", ","), n_columns=F.size("missing")
        ),
        "n",
        (F.col("n") / total_rows).alias("share"),
    )


def gaps_by_group(
    df: DataFrame, features: Sequence[str], dimensions: ColumnSpec
) -> DataFrame:
    """Compute each feature's missing rate and mean per level of each dimension.

    ``reweighted_mean`` weights each level's mean by its total row count, which removes the bias of
    ``naive_mean`` if missingness depends only on the dimension.
    """
    levels_df = melt(
        df, dimensions, features, name="dimension", value="level", dtype="string"
    )
    value = F.col("value")
    group_stats = materialize(
        melt(levels_df, features, ["dimension", "level"])
        .groupBy("feature", "dimension", "level")
        .agg(
            *alias_columns(
                n=F.count("*"),
                missing_rate=share(value.isNull()),
                group_mean=F.avg(value),
                seen=F.count(value),
            )
        )
    )

    def weighted_mean(weight: str) -> Column:
        return F.sum(F.col(weight) * F.col("group_mean")) / F.sum(weight)

    means = (
        group_stats.where(F.col("seen") > 0)
        .groupBy("feature", "dimension")
        .agg(
            *alias_columns(
                naive_mean=weighted_mean("seen"), reweighted_mean=weighted_mean("n")
            )
        )
    )
    return group_stats.drop("seen").join(
        F.broadcast(means), ["feature", "dimension"], "left"
    )


def compare_by_missingness(
    df: DataFrame,
    missing_flags: Mapping[str, Column],
    proxies: Sequence[str],
    target: str,
) -> DataFrame:
    """Compare the target rate and proxy column medians between rows with and without each missingness flag.

    ``missing_rate`` is the fraction of rows that listwise deletion would drop, and the shift from ``median_all`` to
    ``median_present`` is the bias it would introduce.
    """
    proxy_cols = {f"{proxy} all": F.col(proxy) for proxy in proxies}
    for (name, is_missing), proxy in product(missing_flags.items(), proxies):
        proxy_cols[f"{proxy} with {name}"] = F.when(is_missing, F.col(proxy))
        proxy_cols[f"{proxy} without {name}"] = F.when(~is_missing, F.col(proxy))
    outcome = F.when(F.col(target).isin(0, 1), F.col(target))
    rates = {
        name: F.array(
            share(flag), mean_where(outcome, flag), mean_where(outcome, ~flag)
        )
        for name, flag in missing_flags.items()
    }
    medians, rates_row = run_in_parallel(
        lambda: exact_medians(df, proxy_cols), df.agg(*alias_columns(**rates)).first
    )

    rows = []
    for name, proxy in product(missing_flags, proxies):
        missing_rate, *bad_rates = rates_row[name]
        proxy_medians = (
            medians.get(f"{proxy} {subset}")
            for subset in ("all", f"with {name}", f"without {name}")
        )
        rows.append((name, proxy, missing_rate, *proxy_medians, *bad_rates))
    schema = (
        "gap string, proxy string, missing_rate double, median_all double, median_missing double, "
        "median_present double, bad_rate_missing double, bad_rate_present double"
    )
    return create_small_df(df.sparkSession, rows, schema)


def audit_mean_imputation(
    df: DataFrame, features: Sequence[str], target: str, band: float = 5.0
) -> DataFrame:
    """Measure the signal that mean imputation would hide from a model.

    Imputed rows become indistinguishable from rows observed within ``band`` of the mean, so the report compares
    their target rates. It also compares the target's correlation with the imputed feature and with a missing indicator.
    """
    outcome = F.col(target)
    audits = {}
    for feature, mean in zip(features, df.agg(*map(F.avg, features)).first()):
        value, fill_value = F.col(feature), number(mean)
        is_missing = value.isNull()
        is_near_mean = F.abs(value - fill_value) < band
        audits[feature] = {
            "feature": F.lit(feature),
            "fill_value": fill_value,
            "n_filled": F.count_if(is_missing),
            "bad_rate_filled": mean_where(outcome, is_missing),
            "n_near": F.count_if(is_near_mean),
            "bad_rate_near": mean_where(outcome, is_near_mean),
            "corr_filled": F.when(
                F.min(value) < F.max(value),
                pearson(F.coalesce(value, fill_value), outcome),
            ),
            "corr_flag": pearson(indicator(is_missing), outcome),
        }
    stats_df = df.agg(
        *(
            F.struct(*alias_columns(**audit)).alias(feature)
            for feature, audit in audits.items()
        )
    )
    return explode_cases(
        stats_df,
        (
            {field: F.col(feature)[field] for field in audits[feature]}
            for feature in features
        ),
    )
