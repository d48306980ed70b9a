"""Bivariate analysis: correlations, contingency measures and trend lines."""

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.aggregates import intercept, pearson, slope
from lendlens.functions.numeric import is_true, number, total
from lendlens.operators.core.joins import lookup
from lendlens.operators.core.ordering import add_running_aggregates, top_k_rows
from lendlens.operators.core.reshape import (
    alias_columns,
    explode_cases,
    melt,
    fill_missing_rows,
    aggregate_with_total,
)
from lendlens.runtime import create_small_df, materialize

PAIR_COLUMNS = ["column_a", "column_b"]


def correlations(
    df: DataFrame, columns: Sequence[str], redundant_above: float = 0.8
) -> DataFrame:
    """Compute the full Pearson matrix in long format. Each pair uses the ``n`` rows where both values are non-null."""
    left_indices, right_indices = zip(
        *combinations_with_replacement(range(len(columns)), 2)
    )
    pairs = F.inline(
        F.arrays_zip(F.lit(list(left_indices)), F.lit(list(right_indices)))
    ).alias("i", "j")
    x = F.col("values")[F.col("i")]
    y = F.col("values")[F.col("j")]
    # Indexing into one array keeps the generated code small enough to be compiled, however many pairs there are.
    stats_df = (
        df.select(F.array(*columns).cast("array<double>").alias("values"))
        .select("values", pairs)
        .where(x.isNotNull() & y.isNotNull())
        .select("i", "j", *alias_columns(x=x, y=y))
        .groupBy("i", "j")
        .agg(*alias_columns(n=F.count("*"), pearson=pearson(F.col("x"), F.col("y"))))
    )
    cells = [
        (a, b, min(i, j), max(i, j))
        for (i, a), (j, b) in product(enumerate(columns), repeat=2)
    ]
    matrix = create_small_df(
        df.sparkSession, cells, "column_a string, column_b string, i int, j int"
    )
    redundant = is_true(
        (F.col("i") != F.col("j")) & (F.abs("pearson") > redundant_above)
    ).alias("redundant")
    return (
        matrix.join(stats_df, ["i", "j"], "left")
        .fillna(0, ["n"])
        .select(*PAIR_COLUMNS, "n", "pearson", redundant)
    )


def find_redundant_groups(matrix: DataFrame) -> dict[str, list[str]]:
    """Map each column to its sorted connected component of redundant pairs, given the output of ``correlations``."""
    pairs = matrix.select(*PAIR_COLUMNS, "redundant").collect()
    groups = {column: {column} for column, _, _ in pairs}
    for column_a, column_b, redundant in pairs:
        if redundant:
            merged = groups[column_a] | groups[column_b]
            groups.update(dict.fromkeys(merged, merged))
    return {column: sorted(members) for column, members in groups.items()}


def _rank_correlations(
    long_df: DataFrame, target: str, levels: Sequence[int]
) -> DataFrame:
    """Compute Spearman's rho and Kendall's tau-a from the counts per distinct value, without enumerating row pairs."""
    count_names = [f"n{index}" for index in range(len(levels))]
    counts = long_df.groupBy("feature", "value").agg(
        *(
            F.count_if(F.col(target) == level).cast("double").alias(name)
            for level, name in zip(levels, count_names)
        )
    )
    cum_counts = add_running_aggregates(
        counts,
        ["value"],
        ["feature"],
        totals=True,
        **{f"upto_{n}": ("sum", n) for n in count_names},
    )
    n_equal = [F.col(name) for name in count_names]
    n_below = [F.col(f"upto_{name}") - F.col(name) for name in count_names]
    level_totals = [F.col(f"upto_{name}_total") for name in count_names]

    # Mean-centred average ranks of the feature value and of each target level.
    value_rank = total(n_below) + (total(n_equal) - total(level_totals)) / 2
    level_ranks = [
        total(level_totals[: i + 1]) - (level_totals[i] + total(level_totals)) / 2
        for i in range(len(levels))
    ]
    covariance = F.sum(
        value_rank * total(n * rank for n, rank in zip(n_equal, level_ranks))
    )
    value_sum_sq = F.sum(total(n_equal) * value_rank**2)
    level_sum_sq = F.sum(total(n * rank**2 for n, rank in zip(n_equal, level_ranks)))

    level_pairs = combinations(range(len(levels)), 2)
    concordance = F.sum(
        total(
            n_equal[high] * n_below[low] - n_equal[low] * n_below[high]
            for low, high in level_pairs
        )
    )
    n = F.sum(total(n_equal))
    return cum_counts.groupBy("feature").agg(
        F.try_divide(covariance, F.sqrt(value_sum_sq * level_sum_sq)).alias("spearman"),
        F.try_divide(concordance, n * (n - 1) / 2).alias("kendall_tau_a"),
    )


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str, levels: Sequence[int] = (0, 1)
) -> DataFrame:
    """Compute Pearson, Spearman and Kendall correlations with an ordinal target, given its ascending ``levels``.

    ``strength_rank`` ranks the features by absolute Pearson correlation.
    """
    long_df = melt(df.where(F.col(target).isin(*levels)), features, [target]).dropna()
    pearson_df = long_df.groupBy("feature").agg(
        *alias_columns(n=F.count("*"), pearson=pearson(F.col("value"), F.col(target)))
    )
    stats_df = pearson_df.join(_rank_correlations(long_df, target, levels), "feature")
    report = fill_missing_rows(stats_df, "feature", features, zero=["n"])
    order_by = [F.abs("pearson").desc_nulls_last(), "feature"]
    return top_k_rows(report, order_by, len(features), "strength_rank").select(
        *report.columns, "strength_rank"
    )


def contingency_counts(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """For each pair of columns, return the count ``n`` of every observed combination of non-null levels."""
    cases = (
        {
            "column_a": a,
            "column_b": b,
            "level_a": F.col(a).cast("string"),
            "level_b": F.col(b).cast("string"),
        }
        for a, b in pairs
    )
    return (
        explode_cases(df, cases)
        .dropna()
        .groupBy(*PAIR_COLUMNS, "level_a", "level_b")
        .agg(F.count("*").alias("n"))
    )


def contingency_measures(counts: DataFrame) -> DataFrame:
    """Compute chi-squared, Cramer's V and mutual information (in nats) from materialized ``contingency_counts``."""
    cells, level_counts = counts, {}
    for side in ("a", "b"):
        marginals = materialize(
            counts.groupBy(*PAIR_COLUMNS, f"level_{side}").agg(
                F.sum("n").alias(f"total_{side}")
            )
        )
        cells = lookup(cells, marginals, [*PAIR_COLUMNS, f"level_{side}"])
        level_counts[f"levels_{side}"] = F.count_distinct(f"level_{side}")

    # These formulas sum over non-empty cells only, so zero-count cells never need to be generated.
    n = F.sum("n")
    scaled_count = F.col("n") / F.col("total_a") / F.col("total_b")
    min_dof = F.least(*level_counts.values()) - 1
    chi2 = F.when(
        min_dof > 0, F.greatest(n * (F.sum(F.col("n") * scaled_count) - 1), F.lit(0.0))
    )
    metrics = alias_columns(
        n=n,
        **level_counts,
        chi2=chi2,
        cramers_v=F.when(
            min_dof > 0, F.least(F.sqrt(chi2 / (n * min_dof)), F.lit(1.0))
        ),
        mutual_information=F.sum(F.col("n") * F.log(scaled_count)) / n + F.log(n),
    )
    return cells.groupBy(*PAIR_COLUMNS).agg(*metrics)


def group_trends(df: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Fit the least-squares line of ``y`` on ``x`` per group and ``pooled`` over all rows.

    A group is ``reversed`` if its slope and the pooled slope have opposite signs (Simpson's paradox).
    """
    xy_cols = F.col(x), F.col(y)
    trends_df = aggregate_with_total(
        df.dropna(subset=[x, y]),
        by,
        "pooled",
        n=F.count("*"),
        slope=slope(*xy_cols),
        intercept=intercept(*xy_cols),
        r2=pearson(*xy_cols) ** 2,
    )
    pooled_slope = number(trends_df.where("pooled").first()["slope"])
    return trends_df.withColumn(
        "reversed", is_true(F.signum("slope") * F.signum(pooled_slope) < 0)
    )
