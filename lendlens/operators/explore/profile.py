"""Univariate profiling: summary statistics, level counts, histograms and outlier fences."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lendlens.functions.aggregates import most_frequent, share, has_multiple_values
from lendlens.functions.text import normalize_category
from lendlens.operators.core.quantiles import exact_quantiles
from lendlens.operators.core.reshape import (
    ColumnSpec,
    alias_columns,
    melt,
    to_column_map,
    fill_missing_rows,
    aggregate_with_total,
)
from lendlens.runtime import create_small_df, materialize

NUMERIC_SUMMARY_COLUMNS = [
    "mean",
    "sd",
    "minimum",
    "q1",
    "median",
    "q3",
    "maximum",
    "skewness",
]


def level_counts(df: DataFrame, columns: ColumnSpec) -> DataFrame:
    """Return the row count ``n`` per ``column_name`` and ``level``. Null is treated as a level."""
    levels_df = melt(df, columns, name="column_name", value="level", dtype="string")
    return levels_df.groupBy("column_name", "level").agg(F.count("*").alias("n"))


def _describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    value = F.col("value")
    n = F.count("value").cast("double")
    sample_skewness = F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2)
    agg_exprs = alias_columns(
        n_present=F.count(value),
        missing_rate=share(value.isNull()),
        n_distinct=F.count_distinct(value),
        mean=F.avg(value),
        sd=F.stddev_samp(value),
        minimum=F.min(value),
        maximum=F.max(value),
        skewness=F.when((n > 2) & has_multiple_values(value), sample_skewness),
    )
    quartiles_df = create_small_df(
        df.sparkSession,
        [
            (column, *quartiles)
            for column, quartiles in exact_quantiles(
                df, columns, [0.25, 0.5, 0.75]
            ).items()
        ],
        "column_name string, q1 double, median double, q3 double",
    )
    values_df = melt(df, columns, name="column_name")
    return (
        values_df.groupBy("column_name")
        .agg(*agg_exprs)
        .join(quartiles_df, "column_name", "left")
    )


def _describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    non_null_count = F.when(F.isnotnull("level"), F.col("n"))
    n_present = F.coalesce(F.sum(non_null_count), F.lit(0))
    agg_exprs = alias_columns(
        n_present=n_present,
        missing_rate=(F.sum("n") - n_present) / F.sum("n"),
        n_distinct=F.count("level"),
        top_level=most_frequent(F.col("level"), F.col("n")),
        top_count=F.max(non_null_count),
    )
    return level_counts(df, columns).groupBy("column_name").agg(*agg_exprs)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per column.

    Every column gets a missing rate and a distinct count. Numeric columns also get moments and quartiles, and
    categorical columns get their most frequent level.
    """
    numeric_cols = [
        column
        for column in columns
        if isinstance(df.schema[column].dataType, NumericType)
    ]
    categorical_cols = [column for column in columns if column not in numeric_cols]
    schema = (
        "column_name string, n_present bigint, missing_rate double, n_distinct bigint, "
        f"{', '.join(f'{name} double' for name in NUMERIC_SUMMARY_COLUMNS)}, top_level string, top_count bigint"
    )
    report_df = create_small_df(df.sparkSession, [], schema)
    for describe_fn, cols in (
        (_describe_numeric, numeric_cols),
        (_describe_categorical, categorical_cols),
    ):
        if cols:
            report_df = report_df.unionByName(
                describe_fn(df, cols), allowMissingColumns=True
            )
    return fill_missing_rows(
        report_df, "column_name", columns, zero=["n_present", "n_distinct"]
    )


def audit_levels(
    df: DataFrame, columns: Sequence[str], rare_share: float = 0.01
) -> DataFrame:
    """Return each raw level with its share of rows and data quality indicators.

    ``n_spellings`` counts the levels that differ from it only by case or extra whitespace, including itself.
    A column whose ``distinct_share`` is near 1 is an identifier rather than a category.
    """
    counts_df = materialize(level_counts(df, columns))
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.count("level").alias("levels")
    )
    level_share = F.col("n") / F.col("rows")
    audit_cols = alias_columns(
        share=level_share,
        rare=level_share < rare_share,
        canonical=normalize_category("level"),
        n_spellings=F.count("*").over(
            Window.partitionBy("column_name", normalize_category("level"))
        ),
        distinct_share=F.col("levels") / F.col("rows"),
    )
    return counts_df.join(F.broadcast(totals_df), "column_name").select(
        *counts_df.columns, *audit_cols
    )


def value_ranges(df: DataFrame, columns: ColumnSpec) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum of each column, omitting columns with no values."""
    ranges_df = (
        melt(df, columns)
        .dropna()
        .groupBy("feature")
        .agg(F.min("value"), F.max("value"))
    )
    return {column: (low, high) for column, low, high in ranges_df.collect()}


def histograms(
    df: DataFrame,
    series: ColumnSpec,
    bins: Mapping[str, int],
    target: str,
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Compute equal-width histograms, including empty bins. ``n_bad`` counts the rows whose ``target`` is 1.

    Each series is binned over its observed range unless ``ranges`` is given; out-of-range values are not counted.
    """
    series_cols = to_column_map(series)
    bin_exprs = {}
    edges = []
    for name, (low, high) in (ranges or value_ranges(df, series_cols)).items():
        if low == high:
            low, high = low - 0.5, high + 0.5
        n_bins, span = bins[name], high - low
        bin_idx = F.least(
            F.floor(n_bins * (series_cols[name] - low) / span), F.lit(n_bins - 1)
        )
        bin_exprs[name] = F.when(series_cols[name].between(low, high), bin_idx)
        edges += [
            (name, i, low + i * span / n_bins, low + (i + 1) * span / n_bins)
            for i in range(n_bins)
        ]

    bins_df = create_small_df(
        df.sparkSession, edges, "series string, bin int, bin_lo double, bin_hi double"
    )
    binned_df = melt(
        df,
        {name: bin_exprs.get(name, F.lit(None)) for name in series_cols},
        [target],
        "series",
        "bin",
        "int",
    )
    counts_df = binned_df.groupBy("series", "bin").agg(
        *alias_columns(n=F.count("*"), n_bad=F.count_if(F.col(target) == 1))
    )
    return bins_df.join(counts_df, ["series", "bin"], "left").fillna(0, ["n", "n_bad"])


def outlier_fences(
    df: DataFrame,
    columns: Sequence[str],
    whisker: float = 1.5,
    described: DataFrame | None = None,
) -> DataFrame:
    """Compute Tukey fences, ``whisker`` IQRs beyond the quartiles, and count the values strictly outside them.

    Fences are rounded to eight decimals so that floating-point error cannot flag a value on a fence as an outlier.
    Pass the output of ``describe`` as ``described`` to reuse its quartiles.
    """
    if described is None:
        quartiles = exact_quantiles(df, columns, [0.25, 0.75])
    else:
        summary_rows = described.where(
            F.col("column_name").isin(*columns) & F.isnotnull("q1")
        ).collect()
        quartiles = {row.column_name: (row.q1, row.q3) for row in summary_rows}
    fences_df = create_small_df(
        df.sparkSession,
        [
            (
                column,
                q1,
                q3,
                round(q1 - whisker * (q3 - q1), 8),
                round(q3 + whisker * (q3 - q1), 8),
            )
            for column, (q1, q3) in quartiles.items()
        ],
        "feature string, q1 double, q3 double, lower_fence double, upper_fence double",
    )
    is_below = F.col("value") < F.col("lower_fence")
    is_above = F.col("value") > F.col("upper_fence")
    agg_exprs = alias_columns(
        n=F.count("value"),
        **{name: F.first(name) for name in fences_df.columns[1:]},
        n_below=F.count_if(is_below),
        n_above=F.count_if(is_above),
        share_below=share(is_below),
        share_above=share(is_above),
    )
    report_df = (
        melt(df, columns)
        .join(F.broadcast(fences_df), "feature")
        .groupBy("feature")
        .agg(*agg_exprs)
    )
    return fill_missing_rows(
        report_df, "feature", columns, zero=["n", "n_below", "n_above"]
    )


def approx_profile(
    df: DataFrame, by: str, entity: str, value: str, percents: Sequence[int]
) -> DataFrame:
    """Compute an approximate profile per group and ``overall``, in one pass and constant memory per group.

    ``n_entities`` has a standard error under 1%, and each percentile has a rank error of at most 0.1%.
    """
    percentiles = F.percentile_approx(
        value, [percent / 100 for percent in percents], 1_000
    )
    return aggregate_with_total(
        df,
        by,
        "overall",
        n_rows=F.count("*"),
        n_values=F.count(value),
        n_entities=F.hll_sketch_estimate(F.hll_sketch_agg(entity, 14)),
        **{f"p{percent}": percentiles[index] for index, percent in enumerate(percents)},
    )
