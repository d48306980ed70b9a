"""Reshaping helpers that let a single aggregation cover many columns or cases."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.runtime import create_small_df, materialize

ColumnSpec = Sequence[str] | Mapping[str, Column]


def to_column_map(columns: ColumnSpec) -> dict[str, Column]:
    """Normalise column names or named expressions to a mapping from name to expression."""
    return (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: F.col(name) for name in columns}
    )


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def melt(
    df: DataFrame,
    columns: ColumnSpec,
    keep: Sequence[str] = (),
    name: str = "feature",
    value: str = "value",
    dtype: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and column, with the column's ``name`` and ``value``. Nulls are kept."""
    values = {
        label: column.cast(dtype) for label, column in to_column_map(columns).items()
    }
    return df.select(*keep, *alias_columns(**values)).unpivot(
        list(keep), list(values), name, value
    )


def explode_cases(
    df: DataFrame, cases: Iterable[Mapping[str, object]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per case. All cases must define the same fields, as columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(field) for field, value in case.items()))
        for case in cases
    )
    return df.select(*keep, F.inline(F.array(*structs)))


def fill_missing_rows(
    report: DataFrame, column: str, names: Iterable[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Reindex a report on ``names``, adding missing rows and filling nulls in the ``zero`` columns with 0."""
    expected = create_small_df(
        report.sparkSession, [(name,) for name in names], f"{column} string"
    )
    return expected.join(report, column, "left").fillna(0, list(zero))


def aggregate_with_total(
    df: DataFrame, by: str, flag: str, **aggregates: Column
) -> DataFrame:
    """Compute per-group aggregates and a grand total in one pass. The ``flag`` column marks the total row."""
    columns = alias_columns(**aggregates)
    report = materialize(df.rollup(by).agg((F.grouping(by) == 1).alias(flag), *columns))
    if report.isEmpty():
        report = df.agg(F.first(by).alias(by), F.lit(True).alias(flag), *columns)
    return report.select(flag, by, *aggregates)


def crosstab(
    df: DataFrame,
    row_field: str,
    column_field: str,
    row_levels: Sequence,
    column_levels: Sequence,
) -> DataFrame:
    """Return the count ``n`` for every combination of the given levels, including those that never occur."""
    dtypes = dict(df.dtypes)
    cells = [(row, column) for row in row_levels for column in column_levels]
    grid = create_small_df(
        df.sparkSession,
        cells,
        f"{row_field} {dtypes[row_field]}, {column_field} {dtypes[column_field]}",
    )
    counts = df.groupBy(row_field, column_field).agg(F.count("*").alias("n"))
    return grid.join(counts, [row_field, column_field], "left").fillna(0, ["n"])
