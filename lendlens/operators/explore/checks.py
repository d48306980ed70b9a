"""Data quality checks that count violations without modifying the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.aggregates import has_multiple_values
from lendlens.runtime import create_small_df


def count_duplicates(df: DataFrame, key: Sequence[str]) -> int:
    """Count the rows that deduplicating on ``key`` would remove."""
    key_counts = df.groupBy(*key).agg(F.count("*").alias("_copies"))
    return key_counts.agg(F.sum(F.col("_copies") - 1)).first()[0] or 0


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> dict[str, int]:
    """Count the rows that match each named condition. A condition that evaluates to null is not a violation."""
    return (
        df.agg(*(F.count_if(rule).alias(name) for name, rule in rules.items()))
        .first()
        .asDict()
    )


def constant_columns(df: DataFrame) -> list[str]:
    """Return the columns with at most one distinct value, counting null as a value."""

    def is_constant(column: Column) -> Column:
        return (F.count(column) == 0) | (
            (F.count(column) == F.count("*")) & ~has_multiple_values(column)
        )

    flags = df.agg(*(is_constant(F.col(name)) for name in df.columns)).first()
    return [name for name, flag in zip(df.columns, flags) if flag]


def build_check_report(spark: SparkSession, violations: Mapping[str, int]) -> DataFrame:
    """Build a DataFrame of violation counts, marking checks with no violations as ``passed``."""
    rows = [(name, count, count == 0) for name, count in violations.items()]
    return create_small_df(
        spark, rows, "check_name string, violations bigint, passed boolean"
    )
