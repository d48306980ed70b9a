"""Scaling and other feature transforms for numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import prod
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.aggregates import has_multiple_values
from lendlens.functions.numeric import bin_index, clip, number
from lendlens.operators.core.quantiles import bin_quantile_levels, exact_quantiles
from lendlens.operators.core.reshape import explode_cases
from lendlens.runtime import run_in_parallel


@dataclass(frozen=True)
class Scaler:
    """Standardises columns to z-scores using the population standard deviation. Columns constant at fit time map to 0."""

    columns: Sequence[str]
    means: Sequence[float | None]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        stddevs = (
            F.when(has_multiple_values(F.col(column)), F.stddev_pop(column)).otherwise(
                0.0
            )
            for column in columns
        )
        return cls(
            list(columns),
            *df.agg(F.array(*map(F.avg, columns)), F.array(*stddevs)).first(),
        )

    @property
    def outputs(self) -> list[str]:
        return [f"{column}_z" for column in self.columns]

    def scores(self) -> list[Column]:
        """Return the z-score expressions in the order of ``columns``."""
        return [
            (
                (F.col(column) - number(mean)) / stddev
                if stddev
                else F.when(F.isnotnull(column), 0.0)
            )
            for column, mean, stddev in zip(self.columns, self.means, self.deviations)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the z-score columns named in ``outputs``."""
        return df.withColumns(dict(zip(self.outputs, self.scores())))


@dataclass(frozen=True)
class AmountStatistics:
    """Fitted statistics for one skewed amount column."""

    mean: float
    deviation: float
    floor: float
    ceiling: float
    high_above: float
    edges: Sequence[float]

    def views(self, value: Column) -> dict[str, Column]:
        return {
            "capped": clip(value, self.floor, self.ceiling),
            "z_score": (value - self.mean) / (self.deviation or 1.0),
            "bin": bin_index(value, self.edges),
            "is_high": value > self.high_above,
        }


@dataclass(frozen=True)
class AmountTransforms:
    """Derives five features from each skewed amount: log, winsorised value, z-score, quantile bin and high-value flag."""

    statistics: Mapping[str, AmountStatistics | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        cap_quantiles: tuple[float, float] = (0.01, 0.99),
        high_quantile: float = 0.75,
        bins: int = 10,
    ) -> Self:
        scaler, quantiles = run_in_parallel(
            lambda: Scaler.fit(df, columns),
            lambda: exact_quantiles(
                df, columns, [*cap_quantiles, high_quantile, *bin_quantile_levels(bins)]
            ),
        )
        statistics = dict.fromkeys(columns)
        for column, mean, stddev in zip(columns, scaler.means, scaler.deviations):
            if column in quantiles:
                floor, ceiling, high_threshold, *edges = quantiles[column]
                statistics[column] = AmountStatistics(
                    mean, stddev, floor, ceiling, high_threshold, edges
                )
        return cls(statistics)

    def long(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per input row and ``feature``. Columns with no values at fit time get only the log transform."""
        output_types = {
            "capped": "double",
            "z_score": "double",
            "bin": "int",
            "is_high": "boolean",
        }
        null_outputs = {
            name: F.lit(None).cast(dtype) for name, dtype in output_types.items()
        }
        cases = []
        for column, stats in self.statistics.items():
            value = F.col(column).cast("double")
            log_value = F.when(value >= 0, F.log1p(value))
            cases.append(
                {
                    "feature": column,
                    "log_value": log_value,
                    **(stats.views(value) if stats else null_outputs),
                }
            )
        return explode_cases(df, cases, keep)


def polynomial_terms(columns: Sequence[str], degree: int = 2) -> dict[str, Column]:
    """Return all powers and interaction terms of ``columns`` from degree 2 up to ``degree``, keyed by name."""
    return {
        "_x_".join(factors): prod(F.col(factor).cast("double") for factor in factors)
        for term_degree in range(2, degree + 1)
        for factors in combinations_with_replacement(columns, term_degree)
    }
