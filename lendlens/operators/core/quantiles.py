"""Exact order statistics without a global sort or shuffle of the data.

A quantile sketch with bounded rank error brackets each target position between two values. Each further
scan narrows the brackets about a hundredfold, until they contain few enough distinct values to count
and collect. A million rows take two scans and a trillion take five.

Medians are needed for many columns at once, which makes sketches expensive. They use radix selection instead, over
blocks that each task sorts once.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import to_fraction
from lendlens.operators.core.blocks import Blocks, as_matrix, map_batches
from lendlens.operators.core.ordering import add_running_aggregates
from lendlens.operators.core.reshape import ColumnSpec, melt, to_column_map
from lendlens.runtime import collect_bounded, create_small_df

GRID_STEPS = 512
# The sketch's rank error is at most half a grid step, and brackets allow a margin of one full step.
SKETCH_ACCURACY = 2 * GRID_STEPS
BRACKET_ROWS = 20_000
MAX_SERIES = 1_000
BATCHES_PER_BLOCK = 8
BITS_PER_SCAN = 11
SIGN_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class _Bracket:
    """Lower and upper bounds on the value at a position in a sorted series, about ``inside`` rows apart."""

    series: str
    position: Fraction
    low: float = -math.inf
    high: float = math.inf
    inside: float = math.inf

    def narrowed(
        self, num_below: int, inside: int, grid: Sequence[float]
    ) -> "_Bracket":
        """Return a narrower bracket, given the row count at or below ``low`` and a sketch of rows strictly inside."""
        if inside == 0:
            return replace(self, inside=0)
        low_index = (math.floor(self.position) - num_below) * GRID_STEPS // inside - 1
        high_index = (
            math.ceil(self.position) + 1 - num_below
        ) * GRID_STEPS // inside + 2
        return replace(
            self,
            low=self.low if low_index < 0 else grid[min(low_index, GRID_STEPS)],
            high=self.high if high_index > GRID_STEPS else grid[max(high_index, 0)],
            inside=inside * (high_index - low_index + 1) / GRID_STEPS,
        )


def _sketch(column: str) -> list[Column]:
    grid = ", ".join(f"{step / GRID_STEPS}D" for step in range(GRID_STEPS + 1))
    percentiles = F.expr(
        f"percentile_approx({column}, array({grid}), {SKETCH_ACCURACY})"
    )
    return [F.count(column).alias("inside"), percentiles.alias("grid")]


def _narrow_brackets(values: DataFrame, brackets: Sequence[_Bracket]) -> list[_Bracket]:
    rows = [
        (index, bracket.series, bracket.low, bracket.high)
        for index, bracket in enumerate(brackets)
    ]
    brackets_df = create_small_df(
        values.sparkSession, rows, "slot int, series string, low double, high double"
    )
    value = F.col("value")
    sketches = (
        values.join(F.broadcast(brackets_df), "series")
        .withColumn(
            "within", F.when((value > F.col("low")) & (value < F.col("high")), value)
        )
        .groupBy("slot")
        .agg(F.count_if(value <= F.col("low")).alias("below"), *_sketch("within"))
        .collect()
    )
    return [
        brackets[row.slot].narrowed(row.below, row.inside, row.grid)
        for row in sorted(sketches)
    ]


def _resolve_brackets(values: DataFrame, brackets: Sequence[_Bracket]) -> list[float]:
    """Return the exact value at each bracket's position.

    Values between brackets are clamped to the next lower bound, which preserves ranks and leaves few distinct values.
    """
    rows, max_high_by_series = [], {}
    for bracket in sorted(brackets, key=lambda bracket: bracket.position):
        previous_high = max_high_by_series.get(bracket.series, -math.inf)
        rows.append((bracket.series, previous_high, bracket.low, bracket.high))
        max_high_by_series[bracket.series] = max(previous_high, bracket.high)
    intervals_df = create_small_df(
        values.sparkSession,
        rows,
        "series string, after double, low double, high double",
    )
    matched_df = values.join(F.broadcast(intervals_df), "series").where(
        "value > after AND value <= high"
    )
    counts = (
        matched_df.groupBy("series", F.greatest("value", "low").alias("value"))
        .count()
        .toArrow()
        .to_pandas()
    )

    counts_by_series = dict(list(counts.sort_values("value").groupby("series")))
    results = []
    for bracket in brackets:
        series_counts = counts_by_series[bracket.series]
        ranks = [math.floor(bracket.position), math.ceil(bracket.position)]
        lower, upper = series_counts["value"].to_numpy()[
            np.searchsorted(series_counts["count"].cumsum(), ranks, side="right")
        ]
        results.append(float(lower + (upper - lower) * float(bracket.position % 1)))
    return results


def compute_order_statistics(
    values: DataFrame,
    positions: Callable[[str, int], Iterable[Fraction | int]],
    bracket_rows: int = BRACKET_ROWS,
) -> dict[str, list[float]]:
    """Return the values at the given positions of each sorted series in a ``(series, value)`` table.

    ``positions(series, n)`` returns 0-based positions; fractional positions are interpolated. Nulls
    and non-finite values are skipped, and series with no values or positions are omitted from the result.
    """
    values = values.where(F.abs("value") < math.inf)
    sketches = collect_bounded(
        values.groupBy("series").agg(*_sketch("value")), MAX_SERIES, "series"
    )
    brackets = [
        _Bracket(row.series, Fraction(position)).narrowed(0, row.inside, row.grid)
        for row in sketches
        for position in positions(row.series, row.inside)
    ]
    if not brackets:
        return {}
    # The two rows adjacent to a position may remain inside the bracket however narrow it gets.
    while any(bracket.inside - 2 > bracket_rows for bracket in brackets):
        brackets = _narrow_brackets(values, brackets)
    results: dict[str, list[float]] = {}
    for bracket, value in zip(brackets, _resolve_brackets(values, brackets)):
        results.setdefault(bracket.series, []).append(value)
    return results


def exact_quantiles(
    df: DataFrame,
    columns: ColumnSpec,
    levels: Sequence[float | Fraction] | Mapping[str, Sequence[Fraction]],
) -> dict[str, list[float]]:
    """Return exact quantiles of each column that has values, interpolated linearly at ``level * (n - 1)``.

    ``levels`` is either a sequence shared by all columns or a per-column mapping.
    """
    levels_by_column = (
        levels
        if isinstance(levels, Mapping)
        else dict.fromkeys(to_column_map(columns), levels)
    )
    return compute_order_statistics(
        melt(df, columns, name="series"),
        lambda series, n: [
            to_fraction(level) * (n - 1) for level in levels_by_column[series]
        ],
    )


def _encode_sorted_blocks(batches: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Yield blocks with each column's finite values encoded as sorted, order-preserving integer codes."""
    for rows in map(np.vstack, batched(batches, BATCHES_PER_BLOCK)):
        column_bits = (
            (values[np.isfinite(values)] + 0.0).view(np.uint64) for values in rows.T
        )
        yield [
            np.sort(np.where(bits >= SIGN_BIT, ~bits, bits | SIGN_BIT))
            for bits in column_bits
        ]


def _count_codes_below(
    block: Sequence[np.ndarray], probes: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    """Return each column's total number of codes and the number below each ``prefix + offset`` probe."""
    prefixes, offsets = probes
    counts_below = [
        codes.searchsorted(column_prefixes[:, None] + offsets)
        for codes, column_prefixes in zip(block, prefixes)
    ]
    return [np.array([*map(len, block)]), np.array(counts_below)]


def exact_medians(df: DataFrame, columns: ColumnSpec) -> dict[str, float]:
    """Return the exact median of each column that has finite values."""
    columns = to_column_map(columns)
    values = df.select(
        *(
            column.cast("double").alias(str(i))
            for i, column in enumerate(columns.values())
        )
    )
    median_codes = np.zeros((len(columns), 2), np.uint64)
    with Blocks(
        map_batches(values, as_matrix).mapPartitions(_encode_sorted_blocks)
    ) as blocks:
        for shift in reversed(range(0, 64, BITS_PER_SCAN)):
            offsets = (
                np.arange(2 ** min(BITS_PER_SCAN, 64 - shift), dtype=np.uint64) << shift
            )
            if (
                counts := blocks.total(_count_codes_below, (median_codes, offsets))
            ) is None:
                return {}
            sizes, counts_below = counts
            ranks = np.column_stack([(sizes - 1) // 2, sizes // 2])
            median_codes += offsets[(counts_below <= ranks[..., None]).sum(axis=-1) - 1]
    median_pairs = (
        np.where(median_codes >= SIGN_BIT, median_codes ^ SIGN_BIT, ~median_codes)
        .view(np.float64)
        .tolist()
    )
    return {
        name: lower + (upper - lower) / 2
        for name, n, (lower, upper) in zip(columns, sizes, median_pairs)
        if n
    }


def bin_quantile_levels(bins: int) -> list[Fraction]:
    """Return the quantile levels that split data into ``bins`` equal-frequency bins."""
    return [Fraction(step, bins) for step in range(1, bins)]


def median_by_group(df: DataFrame, by: str, column: str) -> DataFrame:
    """Compute the exact ``median`` of a column per group, for any number and size of groups."""
    counts = (
        df.where(F.isnotnull(column)).groupBy(by, column).agg(F.count("*").alias("n"))
    )
    cumulative_counts = add_running_aggregates(
        counts, [column], [by], totals=True, upto=("sum", "n")
    )
    midpoint = F.col("upto_total") / 2
    median_rows = cumulative_counts.where(
        (F.col("upto") - F.col("n") <= midpoint) & (midpoint <= F.col("upto"))
    )
    return median_rows.groupBy(by).agg(F.avg(column).alias("median"))
