"""Deterministic samples, splits, folds and permutations, all keyed on row id."""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import to_fraction, indicator, total, translate
from lendlens.functions.randomness import SEED, uniform
from lendlens.operators.core.ordering import add_row_number
from lendlens.operators.core.quantiles import compute_order_statistics
from lendlens.operators.core.reshape import explode_cases, melt
from lendlens.runtime import materialize

TEST_FOLD = 0


def sample_rows(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Return a uniform random sample of exactly ``n`` rows, or all rows if there are fewer."""
    return df.orderBy(uniform(key, "sample", seed), key).limit(n)


def _assign_stratified_splits(
    df: DataFrame,
    key: str,
    stratify: str | None,
    split_sizes: Callable[[int], list[int]],
    seed: int,
) -> Column:
    """Return a random 0-based split index that divides a stratum of n rows into splits of exactly ``split_sizes(n)``.

    Only the random-value thresholds between splits are computed, so the rows themselves are never shuffled.
    """
    random_value = uniform(key, "split", seed)
    stratum = (
        F.lit("all")
        if stratify is None
        else F.concat_ws("=", F.lit(stratify), F.col(stratify))
    )
    thresholds = compute_order_statistics(
        df.select(stratum.alias("series"), random_value.alias("value")),
        lambda _, n: [
            start for start in itertools.accumulate(split_sizes(n)) if start < n
        ],
    )
    split_by_stratum = {
        name: total(indicator(random_value >= cutoff) for cutoff in cutoffs)
        for name, cutoffs in thresholds.items()
    }
    return translate(stratum, split_by_stratum, otherwise=0)


def _share_to_count(share: float, n: int) -> int:
    return math.floor(to_fraction(share) * n + Fraction(1, 2))


def assign_folds(
    df: DataFrame,
    key: str,
    stratify: str | None,
    folds: int = 5,
    test_share: float = 0.0,
    seed: int = SEED,
) -> Column:
    """Return a fold column for ``df``: ``TEST_FOLD`` for test rows and 1 to ``folds`` for the rest.

    Within each stratum, the test share is exact to the nearest row and fold sizes differ by at most one row.
    """

    def compute_fold_sizes(n: int) -> list[int]:
        test_size = _share_to_count(test_share, n)
        return [test_size, *((n - test_size + fold) // folds for fold in range(folds))]

    return _assign_stratified_splits(df, key, stratify, compute_fold_sizes, seed)


def held_out(
    df: DataFrame, key: str, stratify: str | None, share: float = 0.3, seed: int = SEED
) -> Column:
    """Return a boolean column marking the rows of ``df`` that ``assign_folds`` puts in the test set."""
    return assign_folds(df, key, stratify, 1, share, seed) == TEST_FOLD


def three_way_split(
    df: DataFrame,
    key: str,
    stratify: str | None,
    test_share: float,
    valid_share: float,
    seed: int = SEED,
) -> Column:
    """Return a column labelling each row of ``df`` 'test', 'valid' or 'train'. Test rows match ``held_out``."""
    split_index = _assign_stratified_splits(
        df,
        key,
        stratify,
        lambda n: [_share_to_count(test_share, n), _share_to_count(valid_share, n)],
        seed,
    )
    return F.lit(["test", "valid", "train"])[split_index]


def is_holdout_group(group: str, share: float = 0.3, seed: int = SEED) -> Column:
    """Return a boolean column that holds out entire groups, each with probability ``share``."""
    return uniform(group, "group split", seed) < share


def random_flags(
    df: DataFrame, key: str, counts: Mapping[str, int], seed: int = SEED
) -> dict[str, Column]:
    """Return independent random flag columns for ``df``, each true for exactly ``counts[name]`` rows."""
    random_values = {name: uniform(key, f"flag {name}", seed) for name in counts}
    thresholds = compute_order_statistics(
        melt(df, random_values, name="series"),
        lambda name, _: [counts[name] - 1] if counts[name] else [],
    )
    return {
        name: value <= thresholds[name][0] if name in thresholds else F.lit(False)
        for name, value in random_values.items()
    }


def _assign_permuted_indices(
    df: DataFrame, key: str, num_permutations: int, seed: int
) -> tuple[DataFrame, list[Column]]:
    """Index the rows in random order, and return them with ``num_permutations`` cyclic shifts of that index.

    Each shift is a random permutation of the rows, and all of them reuse a single ranking.
    """
    randomized_df = df.withColumn("_draw", uniform(key, "shuffle", seed))
    indexed_df = materialize(
        add_row_number(randomized_df, ["_draw", key], rank="_seat").drop("_draw")
    )
    n = max(indexed_df.count(), 1)
    offsets = np.random.default_rng(seed).choice(
        n, num_permutations, replace=n < num_permutations
    )
    return indexed_df, [(F.col("_seat") + int(offset)) % n + 1 for offset in offsets]


def shuffle_columns(
    df: DataFrame, key: str, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Permute each numeric column separately, preserving its values but breaking its correlation with the others.

    The output rows are synthetic, so ``key`` holds a row number rather than an original id.
    """
    indexed_df, permuted_indices = _assign_permuted_indices(
        df.select(key, *columns), key, len(columns), seed
    )
    cases = [
        {key: row_index, "column": index, "value": F.col(column).cast("double")}
        for index, (column, row_index) in enumerate(zip(columns, permuted_indices))
    ]
    pivot_aggs = (
        F.max(F.when(F.col("column") == index, F.col("value"))).alias(c)
        for index, c in enumerate(columns)
    )
    return explode_cases(indexed_df, cases).groupBy(key).agg(*pivot_aggs)


def add_donor_rows(
    df: DataFrame, key: str, columns: Sequence[str], repeats: int, seed: int = SEED
) -> DataFrame:
    """Replicate each row once per ``repeat``, adding the ``columns`` of a random row as a ``donor`` struct.

    Within a repeat, every row is used as a donor exactly once.
    """
    indexed_df, permuted_indices = _assign_permuted_indices(df, key, repeats, seed)
    cases = [
        {"_seat": row_index, "repeat": repeat, "donor": F.struct(*columns)}
        for repeat, row_index in enumerate(permuted_indices)
    ]
    return explode_cases(indexed_df, cases).join(indexed_df, "_seat").drop("_seat")
