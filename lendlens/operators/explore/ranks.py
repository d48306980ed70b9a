"""Exact Spearman and Kendall correlations between all numeric columns, without a self-join of the rows.

Each column is range-partitioned into stripes with a bounded row count. A value that would span a stripe boundary gets
its own stripe, in which all rows are tied. For two columns, a pair of rows shares a stripe of the first column, or
else a stripe of the second, or neither. The first two cases are handled by counting inversions within a task. In the
last case the stripes alone determine the order, so the pairs are counted with running sums over the stripe-by-stripe
contingency table.
"""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendlens.functions.numeric import wide
from lendlens.operators.core.joins import lookup
from lendlens.operators.core.ordering import add_running_aggregates
from lendlens.operators.core.reshape import alias_columns
from lendlens.runtime import create_small_df, materialize

STRIPE_ROWS = 250_000
PAIR_COLUMNS = ["a", "b"]
PAIR_COUNTS_SCHEMA = pa.schema(
    {
        "a": pa.int32(),
        "b": pa.int32(),
        "concordant": pa.int64(),
        "discordant": pa.int64(),
    }
)


def count_inversions(codes: np.ndarray) -> int:
    """Count the pairs of non-negative integers in which the larger one comes first.

    An inverted pair shares a bit prefix and then has a 1 before a 0. A stable partition on each bit in turn keeps
    codes with the same prefix contiguous and in their original order.
    """
    inversions = 0
    for bit in reversed(range(int(codes.max(initial=0)).bit_length())):
        is_set = (codes >> bit) & 1 == 1
        set_before = np.cumsum(is_set) - is_set
        is_group_start = np.diff(codes >> (bit + 1), prepend=-1) != 0
        inversions += int(
            (set_before - np.maximum.accumulate(set_before * is_group_start))[
                ~is_set
            ].sum()
        )
        codes = np.concatenate([codes[~is_set], codes[is_set]])
    return inversions


def count_concordance(x: np.ndarray, y: np.ndarray) -> tuple[int, int]:
    """Count the concordant and discordant pairs of ``x`` and ``y``. Tied pairs count as neither."""
    x, y = (np.unique(values, return_inverse=True)[1] for values in (x, y))
    joint_codes = np.sort(x * len(y) + y)
    tie_group_sizes = (
        np.unique(codes, return_counts=True)[1] for codes in (x, y, joint_codes)
    )
    tied_x, tied_y, tied_both = (
        int(sizes @ (sizes - 1)) // 2 for sizes in tie_group_sizes
    )
    discordant = count_inversions(joint_codes % max(len(y), 1))
    return math.comb(len(x), 2) - tied_x - tied_y + tied_both - discordant, discordant


def _count_pairs_within_stripe(rows: pa.Table) -> pa.Table:
    col_idx = rows["a"][0].as_py()
    sort_keys = (
        rows["places"].combine_chunks().flatten().to_numpy(False).reshape(len(rows), -1)
    )
    pair_counts = [
        (
            *sorted([col_idx, other_idx]),
            *count_concordance(
                *sort_keys[~np.isnan(sort_keys[:, other_idx])][
                    :, [col_idx, other_idx]
                ].T
            ),
        )
        for other_idx in range(sort_keys.shape[1])
        if other_idx != col_idx
    ]
    return pa.Table.from_pylist(
        [dict(zip(PAIR_COUNTS_SCHEMA.names, record)) for record in pair_counts],
        PAIR_COUNTS_SCHEMA,
    )


def _compute_cell_ranks(rows: DataFrame, n_columns: int, stripe_rows: int) -> DataFrame:
    """Return a ``cells`` array per row, with each value's ``stripe`` and ``ranks``, or null for a missing value.

    ``ranks[b]`` is the value's rank among the rows where column ``b`` is also non-null. Ties get their average rank.
    Ranks are centered on their mean and doubled so that they remain integers.
    """
    values_df = rows.select(
        "row", "values", F.posexplode("values").alias("a", "value")
    ).dropna(subset=["value"])
    counts_df = values_df.groupBy("a", "value").agg(
        *(F.count(F.col("values")[b]).alias(f"n{b}") for b in range(n_columns))
    )
    cumulative_df = add_running_aggregates(
        counts_df,
        ["value"],
        ["a"],
        totals=True,
        **{f"upto{b}": ("sum", f"n{b}") for b in range(n_columns)},
    )

    n, cumulative_n = (
        F.array(*(f"{prefix}{b}" for b in range(n_columns)))[F.col("a")]
        for prefix in ("n", "upto")
    )
    first_bucket, last_bucket = (
        F.floor(position / stripe_rows)
        for position in (cumulative_n - n, cumulative_n - 1)
    )
    ranks = F.array(
        *(
            2 * F.col(f"upto{b}") - F.col(f"n{b}") - F.col(f"upto{b}_total")
            for b in range(n_columns)
        )
    )
    cell = F.struct(
        *alias_columns(
            stripe=2 * first_bucket + (last_bucket > first_bucket).cast("int"),
            ranks=ranks,
        )
    )
    rank_lookup_df = materialize(cumulative_df.select("a", "value", cell.alias("cell")))
    ranked_df = lookup(values_df.drop("values"), rank_lookup_df, ["a", "value"])
    cell_maps_df = ranked_df.groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("a", "cell"))).alias("cells")
    )
    return materialize(
        cell_maps_df.select(
            F.array(*(F.col("cells")[a] for a in range(n_columns))).alias("cells")
        )
    )


def _count_pairs_across_stripes(grid_df: DataFrame, last_stripe: int) -> DataFrame:
    """Count the row pairs that share no stripe, given the row count ``n`` in stripe ``i`` of a and ``j`` of b."""
    all_j = F.explode(F.sequence(F.lit(0), F.lit(last_stripe))).alias("j")
    zeros_df = (
        grid_df.select(*PAIR_COLUMNS, "i")
        .distinct()
        .select("*", all_j, F.lit(0).alias("n"))
    )
    dense_df = (
        grid_df.select(zeros_df.columns)
        .union(zeros_df)
        .groupBy(*PAIR_COLUMNS, "i", "j")
        .agg(F.sum("n").alias("n"))
    )

    def sum_preceding(column: str, partition_col: str, order: Column) -> Column:
        return F.sum(column).over(
            Window.partitionBy(*PAIR_COLUMNS, partition_col).orderBy(order)
        ) - F.col(column)

    cumulative_df = dense_df.withColumns(
        {
            "lower": sum_preceding("n", "i", F.asc("j")),
            "higher": sum_preceding("n", "i", F.desc("j")),
        }
    )
    concordant, discordant = (
        wide(F.col("n")) * sum_preceding(side, "j", F.asc("i"))
        for side in ("lower", "higher")
    )
    return cumulative_df.select(
        *PAIR_COLUMNS, *alias_columns(concordant=concordant, discordant=discordant)
    )


def rank_correlations(
    df: DataFrame, columns: Sequence[str], stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Return one row per pair of ``columns``, paired in input order, using the ``n`` rows where neither is null or NaN.

    Includes the exact ``concordant`` and ``discordant`` pair counts, ``kendall_tau_a``, and ``spearman`` with
    average ranks for ties. Undefined metrics are null. ``stripe_rows`` affects only performance.
    """
    values = F.array(
        *(F.nanvl(F.col(column).cast("double"), F.lit(None)) for column in columns)
    )
    indexed_df = materialize(
        df.select(*alias_columns(row=F.monotonically_increasing_id(), values=values))
    )
    n_rows = indexed_df.count()
    # This minimum stripe size keeps the contingency table no larger than the input.
    stripe_rows = max(stripe_rows, math.isqrt(n_rows))
    cells = F.col("cells")
    a = F.col("a")
    b = F.col("b")
    ranked_df = _compute_cell_ranks(indexed_df, len(columns), stripe_rows)
    exploded_df = ranked_df.select(cells, F.posexplode(cells).alias("a", "own")).dropna(
        subset=["own"]
    )

    # To avoid double counting, rows that share a stripe in both columns count under the first and tie in the second.
    sort_keys = F.transform(
        cells,
        lambda cell, idx: F.when(idx < a, cell.stripe)
        .otherwise(cell.ranks[idx])
        .cast("double"),
    )
    striped_df = exploded_df.select(a, "own.stripe", sort_keys.alias("places")).where(
        F.col("stripe") % 2 == 0
    )
    within_stripe_df = striped_df.groupBy("a", "stripe").applyInArrow(
        _count_pairs_within_stripe, from_arrow_schema(PAIR_COUNTS_SCHEMA)
    )

    paired_df = exploded_df.select(
        a, "own", F.posexplode(cells).alias("b", "other")
    ).where((a < b) & F.isnotnull("other"))
    x = F.col("own.ranks")[b].cast("double")
    y = F.col("other.ranks")[a].cast("double")
    sums = {
        "n": F.count("*"),
        "xy": F.sum(x * y),
        "xx": F.sum(x * x),
        "yy": F.sum(y * y),
    }
    stripe_cols = alias_columns(i=F.col("own.stripe"), j=F.col("other.stripe"))
    grid_df = materialize(
        paired_df.groupBy(*PAIR_COLUMNS, *stripe_cols).agg(*alias_columns(**sums))
    )

    pair_counts_df = _count_pairs_across_stripes(
        grid_df, 2 * (n_rows // stripe_rows) + 1
    ).union(within_stripe_df)
    column_pairs = [
        (i, j, first, second)
        for (i, first), (j, second) in combinations(enumerate(columns), 2)
    ]
    pairs_df = create_small_df(
        df.sparkSession, column_pairs, "a int, b int, column_a string, column_b string"
    )
    n, concordant, discordant = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("n", "concordant", "discordant")
    )
    metrics = alias_columns(
        n=n,
        concordant=concordant,
        discordant=discordant,
        kendall_tau_a=F.try_divide(
            (concordant - discordant).cast("double"), n / 2 * (n - 1)
        ),
        spearman=F.try_divide(F.sum("xy"), F.sqrt(F.sum("xx") * F.sum("yy"))),
    )
    report_df = (
        grid_df.unionByName(pair_counts_df, allowMissingColumns=True)
        .groupBy(PAIR_COLUMNS)
        .agg(*metrics)
    )
    return (
        pairs_df.join(report_df, PAIR_COLUMNS, "left")
        .fillna(0, ["n", "concordant", "discordant"])
        .drop(*PAIR_COLUMNS)
    )
