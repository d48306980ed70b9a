"""Tests for the core distributed operators, forcing the code paths used only for large or skewed data."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from lendlens.operators.core import joins
from lendlens.operators.core.components import connected_components
from lendlens.operators.core.moments import Moments
from lendlens.operators.core.ordering import add_running_aggregates
from lendlens.operators.core.quantiles import (
    median_by_group,
    exact_quantiles,
    compute_order_statistics,
)
from lendlens.operators.core.sampling import (
    assign_folds,
    held_out,
    random_flags,
    shuffle_columns,
    three_way_split,
    add_donor_rows,
)
from lendlens.runtime import create_small_df
from tests.support import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with a hot key, a null key, many small groups, and one heavily repeated value."""
    rng = np.random.default_rng(1)
    groups = rng.choice(
        np.array(["hot"] * 60 + [None] * 10 + [f"g{n}" for n in range(40)], object),
        3_000,
    )
    values = np.where(rng.random(3_000) < 1 / 3, 0.25, rng.normal(size=3_000).round(3))
    return pd.DataFrame(
        {
            "id": np.arange(3_000),
            "group": groups,
            "value": values,
            "n": rng.integers(5, size=3_000),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, skewed):
    return spark.createDataFrame(skewed).repartition(4)


def test_running_aggregates_span_block_boundaries(rows, skewed):
    aggregations = {"upto": ("sum", "n"), "least": ("min", "id"), "most": ("max", "id")}
    result_df = add_running_aggregates(
        rows, [-F.col("value"), "id"], ["group"], totals=True, **aggregations
    ).drop("least_total", "most_total")
    groups = skewed.sort_values(["value", "id"], ascending=[False, True]).groupby(
        "group", dropna=False
    )
    expected = skewed.assign(
        upto=groups.n.cumsum(),
        upto_total=groups.n.transform("sum"),
        least=groups.id.cummin(),
        most=groups.id.cummax(),
    )
    assert_same_rows(to_pandas(result_df), expected)


def test_order_statistics_are_exact_after_repeated_bracket_refinement(rows, skewed):
    ranks = [0, 1, Fraction(1_499, 2), 1_500, 2_100, Fraction(8_996, 3), 2_999]
    actual = compute_order_statistics(
        rows.withColumn("series", F.lit("all")), lambda *_: ranks, bracket_rows=1
    )
    assert_allclose(
        actual["all"],
        np.interp(np.array(ranks, float), np.arange(3_000), np.sort(skewed.value)),
    )


def test_quantiles_are_exact_when_sketch_is_approximate(spark):
    squares_df = spark.range(0, 200_001, 1, 7).select((F.col("id") ** 2).alias("x"))
    assert exact_quantiles(squares_df, ["x"], [0.01, 0.3, 0.99999])["x"] == [
        2_000.0**2,
        60_000.0**2,
        199_998.0**2,
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.sampled_from([0.0, 1.5]) | st.floats(-1e6, 1e6), max_size=12
    )
)
def test_quantiles_of_small_inputs_match_numpy(spark, values):
    probabilities = [0, 0.1, 0.5, 0.75, 1]
    non_null = [value for value in values if value is not None]
    actual = exact_quantiles(
        create_small_df(spark, zip(values), "x double"), ["x"], probabilities
    )
    assert actual == (
        {"x": pytest.approx(np.quantile(non_null, probabilities).tolist(), abs=1e-6)}
        if non_null
        else {}
    )


def test_group_medians_match_pandas(rows, skewed):
    expected = (
        skewed.groupby("group", dropna=False)
        .value.median()
        .rename("median")
        .reset_index()
    )
    assert_same_rows(
        to_pandas(median_by_group(rows, "group", "value")).fillna("gap"),
        expected.fillna("gap"),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_pandas_merge(spark, monkeypatch, rows, skewed, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    lookup_pdf = pd.DataFrame(
        {"group": ["hot", "hot", "g1", "unused"], "note": [1, 2, 3, 4]}
    )
    joined = to_pandas(
        joins.lookup(rows, spark.createDataFrame(lookup_pdf), ["group"], how)
    )
    assert_same_rows(
        joined, skewed.merge(lookup_pdf, on="group", how=how)[joined.columns]
    )


def test_moments_are_numerically_stable_and_detect_constant_columns(rows, skewed):
    moments = Moments.of(
        rows.withColumns({"far": F.col("value") + 1e8, "flat": F.lit(0.1)}),
        ["n", "far", "flat"],
    )
    assert_allclose(
        moments.covariance[:2, :2], np.cov(skewed.n, skewed.value, ddof=0), rtol=1e-5
    )
    assert not moments.covariance[2].any()


def test_folds_are_independent_of_partitioning_and_row_order(rows):
    input_dfs = [rows, rows.orderBy(F.desc("value")).coalesce(1)]
    first, second = (
        to_pandas(df.withColumn("fold", assign_folds(df, "id", "n", 3, 0.3)))
        for df in input_dfs
    )
    assert_same_rows(first, second)


def test_validation_set_is_split_from_training_rows(rows):
    split_columns = {
        "side": three_way_split(rows, "id", None, 0.3, 0.1),
        "is_test": held_out(rows, "id", None, 0.3),
    }
    split = to_pandas(rows.withColumns(split_columns))
    assert split.side.value_counts().to_dict() == {
        "train": 1_800,
        "test": 900,
        "valid": 300,
    }
    assert (split.is_test == (split.side == "test")).all()


def test_assigns_folds_to_strata_smaller_than_fold_count(spark):
    df = create_small_df(
        spark, [(1, "a"), (2, None), (3, None), (4, "null")], "id long, label string"
    )
    folds = (
        to_pandas(df.withColumn("fold", assign_folds(df, "id", "label", 5, 0.3)))
        .set_index("id")
        .fold
    )
    assert folds[1] > 0 and folds[4] > 0 and sorted(folds[[2, 3]] > 0) == [False, True]


def test_random_flags_have_exact_counts(rows):
    counts = {"none": 0, "some": 1_234, "every": 3_000}
    assert (
        to_pandas(rows.withColumns(random_flags(rows, "id", counts)))[list(counts)]
        .sum()
        .to_dict()
        == counts
    )


def test_shuffle_columns_preserves_values_and_removes_correlation(rows, skewed):
    shuffled = to_pandas(
        shuffle_columns(
            rows.withColumn("twin", F.col("value")), "id", ["value", "twin"]
        )
    )
    assert sorted(shuffled.value) == sorted(shuffled.twin) == sorted(skewed.value)
    assert abs(shuffled.value.corr(shuffled.twin)) < 0.06


def test_each_row_is_used_as_donor_once_per_repeat(rows):
    with_donors_df = add_donor_rows(
        rows.withColumn("own", F.col("id")), "id", ["own"], repeats=2
    )
    pairs = to_pandas(with_donors_df.select("repeat", "id", "donor.own"))
    assert (pairs.groupby("repeat")[["id", "own"]].nunique() == 3_000).all(axis=None)
    assert len(pairs.drop_duplicates(["id", "own"])) == 6_000


def test_connected_components_of_path_and_star_graphs(spark):
    path_edges = [(node, node + 1) for node in range(5, 400)]
    star_edges = [(1_500, node) for node in range(1_000, 1_200)]
    edges_df = create_small_df(
        spark,
        [*path_edges, *star_edges, (-7, -7), (9_000, 9_001), (9_001, 9_000)],
        "src long, dst long",
    )
    actual = to_pandas(connected_components(edges_df, edges_per_task=300))
    assert actual.node.is_unique
    assert actual.component.value_counts().to_dict() == {
        5: 396,
        1_000: 201,
        9_000: 2,
        -7: 1,
    }
