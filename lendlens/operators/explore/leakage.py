"""Checks for data leakage that could inflate test metrics. Findings warrant investigation but are not proof."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendlens.functions.numeric import is_true
from lendlens.operators.core.reshape import alias_columns, melt, fill_missing_rows
from lendlens.operators.evaluate.ranking import auc_by
from lendlens.operators.explore.profile import value_ranges
from lendlens.operators.prepare.evidence import Binning, weights_of_evidence
from lendlens.runtime import parallel_map, create_small_df, run_in_parallel


def _compute_overlap(
    train: DataFrame, test: DataFrame, columns: Sequence[str | Column]
) -> Row:
    """Measure the train/test overlap on ``columns``. Unlike a join, grouping pre-aggregates skewed keys."""
    names = [f"value_{index}" for index in range(len(columns))]
    union_df = (
        train.select(F.lit(True), *columns)
        .union(test.select(F.lit(False), *columns))
        .toDF("in_train", *names)
    )
    counts = union_df.groupBy(*names).agg(
        *alias_columns(
            train=F.count_if("in_train"), test=F.count_if(~F.col("in_train"))
        )
    )
    seen_in_train = F.col("train") > 0
    summary = alias_columns(
        train_rows=F.sum("train"),
        test_rows=F.sum("test"),
        shared_values=F.count_if(seen_in_train & (F.col("test") > 0)),
        shared_rows=F.sum(F.when(seen_in_train, F.col("test"))),
        unseen_rows=F.sum(
            F.when(~seen_in_train & F.isnotnull(names[0]), F.col("test"))
        ),
    )
    return counts.agg(*summary).fillna(0).first()


def audit_split(
    train: DataFrame,
    test: DataFrame,
    entities: Mapping[str, str],
    content: Sequence[str],
    numeric: Sequence[str],
    levels: Mapping[str, Column],
) -> DataFrame:
    """Count the overlap between the train and test sets, and the test rows with values unseen in training.

    ``entities`` names ID columns whose values should not appear in both sets. A test row is a duplicate if it
    matches a training row on all ``content`` columns, and out of range if any of its ``numeric`` values lies
    outside the training range. ``levels`` are categorical columns to check for unseen values.
    """
    column_sets = [
        content,
        *([column] for column in [*entities.values(), *levels.values()]),
    ]
    content_overlap, *overlaps = parallel_map(
        lambda columns: _compute_overlap(train, test, columns), column_sets
    )
    out_of_range = (
        ~F.col(column).between(*bounds)
        for column, bounds in value_ranges(train, numeric).items()
    )

    metrics = {
        "train_rows": content_overlap.train_rows,
        "test_rows": content_overlap.test_rows,
    }
    for name, overlap in zip(entities, overlaps):
        metrics |= {
            f"shared_{name}s": overlap.shared_values,
            f"shared_{name}_rows": overlap.shared_rows,
        }
    metrics["duplicate_rows"] = content_overlap.shared_rows
    metrics["out_of_range_rows"] = test.where(
        reduce(operator.or_, out_of_range, F.lit(False))
    ).count()
    for name, overlap in zip(levels, overlaps[len(entities) :]):
        metrics[f"unseen_{name}_rows"] = overlap.unseen_rows
    return create_small_df(
        train.sparkSession, metrics.items(), "metric string, n bigint"
    )


def screen_target_leakage(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    iv_threshold: float = 0.5,
    gini_threshold: float = 0.9,
) -> DataFrame:
    """Measure each feature's univariate predictive power for a binary target, over its non-null rows.

    A feature is ``suspicious`` if its information value exceeds ``iv_threshold`` or its Gini is at least
    ``gini_threshold``.
    """

    def compute_information_value() -> DataFrame:
        binned_df = Binning.fit(df, features).long(df, [target]).dropna()
        return (
            weights_of_evidence(binned_df, target)
            .groupBy("feature")
            .agg(F.first("iv").alias("iv"))
        )

    long_df = melt(df, features, [target]).dropna()
    auc_df, iv_df = run_in_parallel(
        lambda: auc_by(long_df, "value", target, ["feature"]), compute_information_value
    )
    metrics_df = auc_df.withColumn("gini", F.abs(2 * F.col("auc") - 1)).join(
        iv_df, "feature"
    )
    suspicious = is_true(
        (F.col("iv") > iv_threshold) | (F.col("gini") >= gini_threshold)
    )
    return fill_missing_rows(metrics_df, "feature", features, zero=["n"]).withColumn(
        "suspicious", suspicious
    )
