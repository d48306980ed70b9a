"""Group fairness metrics for score-based decisions, and their drift over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.functions.aggregates import share
from lendlens.functions.numeric import number
from lendlens.operators.core.joins import lookup
from lendlens.operators.core.reshape import alias_columns
from lendlens.operators.evaluate.ranking import ranking_metrics
from lendlens.runtime import materialize

GAP_METRICS = {
    "parity_gap": "decline_rate",
    "fpr_gap": "fpr",
    "fnr_gap": "fnr",
    "calibration_gap": "score_bias",
}
SHIFT_METRICS = {
    "decline_shift": "decline_rate",
    "gap_shift": "group_gap",
    "bad_shift": "bad_rate",
    "gini_shift": "gini",
}


def group_rates(
    df: DataFrame, score: str, label: str, threshold: float | Column, by: Sequence[str]
) -> DataFrame:
    """Compute the base rate, decline rate, false positive and false negative rates, and score bias per group.

    Pass a column as ``threshold`` to evaluate several thresholds, or one per group.
    """
    declined = F.col(score) >= threshold
    outcome = F.col(label)
    rates = alias_columns(
        n=F.count("*"),
        base_rate=F.avg(outcome),
        decline_rate=share(declined),
        fpr=share(declined, among=outcome == 0),
        fnr=share(~declined, among=outcome == 1),
        score_bias=F.avg(score) - F.avg(outcome),
    )
    return df.groupBy(*by).agg(*rates)


def add_fairness_gaps(rates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add each rate's max-min gap within the ``partition_by`` columns to the output of ``group_rates``."""
    window = Window.partitionBy(*partition_by)
    return rates.withColumns(
        {
            gap: F.max(rate).over(window) - F.min(rate).over(window)
            for gap, rate in GAP_METRICS.items()
        }
    )


def score_drift(
    df: DataFrame,
    score: str,
    label: str,
    threshold: float,
    period: str,
    baseline: Column,
    groups: tuple[Column, Column],
) -> DataFrame:
    """Compute the decline rate, its gap between two ``groups``, the bad rate and Gini per ``period``, with shifts.

    A shift is the difference from the same metric pooled over all rows that match ``baseline``.
    """
    period_key = F.struct(F.lit(False).alias("pooled"), F.col(period))
    pooled_key = F.struct(
        F.lit(True).alias("pooled"),
        F.lit(None).cast(df.schema[period].dataType).alias(period),
    )
    sliced_df = df.withColumn(
        "slice",
        F.explode(
            F.when(baseline, F.array(period_key, pooled_key)).otherwise(
                F.array(period_key)
            )
        ),
    )

    declined = F.col(score) >= threshold
    outcome = F.col(label)
    rates = alias_columns(
        n=F.count("*"),
        decline_rate=share(declined),
        group_gap=share(declined, among=groups[0]) - share(declined, among=groups[1]),
        bad_rate=share(outcome == 1, among=outcome.isin(0, 1)),
    )
    gini_df = ranking_metrics(sliced_df, score, label, ["slice"]).select(
        "slice", "gini"
    )
    metrics_df = materialize(
        sliced_df.groupBy("slice").agg(*rates).join(gini_df, "slice", "left")
    )

    baseline_row = metrics_df.where("slice.pooled").first()
    shifts = {
        shift: F.col(name) - number(baseline_row[name] if baseline_row else None)
        for shift, name in SHIFT_METRICS.items()
    }
    return metrics_df.where(~F.col("slice.pooled")).select(
        f"slice.{period}", "n", *SHIFT_METRICS.values(), *alias_columns(**shifts)
    )


def distribution_drift(
    counts: DataFrame, period: str, level: str, baseline: DataFrame
) -> DataFrame:
    """Add ``share``, ``baseline_share`` and ``share_shift`` to the counts ``n`` per period and level.

    ``baseline`` also holds counts ``n`` by level; levels missing from it get a baseline share of 0. Null is treated
    as its own level. Both DataFrames are read more than once, so they should be materialized.
    """
    join_key = F.struct(level).alias("_level")
    baseline_counts = (
        baseline.groupBy(level)
        .agg(F.sum("n").alias("_usual"))
        .select(join_key, "_usual")
    )
    baseline_total = number(baseline.agg(F.sum("n")).first()[0])
    period_totals = counts.groupBy(period).agg(F.sum("n").alias("_size"))
    joined_df = (
        lookup(counts, period_totals, [period])
        .select("*", join_key)
        .join(baseline_counts, "_level", "left")
    )
    period_share = F.col("n") / F.col("_size")
    baseline_share = F.coalesce("_usual", F.lit(0)) / baseline_total
    return joined_df.select(
        *counts.columns,
        *alias_columns(
            share=period_share,
            baseline_share=baseline_share,
            share_shift=period_share - baseline_share,
        ),
    )
