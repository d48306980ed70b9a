"""Exact ranking metrics. Scores are never binned, and tied scores share a single curve point."""

from collections.abc import Iterator, Sequence
from itertools import batched, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlens.functions.numeric import wide
from lendlens.functions.randomness import SEED
from lendlens.operators.core.ordering import (
    first_per_group,
    add_row_number,
    add_running_aggregates,
)
from lendlens.operators.core.reshape import alias_columns

SCORES_PER_BLOCK = 2_048
BATCHES_PER_SORT = 16


def count_labels_by_score(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``bad`` and ``good`` rows at each distinct ``score``."""
    class_counts = alias_columns(
        bad=F.count_if(F.col(label) == 1), good=F.count_if(F.col(label) == 0)
    )
    valid_df = df.where(F.isnotnull(score) & F.col(label).isin(0, 1))
    return valid_df.groupBy(*by, F.col(score).alias("score")).agg(*class_counts)


def curve(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall point for every distinct score, with the underlying counts."""
    counts = count_labels_by_score(df, score, label, by)
    cum_counts = add_running_aggregates(
        counts,
        [-F.col("score")],
        by,
        totals=True,
        tp=("sum", "bad"),
        fp=("sum", "good"),
    )
    return cum_counts.withColumns(
        {
            "tpr": F.try_divide("tp", "tp_total"),
            "fpr": F.try_divide("fp", "fp_total"),
            "precision": F.col("tp") / (F.col("tp") + F.col("fp")),
        }
    )


def curve_points(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return only the ``curve`` columns needed for plotting."""
    return curve(df, score, label, by).select(
        *by, "score", "tp", "fp", "tpr", "fpr", "precision"
    )


def _auc_expr() -> Column:
    concordant_pairs = F.sum(F.col("good") * (F.col("tp") - F.col("bad") / 2))
    return F.try_divide(concordant_pairs, F.sum("bad").cast("double") * F.sum("good"))


def ranking_metrics(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC (ties count half), Gini, Kolmogorov-Smirnov and average precision; null if a class is absent."""
    has_both_classes = F.least(F.sum("bad"), F.sum("good")) > 0
    metrics = alias_columns(
        n=F.sum(F.col("bad") + F.col("good")),
        auc=_auc_expr(),
        gini=2 * _auc_expr() - 1,
        ks=F.max(F.abs(F.col("tpr") - F.col("fpr"))),
        average_precision=F.when(
            has_both_classes, F.sum(F.col("bad") * F.col("precision")) / F.sum("bad")
        ),
    )
    return curve(df, score, label, by).groupBy(*by).agg(*metrics)


def auc_by(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` and the ``auc`` per group."""
    return ranking_metrics(df, score, label, by).select(*by, "n", "auc")


def auc(df: DataFrame, score: str, label: str) -> float | None:
    """Return the AUC of a single score column."""
    return auc_by(df, score, label).first()["auc"]


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], bounds: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    """For each chunk of batches, yield sorted distinct scores and their counts by series, position, range and label."""
    for chunk in map(
        pa.concat_batches, batched(filter(len, batches), BATCHES_PER_SORT)
    ):
        series = chunk["series"].to_numpy()
        labels = chunk["label"].to_numpy()
        runs = []
        scores = chunk["scores"].flatten().to_numpy().reshape(len(chunk), -1)
        for series_id, label in product(np.unique(series).tolist(), (0, 1)):
            for position, position_scores in enumerate(
                scores[(series == series_id) & (labels == label)].T
            ):
                values, counts = np.unique(position_scores, return_counts=True)
                split_indices = np.searchsorted(values, bounds)
                ranges = enumerate(
                    zip(
                        np.split(values, split_indices),
                        np.split(counts.astype(np.uint32), split_indices),
                    )
                )
                runs += [
                    (series_id, position, range_id, label, v.tobytes(), n.tobytes())
                    for range_id, (v, n) in ranges
                    if len(v)
                ]
        yield pa.record_batch(
            [*map(pa.array, zip(*runs))],
            ["series", "place", "range", "label", "values", "counts"],
        )


def _aggregate_score_range(runs: pa.Table) -> pa.Table:
    """Count the bad and good rows in one score range, and the concordant pairs ``within`` it (ties count half)."""
    values = [np.frombuffer(buffer) for buffer in runs["values"].to_pylist()]
    counts = np.frombuffer(b"".join(runs["counts"].to_pylist()), np.uint32)
    labels = np.repeat(runs["label"].to_numpy(), [*map(len, values)])
    _, dense_ranks = np.unique(np.concatenate(values), return_inverse=True)
    good, bad = (
        np.bincount(dense_ranks, counts * (labels == label)) for label in (0, 1)
    )
    sums = {
        "bad": [bad.sum()],
        "good": [good.sum()],
        "within": [bad @ (good.cumsum() - good / 2)],
    }
    return pa.table({key: runs[key][:1] for key in ("series", "place", "range")} | sums)


def auc_by_position(
    df: DataFrame, scores: Column, label: str, series: str, bounds: Sequence[float] = ()
) -> DataFrame:
    """Compute the ``auc`` for each integer in ``series`` and each position (``place``) in a null-free ``scores`` array.

    Equivalent to ``auc_by`` on one row per score, but shuffles the scores as sorted arrays. The ascending ``bounds``
    range-partition the scores across tasks and affect only performance.
    """
    input_cols = alias_columns(
        series=F.col(series), label=F.col(label).cast("int"), scores=scores
    )
    valid_df = df.where(F.col(label).isin(0, 1)).select(*input_cols)
    key_schema = "series long, place long, range long"
    runs = valid_df.mapInArrow(
        lambda batches: _build_sorted_runs(batches, bounds),
        f"{key_schema}, label long, values binary, counts binary",
    )
    ranges = runs.groupBy("series", "place", "range")
    range_sums = ranges.applyInArrow(
        _aggregate_score_range, f"{key_schema}, bad double, good double, within double"
    )
    good_below = F.sum("good").over(
        Window.partitionBy("series", "place").orderBy("range")
    ) - F.col("good")
    pair_counts = range_sums.withColumn(
        "outscored", F.col("within") + F.col("bad") * good_below
    )
    auc_col = F.try_divide(F.sum("outscored"), F.sum("bad") * F.sum("good"))
    return pair_counts.groupBy(F.col("series").alias(series), "place").agg(
        auc_col.alias("auc")
    )


def thresholds_for_recall(
    df: DataFrame,
    score: str,
    label: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each ``target_percent``, find the highest score threshold that achieves at least that recall."""
    points = curve(df, score, label, by).withColumn(
        "target_percent", F.explode(F.lit(list(percents)))
    )
    meets_target = (F.col("tp_total") > 0) & (
        100 * wide(F.col("tp")) >= F.col("target_percent") * wide(F.col("tp_total"))
    )
    return first_per_group(
        points.where(meets_target), [*by, "target_percent"], [F.desc("score")]
    ).select(
        *by,
        "target_percent",
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        *alias_columns(
            fn=F.col("tp_total") - F.col("tp"),
            tn=F.col("fp_total") - F.col("fp"),
            recall=F.col("tpr"),
        ),
        "precision",
    )


def bootstrap_auc(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    resamples: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Compute the ``auc`` of each ``resample`` using the Poisson bootstrap.

    The sum of c Poisson(1) row weights is Poisson(c), so only the counts per score are resampled. Each block of
    adjacent scores is reduced to three numbers per resample before the resamples are shuffled, which avoids
    replicating the table once per resample.
    """
    counts = add_row_number(
        count_labels_by_score(df, score, label, by), [-F.col("score")], by
    )
    blocks = counts.withColumn("block", F.floor(F.col("rank") / SCORES_PER_BLOCK))
    keys = [*by, "block"]

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("rank")
        poisson = np.random.default_rng([seed, block["block"].iloc[0]]).poisson
        bad, good = (
            poisson(block[name], (resamples, len(block))).astype(float)
            for name in ("bad", "good")
        )
        within = (good * (bad.cumsum(axis=1) - bad / 2)).sum(axis=1)
        sums = pd.DataFrame(
            {
                "resample": range(resamples),
                "bad": bad.sum(1),
                "good": good.sum(1),
                "within": within,
            }
        )
        return sums.assign(**{key: block[key].iloc[0] for key in keys})

    sums_schema = StructType.fromDDL(
        "resample int, bad double, good double, within double"
    )
    resampled_df = blocks.groupBy(*keys).applyInPandas(
        resample_block, StructType([*blocks.select(keys).schema, *sums_schema])
    )
    cum_counts = add_running_aggregates(
        resampled_df, ["block"], [*by, "resample"], bad_so_far=("sum", "bad")
    )
    concordant_pairs = F.sum(
        F.col("within") + F.col("good") * (F.col("bad_so_far") - F.col("bad"))
    )
    return cum_counts.groupBy(*by, "resample").agg(
        F.try_divide(concordant_pairs, F.sum("bad") * F.sum("good")).alias("auc")
    )
