"""Model comparison and hyperparameter tuning on held-out data."""

import itertools
import random
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.functions.randomness import SEED
from lendlens.operators.core.ordering import top_k_rows
from lendlens.operators.core.reshape import alias_columns, melt, union_all
from lendlens.operators.core.sampling import assign_folds
from lendlens.operators.evaluate.ranking import auc_by
from lendlens.operators.models.base import Examples, Learner, Model, score_all
from lendlens.runtime import parallel_map, create_small_df, materialize


def fit_all(examples: Examples, learners: Mapping[str, Learner]) -> dict[str, Model]:
    """Fit several learners to the same examples in parallel."""
    return dict(
        zip(
            learners,
            parallel_map(lambda learner: learner.fit(examples), learners.values()),
        )
    )


def fit_variants(
    learner: Learner, variants: Mapping[str, Examples]
) -> dict[str, Model]:
    """Fit one learner to several versions of the examples, such as with and without a feature."""
    return dict(zip(variants, parallel_map(learner.fit, variants.values())))


def score_long_format(
    df: DataFrame, models: Mapping[str, Model], keep: Sequence[str]
) -> DataFrame:
    """Return materialized ``pd`` scores in long format, with one row per input row and ``model``."""
    return materialize(
        melt(score_all(df, **models), list(models), keep, name="model", value="pd")
    )


def _fit_and_score_holdout(
    examples: Examples,
    learner: Learner,
    is_held_out: Column,
    keep: Sequence[str | Column],
) -> DataFrame:
    """Fit on the training rows and score the held-out rows."""
    model = learner.fit(examples.where(~is_held_out))
    return materialize(
        model.score(examples.rows.where(is_held_out), "pd").select(
            *keep, examples.label, "pd"
        )
    )


def out_of_fold_scores(
    examples: Examples, learners: Mapping[str, Learner], fold: str, folds: Iterable[int]
) -> DataFrame:
    """Return each example's out-of-fold ``pd`` per ``model``. Preprocessing is also fitted only on the other folds."""

    def score_fold(task: tuple[str, int]) -> DataFrame:
        name, fold_id = task
        keep = [F.lit(name).alias("model"), examples.key, fold]
        return _fit_and_score_holdout(
            examples, learners[name], F.col(fold) == fold_id, keep
        )

    return union_all(parallel_map(score_fold, itertools.product(learners, folds)))


def fold_aucs(
    scores: DataFrame, label: str, models: Iterable[str], folds: Iterable[int]
) -> DataFrame:
    """Return ``n_scored`` and ``auc`` per ``model`` and ``fold``. The AUC is null unless both classes are present."""
    keys = ["model", "fold"]
    grid_df = create_small_df(
        scores.sparkSession, itertools.product(models, folds), "model string, fold int"
    )
    counts_df = grid_df.join(
        scores.groupBy(keys).agg(F.count("*").alias("n_scored")), keys, "left"
    ).fillna(0, ["n_scored"])
    return counts_df.join(auc_by(scores, "pd", label, keys).drop("n"), keys, "left")


def fold_summary(aucs: DataFrame) -> DataFrame:
    """Return the mean and population standard deviation of each model's AUC across folds."""
    return aucs.groupBy("model").agg(
        *alias_columns(mean_auc=F.avg("auc"), sd_auc=F.stddev_pop("auc"))
    )


def select_best_model(summary: DataFrame) -> str:
    """Return the name of the model with the highest mean AUC in a ``fold_summary``."""
    return summary.orderBy(F.desc("mean_auc"), "model").first()["model"]


def validation_curve(
    scores: DataFrame, label: str, held_out: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute training and validation AUC per ``setting`` from ``pd`` scores, flagging the best with ``is_best``."""
    auc_df = auc_by(scores, "pd", label, [*by, "setting", held_out])
    train_auc, valid_auc = (
        F.max(F.when(in_split, F.col("auc")))
        for in_split in (~F.col(held_out), F.col(held_out))
    )
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc("valid_auc"), "setting")
    )
    curve_df = auc_df.groupBy(*by, "setting").agg(
        *alias_columns(train_auc=train_auc, valid_auc=valid_auc)
    )
    return curve_df.withColumn("is_best", rank == 1)


def cross_validated_curve(
    examples: Examples, learners: Mapping[int, Learner], folds: int
) -> DataFrame:
    """Compute mean training and validation AUC across folds for each ``setting``.

    The result includes the standard deviation of the validation AUC and flags the best setting with ``is_best``.
    """
    fold = assign_folds(examples.rows, examples.key, examples.label, folds)

    def fit_and_score(task: tuple[int, int]) -> DataFrame:
        setting, fold_id = task
        scored_df = (
            learners[setting]
            .fit(examples.where(fold != fold_id))
            .score(examples.rows, "pd")
        )
        group_cols = alias_columns(
            setting=F.lit(setting), fold=F.lit(fold_id), held_out=fold == fold_id
        )
        return materialize(scored_df.select(*group_cols, examples.label, "pd"))

    scores_df = union_all(
        parallel_map(fit_and_score, itertools.product(learners, range(1, folds + 1)))
    )
    train_auc, valid_auc = (
        F.when(in_split, F.col("auc"))
        for in_split in (~F.col("held_out"), F.col("held_out"))
    )
    agg_exprs = alias_columns(
        train_auc=F.avg(train_auc),
        valid_auc=F.avg(valid_auc),
        valid_sd=F.stddev_pop(valid_auc),
    )
    curve_df = (
        auc_by(scores_df, "pd", examples.label, ["setting", "fold", "held_out"])
        .groupBy("setting")
        .agg(*agg_exprs)
    )
    return top_k_rows(
        curve_df, [F.desc("valid_auc"), "setting"], len(learners)
    ).withColumn("is_best", F.col("rank") == 1)


def sample_hyperparameters(
    learner: Learner, space: Mapping[str, Sequence], n: int, seed: int = SEED
) -> list[Learner]:
    """Return up to ``n`` candidates: the learner itself plus distinct variants sampled from the search ``space``."""
    grid = (
        replace(learner, **dict(zip(space, values)))
        for values in itertools.product(*space.values())
    )
    variants = [variant for variant in grid if variant != learner]
    return [learner, *random.Random(seed).sample(variants, min(n - 1, len(variants)))]


@dataclass(frozen=True)
class OuterFoldResult:
    """The candidate selected by inner cross-validation, with its mean inner AUC and its AUC on the outer fold."""

    repeat: int
    fold: int
    chosen: Learner
    inner_auc: float
    n_scored: int
    auc: float | None


def nested_cross_validate(
    examples: Examples,
    candidates: Sequence[Learner],
    folds: int = 3,
    repeats: int = 2,
    seed: int = SEED,
) -> tuple[list[OuterFoldResult], Learner, float]:
    """Run repeated nested cross-validation. Return the outer fold results, the best candidate and its mean inner AUC.

    The inner folds of an outer fold are the remaining outer folds. A model fitted without folds i and j
    is used twice, validating on j for outer fold i and on i for outer fold j, which halves the number of fits.
    """
    if folds < 3:
        raise ValueError("Nested cross-validation needs at least three folds.")
    fold_ids = range(1, folds + 1)
    candidate_ids = range(len(candidates))
    fold_cols = {
        repeat: assign_folds(
            examples.rows, examples.key, examples.label, folds, seed=seed + repeat
        )
        for repeat in range(1, repeats + 1)
    }

    def evaluate(
        tasks: Sequence[tuple[int, int, tuple[int, ...]]],
    ) -> dict[tuple, tuple[int, float | None]]:
        """Return the row count and AUC, keyed by (repeat, candidate, held-out folds, scored fold)."""

        def run_task(index: int) -> DataFrame:
            repeat, candidate_id, held_out_folds = tasks[index]
            keep = alias_columns(task=F.lit(index), fold=fold_cols[repeat])
            return _fit_and_score_holdout(
                examples,
                candidates[candidate_id],
                fold_cols[repeat].isin(*held_out_folds),
                keep,
            )

        auc_df = auc_by(
            union_all(parallel_map(run_task, range(len(tasks)))),
            "pd",
            examples.label,
            ["task", "fold"],
        )
        return {
            (*tasks[row.task], row.fold): (row.n, row.auc) for row in auc_df.collect()
        }

    inner_metrics = evaluate(
        list(
            itertools.product(
                fold_cols, candidate_ids, itertools.combinations(fold_ids, 2)
            )
        )
    )

    def mean_inner_auc(repeat: int, outer: int, candidate_id: int) -> float:
        keys = [
            (repeat, candidate_id, tuple(sorted((outer, inner))), inner)
            for inner in fold_ids
            if inner != outer
        ]
        aucs = (inner_metrics.get(key, (0, None))[1] for key in keys)
        return fmean(0.5 if auc is None else auc for auc in aucs)

    outer_splits = list(itertools.product(fold_cols, fold_ids))
    best_by_split = {
        split: max(
            candidate_ids, key=lambda candidate_id: mean_inner_auc(*split, candidate_id)
        )
        for split in outer_splits
    }
    outer_metrics = evaluate(
        [
            (repeat, candidate_id, (fold,))
            for (repeat, fold), candidate_id in best_by_split.items()
        ]
    )
    results = []
    for (repeat, fold), candidate_id in best_by_split.items():
        metrics = outer_metrics.get((repeat, candidate_id, (fold,), fold), (0, None))
        results.append(
            OuterFoldResult(
                repeat,
                fold,
                candidates[candidate_id],
                mean_inner_auc(repeat, fold, candidate_id),
                *metrics
            )
        )

    overall_aucs = [
        fmean(mean_inner_auc(*split, candidate_id) for split in outer_splits)
        for candidate_id in candidate_ids
    ]
    return results, candidates[overall_aucs.index(max(overall_aucs))], max(overall_aucs)
