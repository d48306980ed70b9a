"""Feature selection. Each selector returns ``count`` feature names, breaking ties by name."""

import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.aggregates import pearson
from lendlens.operators.core.moments import Moments
from lendlens.operators.explore.association import (
    contingency_counts,
    contingency_measures,
)
from lendlens.operators.models.base import Examples
from lendlens.operators.models.linear import elastic_net
from lendlens.operators.models.logistic import (
    LogisticLearner,
    LogisticBatchSolver,
    logistic_fits,
)
from lendlens.operators.models.trees import RandomForest
from lendlens.operators.prepare.evidence import Binning, weights_of_evidence
from lendlens.runtime import parallel_map, create_small_df, materialize

Selector = Callable[[Examples, int], list[str]]


def _select_top_features(
    features: Sequence[str], scores: Mapping[str, float | None], count: int
) -> list[str]:
    return sorted(
        features, key=lambda feature: (-(scores.get(feature) or 0.0), feature)
    )[:count]


def by_correlation(examples: Examples, count: int) -> list[str]:
    """Select features by absolute Pearson correlation with the label (filter method)."""
    correlations = (
        F.abs(pearson(F.col(name), F.col(examples.label))).alias(name)
        for name in examples.features
    )
    return _select_top_features(
        examples.features, examples.rows.agg(*correlations).first().asDict(), count
    )


def by_information_value(examples: Examples, count: int) -> list[str]:
    """Select features by information value over quintile bins (filter method)."""
    binned_df = Binning.fit(examples.rows, examples.features).long(
        examples.rows, [examples.label]
    )
    iv_df = (
        weights_of_evidence(binned_df, examples.label)
        .groupBy("feature")
        .agg(F.first("iv"))
    )
    return _select_top_features(examples.features, dict(iv_df.collect()), count)


def by_mutual_information(examples: Examples, count: int) -> list[str]:
    """Select features by mutual information between their decile bins and the label (filter method)."""
    binned_df = examples.rows.withColumns(
        Binning.fit(examples.rows, examples.features, bins=10).bins()
    )
    counts_df = contingency_counts(
        binned_df, [(feature, examples.label) for feature in examples.features]
    )
    mutual_info_df = contingency_measures(materialize(counts_df)).select(
        "column_a", "mutual_information"
    )
    return _select_top_features(
        examples.features, dict(mutual_info_df.collect()), count
    )


def by_forest(examples: Examples, count: int) -> list[str]:
    """Select features by impurity-based importance in a random forest (embedded method)."""
    return _select_top_features(
        examples.features, RandomForest(trees=50).fit(examples).importances(), count
    )


def by_lasso(examples: Examples, count: int) -> list[str]:
    """Select the features whose coefficients stay non-zero longest as the L1 penalty grows (embedded method)."""
    moments = Moments.of(examples.rows, [*examples.features, examples.label])
    coef_path = np.abs(
        [elastic_net(moments, alpha).coefficients for alpha in np.logspace(-5, 0, 60)]
    )
    # Count the non-zero steps and break ties by coefficient magnitude at the weakest penalty, scaled to below 1.
    scores = (coef_path > 0).sum(axis=0) + coef_path[0] / (1 + coef_path[0])
    return _select_top_features(
        examples.features, dict(zip(examples.features, scores)), count
    )


def _select_best_subset(
    solver: LogisticBatchSolver, subsets: Iterable[Sequence[str]]
) -> list[str]:
    """Return the subset whose logistic regression has the lowest log-loss, taking the first on ties."""
    models = solver.fit([(LogisticLearner(), subset) for subset in subsets])
    return list(min(models, key=lambda model: model.log_loss).features)


def forward(examples: Examples, count: int) -> list[str]:
    """Run forward selection: repeatedly add the feature that most reduces log-loss (wrapper method)."""
    selected: list[str] = []
    with logistic_fits(examples) as solver:
        while len(selected) < min(count, len(examples.features)):
            selected = _select_best_subset(
                solver,
                (
                    [*selected, name]
                    for name in sorted(examples.features)
                    if name not in selected
                ),
            )
    return selected


def backward(examples: Examples, count: int) -> list[str]:
    """Run backward elimination: repeatedly drop the feature whose removal increases log-loss least (wrapper method)."""
    selected = sorted(examples.features)
    with logistic_fits(examples) as solver:
        while len(selected) > count:
            selected = _select_best_subset(
                solver, itertools.combinations(selected, len(selected) - 1)
            )
    return selected


def recursive(examples: Examples, count: int) -> list[str]:
    """Run recursive feature elimination, ranking by absolute standardised coefficient (wrapper method)."""
    selected = sorted(examples.features)
    with logistic_fits(examples) as solver:
        while len(selected) > count:
            [model] = solver.fit([(LogisticLearner(), selected)])
            selected = _select_top_features(
                selected,
                dict(zip(selected, map(abs, model.coefficients))),
                len(selected) - 1,
            )
    return selected


def selection_stability(
    examples: Examples,
    selectors: Mapping[str, Selector],
    count: int,
    fold: str,
    folds: Sequence[int],
) -> DataFrame:
    """Count how often each ``method`` selects each ``feature`` when each fold is held out in turn."""
    tasks = list(itertools.product(selectors, folds))
    selections = parallel_map(
        lambda task: selectors[task[0]](examples.where(F.col(fold) != task[1]), count),
        tasks,
    )
    n_selected = Counter(
        (method, feature)
        for (method, _), selected in zip(tasks, selections)
        for feature in selected
    )
    rows = [
        (*pair, n_selected[pair], n_selected[pair] / len(folds))
        for pair in itertools.product(selectors, examples.features)
    ]
    schema = "method string, feature string, n_selected int, survival double"
    return create_small_df(examples.rows.sparkSession, rows, schema)
