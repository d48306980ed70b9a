"""MLlib decision trees and random forests, boosted trees, and extraction of readable leaf rules.

Single trees and forests are trained as regressors on the 0/1 label. The variance of such a label is half
its Gini impurity, so the splits match those of a Gini tree. MLlib's classifier is avoided because it merges
sibling leaves that predict the same class, which would erase the difference between a 5% and a 40% risk.
"""

import math
import operator
import re
import threading
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.errors import NotEnoughData
from lendlens.functions.numeric import first_match, linear_combination
from lendlens.functions.randomness import SEED, uniform
from lendlens.functions.vectors import apply_batched, require_no_missing
from lendlens.operators.core.blocks import Blocks
from lendlens.operators.core.sampling import held_out
from lendlens.operators.models.bagging import FlatForest, bag
from lendlens.operators.models.base import Examples, MllibModel, score_all
from lendlens.operators.models.boosting import BoostedModel, fit_boosted_trees
from lendlens.operators.models.groves import (
    FlatGrove,
    flattened,
    mean_prediction,
    node_paths,
)
from lendlens.runtime import (
    MAX_CONCURRENT_ACTIONS,
    parallel_map,
    create_small_df,
    materialize,
    compute_num_partitions,
)

# MLlib's limit on the depth of a tree.
MAX_TREE_DEPTH = 30
TREES_PER_SUBFOREST = 25
# At every tree level, each task receives all the ensemble's nodes so far and returns statistics for those still to be
# split. With fewer rows per task than this, that overhead exceeds the cost of processing the rows.
MIN_ROWS_PER_TASK = 50_000
# From this row count, MLlib spends most of its time transferring nodes. The trees are then distributed across tasks
# instead, provided the training data is small enough to broadcast.
LEAST_ROWS_FOR_BAGGING = 20_000
MAX_BROADCAST_VALUES = 2**22
# Folds, models and subforests are each fitted in parallel. This semaphore caps the total number of concurrent fits.
_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_ACTIONS)


def _materialize_vectors(examples: Examples, rows: int) -> DataFrame:
    """Materialize feature vectors with deterministic partitioning and order. ``rows`` is the approximate row count."""
    partitioned_df = examples.rows.repartition(
        compute_num_partitions(rows, MIN_ROWS_PER_TASK), examples.key
    )
    return materialize(
        replace(
            examples, rows=partitioned_df.sortWithinPartitions(examples.key)
        ).vectors()
    )


def _fit_ensemble(
    ensemble: Estimator, features: Sequence[str], vectors_df: DataFrame
) -> MllibModel:
    with _fit_semaphore:
        return MllibModel(features, ensemble.fit(vectors_df))


@dataclass(frozen=True)
class DecisionTree:
    """A greedy tree that predicts each leaf's mean label. Splits use Gini for a 0/1 label, otherwise squared error."""

    max_depth: int
    min_leaf: int = 1
    bins: int = 256

    def fit(self, examples: Examples) -> MllibModel:
        if examples.rows.isEmpty():
            raise NotEnoughData("A tree needs rows.")
        tree = DecisionTreeRegressor(
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            maxBins=self.bins,
            seed=SEED,
        )
        return MllibModel(examples.features, tree.fit(examples.vectors()))

    def depth_scores(self, examples: Examples) -> Column:
        """Return an array column with the tree's score at each depth from 0 to ``max_depth``.

        A shallower greedy tree is a truncation of a deeper one, so one fit and its node means cover every depth.
        """
        tree = flattened(self.fit(examples).fitted)
        depth = self.max_depth

        def compute_node_stats(block: np.ndarray, tree: FlatGrove) -> list[np.ndarray]:
            nodes = node_paths(block[:, :-1], tree, depth).ravel()
            n_nodes = len(tree["trees"][0][0])
            return [
                np.bincount(nodes, minlength=n_nodes),
                np.bincount(nodes, np.tile(block[:, -1], depth + 1), n_nodes),
            ]

        counts, sums = Blocks.of(
            examples.rows, [*examples.features, examples.label]
        ).total(compute_node_stats, tree)
        means = sums / counts

        def predict_by_depth(rows: np.ndarray) -> np.ndarray:
            return means[node_paths(require_no_missing(rows), tree, depth).T]

        return apply_batched(predict_by_depth, examples.features, "array<double>")


@dataclass(frozen=True)
class ForestModel:
    """Averages the predictions of all trees across independently trained subforests (``groves``)."""

    groves: Sequence[MllibModel]

    @property
    def _shares(self) -> np.ndarray:
        tree_counts = np.array(
            [subforest.fitted.getNumTrees for subforest in self.groves]
        )
        return tree_counts / tree_counts.sum()

    @cached_property
    def _flat(self) -> list[FlatGrove]:
        return [flattened(subforest.fitted) for subforest in self.groves]

    def score(self, df: DataFrame, output: str = "pd") -> DataFrame:
        weighted_subforests = list(zip(self._shares, self._flat))

        def predict(rows: np.ndarray) -> np.ndarray:
            return sum(
                weight * mean_prediction(require_no_missing(rows), subforest)
                for weight, subforest in weighted_subforests
            )

        return df.withColumn(
            output, apply_batched(predict, self.groves[0].features, "double")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total impurity decrease."""
        importances = self._shares @ [
            subforest.fitted.featureImportances.toArray() for subforest in self.groves
        ]
        return dict(
            zip(
                self.groves[0].features,
                (importances / (importances.sum() or 1.0)).tolist(),
            )
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest whose trees grow until their leaves would fall below ``min_leaf`` rows.

    Tree size grows with the training data, so ``max_rows`` bounds the model size: larger inputs are reproducibly
    downsampled to about that many rows for training. The limit does not apply to scoring.
    """

    trees: int = 300
    min_leaf: int = 10
    max_depth: int = MAX_TREE_DEPTH
    max_rows: int = 50_000
    seed: int = SEED

    def fit(self, examples: Examples) -> ForestModel | FlatForest:
        """Fit the forest. Partitioning and subforests depend only on the data and hyperparameters, not the cluster."""
        n_rows = sum(examples.class_sizes())
        is_sampled = (
            uniform(examples.key, "forest rows", self.seed) < self.max_rows / n_rows
        )
        sample_size = min(n_rows, self.max_rows)
        if (
            LEAST_ROWS_FOR_BAGGING
            <= sample_size
            <= MAX_BROADCAST_VALUES / len(examples.features)
        ):
            return bag(
                examples.where(is_sampled),
                self.trees,
                self.min_leaf,
                self.max_depth,
                self.seed,
            )
        sample_df = _materialize_vectors(examples.where(is_sampled), sample_size)
        n_subforests = math.ceil(self.trees / TREES_PER_SUBFOREST)
        seeds = (
            np.random.default_rng(self.seed).integers(2**31, size=n_subforests).tolist()
        )

        def fit_subforest(index: int) -> MllibModel:
            subforest = RandomForestRegressor(
                numTrees=(self.trees + index) // n_subforests,
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf,
                featureSubsetStrategy="sqrt",
                cacheNodeIds=True,
                checkpointInterval=5,
                seed=seeds[index],
            )
            return _fit_ensemble(subforest, examples.features, sample_df)

        return ForestModel(parallel_map(fit_subforest, range(n_subforests)))

    def score_sizes(
        self, examples: Examples, df: DataFrame, sizes: Sequence[int], prefix: str
    ) -> DataFrame:
        """Add a ``<prefix><size>`` score column per ascending forest size. Each forest extends the previous one."""
        increments = [larger - smaller for smaller, larger in pairwise([0, *sizes])]
        learners = [
            replace(self, trees=trees, seed=self.seed + step)
            for step, trees in enumerate(increments)
        ]
        models = parallel_map(lambda learner: learner.fit(examples), learners)
        models_by_col = {f"_added_{step}": model for step, model in enumerate(models)}
        score_cols = (
            linear_combination(
                map(F.col, list(models_by_col)[:end]), np.array(increments[:end]) / size
            ).alias(f"{prefix}{size}")
            for end, size in enumerate(sizes, start=1)
        )
        return score_all(df, **models_by_col).select(*df.columns, *score_cols)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting on the log-loss, without early stopping or row subsampling."""

    rate: float = 0.03
    trees: int = 100
    max_depth: int = 3
    min_leaf: int = 60
    seed: int = SEED

    def fit(self, examples: Examples) -> BoostedModel:
        return fit_boosted_trees(
            examples, self.rate, self.trees, self.max_depth, self.min_leaf, self.seed
        )

    def round_losses(self, model: BoostedModel, examples: Examples) -> Sequence[float]:
        """Return the model's loss on the examples after each boosting round."""
        return model.round_losses(examples).tolist()


@dataclass(frozen=True)
class BoostedRegression(BoostedTrees):
    """Gradient boosting on the squared error of any numeric label. It starts from the first tree, not the mean."""

    bins: int = 256

    def fit(self, examples: Examples) -> MllibModel:
        if not (n_rows := examples.rows.count()):
            raise NotEnoughData("Trees need rows.")
        vectors_df = _materialize_vectors(examples, n_rows)
        booster = GBTRegressor(
            # MLlib fits each tree to the gradient, which is twice the residual.
            stepSize=self.rate / 2,
            maxIter=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            maxBins=self.bins,
            seed=self.seed,
        )
        return _fit_ensemble(booster, examples.features, vectors_df)

    def round_losses(self, model: MllibModel, examples: Examples) -> Sequence[float]:
        return model.fitted.evaluateEachIteration(examples.vectors(), "squared")


@dataclass(frozen=True)
class EarlyStoppingBoostedTrees:
    """Selects the number of boosting rounds by loss on a held-out ``validation_share``, then refits on all rows.

    The best round is the minimum of the full validation curve, so one round without improvement does not stop training.
    """

    booster: BoostedTrees
    validation_share: float = 0.1

    def fit(self, examples: Examples) -> BoostedModel | MllibModel:
        examples.class_sizes()
        # Use a different seed from the train/test split, since these rows may be its training set.
        is_validation = held_out(
            examples.rows,
            examples.key,
            examples.label,
            self.validation_share,
            self.booster.seed + 1,
        )
        validation = examples.where(is_validation)
        initial_model = self.booster.fit(examples.where(~is_validation))
        if validation.rows.isEmpty():
            return initial_model
        best_n_rounds = (
            int(np.argmin(self.booster.round_losses(initial_model, validation))) + 1
        )
        return replace(self.booster, trees=best_n_rounds).fit(examples)


def impurity_importances(model: BoostedModel | MllibModel) -> dict[str, float]:
    """Return each feature's share of the total impurity decrease in a tree or boosted ensemble."""
    if isinstance(model, BoostedModel):
        return dict(
            zip(
                model.features,
                (model.fitted.removed / (model.fitted.removed.sum() or 1.0)).tolist(),
            )
        )
    return dict(zip(model.features, model.fitted.featureImportances.toArray().tolist()))


@dataclass(frozen=True)
class SplitCondition:
    """The threshold condition for one branch of a split."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {np.format_float_positional(self.threshold, trim='0')}"

    def condition(self) -> Column:
        return (
            F.col(self.feature) > self.threshold
            if self.above
            else F.col(self.feature) <= self.threshold
        )


@dataclass(frozen=True)
class Leaf:
    """A leaf's decision path from the root and its contribution to the model's raw prediction."""

    path: Sequence[SplitCondition]
    value: float

    @property
    def rule(self) -> str:
        return " AND ".join(map(str, self.path))

    def condition(self) -> Column:
        return reduce(
            operator.and_, (split.condition() for split in self.path), F.lit(True)
        )


_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+)"
)


def _iter_boosted_leaves(model: BoostedModel) -> Iterator[Leaf]:
    for splits, values in model.fitted.trees:
        paths: list[tuple[SplitCondition, ...]] = [()]
        for leaf, feature, threshold in splits:
            paths.append(
                (*paths[leaf], SplitCondition(model.features[feature], True, threshold))
            )
            paths[leaf] += (SplitCondition(model.features[feature], False, threshold),)
        yield from map(Leaf, paths, values.tolist())


def leaves(model: BoostedModel | MllibModel) -> list[Leaf]:
    """Return the leaves of a tree or boosted ensemble.

    MLlib models are parsed from ``toDebugString``, the only public API that exposes their nodes.
    """
    if isinstance(model, BoostedModel):
        return list(_iter_boosted_leaves(model))
    nodes = _NODE_PATTERN.finditer(model.fitted.toDebugString)

    def parse_subtree(
        path: tuple[SplitCondition, ...], weight: float
    ) -> Iterator[Leaf]:
        node = next(nodes)
        if node["value"]:
            yield Leaf(path, weight * float(node["value"]))
            return
        for above in (False, True):
            split = SplitCondition(
                model.features[int(node["feature"])], above, float(node["threshold"])
            )
            yield from parse_subtree((*path, split), weight)

    return [
        leaf
        for weight in getattr(model.fitted, "treeWeights", [1.0])
        for leaf in parse_subtree((), weight)
    ]


def leaf_index(tree: Sequence[Leaf]) -> Column:
    """Return the index in ``tree`` of the leaf that each row falls into."""
    return first_match({index: leaf.condition() for index, leaf in enumerate(tree)})


def leaf_report(df: DataFrame, tree: Sequence[Leaf], label: str) -> DataFrame:
    """Return the rule, row count, share of rows and ``mean`` label for each ``leaf``."""
    leaf_stats = (
        df.groupBy(leaf_index(tree).alias("leaf"))
        .agg(F.count("*"), F.avg(label))
        .dropna()
        .collect()
    )
    total = sum(n for _, n, _ in leaf_stats)
    rows = [
        (leaf, tree[leaf].rule, n, n / total, mean)
        for leaf, n, mean in sorted(leaf_stats)
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "leaf int, leaf_rule string, n bigint, share double, mean double",
    )
