"""A logistic additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T, strict=True)
        ]
    )


@dataclass(frozen=True)
class AdditiveModel:
    """Models log-odds as the intercept plus one table lookup per term, indexed by the bins of one or two features."""

    edges: list[np.ndarray]
    intercept: float
    terms: list[Term]
    tables: list[np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in zip(self.terms, self.tables, strict=True):
            logits += table[tuple(bins[list(term)])]
        return _sigmoid(logits)


@dataclass(frozen=True)
class CyclicBooster:
    """Fits an ``AdditiveModel`` by cyclic gradient boosting, adding a shallow tree with shrinkage to each term in turn.

    Main effects are fitted first, followed by the top ``pairs`` interactions, ranked by their gain on the residuals.
    """

    max_bins: int = 32
    rounds: int = 100
    rate: float = 0.05
    depth: int = 2
    pairs: int = 8
    penalty: float = 2.0
    min_gain: float = 4.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit the model to labels in ``[0, 1]``. Empty input gives a model that always predicts 0.5."""
        edges = [self._edges(column) for column in features.T]
        bins = _bin_features(features, edges)
        intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        logits = np.full(len(labels), intercept)

        def get_bin_layout(term: Term) -> tuple[np.ndarray, tuple[int, ...]]:
            shape = tuple(len(edges[feature]) + 1 for feature in term)
            return np.ravel_multi_index(tuple(bins[list(term)]), shape), shape

        def fit_tree(
            flat_bins: np.ndarray, shape: tuple[int, ...]
        ) -> tuple[np.ndarray, float]:
            probs = _sigmoid(logits)
            histograms = (
                np.bincount(flat_bins, weights, np.prod(shape))
                for weights in (labels - probs, probs * (1 - probs))
            )
            return self._tree(*(hist.reshape(shape) for hist in histograms), self.depth)

        def boost(terms: list[Term]) -> list[np.ndarray]:
            layouts = [get_bin_layout(term) for term in terms]
            tables = [np.zeros(shape) for _, shape in layouts]
            for _ in range(self.rounds):
                for (flat_bins, shape), table in zip(layouts, tables, strict=True):
                    step = self.rate * fit_tree(flat_bins, shape)[0]
                    table += step
                    logits[:] += step.ravel()[flat_bins]
            return tables

        main_terms = [(feature,) for feature in range(len(edges))]
        main_tables = boost(main_terms)
        gains = {
            pair: fit_tree(*get_bin_layout(pair))[1]
            for pair in combinations(range(len(edges)), 2)
        }
        pair_terms = sorted(gains, key=gains.get, reverse=True)[: self.pairs]
        return AdditiveModel(
            edges, intercept, main_terms + pair_terms, main_tables + boost(pair_terms)
        )

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Compute bin edges midway between adjacent distinct values: half at quantiles, half in the widest gaps."""
        distinct = np.unique(values).astype(np.float64)
        if len(distinct) < 2:
            return distinct[:0]
        quantiles = np.quantile(
            values, np.linspace(0, 1, self.max_bins // 2 + 1)[1:-1], method="lower"
        )
        quantile_indices = np.minimum(
            np.searchsorted(distinct, quantiles), len(distinct) - 2
        )
        lower_indices = np.union1d(
            quantile_indices,
            np.argsort(-np.diff(distinct), kind="stable")[: self.max_bins // 2],
        )
        return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2

    def _worth(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + self.penalty)

    def _cut_worths(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Sum the left and right leaf scores for a split after each bin of the last axis; the last entry is unsplit."""
        left_sums = gradient.cumsum(axis=-1), hessian.cumsum(axis=-1)
        return self._worth(*left_sums) + self._worth(
            *(sums[..., -1:] - sums for sums in left_sums)
        )

    def _first_cut_worths(
        self, gradient: np.ndarray, hessian: np.ndarray, depth: int
    ) -> np.ndarray:
        """Score each split of the first axis. For a pair, include each child's best split of the second axis.

        A pure interaction yields no gain from any single split, so a greedy search would miss it.
        """
        if gradient.ndim == 1 or depth == 1:
            return self._cut_worths(
                *(
                    hist.reshape(len(hist), -1).sum(axis=1)
                    for hist in (gradient, hessian)
                )
            )[:-1]
        left_sums = gradient.cumsum(axis=0), hessian.cumsum(axis=0)
        right_sums = (sums[-1:] - sums for sums in left_sums)
        return (
            self._cut_worths(*left_sums).max(axis=1)
            + self._cut_worths(*right_sums).max(axis=1)
        )[:-1]

    def _tree(
        self, gradient: np.ndarray, hessian: np.ndarray, depth: int
    ) -> tuple[np.ndarray, float]:
        """Fit a tree to gradient and hessian histograms. Return its Newton step table and gain over a single leaf."""
        leaf = (
            np.full(gradient.shape, gradient.sum() / (hessian.sum() + self.penalty)),
            0.0,
        )
        axes = [axis for axis, size in enumerate(gradient.shape) if size > 1]
        if not depth or not axes:
            return leaf
        split_scores = {
            a: self._first_cut_worths(
                gradient.swapaxes(0, a), hessian.swapaxes(0, a), depth
            )
            for a in axes
        }
        axis = max(axes, key=lambda a: split_scores[a].max())
        split_point = [split_scores[axis].argmax() + 1]
        children = list(
            zip(
                np.split(gradient, split_point, axis),
                np.split(hessian, split_point, axis),
                strict=True,
            )
        )
        tables, gains = zip(
            *(self._tree(*child, depth - 1) for child in children), strict=True
        )
        children_score = sum(
            self._worth(child[0].sum(), child[1].sum()) for child in children
        )
        gain = children_score + sum(gains) - self._worth(gradient.sum(), hessian.sum())
        return (np.concatenate(tables, axis), gain) if gain >= self.min_gain else leaf
