"""Shapley attributions for boosted trees."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.randomness import SEED
from lendlens.functions.vectors import expit, apply_batched
from lendlens.operators.core.blocks import as_matrix
from lendlens.operators.core.sampling import sample_rows
from lendlens.operators.models.base import Examples
from lendlens.operators.models.boosting import BoostedModel
from lendlens.operators.models.trees import leaves
from lendlens.runtime import ensure_parallelism

BACKGROUND_POOL_SIZE = 10_000
ROWS_PER_CHUNK = 5_000

# Each leaf's feature bounds (``lower < x <= upper``) and its contribution to the log-odds.
LeafBounds = tuple[np.ndarray, np.ndarray, np.ndarray]


def _is_within_bounds(
    values: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return a (value, leaf) mask of whether each value of one feature lies within each leaf's bounds."""
    return (values[:, None] > lower) & (values[:, None] <= upper)


def _split_cells(
    cells: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ``cells`` by ``bins``, returning each row's new cell and each new cell's parent cell and bin."""
    n_bins = bins.max() + 1
    codes = cells * n_bins + bins
    occupied = np.bincount(codes) > 0
    return (occupied.cumsum() - 1)[codes], *np.divmod(np.flatnonzero(occupied), n_bins)


def _compute_attributions(
    rows: np.ndarray,
    leaf_bounds: LeafBounds,
    background: np.ndarray,
    orders: np.ndarray,
) -> np.ndarray:
    """Average the marginal contributions over the permutations, each using its own slice of the background.

    A hybrid row takes some features from the explained row and the rest from a background row, and falls in a leaf if
    both parts are within the leaf's bounds. Swapping in a feature only affects the leaves that split on it. Rows that
    no split on the swapped features distinguishes are grouped into a cell, which is scored once.
    """
    lower, upper, log_odds = leaf_bounds
    bin_masks, bins = [], []
    for values, low, high in zip(rows.T, lower.T, upper.T):
        bin_edges = np.unique(np.append([low, high], np.inf))
        bin_masks.append(
            np.ascontiguousarray(_is_within_bounds(bin_edges, low, high).T)
        )
        bins.append(bin_edges.searchsorted(values))
    background_masks = np.array(
        [*map(_is_within_bounds, background.T, lower.T, upper.T)]
    )
    splits_on = (np.isfinite(lower) | np.isfinite(upper)).T
    contributions = np.zeros(rows.shape[::-1])
    for index, order in enumerate(orders):
        masks, cells, swapped_bins = (
            background_masks[:, index :: len(orders)].copy(),
            np.zeros(len(rows), np.intp),
            {},
        )
        margins = (masks.all(axis=0) @ log_odds)[:, None]
        previous_scores = expit(margins).sum(axis=0)
        for feature in order:
            mask_before, masks[feature] = masks.all(axis=0), True
            affected_leaves = np.flatnonzero(
                splits_on[feature] & (mask_after := masks.all(axis=0)).any(axis=0)
            )
            cells, parents, feature_bins = _split_cells(cells, bins[feature])
            swapped_bins = {
                other: other_bins[parents] for other, other_bins in swapped_bins.items()
            }
            in_leaf_before = np.ones((len(affected_leaves), len(parents)), bool)
            for other, other_bins in swapped_bins.items():
                shared_leaves = np.flatnonzero(splits_on[other, affected_leaves])
                in_leaf_before[shared_leaves] &= bin_masks[other][
                    affected_leaves[shared_leaves]
                ].take(other_bins, axis=1)
            in_leaf_after = in_leaf_before & bin_masks[feature][affected_leaves].take(
                feature_bins, axis=1
            )
            margins = (
                margins.take(parents, axis=1)
                + (mask_after * log_odds)[:, affected_leaves] @ in_leaf_after
            )
            margins -= (mask_before * log_odds)[:, affected_leaves] @ in_leaf_before
            swapped_bins[feature], current_scores = feature_bins, expit(margins).sum(
                axis=0
            )
            contributions[feature] += (current_scores - previous_scores[parents])[cells]
            previous_scores = current_scores
    return contributions.T / len(background)


@dataclass(frozen=True)
class ShapleyExplainer:
    """Sampled Shapley values for the predicted probability of boosted trees, against a fixed background sample.

    Each sampled feature permutation is paired with its reverse (antithetic sampling), which cancels the error
    caused by pairwise feature interactions. A row's attributions sum exactly to its score minus ``base``.
    """

    model: BoostedModel
    background: np.ndarray
    base: float
    order_pairs: int = 8
    seed: int = SEED

    @classmethod
    def fit(
        cls,
        examples: Examples,
        model: BoostedModel,
        background_rows: int = 128,
        seed: int = SEED,
    ) -> Self:
        """Select the background at evenly spaced score quantiles of a random pool, so its mean is representative."""
        pool = sample_rows(examples.rows, examples.key, BACKGROUND_POOL_SIZE, seed)
        scored = as_matrix(
            model.score(pool, "pd").select(*model.features, "pd").toArrow()
        )
        size = min(background_rows, len(scored))
        sample = scored[
            np.argsort(scored[:, -1], kind="stable")[
                (2 * np.arange(size) + 1) * len(scored) // (2 * size)
            ]
        ]
        return cls(model, sample[:, :-1], float(sample[:, -1].mean()), seed=seed)

    def _boxes(self) -> LeafBounds:
        """Return the bounds and log-odds of the leaves of all trees, merging leaves with identical bounds."""
        features = list(self.model.features)
        all_leaves = leaves(self.model)
        lower = np.full((len(all_leaves), len(features)), -np.inf)
        upper = -lower
        for row, leaf in enumerate(all_leaves):
            # A deeper split on the same feature and side is always tighter, so overwriting is safe.
            for split in leaf.path:
                (lower if split.above else upper)[
                    row, features.index(split.feature)
                ] = split.threshold
        unique_bounds, inverse_indices = np.unique(
            np.hstack([lower, upper]), axis=0, return_inverse=True
        )
        # Boosted trees sum to half the log-odds.
        return *np.hsplit(unique_bounds, 2), np.bincount(
            inverse_indices, [2 * leaf.value for leaf in all_leaves]
        )

    def explain(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per ``key`` and ``feature``, with the score ``pd``, ``base`` and ``attribution``."""
        leaf_bounds = self._boxes()
        used_features = np.flatnonzero(np.isfinite(leaf_bounds[0]).any(axis=0))
        permute = np.random.default_rng(self.seed).permutation
        perms = np.array([permute(used_features) for _ in range(self.order_pairs)])
        orders = np.vstack([perms, perms[:, ::-1]])
        background = self.background

        def explain_batch(rows: np.ndarray) -> np.ndarray:
            chunks = np.array_split(rows, max(1, len(rows) // ROWS_PER_CHUNK))
            return np.vstack(
                [
                    _compute_attributions(chunk, leaf_bounds, background, orders)
                    for chunk in chunks
                ]
            )

        features = list(self.model.features)
        values = apply_batched(explain_batch, features, "array<double>").alias("values")
        explained_df = self.model.score(ensure_parallelism(df, key), "pd").select(
            key, "pd", values
        )
        pairs = F.explode_outer(F.map_from_arrays(F.lit(features), "values")).alias(
            "feature", "attribution"
        )
        return explained_df.select(key, "pd", pairs).withColumn(
            "base", F.lit(self.base)
        )
