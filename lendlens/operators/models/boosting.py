"""Histogram-based gradient boosting on the log-loss, with histograms aggregated per task over binned rows.

Produces the same trees as MLlib's ``GBTClassifier``. This implementation stores one byte per feature per row, bundles
features with few bins into joint histograms, and uses histogram subtraction to scan only the smaller of two siblings
(Ke et al., 2017). Residuals are quantized so that their sums are exact, which makes the trees independent of
partitioning and row order.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.randomness import uniform
from lendlens.functions.vectors import expit, apply_batched, require_no_missing
from lendlens.operators.core.blocks import SMALL_FAN_IN, Blocks, as_matrix, map_batches
from lendlens.operators.models.base import Examples

# (leaf, feature, threshold). Split n moves the leaf's rows whose feature exceeds the threshold to the new leaf n + 1.
Split = tuple[int, int, float]
# (splits, leaf values). Each leaf value is added to the margin, which is half the log-odds.
FittedTree = tuple[Sequence[Split], np.ndarray]

BINS = 64
# Approximate number of rows sampled to compute the quantile bin edges.
BIN_EDGE_SAMPLE_ROWS = 10_000
# Launching a task takes as long as scanning about a million rows, and a fit launches one per level of every tree.
ROWS_PER_TASK = 2_000_000
BINS_PER_TASK = 2**25
BATCHES_PER_BLOCK = 8
# Number of times the cached margins are refreshed per fit. Trees added since the last refresh are reapplied per scan.
UPDATES = 10


def _assign_leaves(
    columns: Sequence[np.ndarray], splits: Sequence[Split]
) -> np.ndarray:
    leaf_ids = np.zeros(len(columns[0]), np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, threshold) in enumerate(splits, start=1):
        leaf_ids += ((leaf_ids == leaf) & (columns[feature] > threshold)).view(
            np.uint8
        ) * leaf_ids.dtype.type(new_leaf - leaf)
    return leaf_ids


def _predict_per_tree(
    columns: np.ndarray, trees: Sequence[FittedTree]
) -> Iterator[np.ndarray]:
    # Leaf indices are always in range, and clipping is twice as fast as bounds checking.
    return (
        leaf_values.take(_assign_leaves(columns, splits), mode="clip")
        for splits, leaf_values in trees
    )


@dataclass(frozen=True)
class Ensemble:
    """The boosted ``trees``, with each feature's total split gain (squared error reduction) in ``removed``."""

    trees: Sequence[FittedTree]
    removed: np.ndarray

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match the MLlib ensemble API."""
        return len(self.trees)


@dataclass(frozen=True)
class BoostedModel:
    """A gradient-boosted tree model whose score is the probability of label 1."""

    features: Sequence[str]
    fitted: Ensemble

    def score(self, df: DataFrame, output: str = "pd") -> DataFrame:
        trees = self.fitted.trees

        def predict_proba(rows: np.ndarray) -> np.ndarray:
            return expit(
                2
                * sum(
                    _predict_per_tree(
                        np.ascontiguousarray(require_no_missing(rows).T), trees
                    )
                )
            )

        return df.withColumn(
            output, apply_batched(predict_proba, self.features, "double")
        )

    def changed_scores(
        self, values: Sequence[Column], scenarios: Sequence[Mapping[str, int]]
    ) -> Column:
        """Return an array column with each row's score under each scenario.

        A scenario maps feature names to the indices of their replacements in ``values``. Each row is read once for
        all scenarios, and only the trees that split on a replaced feature are re-evaluated.
        """
        trees = self.fitted.trees
        features = list(self.features)
        features_by_tree = [
            {features[feature] for _, feature, _ in splits} for splits, _ in trees
        ]

        def predict_scenarios(rows: np.ndarray) -> np.ndarray:
            columns = np.ascontiguousarray(require_no_missing(rows).T)
            margins = np.zeros((len(scenarios), len(rows)))
            scenario_inputs = [
                [
                    columns[len(features) + scenario[name] if name in scenario else idx]
                    for idx, name in enumerate(features)
                ]
                for scenario in scenarios
            ]
            for (splits, leaf_values), split_features, baseline in zip(
                trees, features_by_tree, _predict_per_tree(columns, trees)
            ):
                for margin, scenario, inputs in zip(
                    margins, scenarios, scenario_inputs
                ):
                    margin += (
                        baseline
                        if split_features.isdisjoint(scenario)
                        else leaf_values.take(_assign_leaves(inputs, splits))
                    )
            return expit(2 * margins).T

        return apply_batched(predict_scenarios, [*features, *values], "array<double>")

    def round_losses(self, examples: Examples) -> np.ndarray:
        """Return the total log-loss of the examples after each boosting round."""

        def compute_losses(
            block: np.ndarray, trees: Sequence[FittedTree]
        ) -> np.ndarray:
            columns = np.ascontiguousarray(require_no_missing(block).T)
            neg_doubled_signs = 2 - 4 * columns[-1]
            return np.array(
                [
                    np.logaddexp(0, neg_doubled_signs * margin).sum()
                    for margin in accumulate(_predict_per_tree(columns, trees))
                ]
            )

        return Blocks.of(examples.rows, [*self.features, examples.label]).total(
            compute_losses, self.fitted.trees
        )


def compute_bin_edges(sample: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Return the midpoints between adjacent distinct values as bin edges.

    If there are more distinct values than ``bins``, only the midpoints nearest to the quantiles are kept.
    """
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    edge_indices = []
    for idx in range(len(midpoints)):
        target_count = (len(edge_indices) + 1) * len(sample) / bins
        if abs(cumulative_counts[idx] - target_count) < abs(
            cumulative_counts[idx + 1] - target_count
        ):
            edge_indices.append(idx)
    return midpoints[edge_indices]


def _bin_batch(batch: pa.RecordBatch, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix with one row of bin indices per feature and a final row of labels."""
    *columns, labels = require_no_missing(as_matrix(batch)).T
    if not np.isin(labels, (0, 1)).all():
        raise ValueError("Boosted trees need labels of 0 and 1.")
    return np.array([*map(np.searchsorted, edges, columns), labels], np.uint8)


def _build_blocks(batches: Iterator[np.ndarray]) -> Iterator[dict]:
    for bins in map(np.hstack, batched(batches, BATCHES_PER_BLOCK)):
        yield {"bins": bins, "margin": np.zeros(bins.shape[1])}


def _update_margins(block: dict, trees: Sequence[FittedTree]) -> dict:
    margin = block["margin"].copy()
    for prediction in _predict_per_tree(block["bins"], trees):
        margin += prediction
    return block | {"margin": margin}


def _bundle_features(bin_counts: Sequence[int]) -> list[dict[int, int]]:
    """Group features into bundles with a small joint histogram. Each bundle maps feature index to bin count."""
    bundles: list[dict[int, int]] = []
    for feature in sorted(range(len(bin_counts)), key=bin_counts.__getitem__):
        if (
            not bundles
            or math.prod(bundles[-1].values()) * bin_counts[feature] > BINS**2
        ):
            bundles.append({})
        bundles[-1][feature] = bin_counts[feature]
    return bundles


def _quantize_residuals(block: dict, scan: dict) -> np.ndarray:
    """Return each row's residual in whole quantization steps. The first tree is fitted directly to the labels."""
    doubled_signs = (4 * block["bins"][-1].view(np.int8) - 2).astype(float)
    if scan["first"]:
        return doubled_signs * (scan["fineness"] / 2)
    buffer = _update_margins(block, scan["recent"])["margin"]
    buffer *= doubled_signs
    with np.errstate(over="ignore"):
        np.exp(buffer, out=buffer)
    buffer += 1
    doubled_signs *= 2 * scan["fineness"]
    return np.rint(np.divide(doubled_signs, buffer, out=buffer), out=buffer)


def _build_histogram(block: dict, scan: dict, counted: bool = True) -> np.ndarray:
    """Return the row count and residual sum per feature and bin. Counts are zero unless ``counted`` is true."""
    bins = block["bins"]
    residuals = _quantize_residuals(block, scan)
    histogram = np.zeros((2, len(bins) - 1, BINS))
    for bundle in scan["bundles"]:
        (first_feature, _), *other_features = bundle.items()
        joint_bins = bins[first_feature].astype(np.uint16)
        n_joint_bins = math.prod(bundle.values())
        for feature, n_bins in other_features:
            joint_bins *= n_bins
            joint_bins += bins[feature]
        joint_bins = joint_bins.astype(np.intp)
        counts = (
            np.bincount(joint_bins, minlength=n_joint_bins)
            if counted
            else np.zeros(n_joint_bins)
        )
        joint_hist = np.stack(
            [
                counts,
                np.bincount(joint_bins, residuals, n_joint_bins) / scan["fineness"],
            ]
        )
        for feature, n_bins in bundle.items():
            joint_hist = joint_hist.reshape(2, n_bins, -1)
            histogram[:, feature, :n_bins], joint_hist = joint_hist.sum(
                axis=2
            ), joint_hist.sum(axis=1)
    return histogram


def _build_leaf_histograms(block: dict, scan: dict) -> np.ndarray:
    """Run ``_build_histogram`` for each requested leaf of the current tree."""
    leaf_ids = _assign_leaves(block["bins"], scan["splits"])
    indices_by_leaf = (np.flatnonzero(leaf_ids == leaf) for leaf in scan["wanted"])
    leaf_blocks = (
        {name: block[name].take(indices, axis=-1, mode="clip") for name in block}
        for indices in indices_by_leaf
    )
    return np.array([_build_histogram(leaf_block, scan) for leaf_block in leaf_blocks])


def _find_best_split(histogram: np.ndarray, min_leaf: int) -> tuple[float, int, int]:
    """Return the gain (squared error reduction), feature and bin of the best split. Ties resolve to the first."""
    cumulative = histogram.cumsum(axis=-1)
    (n_left, sum_left), (n_right, sum_right) = (
        cumulative,
        cumulative[..., -1:] - cumulative,
    )
    mean_diff = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(n_right, 1)
    gains = (
        mean_diff**2
        * (n_left * n_right / (n_left + n_right))
        * (np.minimum(n_left, n_right) >= min_leaf)
    )
    return float(gains.max()), *divmod(int(gains.argmax()), BINS)


def _grow_tree(
    blocks: Blocks, scan: dict, root: np.ndarray, max_depth: int, min_leaf: int
) -> tuple[list[Split], np.ndarray, np.ndarray]:
    """Grow a tree with one scan per level. Return its splits, mean residual per leaf and total gain per feature."""
    frontier = {0: root}
    leaf_totals = [root[:, 0].sum(axis=-1)]
    splits = []
    feature_gains = np.zeros(root.shape[1])
    for depth in range(1, max_depth + 1):
        split_nodes = []
        for leaf, histogram in frontier.items():
            gain, feature, split_bin = _find_best_split(histogram, min_leaf)
            if gain > 0:
                splits.append((leaf, feature, split_bin))
                leaf_totals.append(histogram[:, feature, split_bin + 1 :].sum(axis=-1))
                leaf_totals[leaf] = leaf_totals[leaf] - leaf_totals[-1]
                feature_gains[feature] += gain
                split_nodes.append(
                    (
                        histogram,
                        *sorted(
                            [leaf, len(splits)], key=lambda child: leaf_totals[child][0]
                        ),
                    )
                )
        if not split_nodes or depth == max_depth:
            break
        child_hists = blocks.total(
            _build_leaf_histograms,
            scan
            | {"splits": splits, "wanted": [smaller for _, smaller, _ in split_nodes]},
        )
        frontier = {}
        for (parent_hist, smaller, larger), histogram in zip(split_nodes, child_hists):
            frontier |= {smaller: histogram, larger: parent_hist - histogram}
    return (
        splits,
        np.array([residual_sum / n for n, residual_sum in leaf_totals]),
        feature_gains,
    )


def fit_boosted_trees(
    examples: Examples,
    rate: float,
    trees: int,
    max_depth: int,
    min_leaf: int,
    seed: int,
) -> BoostedModel:
    """Fit the given number of ``trees`` to all examples. Features must not contain missing values."""
    n_rows = sum(examples.class_sizes())
    features = list(examples.features)
    hashed_df = examples.rows.withColumn("_row", F.xxhash64(examples.key, *features))
    sample_df = hashed_df.where(
        uniform("_row", "bin edges", seed) < BIN_EDGE_SAMPLE_ROWS / n_rows
    ).select(*features)
    edges = [compute_bin_edges(column) for column in as_matrix(sample_df.toArrow()).T]
    # Residuals are at most 4 in magnitude, so at this scale their sum fits in the 53-bit significand of a double.
    base_scan = {
        "bundles": _bundle_features(
            [len(feature_edges) + 1 for feature_edges in edges]
        ),
        "fineness": 2.0 ** (51 - n_rows.bit_length()),
    }

    def run_boosting(blocks: Blocks) -> tuple[list[FittedTree], np.ndarray]:
        fitted_trees = []
        pending_trees = []
        total_gains = 0
        root_counts = None
        for _ in range(trees):
            if blocks.in_task or len(pending_trees) * UPDATES >= trees:
                blocks.update(partial(_update_margins, trees=pending_trees))
                pending_trees = []
            scan = base_scan | {"recent": pending_trees, "first": not fitted_trees}
            root = blocks.total(
                partial(_build_histogram, counted=not fitted_trees), scan
            )
            # Every root contains all rows, so the counts are computed for the first tree and then reused.
            root[0] = root_counts = root_counts if fitted_trees else root[0]
            splits, leaf_means, gains = _grow_tree(
                blocks, scan, root, max_depth, min_leaf
            )
            leaf_values = leaf_means * (rate if fitted_trees else 1.0)
            total_gains = total_gains + gains
            pending_trees.append((splits, leaf_values))
            fitted_trees.append(
                (
                    [
                        (leaf, feature, float(edges[feature][split_bin]))
                        for leaf, feature, split_bin in splits
                    ],
                    leaf_values,
                )
            )
        return fitted_trees, total_gains

    train_df = examples.rows.select(*features, examples.label).toDF(
        *map(str, range(len(features) + 1))
    )
    n_tasks = math.ceil(
        max(n_rows / ROWS_PER_TASK, n_rows * len(features) / BINS_PER_TASK)
    )
    binned_rdd = map_batches(
        train_df, partial(_bin_batch, edges=edges), n_tasks
    ).mapPartitions(_build_blocks)
    return BoostedModel(
        features, Ensemble(*Blocks(binned_rdd, SMALL_FAN_IN).iterate(run_boosting))
    )
