"""Scalable agglomerative hierarchical clustering.

Row-level linkage is quadratic, so k-means first reduces the rows to micro-clusters, which are then merged
using their sizes as weights. For Ward linkage, the result is exact above the micro-cluster level.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.randomness import SEED
from lendlens.operators.cluster.kmeans import Clustering, kmeans_range

MERGE_SCHEMA = "step int, left int, right int, height double, size bigint"

# Lance-Williams updates: compute distances to a merged cluster from the distances (a, b) to its children and all sizes.
LINKAGES = {
    "single": lambda a, b, dist_ab, size_a, size_b, sizes: np.minimum(a, b),
    "complete": lambda a, b, dist_ab, size_a, size_b, sizes: np.maximum(a, b),
    "average": lambda a, b, dist_ab, size_a, size_b, sizes: (size_a * a + size_b * b)
    / (size_a + size_b),
    "ward": lambda a, b, dist_ab, size_a, size_b, sizes: np.sqrt(
        ((size_a + sizes) * a**2 + (size_b + sizes) * b**2 - sizes * dist_ab**2)
        / (size_a + size_b + sizes)
    ),
}


class Merge(NamedTuple):
    """One merge in the dendrogram. With m leaves, step s (zero-based) creates cluster m + s."""

    step: int
    left: int
    right: int
    height: float
    size: int


def link(points: np.ndarray, sizes: np.ndarray, linkage: str = "ward") -> list[Merge]:
    """Run agglomerative clustering on a small set of weighted points and return the merges in order."""
    sizes = sizes.astype(float)
    cluster_ids = list(range(len(points)))
    merges = []
    distances = np.linalg.norm(points - points[:, None], axis=2)
    if linkage == "ward":
        distances *= np.sqrt(2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes))
    np.fill_diagonal(distances, np.inf)
    for step in range(len(points) - 1):
        a, b = np.unravel_index(distances.argmin(), distances.shape)
        merges.append(
            Merge(
                step,
                *sorted((cluster_ids[a], cluster_ids[b])),
                float(distances[a, b]),
                int(sizes[a] + sizes[b]),
            )
        )
        merged_distances = LINKAGES[linkage](
            distances[a], distances[b], distances[a, b], sizes[a], sizes[b], sizes
        )
        distances[a], distances[:, a] = merged_distances, merged_distances
        distances[a, a] = distances[b] = distances[:, b] = np.inf
        sizes[a], cluster_ids[a] = sizes[a] + sizes[b], len(points) + step
    return merges


@dataclass(frozen=True)
class Hierarchy:
    """A dendrogram over micro-clusters, with the minimum row key of each micro-cluster."""

    leaves: Clustering
    smallest_keys: Sequence
    merges: Sequence[Merge]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        n_leaves: int = 64,
        linkage: str = "ward",
        seed: int = SEED,
    ) -> Self:
        micro_clusters = kmeans_range(
            df, key, columns, [n_leaves], starts=1, tolerance=1e-3, seed=seed
        )[n_leaves]
        return cls(
            micro_clusters,
            micro_clusters.smallest_keys(df, key),
            link(micro_clusters.means, micro_clusters.sizes, linkage),
        )

    def groups(self, n_clusters: int) -> list[int]:
        """Return each leaf's label for a cut into ``n_clusters``, numbered by descending size, then minimum key."""
        n_leaves = len(self.smallest_keys)
        members = {leaf: [leaf] for leaf in range(n_leaves)}
        for step, left, right, _, _ in self.merges[: max(n_leaves - n_clusters, 0)]:
            members[n_leaves + step] = members.pop(left) + members.pop(right)

        def sort_key(leaf_ids: list[int]) -> tuple:
            return -self.leaves.sizes[leaf_ids].sum(), min(
                self.smallest_keys[leaf] for leaf in leaf_ids
            )

        labels = {
            leaf: label
            for label, leaf_ids in enumerate(sorted(members.values(), key=sort_key))
            for leaf in leaf_ids
        }
        return [labels[leaf] for leaf in range(n_leaves)]

    def cut(self, df: DataFrame, cluster_counts: Sequence[int]) -> DataFrame:
        """Add a ``cut_<count>`` label column for each cluster count. Finer clusters nest within coarser ones."""
        cuts = (
            F.lit(self.groups(count))[F.col("_leaf")].alias(f"cut_{count}")
            for count in cluster_counts
        )
        return df.withColumn("_leaf", self.leaves.cluster()).select(*df.columns, *cuts)
