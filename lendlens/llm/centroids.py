"""K-means on integer vectors, using equal-average equal-variance nearest neighbour search to assign centroids.

A vector decomposes into its projection onto the diagonal (its mean) and a residual, whose norm is its deviation.
The distance between two (mean, deviation) pairs is a lower bound on the distance between the vectors (Lee and Chen,
1994). Centroids are sorted by mean, and the search expands outwards from the vector's own mean. It stops once the
difference in means alone is too large, prunes centroids by the lower bound, and computes exact distances for the rest.

All results are integers, so they do not depend on partitioning or task retries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.vectors import is_finite, quantise
from lendlens.operators.core.blocks import Blocks, map_batches
from lendlens.runtime import create_small_df

# Means and deviations are doubles, so bounds allow for this much rounding error, relative to the vector norms.
ROUNDING_TOLERANCE = 1e-9


class CentroidAssignment(NamedTuple):
    """Each row's nearest centroid and squared distance. ``measured`` counts the exact distance computations."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: int


def _means_and_deviations(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's signed projection onto the diagonal and the norm of its residual."""
    means = rows.mean(axis=1, keepdims=True)
    return means[:, 0] * np.sqrt(rows.shape[1]), np.linalg.norm(rows - means, axis=1)


def find_nearest_centroids(
    rows: np.ndarray, centroids: np.ndarray
) -> CentroidAssignment:
    """Find each row's nearest centroid. Only strictly farther centroids are pruned, so ties go to the lowest index."""
    means, deviations = _means_and_deviations(rows)
    centroid_means, centroid_deviations = _means_and_deviations(centroids)
    tolerance = ROUNDING_TOLERANCE * (
        np.hypot(means, deviations)
        + np.hypot(centroid_means, centroid_deviations).max()
    )
    mean_order = np.argsort(centroid_means, kind="stable")
    # The infinite sentinel handles out-of-range positions at both ends.
    sorted_means = np.append(centroid_means[mean_order], np.inf)

    above = np.searchsorted(sorted_means, means)
    below = above - 1
    cluster = np.zeros(len(rows), np.int32)
    distance = np.full(len(rows), np.iinfo(np.int64).max)
    active, n_distances = np.arange(len(rows)), 0
    while len(active):
        gap_below, gap_above = (
            np.abs(sorted_means[side[active]] - means[active])
            for side in (below, above)
        )
        position = np.where(gap_above <= gap_below, above[active], below[active])
        above[active] += gap_above <= gap_below
        below[active] -= gap_above > gap_below

        gap, radius = (
            np.minimum(gap_below, gap_above),
            np.sqrt(distance[active]) + tolerance[active],
        )
        active, position, gap, radius = (
            values[gap <= radius] for values in (active, position, gap, radius)
        )
        is_candidate = (
            np.hypot(
                gap, centroid_deviations[mean_order[position]] - deviations[active]
            )
            <= radius
        )

        row = active[is_candidate]
        candidate = mean_order[position[is_candidate]]
        differences = rows[row] - centroids[candidate]
        exact_distance = np.einsum("ij,ij->i", differences, differences)
        is_better = (exact_distance < distance[row]) | (
            (exact_distance == distance[row]) & (candidate < cluster[row])
        )
        cluster[row[is_better]], distance[row[is_better]] = (
            candidate[is_better],
            exact_distance[is_better],
        )
        n_distances += len(row)
    return CentroidAssignment(cluster, distance, n_distances)


def _cluster_sums(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each cluster's row count, inertia and componentwise sum, as Python integers to avoid overflow."""
    cluster, distance, _ = find_nearest_centroids(rows, centroids)
    sums = np.zeros_like(centroids)
    inertias = np.zeros(len(centroids), object)
    np.add.at(sums, cluster, rows)
    np.add.at(inertias, cluster, distance.astype(object))
    sizes = np.bincount(cluster, minlength=len(centroids))
    return np.column_stack([sizes.astype(object), inertias, sums.astype(object)])


def _filter_valid_embeddings(embeddings: DataFrame, dims: int) -> DataFrame:
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.where((F.size("embedding") == dims) & is_finite(F.col("embedding")))


@dataclass(frozen=True)
class Centroids:
    """Integer centroids quantised at ``scale``, with each cluster's size and inertia on the training data."""

    dims: int
    scale: int
    components: Sequence[Sequence[int]] = ()
    sizes: Sequence[int] = ()
    inertias: Sequence[int] = ()

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """Return the ``vec_id``, ``cluster`` and squared ``distance`` of every valid vector, without a shuffle."""
        centroids = np.array(self.components, np.int64)
        scale = self.scale

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                cluster, distance, _ = find_nearest_centroids(
                    quantise(batch["embedding"], scale), centroids
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "cluster": cluster,
                        "distance": distance,
                    }
                )

        vectors = _filter_valid_embeddings(embeddings, self.dims).where(
            F.lit(len(centroids) > 0)
        )
        return vectors.mapInArrow(
            assign_batches, "vec_id long, cluster int, distance long"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return each ``cluster`` with its ``centroid``, ``size``, ``cluster_inertia`` and the total ``inertia``."""
        total_inertia = sum(self.inertias)
        clusters = enumerate(
            zip(self.components, self.sizes, self.inertias, strict=True)
        )
        schema = "cluster int, centroid array<long>, size long, cluster_inertia long, inertia long"
        return create_small_df(
            spark,
            [(cluster_id, *fields, total_inertia) for cluster_id, fields in clusters],
            schema,
        )


def fit_centroids(
    embeddings: DataFrame,
    dims: int,
    k: int,
    rounds: int,
    scale: int = 64,
    seed: int = 1,
) -> Centroids:
    """Fit k-means centroids, quantising each component x to floor(``scale`` * x).

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each round assigns
    every vector, with ties going to the lowest cluster id, and updates each centroid to the floor of its cluster's
    mean. The centroid of an empty cluster is unchanged. Tasks return only per-cluster sums, so skew is not a problem.

    Vectors that are null, do not have ``dims`` components, or contain a null or non-finite value are excluded.
    Duplicate rows all count. During initialisation, null ids sort last and equal ids are ordered by vector. With fewer
    than ``k`` vectors there is one centroid per vector, and none for empty input. Other columns are ignored. A
    quantised vector with a norm of 2^30 or more raises an error, since its distances could overflow a long.
    """
    vectors = _filter_valid_embeddings(embeddings, dims)
    seeded_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_vectors = (
        vectors.withColumn("draw", seeded_hash)
        .orderBy(F.asc_nulls_last("draw"), "embedding")
        .limit(k)
        .toArrow()
    )
    if not len(initial_vectors):
        return Centroids(dims, scale)

    centroids = quantise(initial_vectors["embedding"], scale)
    with Blocks(
        map_batches(
            vectors.select("embedding"), lambda batch: quantise(batch[0], scale)
        )
    ) as blocks:
        for _ in range(rounds):
            sums = blocks.total(_cluster_sums, centroids)
            non_empty = sums[:, 0] > 0
            centroids[non_empty] = sums[non_empty, 2:] // sums[non_empty, :1]
        sizes, inertias = blocks.total(_cluster_sums, centroids)[:, :2].T.tolist()
    return Centroids(dims, scale, centroids.tolist(), sizes, inertias)
