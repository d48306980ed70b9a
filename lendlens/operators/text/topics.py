"""Unsupervised topic modelling: k-means clustering and truncated SVD of the TF-IDF matrix, both sharded by term."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.errors import ConvergenceError, NotEnoughData
from lendlens.functions.numeric import translate
from lendlens.functions.randomness import SEED
from lendlens.operators.core.entries import Part, by_row, by_term
from lendlens.operators.core.reshape import alias_columns
from lendlens.operators.core.sparse import NOTHING, Message, TermMatrix, send_nothing
from lendlens.operators.text.corpus import Corpus
from lendlens.operators.text.matrix import (
    document_matrix,
    smoothed_idf,
    term_noise,
    unit_weights,
)

MAX_STEPS = 1_000
# K-means has converged once at most this fraction of the documents changes cluster in an iteration.
CONVERGENCE_SHARE = 0.002
CENTROID_JITTER = 1e-6
OVERSAMPLING_DIMENSIONS = 30
RESIDUAL_TOLERANCE = 3e-7
# Shuffles use single precision as long as the residuals are above this and still decreasing.
COARSE_RESIDUAL_TOLERANCE = 1e-5
# Squared singular values below this fraction of the largest are treated as rounding error.
RANK_TOLERANCE = 1e-12


def _fit_idf(matrix: TermMatrix) -> None:
    if not matrix.total(lambda shard: len(shard["terms"])):
        raise NotEnoughData("No document has any term.")
    matrix.step(
        send_nothing,
        lambda block, *_: (
            by_term(block, np.ones(1), np.ones((1, block["size"]))),
            np.array(block["size"]),
        ),
        lambda _, doc_freqs, n_documents: (
            {"idf": smoothed_idf(doc_freqs, n_documents)},
            0,
        ),
    )


def _compute_centroids(shard: Part, sources: np.ndarray, seed: int) -> np.ndarray:
    """Return the centroids indexed by start and cluster. Each is the mean of the cluster given in ``sources``.

    Initial centroids are random. A centroid reseeded from another cluster is jittered so that it splits that cluster.
    """
    noise = CENTROID_JITTER * term_noise(shard, sources.size, seed).reshape(
        *sources.shape, -1
    )
    if "means" not in shard:
        return noise
    is_reseeded = sources != np.arange(sources.shape[1])
    return (
        np.take_along_axis(shard["means"], sources[..., None], axis=1)
        + noise * is_reseeded[..., None]
    )


def _build_centroids_message(shard: Part, sources: np.ndarray, seed: int) -> Message:
    """Build a message with the IDF, the new and previous centroids, and the squared norm of each centroid."""
    centroids = _compute_centroids(shard, sources, seed)
    new_and_previous = np.stack([centroids, shard.get("centres", 0 * centroids)])
    return np.vstack([shard["idf"], *new_and_previous.reshape(2, sources.size, -1)]), (
        new_and_previous**2
    ).sum(axis=-1)


def _assign_clusters(
    block: Part, rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's weights and each document's nearest cluster per set of centroids, or -1 if it has no terms."""
    weights = unit_weights(block, rows[0])
    scores = (
        by_row(block, weights, rows[1:]).reshape(*lengths.shape, -1)
        - lengths[..., None] / 2
    )
    return weights, np.where(
        np.bincount(block["row"], minlength=block["size"]) > 0,
        scores.argmax(axis=-2),
        -1,
    )


def _cluster_sums(block: Part, rows: np.ndarray, lengths: np.ndarray) -> Message:
    """Return, per start, each cluster's summed weights, and the cluster sizes followed by the reassignment count."""
    weights, (clusters, previous_clusters) = _assign_clusters(block, rows, lengths)
    membership = clusters[:, None] == np.arange(lengths.shape[-1])[:, None]
    sums = np.array([by_term(block, weights, mask) for mask in membership])
    return sums, np.column_stack(
        [membership.sum(axis=-1), (clusters != previous_clusters).sum(axis=-1)]
    )


def _update_means(
    shard: Part, sums: np.ndarray, counts: np.ndarray, sources: np.ndarray, seed: int
) -> tuple:
    means = sums / np.maximum(counts[:, :-1, None], 1)
    return {"centres": _compute_centroids(shard, sources, seed), "means": means}, (
        means**2
    ).sum(axis=-1)


def _select_best_start(matrix: TermMatrix, k: int, n_starts: int, seed: int) -> int:
    """Run Lloyd's algorithm for all random starts until the one with the lowest inertia converges, and return its index."""
    cluster_ids = np.tile(np.arange(k), (n_starts, 1))
    sources = cluster_ids
    for step in range(MAX_STEPS):
        step_kwargs = {"sources": sources, "seed": seed + step}
        counts, squared_norms = matrix.step(
            partial(_build_centroids_message, **step_kwargs),
            _cluster_sums,
            partial(_update_means, **step_kwargs),
        )
        sizes = counts[:, :-1]
        n_reassigned = counts[:, -1]
        inertia = sizes * (1 - squared_norms)
        needs_reseed = (sizes == 0) & (inertia > 1e-9 * sizes).any(
            axis=1, keepdims=True
        )
        sources = np.where(
            needs_reseed, inertia.argmax(axis=1, keepdims=True), cluster_ids
        )
        best_start = inertia.sum(axis=1).argmin()
        change_rate = n_reassigned / sizes.sum(axis=1)
        # The other starts use a looser tolerance: they only need to be stable enough not to overtake the best one.
        if (
            step
            and not needs_reseed[best_start].any()
            and change_rate[best_start] <= CONVERGENCE_SHARE
            and change_rate.max() <= 10 * CONVERGENCE_SHARE
        ):
            return int(best_start)
    raise ConvergenceError(f"The clusters have not settled after {MAX_STEPS} steps.")


def _build_start_message(shard: Part, start: int) -> Message:
    return np.vstack([shard["idf"], shard["centres"][start]]), (
        shard["centres"][start] ** 2
    ).sum(axis=1)


def cluster_documents(
    corpus: Corpus, k: int, n_starts: int = 10, seed: int = SEED
) -> DataFrame:
    """Assign a k-means ``cluster_id`` to each non-empty document, numbering clusters by descending size, then smallest key."""
    with document_matrix(corpus, k * n_starts) as matrix:
        _fit_idf(matrix)
        matrix.precision = np.float32
        best_start = _select_best_start(matrix, k, n_starts, seed)
        assignments = matrix.rows(
            partial(_build_start_message, start=best_start),
            lambda block, rows, lengths: (
                block["key"],
                _assign_clusters(block, rows, lengths)[1],
            ),
            f"{corpus.key} {dict(corpus.rows.dtypes)[corpus.key]}, cluster int",
        ).where("cluster >= 0")
    clusters = (
        assignments.groupBy("cluster")
        .agg(*alias_columns(size=F.count("*"), smallest=F.min(corpus.key)))
        .collect()
    )
    ranked_clusters = sorted(clusters, key=lambda row: (-row.size, row.smallest))
    id_mapping = {
        row.cluster: cluster_id for cluster_id, row in enumerate(ranked_clusters)
    }
    return assignments.select(
        corpus.key, translate(F.col("cluster"), id_mapping).alias("cluster_id")
    )


def _compute_directions(shard: Part, mix: np.ndarray, seed: int) -> np.ndarray:
    """Return the linear combinations of the shard's basis given by the coefficients in ``mix``.

    The basis is initially random. After that it holds the previous directions and their images under the Gram matrix.
    """
    return mix @ (
        shard["basis"] if "basis" in shard else term_noise(shard, len(mix), seed)
    )


def _build_directions_message(shard: Part, mix: np.ndarray, seed: int) -> Message:
    return np.vstack([shard["idf"], _compute_directions(shard, mix, seed)]), NOTHING


def _multiply_by_gram(block: Part, rows: np.ndarray, _: np.ndarray) -> Message:
    weights = unit_weights(block, rows[0])
    return by_term(block, weights, by_row(block, weights, rows[1:])), NOTHING


def _update_basis(
    shard: Part, images: np.ndarray, _: np.ndarray, mix: np.ndarray, seed: int
) -> tuple:
    basis = np.vstack([_compute_directions(shard, mix, seed), images])
    return {"basis": basis}, basis @ basis.T


def _leading_eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    significant_indices = np.flatnonzero(
        eigenvalues > RANK_TOLERANCE * eigenvalues[-1]
    )[::-1]
    return eigenvalues[significant_indices], eigenvectors[:, significant_indices].T


def truncated_svd(
    corpus: Corpus, n_components: int, seed: int = SEED
) -> tuple[list[float], DataFrame]:
    """Return the top singular values in descending order, and a vocabulary with each term's ``loadings`` array.

    Uses subspace iteration on the term Gram matrix, which is never materialised. Each iteration multiplies a few
    dozen directions by it, then finds the best approximations in their span from dot products alone (Rayleigh-Ritz).
    """
    subspace_dim = n_components + OVERSAMPLING_DIMENSIONS
    mix = np.eye(subspace_dim)
    with document_matrix(corpus, subspace_dim) as matrix:
        _fit_idf(matrix)
        max_residual = np.inf
        for step in range(MAX_STEPS):
            step_kwargs, n = {"mix": mix, "seed": seed}, len(mix)
            _, products = matrix.step(
                partial(_build_directions_message, **step_kwargs),
                _multiply_by_gram,
                partial(_update_basis, **step_kwargs),
            )
            squared_norms, eigenvectors = _leading_eigenpairs(products[:n, :n])
            whitening = eigenvectors / np.sqrt(squared_norms)[:, None]
            eigenvalues, eigenvectors = _leading_eigenpairs(
                whitening @ products[:n, n:] @ whitening.T
            )
            eigenvectors = eigenvectors @ whitening
            residuals = (
                np.einsum("an,nm,am->a", eigenvectors, products[n:, n:], eigenvectors)
                / eigenvalues**2
                - 1
            )
            if step and residuals[:n_components].max() <= RESIDUAL_TOLERANCE**2:
                final_mix = np.hstack([eigenvectors, 0 * eigenvectors])[:n_components]
                vocabulary = matrix.terms(
                    lambda shard: (
                        shard["idf"][0],
                        _compute_directions(shard, final_mix, seed).T,
                    ),
                    "idf double, loadings array<double>",
                )
                return np.sqrt(eigenvalues[:n_components]).tolist(), vocabulary
            previous_residual, max_residual = (
                max_residual,
                residuals[:n_components].max(),
            )
            allow_float32 = len(eigenvalues) == subspace_dim and (
                not step or matrix.precision is np.float32
            )
            matrix.precision = (
                np.float32
                if allow_float32
                and COARSE_RESIDUAL_TOLERANCE**2 < max_residual < previous_residual
                else np.float64
            )
            # Centring the unwanted part of the spectrum on zero halves the number of iterations.
            shift = (
                eigenvalues[-1] / 2
                if step and len(eigenvalues) == subspace_dim
                else 0.0
            )
            mix = np.hstack([-shift * eigenvectors, eigenvectors])
            mix /= np.sqrt(np.einsum("an,nm,am->a", mix, products, mix))[:, None]
    raise ConvergenceError(
        f"The latent dimensions have not settled after {MAX_STEPS} steps."
    )


def latent_scores(
    corpus: Corpus, singular_values: list[float], vocabulary: DataFrame
) -> DataFrame:
    """Return each document's ``score`` on each ``topic`` from ``truncated_svd``. Topics are numbered from 1."""
    topics = []
    for index, singular_value in enumerate(singular_values):
        score = F.sum(F.col("weight") * F.col("loadings")[index])
        topics.append(
            F.struct(
                *alias_columns(
                    topic=F.lit(index + 1),
                    singular_value=F.lit(singular_value),
                    score=score,
                )
            )
        )
    scores = (
        corpus.tfidf(vocabulary)
        .groupBy(corpus.key)
        .agg(F.array(*topics).alias("topics"))
    )
    return scores.select(corpus.key, F.inline("topics"))
