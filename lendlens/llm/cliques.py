"""Detect cliques of distinct but mutually similar vectors without pairwise comparisons.

Two vectors within half the threshold angle of the same centre are within the threshold angle of each other. Centres
are estimated from a small sample, which reveals any cluster with a significant share of the rows. The choice of
centres affects how many pairs the similarity join compares, but never which vectors are linked.
"""

import math

import numpy as np

NO_CLIQUE = -1
SAMPLE_ROWS = 2_048
MIN_SAMPLED_MEMBERS = 8
ROUNDING_TOLERANCE = 1e-9


def find_clique_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the mean directions of the largest dense clusters in a sample of unit vectors."""
    sample = np.unique(sample, axis=0)
    adjacency = sample @ sample.T >= max(min_cosine, ROUNDING_TOLERANCE)
    centres = []
    while (degrees := adjacency.sum(axis=1)).max() >= MIN_SAMPLED_MEMBERS:
        members = np.flatnonzero(adjacency[degrees.argmax()])
        vector_sum = sample[members].sum(axis=0)
        centres.append(vector_sum / np.linalg.norm(vector_sum))
        adjacency[members] = adjacency[:, members] = False
    return np.reshape(centres, (-1, sample.shape[1]))


def assign_cliques(
    unit_vectors: np.ndarray, centres: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return, for each unit vector, the index of a centre within half the threshold angle, or ``NO_CLIQUE``."""
    threshold = np.full(
        len(unit_vectors), math.sqrt((1 + min_cosine) / 2) + ROUNDING_TOLERANCE
    )
    return (
        np.column_stack([threshold, unit_vectors @ centres.T]).argmax(axis=1)
        + NO_CLIQUE
    ).astype(np.int32)
