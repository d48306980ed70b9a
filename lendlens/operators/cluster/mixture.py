"""Gaussian mixtures with full covariances, fitted by expectation-maximisation (EM).

Counts and clipped ratios produce many identical values. A component that collapses onto such a value has zero
variance in that direction. Unlike MLlib's Gaussian mixture, this implementation supports a variance floor.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame

from lendlens.errors import ConvergenceError
from lendlens.functions.randomness import SEED
from lendlens.functions.vectors import apply_batched
from lendlens.operators.cluster.kmeans import membership, pilot_runs, pilot_sample
from lendlens.operators.core.blocks import Blocks

VARIANCE_FLOOR = 1e-6
MAX_STEPS = 5_000
MEMBERSHIP_TOLERANCE = 2e-4
LIKELIHOOD_TOLERANCE = 1e-4

# Weights, means and covariances, each with one entry per component.
Parameters = tuple[np.ndarray, np.ndarray, np.ndarray]


def _e_step(rows: np.ndarray, parameters: Parameters) -> tuple[np.ndarray, float]:
    """Return the membership probabilities (one row per component) and the log-likelihood."""
    log_densities = []
    for weight, mean, covariance in zip(*parameters):
        cholesky = np.linalg.cholesky(covariance)
        mahalanobis_sq = (((rows - mean) @ np.linalg.inv(cholesky).T) ** 2).sum(axis=1)
        log_densities.append(
            np.log(weight)
            - np.log(np.diag(cholesky)).sum()
            - (mahalanobis_sq + len(mean) * np.log(2 * np.pi)) / 2
        )
    max_log_density = np.max(log_densities, axis=0)
    densities = np.exp(log_densities - max_log_density)
    return densities / densities.sum(axis=0), float(
        (max_log_density + np.log(densities.sum(axis=0))).sum()
    )


def _weighted_moments(rows: np.ndarray, memberships: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(rows)), rows])
    return np.array([(augmented.T * weights) @ augmented for weights in memberships])


def _m_step(moments: np.ndarray) -> Parameters:
    sizes = moments[:, 0, 0] + np.finfo(float).eps
    means = moments[:, 0, 1:] / sizes[:, None]
    covariances = (
        moments[:, 1:, 1:] / sizes[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    return (
        sizes / sizes.sum(),
        means,
        covariances + VARIANCE_FLOOR * np.eye(means.shape[1]),
    )


def _compute_em_statistics(
    block: np.ndarray, state: tuple[Parameters, Parameters]
) -> list:
    """Return row count, moments and log-likelihood under the new parameters, plus likelihood and membership deltas."""
    (old_memberships, old_log_likelihood), (memberships, log_likelihood) = (
        _e_step(block, parameters) for parameters in state
    )
    membership_delta = np.abs(memberships - old_memberships).mean(axis=0).sum()
    return [
        len(block),
        _weighted_moments(block, memberships),
        log_likelihood,
        log_likelihood - old_log_likelihood,
        membership_delta,
    ]


def _run_em(
    aggregate: Callable, parameters: Parameters
) -> tuple[Parameters, float, int]:
    """Alternate E and M steps until both the memberships and the log-likelihood converge."""
    old_parameters = parameters
    for step in range(MAX_STEPS):
        n, moments, log_likelihood, likelihood_delta, membership_delta = aggregate(
            _compute_em_statistics, (old_parameters, parameters)
        )
        if (
            step
            and membership_delta / n < MEMBERSHIP_TOLERANCE
            and abs(likelihood_delta) / n < LIKELIHOOD_TOLERANCE
        ):
            return parameters, log_likelihood, n
        old_parameters = parameters
        parameters = _m_step(moments)
    raise ConvergenceError(f"The mixture has not settled after {MAX_STEPS} steps.")


@dataclass(frozen=True)
class MixtureModel:
    """A fitted Gaussian mixture, with components sorted by descending weight."""

    columns: Sequence[str]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float
    n: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        components: int,
        seed: int = SEED,
    ) -> Self:
        """Initialise with k-means, run EM on a pilot sample, then refine to a local maximum on the full dataset."""
        sample = pilot_sample(df, key, columns, components, seed)
        best_run = min(
            pilot_runs(sample, [components] * 5, seed), key=lambda run: run.inertia
        )
        parameters = _m_step(
            _weighted_moments(sample, membership(sample, best_run.centres))
        )
        parameters, _, _ = _run_em(
            lambda kernel, state: kernel(sample, state), parameters
        )
        with Blocks.of(df, columns) as blocks:
            parameters, log_likelihood, n = _run_em(blocks.total, parameters)
        order = np.argsort(-parameters[0], kind="stable")
        return cls(
            list(columns),
            *(parameter[order] for parameter in parameters),
            log_likelihood,
            n,
        )

    @property
    def bic(self) -> float:
        """The Bayesian information criterion; lower is better."""
        components, n_features = self.means.shape
        n_parameters = (
            components * (1 + n_features + n_features * (n_features + 1) // 2) - 1
        )
        return float(n_parameters * np.log(self.n) - 2 * self.log_likelihood)

    def memberships(self) -> Column:
        """Return an array column with each row's membership probability for every component."""
        parameters = self.weights, self.means, self.covariances
        return apply_batched(
            lambda rows: _e_step(rows, parameters)[0].T, self.columns, "array<double>"
        )
