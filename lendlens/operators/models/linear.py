"""Linear models as column expressions, with least squares, ridge and elastic net solvers.

``Moments`` are sufficient statistics for these solvers, so one scan covers an entire regularization path.
The target is the last column of the moments; features are standardized and the target is not.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from lendlens.errors import ConvergenceError
from lendlens.functions.numeric import linear_combination
from lendlens.operators.core.moments import Moments, safe_reciprocal
from lendlens.operators.prepare.scaling import Scaler

PERFECT_FIT_R2 = 1 - 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A model whose score is an affine function of the scaled features, or null if any feature is null."""

    scaler: Scaler
    coefficients: Sequence[float]
    intercept: float

    @property
    def features(self) -> Sequence[str]:
        return self.scaler.columns

    def margin(self) -> Column:
        return linear_combination(
            self.scaler.scores(), self.coefficients, self.intercept
        )

    def score(self, df: DataFrame, output: str = "margin") -> DataFrame:
        return df.withColumn(output, self.margin())


def _normal_equations(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the covariance matrix of the standardized features and their covariances with the target."""
    return moments.correlation[:-1, :-1], moments.covariance[:-1, -1] * safe_reciprocal(
        moments.sd[:-1]
    )


def _build_model(moments: Moments, coefficients: np.ndarray) -> LinearModel:
    scaler = Scaler(
        moments.columns[:-1], moments.mean[:-1].tolist(), moments.sd[:-1].tolist()
    )
    return LinearModel(scaler, coefficients.tolist(), float(moments.mean[-1]))


def fit_ridge(moments: Moments, alpha: float = 0.0) -> LinearModel:
    """Minimize the sum of squared errors plus ``alpha`` times the squared L2 norm; 0 gives ordinary least squares."""
    gram, target_cov = _normal_equations(moments)
    return _build_model(
        moments,
        np.linalg.lstsq(gram + alpha / moments.n * np.eye(len(target_cov)), target_cov)[
            0
        ],
    )


def elastic_net(
    moments: Moments, alpha: float, l1_ratio: float = 1.0, max_iter: int = 20_000
) -> LinearModel:
    """Minimize half the mean squared error plus the elastic net penalty, using coordinate descent.

    ``l1_ratio`` is the L1 fraction of the penalty; 1 gives the lasso.
    """
    gram, target_cov = _normal_equations(moments)
    step_sizes = safe_reciprocal(np.diag(gram) + alpha * (1 - l1_ratio))
    coefficients = np.zeros(len(target_cov))
    for _ in range(max_iter):
        previous = coefficients.copy()
        for j in range(len(target_cov)):
            residual_cov = (
                target_cov[j] - gram[j] @ coefficients + gram[j, j] * coefficients[j]
            )
            coefficients[j] = (
                residual_cov
                - np.clip(residual_cov, -alpha * l1_ratio, alpha * l1_ratio)
            ) * step_sizes[j]
        if np.abs(coefficients - previous).max() < 1e-12:
            return _build_model(moments, coefficients)
    raise ConvergenceError(f"The elastic net has not settled after {max_iter} sweeps.")


def mean_squared_error(model: LinearModel, moments: Moments) -> float:
    """Compute the model's MSE on the rows summarized by ``moments``, which need not be its training data."""
    slopes = np.array(model.coefficients) * safe_reciprocal(
        np.array(model.scaler.deviations)
    )
    contrast = np.append(slopes, -1.0)
    bias = (
        model.intercept
        + slopes @ (moments.mean[:-1] - model.scaler.means)
        - moments.mean[-1]
    )
    return float(max(contrast @ moments.covariance @ contrast, 0.0) + bias**2)


def collinearity(moments: Moments) -> dict[str, tuple[float | None, float | None]]:
    """Return each column's R-squared when regressed on all the others, and its variance inflation factor (VIF).

    Both are ``None`` for a constant column. The VIF is also ``None`` for a perfectly collinear column.
    """
    correlation = moments.correlation
    results = dict.fromkeys(moments.columns, (None, None))
    for idx in np.flatnonzero(moments.sd):
        other_indices = np.delete(np.arange(len(correlation)), idx)
        cross_corr = correlation[other_indices, idx]
        r2 = float(
            np.clip(
                cross_corr
                @ np.linalg.lstsq(
                    correlation[np.ix_(other_indices, other_indices)], cross_corr, 1e-13
                )[0],
                0,
                1,
            )
        )
        results[moments.columns[idx]] = (
            r2,
            None if r2 > PERFECT_FIT_R2 else 1 / (1 - r2),
        )
    return results
