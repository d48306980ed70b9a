"""Single-pass means and covariances, the sufficient statistics for linear regression and PCA."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self, TypedDict

import numpy as np
from pyspark.sql import DataFrame

from lendlens.errors import NotEnoughData
from lendlens.operators.core.blocks import Blocks, as_matrix, map_batches, tree_merge


class _MomentStats(TypedDict):
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _compute_stats(rows: np.ndarray) -> _MomentStats:
    mean = rows.mean(axis=0)
    centred = rows - mean
    return {
        "n": len(rows),
        "mean": mean,
        "scatter": centred.T @ centred,
        "low": rows.min(0),
        "high": rows.max(0),
    }


def _merge_stats(a: _MomentStats, b: _MomentStats) -> _MomentStats:
    """Merge centred statistics (Chan, Golub and LeVeque), avoiding the catastrophic cancellation of raw sums."""
    n, delta = a["n"] + b["n"], b["mean"] - a["mean"]
    return {
        "n": n,
        "mean": a["mean"] + delta * (b["n"] / n),
        "scatter": a["scatter"]
        + b["scatter"]
        + np.outer(delta, delta) * (a["n"] * b["n"] / n),
        "low": np.minimum(a["low"], b["low"]),
        "high": np.maximum(a["high"], b["high"]),
    }


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return ``1 / values``, with 0 where a value is 0."""
    return np.divide(1.0, values, out=np.zeros(len(values)), where=values != 0)


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances. A constant column has exactly zero covariances."""

    columns: Sequence[str]
    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute moments over the rows of ``df`` with no missing values in ``columns``."""
        batch_stats = map_batches(
            df.select(*columns).dropna(), lambda batch: _compute_stats(as_matrix(batch))
        )
        return cls._from_pooled(tree_merge(batch_stats, _merge_stats), columns)

    @classmethod
    def of_blocks(cls, blocks: Blocks, columns: Sequence[str]) -> Self:
        """Compute moments from blocks that contain exactly these ``columns``."""
        return cls._from_pooled(
            blocks.map(_compute_stats).merged(_merge_stats), columns
        )

    @classmethod
    def _from_pooled(cls, stats: _MomentStats | None, columns: Sequence[str]) -> Self:
        if stats is None:
            raise NotEnoughData("There are no complete rows.")
        has_variance = stats["low"] < stats["high"]
        covariance = (
            stats["scatter"] / stats["n"] * np.outer(has_variance, has_variance)
        )
        return cls(list(columns), stats["n"], stats["mean"], covariance)

    @property
    def sd(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix. The row and column for a constant input column are all zeros."""
        scale = safe_reciprocal(self.sd)
        return self.covariance * np.outer(scale, scale)
