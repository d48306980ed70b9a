"""PCA and k-means segment features, for profiling rows and as model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.numeric import indicator, linear_combination, total
from lendlens.operators.cluster.kmeans import Clustering, kmeans
from lendlens.operators.core.moments import Moments
from lendlens.operators.prepare.scaling import Scaler


@dataclass(frozen=True)
class PrincipalComponents:
    """Top principal components of the standardised columns, signed so each largest-magnitude loading is positive."""

    scaler: Scaler
    loadings: np.ndarray
    variance_ratios: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], n_components: int | None = None
    ) -> Self:
        moments = Moments.of(df, columns)
        variances, eigenvectors = np.linalg.eigh(moments.correlation)
        variances = np.maximum(variances[::-1], 0.0)
        loadings = eigenvectors.T[::-1]
        signs = np.sign(
            np.take_along_axis(
                loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
            )
        )
        scaler = Scaler(list(columns), moments.mean.tolist(), moments.sd.tolist())
        return cls(
            scaler,
            (signs * loadings)[:n_components],
            (variances / (variances.sum() or 1.0))[:n_components],
        )

    @property
    def outputs(self) -> list[str]:
        return [f"pc{index}" for index in range(1, len(self.loadings) + 1)]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaler's z-scores and the component scores ``pc1``, ``pc2`` and so on."""
        scores = (
            linear_combination(map(F.col, self.scaler.outputs), loading)
            for loading in self.loadings
        )
        return self.scaler.transform(df).withColumns(dict(zip(self.outputs, scores)))

    def reconstruction_error(self) -> Column:
        """Return the squared reconstruction error per row. Requires the columns added by ``transform``."""
        total_sq_norm, projected_sq_norm = (
            total(F.col(name) ** 2 for name in names)
            for names in (self.scaler.outputs, self.outputs)
        )
        return total_sq_norm - projected_sq_norm


@dataclass(frozen=True)
class SegmentFeatures:
    """Standardised columns plus a one-hot encoding of the k-means segment."""

    scaler: Scaler
    clustering: Clustering

    @classmethod
    def fit(cls, df: DataFrame, key: str, columns: Sequence[str], k: int) -> Self:
        scaler = Scaler.fit(df, columns)
        return cls(scaler, kmeans(scaler.transform(df), key, scaler.outputs, k))

    @property
    def _segments(self) -> list[str]:
        return [
            f"segment_{segment_id}"
            for segment_id in range(len(self.clustering.centres))
        ]

    @property
    def outputs(self) -> list[str]:
        return [*self.scaler.outputs, *self._segments]

    def transform(self, df: DataFrame) -> DataFrame:
        assigned_df = self.scaler.transform(df).withColumn(
            "_segment", self.clustering.cluster()
        )
        flags = {
            name: indicator(F.col("_segment") == segment_id)
            for segment_id, name in enumerate(self._segments)
        }
        return assigned_df.withColumns(flags).drop("_segment")
