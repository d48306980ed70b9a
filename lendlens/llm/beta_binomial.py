"""Maximum likelihood fit of a beta prior to per-host failure rates, using a beta-binomial model.

A host's likelihood has three factors, which depend on its failure, pass and document counts. Three histograms of
these counts are therefore sufficient statistics, and for N documents each has at most sqrt(2N) distinct values.
"""

import math
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.vectors import expit

PRIOR_MEAN_GRID = expit(np.arange(-600, 601) / 50)
# The prior is worth 2 to 1,000 documents. The cap lets a larger host's own data dominate, however similar the rest are.
PRIOR_STRENGTH_GRID = np.geomspace(2, 1_000, 61)
# Single-document hosts do not identify the strength. This bonus per grid step breaks ties toward the strongest prior.
TIE_BREAK_WEIGHT = 1e-4


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma up to a constant, using Stirling's series at ``values + 8`` for eleven digits of accuracy."""
    shifted = values + 8
    series = np.polyval([-1 / 1680, 1 / 1260, -1 / 360, 1 / 12], shifted**-2) / shifted
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + series
        - np.log(math.prod(values + step for step in range(8)))
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Return the maximum likelihood mean and strength (alpha + beta) given ``host_docs`` and ``host_failures``.

    Even a very large host counts as only one observed rate, and a very small one has almost no influence. With a
    single host there is nothing to pool, so the strength is 0.
    """
    counts = F.array(
        "host_failures", F.col("host_docs") - F.col("host_failures"), "host_docs"
    )
    histograms = (
        hosts.select(F.posexplode(counts).alias("factor", "value"))
        .groupBy("factor", "value")
        .count()
    )
    factors, values, weights = (
        column.to_numpy() for column in histograms.toArrow().columns
    )
    if weights[factors == 0].sum() < 2:
        return 0.0, 0.0

    def log_likelihood(mean_index: int, strength: float) -> float:
        shapes = strength * np.array(
            [PRIOR_MEAN_GRID[mean_index], 1 - PRIOR_MEAN_GRID[mean_index], 1]
        )
        log_rising_factorials = (
            _log_gamma(shapes[factors] + values) - _log_gamma(shapes)[factors]
        )
        return float(np.where(factors == 2, -weights, weights) @ log_rising_factorials)

    def fit_mean(strength_index: int) -> tuple[float, float, float]:
        """Binary search for the best mean. The likelihood is concave in it, so the first decrease marks the maximum."""
        strength = float(PRIOR_STRENGTH_GRID[strength_index])
        mean_index = bisect_left(
            range(len(PRIOR_MEAN_GRID) - 1),
            True,
            key=lambda i: log_likelihood(i + 1, strength) < log_likelihood(i, strength),
        )
        return (
            log_likelihood(mean_index, strength) + TIE_BREAK_WEIGHT * strength_index,
            float(PRIOR_MEAN_GRID[mean_index]),
            strength,
        )

    return max(map(fit_mean, range(len(PRIOR_STRENGTH_GRID))))[1:]
