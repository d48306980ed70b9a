"""Credit scorecard: a logistic regression on weight of evidence (WoE) features, scaled to points."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lendlens.functions.numeric import translate
from lendlens.operators.models.base import Examples
from lendlens.operators.models.logistic import LogisticLearner, LogisticModel
from lendlens.operators.prepare.evidence import Binning, weights_of_evidence
from lendlens.runtime import collect_bounded, create_small_df

MAX_BINS = 2_000


@dataclass(frozen=True)
class WoeEncoder:
    """Encodes each feature as the weight of evidence of its bin. Unseen bins get a neutral weight of 0."""

    binning: Binning
    weights: Mapping[str, Mapping[str | None, float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categories: Sequence[str],
        target: str,
    ) -> Self:
        binning = Binning.fit(df, numeric, categories)
        rows = collect_bounded(
            weights_of_evidence(binning.long(df, [target]), target), MAX_BINS, "bins"
        )
        features = [*numeric, *categories]
        return cls(
            binning,
            {
                name: {row.bin: row.woe for row in rows if row.feature == name}
                for name in features
            },
        )

    @property
    def outputs(self) -> list[str]:
        return [f"{feature}_woe" for feature in self.weights]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_woe`` column for each feature."""
        binned_df = df.withColumns(
            dict(zip(self.outputs, self.binning.bins().values()))
        )
        weights = zip(self.outputs, self.weights.values())
        return binned_df.withColumns(
            {
                output: translate(binned_df[output], woe_by_bin, 0.0)
                for output, woe_by_bin in weights
            }
        )


@dataclass(frozen=True)
class Scorecard:
    """Scorecard scaled so that ``anchor_points`` corresponds to good:bad odds of ``anchor_odds``.

    ``doubling_points`` is the number of points to double the odds (PDO).
    """

    encoder: WoeEncoder
    model: LogisticModel
    anchor_points: float = 600.0
    anchor_odds: float = 50.0
    doubling_points: float = 20.0

    @classmethod
    def fit(cls, examples: Examples, categories: Sequence[str]) -> Self:
        """Fit a scorecard, binning every feature not listed in ``categories`` into quintiles."""
        examples.class_sizes()
        encoder = WoeEncoder.fit(
            examples.rows,
            examples.without(*categories).features,
            categories,
            examples.label,
        )
        return cls(
            encoder, LogisticLearner(standardise=False).fit(examples.prepared(encoder))
        )

    @property
    def _points_per_log_odds(self) -> float:
        return self.doubling_points / math.log(2)

    @property
    def _even_odds_points(self) -> float:
        return self.anchor_points - self._points_per_log_odds * math.log(
            self.anchor_odds
        )

    def score(self, df: DataFrame, output: str = "pd") -> DataFrame:
        """Add the predicted probability as ``output`` and the unrounded score as ``points``."""
        points = (
            self._even_odds_points - self._points_per_log_odds * self.model.margin()
        )
        score_cols = self.model.probability().alias(output), points.alias("points")
        return self.encoder.transform(df).select(*df.columns, *score_cols)

    def points_table(self, spark: SparkSession) -> DataFrame:
        """Return the points per feature and bin. An applicant's score is the 'base' row plus their bins' points."""
        scale = self._points_per_log_odds
        rows = [
            ("base", None, None, self._even_odds_points - scale * self.model.intercept)
        ]
        for (feature, woe_by_bin), coefficient in zip(
            self.encoder.weights.items(), self.model.coefficients
        ):
            rows += [
                (feature, bin_name, woe, -scale * coefficient * woe)
                for bin_name, woe in woe_by_bin.items()
            ]
        return create_small_df(
            spark, rows, "feature string, bin string, woe double, points double"
        )
