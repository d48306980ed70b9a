"""Model-agnostic Shapley attributions by permutation sampling (Strumbelj and Kononenko, 2014).

A walk starts from a background row and swaps in the explained row's features one at a time, crediting each with the
change in score. Intermediate rows are never materialized: they are generated, scored by ``Model.score`` and aggregated
within one stage. Features that are equal in both rows are skipped, and the scores of both endpoints are precomputed.
Models that implement ``on_matrices`` run the same walks on NumPy batches, which avoids a DataFrame row per step.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.errors import NotEnoughData
from lendlens.functions.randomness import SEED
from lendlens.functions.vectors import apply_batched
from lendlens.operators.core.blocks import as_matrix
from lendlens.operators.core.ordering import top_k_rows
from lendlens.operators.core.reshape import alias_columns, explode_cases
from lendlens.operators.core.sampling import sample_rows
from lendlens.operators.models.base import Examples, Model
from lendlens.runtime import create_small_df, materialize, ensure_parallelism


def sample_feature_permutations(
    n_features: int, background_rows: int, orders_per_row: int, seed: int
) -> np.ndarray:
    """Sample feature permutations for each background row, or enumerate them if there are at most ``orders_per_row``.

    Each sampled permutation is followed by its reverse (antithetic sampling), which cancels the error caused by
    pairwise feature interactions.
    """
    if math.factorial(n_features) <= orders_per_row:
        return np.tile(list(permutations(range(n_features))), (background_rows, 1, 1))
    n_walks = background_rows * orders_per_row
    perms = (
        np.random.default_rng(seed)
        .random((math.ceil(n_walks / 2), n_features))
        .argsort(axis=1)
    )
    return (
        np.hstack([perms, perms[:, ::-1]])
        .reshape(-1, n_features)[:n_walks]
        .reshape(background_rows, -1, n_features)
    )


def _mean_marginal_contributions(
    rows: np.ndarray,
    score: Callable[[np.ndarray], np.ndarray],
    background: np.ndarray,
    orders: np.ndarray,
) -> np.ndarray:
    """Compute each row's attributions. The last column of ``rows`` and ``background`` must hold the score."""
    feature_values = np.ascontiguousarray(rows[:, :-1].T)
    row_scores = rows[:, -1].copy()
    contributions = np.zeros(feature_values.shape)
    for background_row, order in zip(
        np.repeat(background, orders.shape[1], axis=0), np.concatenate(orders)
    ):
        hybrid_rows = np.tile(background_row[:-1], (len(rows), 1))
        previous_scores = background_row[-1]
        differs = feature_values != background_row[:-1, None]
        remaining_steps = differs.sum(axis=0)
        for feature in order:
            hybrid_rows[:, feature] = feature_values[feature]
            remaining_steps -= differs[feature]
            current_scores = np.where(differs[feature], row_scores, previous_scores)
            rows_to_score = np.flatnonzero(differs[feature] & (remaining_steps > 0))
            current_scores[rows_to_score] = score(
                hybrid_rows.take(rows_to_score, axis=0)
            )
            contributions[feature] += current_scores - previous_scores
            previous_scores = current_scores
    return contributions.T / math.prod(orders.shape[:2])


@dataclass(frozen=True)
class ScoreExplainer:
    """Model-agnostic Shapley explainer over a scored ``background`` sample, whose mean score is ``base``.

    Every background row is used and only the permutations are sampled, so a row's attributions sum to its score minus
    ``base``. Features may be of any comparable type, and may be null if the model supports nulls.
    """

    model: Model
    key: str
    features: Sequence[str]
    background: DataFrame
    base: float
    orders_per_row: int
    seed: int

    @classmethod
    def fit(
        cls,
        examples: Examples,
        model: Model,
        background_rows: int = 100,
        orders_per_row: int = 1,
        seed: int = SEED,
    ) -> Self:
        """Sample the background and rank it by score, so that a permutation and its reverse use similar rows."""
        sample_df = model.score(
            sample_rows(examples.rows, examples.key, background_rows, seed), "_score"
        )
        packed_df = sample_df.select(
            examples.key, F.struct(*examples.features).alias("_hidden"), "_score"
        )
        background = materialize(
            top_k_rows(packed_df, ["_score", examples.key], background_rows, "_slot")
        )
        base = background.agg(F.avg("_score")).first()[0]
        if base is None:
            raise NotEnoughData("There are no scored rows for a background.")
        return cls(
            model,
            examples.key,
            list(examples.features),
            background,
            base,
            orders_per_row,
            seed,
        )

    def _walks(self, rows: DataFrame, background_rows: int) -> tuple[DataFrame, int]:
        """Return the cross join of ``rows`` with all walks, and the number of walks.

        ``_steps`` lists the permutation positions at which the row differs from the walk's background row.
        """
        orders = sample_feature_permutations(
            len(self.features), background_rows, self.orders_per_row, self.seed
        )
        specs = [
            (
                walk_id,
                walk_id // orders.shape[1] + 1,
                order.tolist(),
                order.argsort().tolist(),
            )
            for walk_id, order in enumerate(np.concatenate(orders))
        ]
        plans = create_small_df(
            rows.sparkSession,
            specs,
            "_walk int, _slot int, _order array<int>, _turn array<int>",
        )
        walks = plans.join(self.background.drop(self.key), "_slot")
        exploded_df = rows.withColumn(
            "_walk", F.explode(F.sequence(F.lit(0), F.lit(len(specs) - 1)))
        )
        positions = (
            F.when(
                F.col("_own")[name].eqNullSafe(F.col("_hidden")[name]), -1
            ).otherwise(F.col("_turn")[index])
            for index, name in enumerate(self.features)
        )
        steps = F.sort_array(F.array_remove(F.array(*positions), -1))
        return exploded_df.join(F.broadcast(walks), "_walk").withColumn(
            "_steps", steps
        ), len(specs)

    def _scores_on_the_way(self, walks: DataFrame) -> DataFrame:
        """Return each ``_score`` along the walks, with the indices of the ``_last`` and ``_next`` swapped features."""

        def feature_at(step: Column | int) -> Column:
            return F.get("_order", F.get("_steps", step))

        step, n_steps = F.col("_step"), F.size("_steps")
        hybrid_cols = {
            name: F.when(
                F.col("_turn")[index] <= F.col("_upto"), F.col("_own")[name]
            ).otherwise(F.col("_hidden")[name])
            for index, name in enumerate(self.features)
        }
        inner_steps = F.posexplode(
            F.slice("_steps", 1, F.greatest(n_steps - 1, F.lit(0)))
        ).alias("_step", "_upto")
        index_cols = alias_columns(_last=feature_at(step), _next=feature_at(step + 1))
        hybrid_df = walks.select("*", inner_steps).select(
            self.key, "_pd", *index_cols, *alias_columns(**hybrid_cols)
        )
        start = {
            "_last": F.lit(None).cast("int"),
            "_next": feature_at(0),
            "_score": F.col("_score"),
        }
        end = {
            "_last": feature_at(n_steps - 1),
            "_next": F.lit(None).cast("int"),
            "_score": F.col("_pd"),
        }
        endpoints_df = explode_cases(walks, [start, end], [self.key, "_pd"])
        return (
            self.model.score(hybrid_df, "_score")
            .select(endpoints_df.columns)
            .union(endpoints_df)
        )

    def _gains_from_tables(
        self, scored_df: DataFrame, background_rows: int
    ) -> DataFrame:
        rows = materialize(
            scored_df.select(self.key, "_pd", F.struct(*self.features).alias("_own"))
        )
        walks, n_walks = self._walks(rows, background_rows)

        def mean_contribution(index: int) -> Column:
            sign = (
                F.when(F.col("_last") == index, 1)
                .when(F.col("_next") == index, -1)
                .otherwise(0)
            )
            return F.sum(sign * F.col("_score")) / n_walks

        contributions = F.array(
            *map(mean_contribution, range(len(self.features)))
        ).alias("_gains")
        return (
            self._scores_on_the_way(walks).groupBy(self.key, "_pd").agg(contributions)
        )

    def _gains_from_matrices(
        self, scored_df: DataFrame, inputs: Sequence[Column], score: Callable
    ) -> DataFrame:
        background_df = self.background.orderBy("_slot").select("_hidden.*", "_score")
        background = as_matrix(background_df.select(*inputs, "_score").toArrow())
        orders = sample_feature_permutations(
            len(self.features), len(background), self.orders_per_row, self.seed
        )
        batch_fn = partial(
            _mean_marginal_contributions,
            score=score,
            background=background,
            orders=orders,
        )
        explained_df = scored_df.select(
            self.key,
            "_pd",
            apply_batched(batch_fn, [*inputs, "_pd"], "array<double>").alias("_gains"),
        )
        contributions = F.array(
            *(F.sum(F.col("_gains")[index]) for index in range(len(inputs)))
        ).alias("_gains")
        return explained_df.groupBy(self.key, "_pd").agg(contributions)

    def explain(self, df: DataFrame) -> DataFrame:
        """Return one row per key and ``feature``, with ``pd``, ``base``, ``attribution`` and ``in_background``."""
        background_keys = [key for (key,) in self.background.select(self.key).collect()]
        scored_df = self.model.score(
            ensure_parallelism(df.select(self.key, *self.features), self.key), "_pd"
        )
        inputs, score = (
            self.model.on_matrices()
            if hasattr(self.model, "on_matrices")
            else ({}, None)
        )
        if list(inputs) == list(self.features):
            explained_df = self._gains_from_matrices(
                scored_df, list(inputs.values()), score
            )
        else:
            explained_df = self._gains_from_tables(scored_df, len(background_keys))
        pairs = F.explode(
            F.map_from_arrays(F.lit(list(self.features)), "_gains")
        ).alias("feature", "attribution")
        row_cols = alias_columns(
            pd=F.col("_pd"),
            base=F.lit(self.base),
            in_background=F.col(self.key).isin(background_keys),
        )
        return explained_df.select(self.key, *row_cols, pairs)


def rank_features(attributions: DataFrame, n_features: int) -> DataFrame:
    """Return the top ``n_features`` features, ranked by mean absolute attribution."""
    magnitudes = attributions.groupBy("feature").agg(
        F.avg(F.abs("attribution")).alias("mean_magnitude")
    )
    return top_k_rows(magnitudes, [F.desc("mean_magnitude"), "feature"], n_features)
