"""Recluster a refreshed portfolio while preserving the segment IDs that the business already uses."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.errors import NotEnoughData
from lendlens.functions.numeric import all_not_null
from lendlens.functions.randomness import SEED
from lendlens.jobs import job
from lendlens.operators.cluster.kmeans import Clustering, kmeans
from lendlens.operators.cluster.matching import (
    solve_assignment,
    build_contingency_table,
)
from lendlens.operators.prepare.scaling import Scaler
from lendlens.plans.cards.features import KEY, add_scoring_features
from lendlens.plans.cards.portfolio import build_initial_portfolio, upsert
from lendlens.plans.segments.behaviour import BEHAVIOUR_FEATURES, add_behaviour_features
from lendlens.runtime import (
    parallel_map,
    create_small_df,
    materialize,
    materialize_for_fit,
)
from lendlens.sources.card_feed import parse_feed_records
from lendlens.sources.store import Store
from lendlens.sources.tables import CARD_ACCOUNTS, CARD_FEED, PAY_STATUS_COLUMNS

# Convergence tolerance. With many segments, a few boundary accounts keep switching clusters for hundreds of iterations.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class SegmentationSpec:
    """Segmentation parameters and fitted models, with centroids ordered by the carried-over segment IDs."""

    features: Sequence[str]
    scaler: Scaler
    segments: int
    seed: int
    clustering: Clustering


def _build_portfolio_features(portfolio: DataFrame) -> DataFrame:
    features_df = add_behaviour_features(add_scoring_features(materialize(portfolio)))
    return materialize_for_fit(
        features_df.where(
            all_not_null([*BEHAVIOUR_FEATURES, *PAY_STATUS_COLUMNS])
        ).select(KEY, *BEHAVIOUR_FEATURES),
        KEY,
    )


def _build_carryover_reports(
    spark: SparkSession, counts: np.ndarray
) -> dict[str, DataFrame]:
    cells = [(old, new, n) for (old, new), n in np.ndenumerate(counts)]
    retention_counts = [
        (None, counts.sum(), counts.trace()),
        *((i, row.sum(), row[i]) for i, row in enumerate(counts)),
    ]
    retention_rates = [
        (segment, n, n_kept, n_kept / n if n else None)
        for segment, n, n_kept in retention_counts
    ]
    return {
        "cross_table": create_small_df(
            spark, cells, "old_segment int, new_segment int, n bigint"
        ),
        "kept_shares": create_small_df(
            spark,
            retention_rates,
            "old_segment int, n bigint, n_kept bigint, share double",
        ),
    }


@job(
    "account_id bigint, in_old boolean, in_new boolean, old_segment int, new_segment int"
)
def segment_name_carryover(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    segments: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the portfolio before and after its refresh, and relabel each new segment with the matching old ID.

    Both versions use the scaler fitted on the old portfolio. The matching maximises the number of accounts that
    keep their segment ID. Writes ``cross_table`` and ``kept_shares``, where the row with a null segment is the
    overall total, and saves the ``SegmentationSpec`` as ``recipe``.
    """
    store = Store(spark, out)
    initial_portfolio = build_initial_portfolio(CARD_ACCOUNTS.read(spark, data_dir))
    old_df, new_df = parallel_map(
        _build_portfolio_features,
        [
            initial_portfolio,
            upsert(
                initial_portfolio,
                parse_feed_records(CARD_FEED.delivered(spark, data_dir)),
            ),
        ],
    )
    scaler = Scaler.fit(old_df, BEHAVIOUR_FEATURES)

    def fit_segments(df: DataFrame, output_col: str) -> tuple[Clustering, DataFrame]:
        clustering = kmeans(
            scaler.transform(df),
            KEY,
            scaler.outputs,
            segments,
            seed=seed,
            tolerance=TOLERANCE,
        )
        if len(clustering.centres) < segments:
            raise NotEnoughData(
                f"There are too few distinct accounts for {segments} segments."
            )
        return clustering, scaler.transform(df).select(
            KEY, clustering.cluster().alias(output_col)
        )

    (_, old_assignments), (new_clustering, new_assignments) = parallel_map(
        lambda args: fit_segments(*args), [(old_df, "old_segment"), (new_df, "found")]
    )
    joined_df = materialize(old_assignments.join(new_assignments, KEY, "full"))
    counts = build_contingency_table(
        joined_df, F.col("old_segment"), F.col("found"), segments
    )
    old_to_new = solve_assignment(counts)
    store.save_model(
        "recipe",
        SegmentationSpec(
            BEHAVIOUR_FEATURES,
            scaler,
            segments,
            seed,
            new_clustering.reordered(old_to_new),
        ),
    )
    store.write_all(**_build_carryover_reports(spark, counts[:, old_to_new]))

    relabelled_segment = F.get(F.lit(old_to_new.argsort().tolist()), F.col("found"))
    presence_flags = {
        "in_old": F.isnotnull("old_segment"),
        "in_new": F.isnotnull("found"),
    }
    return joined_df.withColumns({**presence_flags, "new_segment": relabelled_segment})
