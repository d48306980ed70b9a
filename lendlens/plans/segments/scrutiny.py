"""Cluster validation and stability checks, needed because k-means returns clusters even for pure noise."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.randomness import SEED
from lendlens.jobs import job
from lendlens.operators.cluster.hierarchy import LINKAGES, Hierarchy, link
from lendlens.operators.cluster.kmeans import (
    Clustering,
    kmeans,
    kmeans_range,
    silhouettes,
)
from lendlens.operators.cluster.matching import agreement, build_contingency_table
from lendlens.operators.core.reshape import melt, union_all
from lendlens.operators.core.sampling import held_out, shuffle_columns
from lendlens.plans.cards.features import KEY
from lendlens.plans.segments.behaviour import (
    BEHAVIOUR_FEATURES,
    profile,
    load_scaled_behaviour,
)
from lendlens.plans.segments.segmentation import NUM_SEGMENTS
from lendlens.runtime import (
    parallel_map,
    create_small_df,
    materialize,
    materialize_for_fit,
    run_in_parallel,
)

SEGMENT_COUNTS = range(2, 11)
RESAMPLE_SHARE = 0.8


@job(
    "variant string, k int, n bigint, inertia double, silhouette double, is_best boolean"
)
def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k from 2 to 10 by inertia and silhouette score, on both real and shuffled account features.

    Shuffling preserves each feature's distribution but removes dependence between features, so only a silhouette
    above that of the 'shuffled' variant is evidence of structure.
    """
    scaled_df, scaler = load_scaled_behaviour(spark, data_dir)

    def sweep_k(variant: str, df: DataFrame) -> list[tuple]:
        runs = kmeans_range(df, KEY, scaler.outputs, SEGMENT_COUNTS)
        scores = dict(zip(runs, silhouettes(df, KEY, list(runs.values()))))
        best_k = max(runs, key=lambda k: -np.inf if scores[k] is None else scores[k])
        return [
            (variant, k, run.sizes.sum(), run.inertia, scores[k], k == best_k)
            for k, run in runs.items()
        ]

    real_results, shuffled_results = run_in_parallel(
        lambda: sweep_k("real", scaled_df),
        lambda: sweep_k(
            "shuffled",
            materialize_for_fit(
                materialize(shuffle_columns(scaled_df, KEY, scaler.outputs)), KEY
            ),
        ),
    )
    return create_small_df(
        spark, real_results + shuffled_results, choose_segment_count.schema
    )


def _exclude_delay_feature(scaled_cols: list[str]) -> list[str]:
    return [
        scaled_col
        for feature, scaled_col in zip(BEHAVIOUR_FEATURES, scaled_cols)
        if feature != "months_delayed"
    ]


def cross_table(
    df: DataFrame, base: Clustering, other: Clustering, segments: int = NUM_SEGMENTS
) -> np.ndarray:
    """Return the contingency table of segment assignments under two clusterings."""
    return build_contingency_table(df, base.cluster(), other.cluster(), segments)


@job("trial string, base_segment int, trial_segment int, n bigint, agreement double")
def segment_stability(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cross-tabulate the base segments against refits with a different seed, an 80% subsample and one feature dropped.

    ``agreement`` is the share of accounts that stay in the same segment under the optimal matching of segments.
    """
    scaled_df, scaler = load_scaled_behaviour(spark, data_dir)
    trials = {
        "base": (scaled_df, scaler.outputs, SEED),
        "reseed": (scaled_df, scaler.outputs, SEED + 1),
        "resample": (
            scaled_df.where(held_out(scaled_df, KEY, None, RESAMPLE_SHARE)),
            scaler.outputs,
            SEED + 2,
        ),
        "drop_feature": (scaled_df, _exclude_delay_feature(scaler.outputs), SEED),
    }
    runs = parallel_map(
        lambda config: kmeans(config[0], KEY, config[1], segments, seed=config[2]),
        trials.values(),
    )
    clusterings = dict(zip(trials, runs))
    base = clusterings.pop("base")
    contingency_tables = parallel_map(
        lambda trial: cross_table(trials[trial][0], base, clusterings[trial], segments),
        clusterings,
    )
    cells = [
        (trial, *segment_pair, n, agreement(counts))
        for trial, counts in zip(clusterings, contingency_tables)
        for segment_pair, n in np.ndenumerate(counts)
    ]
    return create_small_df(spark, cells, segment_stability.schema)


@job("start int, inertia double, excess_inertia double, agreement double")
def single_start_stability(
    spark: SparkSession, data_dir: str, starts: int = 6
) -> DataFrame:
    """Compare single-start k-means runs with the best of them, to measure sensitivity to initialisation.

    ``excess_inertia`` is relative to the best run, and ``agreement`` is the share of accounts clustered as in that run.
    """
    scaled_df, scaler = load_scaled_behaviour(spark, data_dir)
    runs = parallel_map(
        lambda start: kmeans(
            scaled_df, KEY, scaler.outputs, NUM_SEGMENTS, 1, SEED + start
        ),
        range(starts),
    )
    best_run = min(runs, key=lambda run: run.inertia)
    agreements = parallel_map(
        lambda run: agreement(cross_table(scaled_df, best_run, run)), runs
    )
    rows = [
        (
            start,
            run.inertia,
            run.inertia / best_run.inertia - 1 if best_run.inertia else None,
            agreement_rate,
        )
        for start, (run, agreement_rate) in enumerate(zip(runs, agreements), start=1)
    ]
    return create_small_df(spark, rows, single_start_stability.schema)


@job(
    "variant string, segment int, n bigint, mean_utilisation double, mean_months_delayed double, default_rate double"
)
def segments_without_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile four segments fitted with and without ``months_delayed`` ('with_delays' and 'without_delays').

    If the high-risk segment disappears in this ablation, it was only a proxy for that feature.
    """
    scaled_df, scaler = load_scaled_behaviour(spark, data_dir)
    variants = {
        "with_delays": scaler.outputs,
        "without_delays": _exclude_delay_feature(scaler.outputs),
    }

    def profile_variant(name: str) -> DataFrame:
        segment = (
            kmeans(scaled_df, KEY, variants[name], NUM_SEGMENTS)
            .cluster()
            .alias("segment")
        )
        return scaled_df.groupBy(F.lit(name).alias("variant"), segment).agg(*profile())

    return union_all(parallel_map(profile_variant, variants))


@job("variant string, feature string, explained_share double")
def segment_scaling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which features drive the four segments when k-means runs on 'scaled' and on 'unscaled' features.

    ``explained_share`` is a feature's between-segment variance as a share of its total variance. Without scaling,
    the feature with the largest scale dominates the clustering and the other shares are close to zero.
    """
    scaled_df, scaler = load_scaled_behaviour(spark, data_dir)
    z_scores = dict(zip(BEHAVIOUR_FEATURES, map(F.col, scaler.outputs)))

    def compute_explained_variance(variant: tuple[str, list[str]]) -> DataFrame:
        name, feature_cols = variant
        assigned_df = scaled_df.withColumns(
            {
                "variant": F.lit(name),
                "segment": kmeans(scaled_df, KEY, feature_cols, NUM_SEGMENTS).cluster(),
            }
        )
        per_segment = melt(assigned_df, z_scores, ["variant", "segment"]).groupBy(
            "variant", "feature", "segment"
        )
        means = per_segment.agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
        between_variance = F.sum(F.col("n") * F.col("mean") ** 2) / F.sum("n")
        return means.groupBy("variant", "feature").agg(
            between_variance.alias("explained_share")
        )

    return union_all(
        parallel_map(
            compute_explained_variance,
            {"scaled": scaler.outputs, "unscaled": BEHAVIOUR_FEATURES}.items(),
        )
    )


@job("linkage string, segment int, n_micro_clusters int, n bigint, share double")
def linkage_comparison(
    spark: SparkSession, data_dir: str, micro_clusters: int = 64
) -> DataFrame:
    """Compare the sizes of four segments from agglomerative clustering of micro-clusters under four linkages.

    K-means first reduces all accounts to ``micro_clusters``. Single, complete and average linkage use distances
    between their centroids, so they describe micro-clusters rather than accounts; Ward's criterion applies at the
    account level. A linkage that yields one dominant cluster and a few tiny ones has found outliers, not segments.
    """
    scaled_df, scaler = load_scaled_behaviour(spark, data_dir)
    hierarchy = Hierarchy.fit(scaled_df, KEY, scaler.outputs, micro_clusters)
    means = hierarchy.leaves.means
    sizes = hierarchy.leaves.sizes
    rows = []
    for linkage in LINKAGES:
        labels = replace(hierarchy, merges=link(means, sizes, linkage)).groups(
            NUM_SEGMENTS
        )
        for segment, n in enumerate(np.bincount(labels, sizes)):
            rows.append(
                (linkage, segment, labels.count(segment), int(n), n / sizes.sum())
            )
    return create_small_df(spark, rows, linkage_comparison.schema)
