"""Hard, soft and hierarchical clustering of card accounts, and distance-based anomaly detection."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.jobs import job
from lendlens.operators.cluster.features import SegmentFeatures
from lendlens.operators.cluster.hierarchy import MERGE_SCHEMA, Hierarchy
from lendlens.operators.cluster.kmeans import kmeans, silhouettes
from lendlens.operators.cluster.mixture import MixtureModel
from lendlens.operators.core.ordering import add_row_number
from lendlens.operators.core.quantiles import exact_quantiles
from lendlens.operators.core.reshape import union_all
from lendlens.plans.cards.features import KEY
from lendlens.plans.segments.behaviour import (
    BEHAVIOUR_FEATURES,
    profile,
    load_scaled_behaviour,
)
from lendlens.runtime import create_small_df, materialize, run_in_parallel
from lendlens.sources.store import Store

NUM_SEGMENTS = 4
BORDERLINE_THRESHOLD = 0.6
ANOMALY_PERCENT = 1


@job("account_id bigint, segment int, distance double")
def account_segmentation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster accounts into four behaviour segments with k-means, numbered by descending size.

    Writes ``segments``, ``segment_profiles`` (including the default rate, which is not a clustering feature) and
    ``fit_quality``. Saves the scaler and centroids as the ``segmentation`` model.
    """
    store, (scaled_df, scaler) = Store(spark, out), load_scaled_behaviour(
        spark, data_dir
    )
    clustering = kmeans(scaled_df, KEY, scaler.outputs, NUM_SEGMENTS)
    store.save_model("segmentation", SegmentFeatures(scaler, clustering))
    assigned_df = scaled_df.withColumns(
        {"segment": clustering.cluster(), "distance": clustering.distance()}
    )
    segments_df, [silhouette] = run_in_parallel(
        lambda: store.write("segments", assigned_df.drop(*scaler.outputs)),
        lambda: silhouettes(scaled_df, KEY, [clustering]),
    )
    store.write_all(
        segment_profiles=segments_df.groupBy("segment").agg(*profile()),
        fit_quality=create_small_df(
            spark,
            [(clustering.inertia, silhouette)],
            "inertia double, silhouette double",
        ),
    )
    return segments_df


@job("account_id bigint, anomaly_rank bigint, distance double, defaulted int")
def centroid_anomalies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the 1% of accounts farthest from their segment's centroid, as possible fraud or data errors.

    Writes ``shortlist_profile``, which compares these accounts with the whole portfolio.
    """
    scaled_df, scaler = load_scaled_behaviour(spark, data_dir)
    clustering = kmeans(scaled_df, KEY, scaler.outputs, NUM_SEGMENTS)
    distances_df = materialize(
        scaled_df.withColumn("distance", clustering.distance()).drop(*scaler.outputs)
    )
    num_anomalies = math.ceil(int(clustering.sizes.sum()) * ANOMALY_PERCENT / 100)
    # Pre-filter on a conservative quantile so that only the tail needs to be ranked.
    [cutoff] = exact_quantiles(
        distances_df, ["distance"], [1 - 2 * ANOMALY_PERCENT / 100]
    )["distance"]
    candidates_df = add_row_number(
        distances_df.where(F.col("distance") >= cutoff),
        [-F.col("distance"), KEY],
        rank="anomaly_rank",
    )
    shortlist_df = materialize(
        candidates_df.where(F.col("anomaly_rank") <= num_anomalies)
    )

    groups = {"shortlist": shortlist_df, "portfolio": distances_df}
    profiles_df = union_all(
        group_df.agg(F.lit(name).alias("accounts"), *profile())
        for name, group_df in groups.items()
    )
    Store(spark, out).write("shortlist_profile", profiles_df)
    return shortlist_df


@job(
    "account_id bigint, p0 double, p1 double, p2 double, p3 double, segment int, borderline boolean"
)
def soft_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute each account's membership probabilities for four segments with a Gaussian mixture model.

    An account is borderline if its highest probability is below 60%. Writes ``components`` (weights and
    standardised means) and ``fit_quality``.
    """
    scaled_df, scaler = load_scaled_behaviour(spark, data_dir)
    mixture = MixtureModel.fit(scaled_df, KEY, scaler.outputs, NUM_SEGMENTS)
    components = [
        (segment, weight, feature, mean)
        for segment, (weight, means) in enumerate(zip(mixture.weights, mixture.means))
        for feature, mean in zip(BEHAVIOUR_FEATURES, means)
    ]
    Store(spark, out).write_all(
        components=create_small_df(
            spark, components, "segment int, weight double, feature string, mean double"
        ),
        fit_quality=create_small_df(
            spark,
            [(mixture.log_likelihood, mixture.bic)],
            "log_likelihood double, bic double",
        ),
    )
    max_prob = F.array_max("memberships")
    prob_cols = {
        f"p{segment}": F.coalesce(F.get("memberships", segment), F.lit(0.0))
        for segment in range(NUM_SEGMENTS)
    }
    assignment_cols = {
        "segment": F.array_position("memberships", max_prob) - 1,
        "borderline": max_prob < BORDERLINE_THRESHOLD,
    }
    return scaled_df.withColumn("memberships", mixture.memberships()).withColumns(
        prob_cols | assignment_cols
    )


@job("account_id bigint, cut_8 int, cut_4 int, cut_2 int")
def nested_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cut the Ward dendrogram of all accounts into eight, four and two nested clusters. Writes ``merge_tree``."""
    scaled_df, scaler = load_scaled_behaviour(spark, data_dir)
    hierarchy = Hierarchy.fit(scaled_df, KEY, scaler.outputs)
    Store(spark, out).write(
        "merge_tree", create_small_df(spark, hierarchy.merges, MERGE_SCHEMA)
    )
    return hierarchy.cut(scaled_df, [8, 4, 2])
