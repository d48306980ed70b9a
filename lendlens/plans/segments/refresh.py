"""Assign incoming card records to the frozen behaviour segments and track segment migration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.numeric import all_not_null
from lendlens.jobs import job
from lendlens.operators.cluster.features import SegmentFeatures
from lendlens.operators.cluster.kmeans import kmeans
from lendlens.operators.cluster.matching import agreement
from lendlens.operators.core.ordering import first_per_group
from lendlens.operators.evaluate.fairness import distribution_drift
from lendlens.plans.cards.features import KEY, add_scoring_features
from lendlens.plans.segments.behaviour import (
    BEHAVIOUR_FEATURES,
    load_scaled_behaviour,
    add_behaviour_features,
)
from lendlens.plans.segments.scrutiny import cross_table
from lendlens.plans.segments.segmentation import NUM_SEGMENTS
from lendlens.runtime import parallel_map, create_small_df, materialize
from lendlens.sources.card_feed import parse_feed_records
from lendlens.sources.store import Store
from lendlens.sources.tables import CARD_FEED, PAY_STATUS_COLUMNS

BASE = "base"


def _get_latest_quarterly_records(feed: DataFrame) -> DataFrame:
    """Return the latest record per account and quarter, with its ``BEHAVIOUR_FEATURES`` and a ``usable`` flag."""
    period = F.format_string(
        "%04d-Q%d", F.year("exported_at"), F.quarter("exported_at")
    )
    records = add_scoring_features(
        parse_feed_records(feed.dropna(subset=[KEY]))
    ).withColumn("period", period)
    is_usable = all_not_null([*BEHAVIOUR_FEATURES, *PAY_STATUS_COLUMNS]).alias("usable")
    features_df = add_behaviour_features(records).select(
        KEY, "period", "exported_at", "record_id", *BEHAVIOUR_FEATURES, is_usable
    )
    return materialize(
        first_per_group(
            features_df, [KEY, "period"], [F.desc("exported_at"), F.desc("record_id")]
        )
    )


def _reclustering_agreement(
    records: DataFrame, frozen_model: SegmentFeatures
) -> DataFrame:
    """Recluster each quarter and return the share of records whose cluster matches their frozen segment."""

    def compute_period_agreement(period: str) -> tuple:
        scaled_df = frozen_model.scaler.transform(
            records.where(F.col("period") == period)
        )
        counts = cross_table(
            scaled_df,
            frozen_model.clustering,
            kmeans(scaled_df, KEY, frozen_model.scaler.outputs, NUM_SEGMENTS),
        )
        return period, int(counts.sum()), agreement(counts)

    periods = [period for (period,) in records.select("period").distinct().collect()]
    return create_small_df(
        records.sparkSession,
        parallel_map(compute_period_agreement, periods),
        "period string, n bigint, agreement double",
    )


@job(
    "account_id bigint, period string, record_id bigint, segment int, distance double, previous_segment int"
)
def quarterly_segment_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign each quarter's card records to the portfolio's frozen segments, and track migration between segments.

    The portfolio itself is the period 'base'. Records with a missing input get a null segment. Saves the scaler and
    centroids as ``segmentation``, and writes ``placements``, ``segment_shares`` relative to the base period,
    ``segment_moves`` and ``fresh_agreement``. A drop in agreement signals that the segments should be refitted.
    """
    store, (base_df, scaler) = Store(spark, out), load_scaled_behaviour(spark, data_dir)
    records = _get_latest_quarterly_records(CARD_FEED.delivered(spark, data_dir))
    segmented_df = records.withColumns(
        {"segment": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}
    )
    if not base_df.isEmpty():
        store.save_model(
            "segmentation",
            SegmentFeatures(scaler, kmeans(base_df, KEY, scaler.outputs, NUM_SEGMENTS)),
        )
        frozen_model = store.load_model("segmentation")
        usable_df = base_df.withColumn("period", F.lit(BASE)).unionByName(
            records.where("usable"), allowMissingColumns=True
        )
        assignment_exprs = {
            "segment": frozen_model.clustering.cluster(),
            "distance": frozen_model.clustering.distance(),
        }
        assigned_df = frozen_model.scaler.transform(usable_df).withColumns(
            assignment_exprs
        )
        segmented_df = segmented_df.where(~F.col("usable")).unionByName(
            assigned_df.select(segmented_df.columns)
        )
        store.write(
            "fresh_agreement",
            _reclustering_agreement(records.where("usable"), frozen_model),
        )

    is_after_base = F.col("period") != BASE
    # Each account has at most one row per quarter.
    previous_segment = (
        F.lag("segment")
        .over(Window.partitionBy(KEY).orderBy(is_after_base, "period"))
        .alias("previous_segment")
    )
    placements = store.write(
        "placements",
        segmented_df.select(
            KEY, "period", "record_id", "segment", "distance", previous_segment
        ),
    )
    segment_sizes = (
        placements.dropna(subset=["segment"])
        .groupBy("period", "segment")
        .agg(F.count("*").alias("n"))
    )
    store.write_all(
        segment_shares=distribution_drift(
            segment_sizes.where(is_after_base),
            "period",
            "segment",
            segment_sizes.where(~is_after_base).drop("period"),
        ),
        segment_moves=placements.where(is_after_base)
        .groupBy("period", "previous_segment", "segment")
        .count(),
    )
    return placements
