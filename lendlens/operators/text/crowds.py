"""Upper bounds on cosine similarity that let a query prune most of a hot bucket at once.

Documents that share their rarest terms and differ only in common words pass every prefix filter and form a hot bucket
(the ``crowd`` column). Each hot bucket is summarised by a centroid with an angular radius, and by the maximum weight of
each term. Both bound a query's cosine with the members: the radius works best for a tight cluster, and the maximum
weights for a bucket that lacks some of the query's terms. The few outliers far from the centroid go into a separate
partition (``STRAGGLERS``), so that they do not loosen the bounds for the inliers (``BODY``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.operators.core.joins import lookup
from lendlens.runtime import materialize

BODY, STRAGGLERS = 0, 1
OUTLIER_STD_DEVS = 3
# Allows for floating-point error, which acos amplifies near 1.
ANGLE_TOLERANCE = 1e-6


def _angle_to_centroid() -> Column:
    return F.acos(F.least(F.sum(F.col("weight") * F.col("centre")), F.lit(1.0))).alias(
        "angle"
    )


def partition_hot_buckets(members: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``parts`` per ``id`` and ``crowd``: a candidate's partition, or the partitions a query must search.

    ``members`` has one row per document and hot bucket, with ``is_query``, ``terms``, ``weights`` and ``length``.
    The cost is linear in the total number of terms, and no true match is pruned.
    """
    term_weight = F.inline(F.arrays_zip("terms", "weights")).alias("term", "weight")
    entries = members.select("id", "is_query", "crowd", "length", term_weight)
    entries = entries.withColumn("weight", F.col("weight") / F.col("length")).drop(
        "length"
    )
    candidate_entries = entries.where(~F.col("is_query"))
    member_keys = ["id", "crowd"]

    weight_sums = materialize(
        candidate_entries.groupBy("crowd", "term").agg(F.sum("weight").alias("total"))
    )
    norms = weight_sums.groupBy("crowd").agg(
        F.sqrt(F.sum(F.col("total") ** 2)).alias("length")
    )
    centroids = lookup(weight_sums, norms, ["crowd"]).selectExpr(
        "crowd", "term", "total / length AS centre"
    )
    angles = materialize(
        lookup(candidate_entries, centroids, ["crowd", "term"])
        .groupBy(member_keys)
        .agg(_angle_to_centroid())
    )

    outlier_threshold = F.avg("angle") + OUTLIER_STD_DEVS * F.stddev_pop("angle")
    radii = materialize(
        angles.groupBy("crowd").agg(
            (F.least(outlier_threshold, F.max("angle")) + ANGLE_TOLERANCE).alias(
                "radius"
            )
        )
    )
    outlier_flags = lookup(angles, radii, ["crowd"]).select(
        *member_keys, (F.col("angle") > F.col("radius")).alias("straggles")
    )
    inliers = candidate_entries.join(
        outlier_flags.where(~F.col("straggles")), member_keys, "left_semi"
    )
    max_weights = inliers.groupBy("crowd", "term").agg(
        F.max("weight").alias("heaviest")
    )
    profiles = materialize(
        centroids.join(max_weights, ["crowd", "term"], "left").fillna(0.0, ["heaviest"])
    )

    bound_aggs = _angle_to_centroid(), F.sum(F.col("weight") * F.col("heaviest")).alias(
        "by_weights"
    )
    query_bounds = (
        lookup(entries.where("is_query"), profiles, ["crowd", "term"], "inner")
        .groupBy(member_keys)
        .agg(*bound_aggs)
    )
    radius_bound = F.cos(F.greatest(F.col("angle") - F.col("radius"), F.lit(0.0)))
    may_match_inliers = (
        F.least(radius_bound, F.col("by_weights")) + ANGLE_TOLERANCE >= min_cosine
    )
    partitions_to_search = F.when(
        may_match_inliers, F.lit([BODY, STRAGGLERS])
    ).otherwise(F.lit([STRAGGLERS]))
    queries = lookup(query_bounds, radii, ["crowd"]).select(
        *member_keys, partitions_to_search.alias("parts")
    )
    return queries.union(
        outlier_flags.select(
            *member_keys,
            F.array(F.when(F.col("straggles"), STRAGGLERS).otherwise(BODY))
        )
    )
