"""Geographic hot spot detection for disputed card payments."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.jobs import job
from lendlens.operators.cluster.density import dbscan
from lendlens.operators.cluster.neighbours import euclidean, nearest_neighbours
from lendlens.operators.core.quantiles import exact_quantiles
from lendlens.runtime import create_small_df, materialize
from lendlens.sources.store import Store
from lendlens.sources.tables import DISPUTE_POINTS

KEY = DISPUTE_POINTS.key
RADIUS_KM = 0.12
MIN_POINTS = 10


@job("point_id bigint, kind string, cluster_id bigint")
def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dispute locations with DBSCAN to find hot spots of arbitrary shape.

    Points with at least ten disputes within 120 metres are 'core', other points within that radius of a core
    point are 'border', and the rest are 'noise'.
    """
    return dbscan(
        DISPUTE_POINTS.read(spark, data_dir), KEY, "x", "y", RADIUS_KM, MIN_POINTS
    )


@job("point_id bigint, k_distance double")
def neighbour_distance_curve(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the exact distance from each dispute to its tenth nearest neighbour, counting the point itself.

    Writes the k-distance at each percentile as ``curve``. Use the knee of the curve as the DBSCAN radius.
    """
    points = DISPUTE_POINTS.read(spark, data_dir).dropna()
    neighbours = nearest_neighbours(
        points, points, KEY, euclidean(["x", "y"]), MIN_POINTS
    )
    k_distance = F.max(F.when(F.col("neighbour_rank") == MIN_POINTS, F.col("distance")))
    distances = materialize(neighbours.groupBy(KEY).agg(k_distance.alias("k_distance")))
    quantiles = exact_quantiles(
        distances, ["k_distance"], [Fraction(percent, 100) for percent in range(101)]
    )
    curve_df = create_small_df(
        spark,
        enumerate(quantiles.get("k_distance", [])),
        "percentile int, k_distance double",
    )
    Store(spark, out).write("curve", curve_df)
    return distances
