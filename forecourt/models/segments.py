"""Segment stations by the mean and volatility of their regular petrol price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    hypot,
    lit,
    stddev_samp,
    struct,
)

from forecourt.operators.rows import drop_null_or_empty
from forecourt.plans.cleaning import read_clean_reports
from forecourt.plans.price_history import REGULAR_PETROL
from forecourt.sources.scratch import materialize

NUM_SEGMENTS = 4
MIN_REPORTS = 10
SEED = 42

_POINTS_PER_TASK = 250_000
_MIN_TASKS = 4


def build_pricing_profiles(
    clean_df: DataFrame, fuelcode: str = REGULAR_PETROL
) -> DataFrame:
    """Compute the mean and standard deviation of a fuel's price per address with enough reports."""
    return (
        drop_null_or_empty(clean_df, ["address"])
        .filter(col("fuelcode") == fuelcode)
        .groupBy("address")
        .agg(
            count("*").alias("reports"),
            avg("price").alias("avg_price"),
            stddev_samp("price").alias("std_price"),
        )
        .filter(col("reports") >= MIN_REPORTS)
        .drop("reports")
    )


def segment_stations(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each profile's k-means segment and centroid. Segments are numbered by ascending price."""
    profiles = materialize(profiles)
    row_count = profiles.count()
    centroids = (
        _fit_centroids(profiles, row_count, num_segments) if row_count else [(0.0, 0.0)]
    )
    candidates = [
        struct(
            hypot(col("avg_price") - price, col("std_price") - stddev).alias(
                "distance"
            ),
            lit(segment).alias("segment"),
            lit(price).alias("centre_price"),
            lit(stddev).alias("centre_std"),
        )
        for segment, (price, stddev) in enumerate(centroids)
    ]
    assigned = profiles.withColumn("nearest", array_min(array(*candidates)))
    return assigned.select(*profiles.columns, "nearest.*").drop("distance")


def _fit_centroids(
    profiles: DataFrame, row_count: int, k: int
) -> list[tuple[float, float]]:
    # K-means samples initial centroids per partition, so partition and sort deterministically.
    points = (
        profiles.repartition(max(_MIN_TASKS, row_count // _POINTS_PER_TASK), "address")
        .sortWithinPartitions("address")
        .select(array_to_vector(array("avg_price", "std_price")).alias("features"))
    )
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=SEED, tol=0.01, solver="row").fit(points)
    return sorted(
        {tuple(centroid.round(9).tolist()) for centroid in model.clusterCenters()}
    )


def cluster_station_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by price level and volatility.

    Returns one row per address with at least ten U91 reports, with its mean price, its standard
    deviation and the nearest of up to four segments.
    """
    clean_df = read_clean_reports(spark, data_dir, "address", "fuelcode", "price")
    return segment_stations(build_pricing_profiles(clean_df))
