"""Similarity search and clustering of workouts by time in heart-rate zones."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    element_at,
    lit,
    struct,
)

from stridelake.analytics.load.zones import ZONE_SECONDS, nonzero_zone_totals
from stridelake.operators.neighbours import find_nearest_neighbours
from stridelake.schemas import ACTIVITY_KEY, ATHLETE_KEY
from stridelake.sources.folders import checkpoint
from stridelake.sources.store import Store

# A centroid has converged once it is within this distance of its cluster's mean.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 100


def find_similar_workouts(records: DataFrame, num_neighbours: int = 3) -> DataFrame:
    """Find each workout's exact nearest neighbours by minutes per zone, for the same athlete."""
    vectors_df = nonzero_zone_totals(records).select(
        *ATHLETE_KEY,
        col("activity_id").alias("id"),
        array(*ZONE_SECONDS).alias("vector"),
    )
    return find_nearest_neighbours(
        vectors_df, ATHLETE_KEY, len(ZONE_SECONDS), num_neighbours
    ).select(
        *ATHLETE_KEY,
        col("id").alias("activity_id"),
        col("rank").alias("neighbour_rank"),
        col("neighbour").alias("neighbour_id"),
        (col("distance") / 60).alias("zone_distance"),
    )


def cluster_workout_types(records: DataFrame, types: int = 4) -> DataFrame:
    """Cluster workouts by zone shares with k-means, numbering clusters by ascending intensity."""
    zone_seconds = [col(name) for name in ZONE_SECONDS]
    shares = array(*[seconds / sum(zone_seconds) for seconds in zone_seconds])
    workouts_df = checkpoint(
        nonzero_zone_totals(records).select(*ACTIVITY_KEY, shares.alias("zone_shares"))
    )
    centroids = (
        [[0.0] * len(zone_seconds)]
        if workouts_df.isEmpty()
        else _fit_centroids(workouts_df, types)
    )
    centroids.sort(
        key=lambda centroid: sum(zone * share for zone, share in enumerate(centroid))
    )
    return _assign_clusters(workouts_df, centroids).drop("misfit")


def _fit_centroids(workouts_df: DataFrame, count: int) -> list[list[float]]:
    """Fit k-means, then refine until every centroid is the mean of a non-empty cluster.

    If one feature vector dominates, the sampled initialisation can miss rare ones and produce too
    few clusters. The workout farthest from its centroid then seeds a new cluster.
    """
    k_means = KMeans(
        k=count,
        initSteps=5,
        tol=_CONVERGENCE_TOLERANCE / 2,
        maxIter=_MAX_ITERATIONS,
        seed=1,
    )
    model = k_means.fit(
        workouts_df.select(array_to_vector("zone_shares").alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    mean_shares = array(
        *[avg(col("zone_shares")[zone]) for zone in range(len(ZONE_SECONDS))]
    )
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            _assign_clusters(workouts_df, centroids)
            .groupBy("centre")
            .agg(
                mean_shares.alias("mean"),
                F.max(struct("misfit", "zone_shares")).alias("worst"),
            )
            .collect()
        )
        farthest = max(cluster.worst for cluster in clusters)
        centroids = [cluster.mean for cluster in clusters]
        if len(clusters) < count and farthest.misfit > 1e-24:
            centroids.append(farthest.zone_shares)
        elif all(
            math.dist(cluster.centre, cluster.mean) <= _CONVERGENCE_TOLERANCE
            for cluster in clusters
        ):
            return [cluster.centre for cluster in clusters]
    raise RuntimeError(
        f"the workout types did not settle in {_MAX_ITERATIONS} more iterations"
    )


def _assign_clusters(workouts_df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest ``centre``, its 1-based ``workout_type`` and squared distance (``misfit``)."""
    shares = col("zone_shares")
    distances = [
        sum((shares[zone] - coord) ** 2 for zone, coord in enumerate(c))
        for c in centroids
    ]
    nearest_index = array_position("distances", col("misfit")).cast("int")
    return (
        workouts_df.withColumn("distances", array(*distances))
        .withColumn("misfit", array_min("distances"))
        .withColumn("workout_type", nearest_index)
        .withColumn("centre", element_at(lit(centroids), col("workout_type")))
        .drop("distances")
    )


def query_similar_workouts(spark: SparkSession, store_dir: str) -> DataFrame:
    """For each workout, return the athlete's three most similar by time in heart-rate zones."""
    return find_similar_workouts(Store(spark, store_dir).records)


def query_cluster_workout_types(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cluster all workouts into four types by their share of time in each heart-rate zone."""
    return cluster_workout_types(Store(spark, store_dir).records)
