"""Cluster stations by their hourly departure profiles."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.facts import is_station
from spokehouse.session import run_concurrently
from spokehouse.storage.scratch import materialize

log = logging.getLogger(__name__)

_HOURS = range(24)
# About half of the k-means initializations converge to a suboptimal local minimum.
_NUM_RESTARTS = 8
_MAX_ITERATIONS = 200


def build_hourly_profiles(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return the ``profile`` (share of departures per hour of day) of each station with at least ``min_trips`` departures."""
    departures = trips.where(is_station("start_station_key"))
    departures = departures.select(
        F.col("start_station_key").alias("station_key"),
        F.hour("started_at").alias("hour"),
    )
    hourly_shares = F.array(
        *(F.expr(f"count_if(hour = {hour}) / count(*)") for hour in _HOURS)
    )
    profiles = departures.groupBy("station_key").agg(
        F.count("*").alias("trip_count"), hourly_shares.alias("profile")
    )
    return profiles.where(F.col("trip_count") >= min_trips)


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Replace each station's profile with its ``cluster_id`` and Euclidean distance to the cluster centroid.

    Clusters are numbered from 0 in the order of their smallest station key.
    """
    # Initial centroids are sampled by row position, so sort to make runs deterministic.
    profiles = materialize(profiles.orderBy("station_key"))
    if profiles.select("profile").distinct().count() <= num_clusters:
        assignments = profiles.withColumn("cluster", F.col("profile"))
    else:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        assignments = _fit_best_kmeans(features_df, num_clusters).transform(features_df)

    mean_profile = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in _HOURS))
    centroids = assignments.groupBy("cluster").agg(
        F.min("station_key").alias("first_key"), mean_profile.alias("centre")
    )
    first_keys = centroids.agg(F.sort_array(F.collect_list("first_key"))).scalar()
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    # Safe to broadcast: there are at most ``num_clusters`` centroids.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "station_key",
        "trip_count",
        (F.array_position(first_keys, F.col("first_key")) - 1)
        .cast("int")
        .alias("cluster_id"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the most non-empty clusters, breaking ties by lowest cost."""

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=_MAX_ITERATIONS,
            tol=1e-5,
        )
        return kmeans.setPredictionCol("cluster").fit(features_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    best_model = max(
        run_concurrently(features_df.sparkSession, fit, range(_NUM_RESTARTS)),
        key=score_model,
    )
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("The station types had not settled after %d steps", _MAX_ITERATIONS)
    return best_model
