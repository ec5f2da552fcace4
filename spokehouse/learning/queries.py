"""Queries that train on a data directory's earlier rows and score its later rows for out-of-time evaluation.

Models are stored in ``warehouse``, or in the directory's default warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.learning.demand_forecast import backtest_forecast
from spokehouse.learning.ride_durations import predict_durations, train_duration_model
from spokehouse.learning.rider_segments import score_segments, train_segment_model
from spokehouse.learning.station_matching import build_candidate_pairs, score_candidates
from spokehouse.learning.station_types import cluster_profiles, build_hourly_profiles
from spokehouse.models import inputs
from spokehouse.session import run_concurrently
from spokehouse.sources.tables import read_table
from spokehouse.stations.places import estimate_station_locations
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import Warehouse

TRIP_CUTOFF = date(2025, 4, 1)
REVIEW_CUTOFF = date(2025, 6, 1)

_TRIP_ID_COLUMNS = ("ride_id", "source_file", "started_at")


def rider_segment_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = TRIP_CUTOFF,
) -> DataFrame:
    """Train and store a rider classifier, then predict the casual-rider probability of each trip on or after ``cutoff``."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    train_trips, test_trips = _split(inputs.trips(spark, data_dir), cutoff)
    train_segment_model(warehouse, train_trips)
    return score_segments(warehouse, test_trips, *_TRIP_ID_COLUMNS, "member_casual")


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = TRIP_CUTOFF,
) -> DataFrame:
    """Train and store a duration regression, then score each trip on or after ``cutoff``, even if it has no end time."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    train_trips, test_trips = _split(inputs.trips(spark, data_dir), cutoff)
    train_duration_model(warehouse, train_trips)
    return predict_durations(
        warehouse, test_trips, *_TRIP_ID_COLUMNS, "valid_duration_seconds"
    )


def station_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRIP_CUTOFF
) -> DataFrame:
    """Forecast departures per station for the 14 days from ``cutoff``, with actuals and a seasonal naive baseline."""
    return backtest_forecast(inputs.trips(spark, data_dir), cutoff)


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the busier stations into four types, such as morning or evening peak, by hourly departure profile."""
    return cluster_profiles(build_hourly_profiles(inputs.trips(spark, data_dir)))


def station_match_model(
    spark: SparkSession, data_dir: str, cutoff: date = REVIEW_CUTOFF
) -> DataFrame:
    """Predict a match probability for each candidate station pair, training on review verdicts before ``cutoff``."""
    station_dfs = (
        inputs.load_station_names(spark, data_dir),
        estimate_station_locations(inputs.trips(spark, data_dir)),
        inputs.load_staged_stations(spark, data_dir).drop("station_json"),
    )
    reviews = read_table(spark, data_dir, "station_reviews")
    return score_candidates(
        build_candidate_pairs(
            *run_concurrently(spark, materialize, station_dfs), reviews
        ),
        reviews,
        cutoff,
    )


def _split(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("started_at").cast("date") < cutoff
    return trips.where(is_before_cutoff), trips.where(~is_before_cutoff)
