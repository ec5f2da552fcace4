"""Spatial matching of trips to snapshot stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import is_valid_position
from spokehouse.models.facts import (
    is_station,
    explode_located_endpoints,
    extract_station_id,
)
from spokehouse.operators.joins import lookup, with_group_aggregates
from spokehouse.operators.quantiles import lower_medians
from spokehouse.operators.spatial import (
    POINT_COLUMNS,
    SITE_COLUMNS,
    nearest_within,
    pairs_within,
)
from spokehouse.storage.scratch import materialize

MATCH_RADIUS_M = 100.0
WALKING_RADIUS_M = 500.0


def estimate_station_locations(trips: DataFrame) -> DataFrame:
    """Estimate each trip station's location from its median trip coordinates, which are robust to GPS outliers."""
    medians = lower_medians(
        explode_located_endpoints(trips).where(is_station("station_key")),
        ["station_key"],
        POINT_COLUMNS,
    )
    return medians.select(
        extract_station_id(F.col("station_key")).alias("historical_station_id"),
        *POINT_COLUMNS
    )


def snapshot_sites(staged_stations: DataFrame) -> DataFrame:
    """Return the snapshot's distinct, valid ``(gbfs_station_id, site_latitude, site_longitude)`` rows."""
    valid_stations = staged_stations.where(
        F.isnotnull("station_id") & is_valid_position(*map(F.col, POINT_COLUMNS))
    )
    return (
        valid_stations.select("station_id", *POINT_COLUMNS)
        .toDF("gbfs_station_id", *SITE_COLUMNS)
        .distinct()
    )


def match_by_location(
    places: DataFrame, staged_stations: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Add the nearest snapshot station and the candidate count within ``radius_m`` of each location.

    Stations with identical coordinates are pre-aggregated into one site with a count, so shared
    default coordinates do not cause join fan-out. ``places`` is read twice.
    """
    stations = with_group_aggregates(
        snapshot_sites(staged_stations),
        ["gbfs_station_id"],
        F.count("*").alias("spots"),
    )
    # A station listed at several locations must be counted once, so group it by id instead of coordinates.
    has_one_location = F.col("spots") == 1
    group_key = F.struct(
        F.when(has_one_location, F.struct(*SITE_COLUMNS)),
        F.when(~has_one_location, F.col("gbfs_station_id")),
    )
    sites = stations.groupBy(*SITE_COLUMNS, group_key.alias("tally")).agg(
        F.min("gbfs_station_id").alias("gbfs_station_id"),
        F.count("*").alias("stations"),
    )
    nearest_matches = (
        pairs_within(places, sites, radius_m)
        .groupBy("historical_station_id", "tally", "stations")
        .agg(F.min(F.struct("distance_m", "gbfs_station_id")).alias("nearest"))
        .groupBy("historical_station_id")
        .agg(
            F.min("nearest").alias("nearest"),
            F.sum("stations").alias("candidate_count"),
        )
        .select(
            "historical_station_id",
            "nearest.gbfs_station_id",
            "nearest.distance_m",
            "candidate_count",
        )
    )
    return places.join(nearest_matches, "historical_station_id", "left").fillna(
        {"candidate_count": 0}
    )


def match_dockless_to_stations(
    trips: DataFrame, staged_stations: DataFrame, radius_m: float = WALKING_RADIUS_M
) -> DataFrame:
    """Match each dockless trip endpoint with coordinates to the nearest snapshot station within ``radius_m``.

    Dockless coordinates are often low precision and repeat, so each distinct position is searched once.
    """
    endpoints = materialize(get_dockless_endpoints(trips))
    return lookup(
        endpoints,
        nearest_within(
            endpoints, snapshot_sites(staged_stations), "gbfs_station_id", radius_m
        ),
        POINT_COLUMNS,
    )


def get_dockless_endpoints(trips: DataFrame) -> DataFrame:
    """Return the trip endpoints that have coordinates but no station."""
    has_dockless_end = ~is_station("start_station_key") | ~is_station("end_station_key")
    return (
        explode_located_endpoints(trips.where(has_dockless_end))
        .where(~is_station("station_key"))
        .drop("station_key")
    )
