"""Trip analytics by origin and destination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.models.facts import (
    ROUTE_KEYS,
    filter_station_to_station_trips,
    trip_distance_m,
)
from spokehouse.models.measures import MEASURES, total_trips, with_mean_duration
from spokehouse.operators.evaluation import add_pushdown_barrier, shared
from spokehouse.operators.joins import with_group_aggregates

BAND_WIDTH_M = 500
MAX_BAND_INDEX = 20
MAX_PLAUSIBLE_SPEED_KMH = 45
_MPS_TO_KMH = 3.6


def build_route_demand(trips: DataFrame) -> DataFrame:
    """Return trip measures, share of the origin's trips and reverse-direction trip count per route and segment."""
    trip_count = F.col("trip_count")
    routes = shared(
        with_mean_duration(total_trips(trips, *ROUTE_KEYS, "member_casual"))
    )
    routes = with_group_aggregates(
        routes,
        ["start_station_key", "member_casual"],
        F.sum(trip_count).alias("origin_trips"),
    )
    bidirectional_count = F.sum(trip_count).over(
        Window.partitionBy(
            F.least(*ROUTE_KEYS), F.greatest(*ROUTE_KEYS), "member_casual"
        )
    )
    is_round_trip = F.col("start_station_key") == F.col("end_station_key")
    return routes.select(
        *ROUTE_KEYS,
        "member_casual",
        *MEASURES,
        (trip_count / F.col("origin_trips")).alias("share_of_origin"),
        F.when(is_round_trip, trip_count)
        .otherwise(bidirectional_count - trip_count)
        .alias("reverse_trip_count"),
    )


def find_frequent_routes(
    trips: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Return routes that account for at least ``1 / support_denominator`` of station-to-station trips.

    Partial aggregation before the shuffle makes exact counts cheap enough.
    """
    route_counts = shared(
        filter_station_to_station_trips(trips)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("estimated_trips"))
    )
    with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.where(
        F.col("estimated_trips") * support_denominator >= F.col("total_trips")
    )


def summarize_distance_bands(trips: DataFrame) -> DataFrame:
    """Aggregate straight-line distance and speed by bike type, segment and distance band."""
    distance = F.col("distance_m")
    duration_seconds = F.col("valid_duration_seconds")
    band = (
        F.least(F.floor(distance / BAND_WIDTH_M), F.lit(MAX_BAND_INDEX))
        .cast("int")
        .alias("distance_band")
    )
    is_too_fast = _MPS_TO_KMH * distance / duration_seconds > MAX_PLAUSIBLE_SPEED_KMH
    with_distance = add_pushdown_barrier(
        trips.where("duration_is_valid").withColumn("distance_m", trip_distance_m()),
        "distance_m",
    )
    return (
        with_distance.where(distance.isNotNull())
        .groupBy("rideable_type", "member_casual", band)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(distance).alias("avg_distance_m"),
            (_MPS_TO_KMH * F.sum(distance) / F.sum(duration_seconds)).alias(
                "speed_kmh"
            ),
            F.count_if(is_too_fast).alias("too_fast_count"),
        )
    )
