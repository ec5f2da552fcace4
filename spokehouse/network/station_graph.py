"""Graph analytics on the station network, with stations as nodes and ridden routes as edges."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import is_valid_position, z_order
from spokehouse.models.facts import (
    ROUTE_KEYS,
    TRIP_ENDPOINTS,
    filter_station_to_station_trips,
    is_station,
    position,
)
from spokehouse.operators.communities import with_communities
from spokehouse.operators.joins import lookup, with_group_aggregates
from spokehouse.operators.pagerank import with_pagerank
from spokehouse.operators.quantiles import exact_percentiles
from spokehouse.operators.ranking import with_rank
from spokehouse.operators.shortest_paths import with_nearest_source
from spokehouse.storage.scratch import materialize


def rank_by_flow(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over station-to-station trips, showing where bikes accumulate without rebalancing."""
    routes = _build_route_edges(filter_station_to_station_trips(trips))
    ranked = with_pagerank(
        _build_station_nodes(routes), routes.select("src", "dst", "weight"), damping
    )
    return ranked.selectExpr(
        "node as station_key", "departures", "arrivals", "rank as flow_rank"
    )


def assign_catchments(
    trips: DataFrame, stations_per_hub: int = 50, min_trips: int = 3
) -> DataFrame:
    """Assign each station to the hub with the shortest ride time to it, and return that time in seconds.

    Hubs are the stations with the most departures, one per ``stations_per_hub`` stations. Edges are
    routes with at least ``min_trips`` valid durations, weighted by their median duration.
    """
    trips = materialize(
        trips.select(
            *ROUTE_KEYS, *position("start"), *position("end"), "valid_duration_seconds"
        )
    )
    stations = materialize(_build_station_nodes(_build_route_edges(trips)))
    hub_count = math.ceil(stations.count() / stations_per_hub)
    ranked = with_rank(stations, [], [F.desc("departures"), F.asc("node")], "position")
    medians = exact_percentiles(
        filter_station_to_station_trips(trips),
        ROUTE_KEYS,
        "valid_duration_seconds",
        {"weight": 50},
        "trips",
    )
    edges = materialize(
        medians.where(F.col("trips") >= min_trips)
        .drop("trips")
        .toDF("src", "dst", "weight")
    )
    nearest_hubs = with_nearest_source(
        ranked.withColumn("is_source", F.col("position") <= hub_count), edges
    )
    return nearest_hubs.selectExpr(
        "node as station_key", "source as hub_key", "cost as ride_seconds"
    )


def divide_into_zones(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Cluster stations into zones so that most station-to-station trips start and end in the same zone.

    ``zone_id`` is the zone's smallest station key and ``zone_size`` is its station count. ``trips_within_zone``
    counts the station's ``trips_to_stations`` that end in its own zone, and ``zone_containment``
    is the ratio of the two over the whole zone. A higher ``resolution`` produces smaller zones.
    """
    routes = _build_route_edges(trips)
    edges = routes.where(is_station("src") & is_station("dst"))
    memberships = materialize(
        with_communities(_build_station_nodes(routes), edges, resolution)
    )
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            memberships.selectExpr(
                f"node as {endpoint}", f"community as {endpoint}_zone"
            ),
            [endpoint],
        )
    trip_counts = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("trips_to_stations"),
        F.sum(F.when(F.col("src_zone") == F.col("dst_zone"), F.col("weight"))).alias(
            "trips_within_zone"
        ),
    )
    zones = with_group_aggregates(
        materialize(
            memberships.join(trip_counts, "node", "left").fillna(
                0, ["trips_to_stations", "trips_within_zone"]
            )
        ),
        ["community"],
        F.min("node").alias("zone_id"),
        F.count("*").alias("zone_size"),
        F.try_divide(F.sum("trips_within_zone"), F.sum("trips_to_stations")).alias(
            "zone_containment"
        ),
    )
    return zones.selectExpr(
        "node as station_key",
        "zone_id",
        "zone_size",
        "trips_to_stations",
        "trips_within_zone",
        "zone_containment",
    )


def _build_route_edges(trips: DataFrame) -> DataFrame:
    """Build one ``(src, dst, weight)`` edge per route, with the Z-order of each endpoint's mean position."""

    def endpoint_locality(endpoint: str) -> Column:
        is_valid = is_valid_position(*position(endpoint))
        return z_order(
            *(F.avg(F.when(is_valid, coord)) for coord in position(endpoint))
        ).alias(f"{endpoint}_locality")

    routes = trips.groupBy(
        F.col("start_station_key").alias("src"), F.col("end_station_key").alias("dst")
    )
    return materialize(
        routes.agg(
            F.count("*").alias("weight"), *map(endpoint_locality, TRIP_ENDPOINTS)
        )
    )


def _build_station_nodes(routes: DataFrame) -> DataFrame:
    """Build one ``node`` per station with its departures, arrivals and the locality from its busiest route."""
    endpoints = routes.selectExpr(
        "weight",
        "stack(2, src, start_locality, weight, 0L, dst, end_locality, 0L, weight)"
        " as (node, locality, departures, arrivals)",
    )
    weighted_locality = F.when(F.isnotnull("locality"), F.struct("weight", "locality"))
    return (
        endpoints.where(is_station("node"))
        .groupBy("node")
        .agg(
            F.max(weighted_locality)["locality"].alias("locality"),
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
        )
    )
