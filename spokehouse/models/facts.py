"""The trip fact table and its business rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import SECONDS_PER_DAY, clock_seconds, date_key
from spokehouse.functions.geo import distance_m, is_valid_position
from spokehouse.operators.evaluation import add_pushdown_barrier
from spokehouse.schemas import LINEAGE_COLUMNS

STATION_KEY_PREFIX = "historical:"
UNKNOWN_STATION = "unknown"
MAX_VALID_DURATION_SECONDS = SECONDS_PER_DAY
TRIP_ENDPOINTS = ("start", "end")
ROUTE_KEYS = ("start_station_key", "end_station_key")


def station_key(station_id: Column) -> Column:
    """Derive the dimension key from a trip's station id, so the fact table needs no dimension join."""
    return F.coalesce(
        F.concat(F.lit(STATION_KEY_PREFIX), station_id), F.lit(UNKNOWN_STATION)
    )


def extract_station_id(key: Column) -> Column:
    """Extract the station id from a station key. The key must not be ``unknown``."""
    return F.substr(key, F.lit(len(STATION_KEY_PREFIX) + 1))


def is_station(key_column: str) -> Column:
    """Check whether a key column refers to a real station rather than a dockless start or end."""
    return F.col(key_column) != UNKNOWN_STATION


def is_valid_duration(seconds: Column) -> Column:
    """Check whether a duration is positive and at most one day. A null duration evaluates to false."""
    return F.coalesce(
        (seconds > 0) & (seconds <= MAX_VALID_DURATION_SECONDS), F.lit(False)
    )


def is_retained() -> Column:
    """Check whether a staged row has a ride id and a start time, the only fields required of a trip."""
    return F.isnotnull("ride_id") & F.isnotnull("started_at")


def build_trip_fact(staged_trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the fact table: one row per distinct staged trip, with dimension keys and duration validity.

    Only exact duplicates within a source file are dropped. Rows that share a ride id but differ in
    values or source file are kept for the quality checks to report. Trips with an invalid duration
    are also kept and counted, but have a null ``valid_duration_seconds`` so they do not distort averages.
    ``passthrough_columns`` are included unchanged.
    """
    started_at = F.col("started_at")
    duration = F.col("duration_seconds")
    is_valid = is_valid_duration(duration)
    cleaned_columns = [
        column
        for column in staged_trips.columns
        if column not in LINEAGE_COLUMNS + passthrough_columns
    ]
    trips = (
        add_pushdown_barrier(staged_trips, *cleaned_columns)
        .where(is_retained())
        .distinct()
    )
    return trips.withColumn(
        "duration_seconds", clock_seconds(F.col("ended_at")) - clock_seconds(started_at)
    ).select(
        "ride_id",
        "rideable_type",
        "member_casual",
        "started_at",
        "ended_at",
        date_key(started_at).alias("start_date_key"),
        station_key(F.col("start_station_id")).alias("start_station_key"),
        station_key(F.col("end_station_id")).alias("end_station_key"),
        "start_station_name",
        "end_station_name",
        *position("start"),
        *position("end"),
        duration,
        is_valid.alias("duration_is_valid"),
        F.when(is_valid, duration).alias("valid_duration_seconds"),
        *LINEAGE_COLUMNS,
        *passthrough_columns,
    )


def filter_station_to_station_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that both start and end at a station."""
    return trips.where(is_station("start_station_key") & is_station("end_station_key"))


def position(endpoint: str) -> tuple[Column, Column]:
    """Return the latitude and longitude columns for a trip's ``start`` or ``end``."""
    return F.col(f"{endpoint}_latitude"), F.col(f"{endpoint}_longitude")


def trip_distance_m() -> Column:
    """Return a trip's straight-line distance in metres, or null if either position is invalid."""
    start, end = position("start"), position("end")
    return F.when(
        is_valid_position(*start) & is_valid_position(*end), distance_m(*start, *end)
    )


def explode_located_endpoints(trips: DataFrame) -> DataFrame:
    """Explode trips into one row per endpoint with a valid position, in a single scan.

    Output columns: ``ride_id``, ``source_file``, ``trip_end``, ``station_key``, ``latitude`` and ``longitude``.
    """
    endpoint_structs = [
        F.struct(
            F.lit(endpoint).alias("trip_end"),
            *(
                F.col(f"{endpoint}_{field}").alias(field)
                for field in ("station_key", "latitude", "longitude")
            ),
        )
        for endpoint in TRIP_ENDPOINTS
    ]
    endpoints = trips.select(
        "ride_id", "source_file", F.inline(F.array(*endpoint_structs))
    )
    return endpoints.where(is_valid_position(F.col("latitude"), F.col("longitude")))
