"""The station dimension and its name matching logic.

Trips and the station snapshot use unrelated ids, so they are joined on normalized name. A station's
natural key is its id in the trip data. It is enriched with snapshot attributes only if its historical
names together match exactly one snapshot station; an ambiguous match is worse than no match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.text import normalize_name
from spokehouse.models.facts import TRIP_ENDPOINTS, UNKNOWN_STATION, station_key
from spokehouse.operators.joins import lookup, union_all

UNKNOWN_STATION_NAME = "Unknown station"
MATCH_COLUMNS = (
    "historical_station_id",
    "historical_station_name",
    "matching_status",
    "gbfs_station_id",
)


def aggregate_name_observations(staged_trips: DataFrame) -> DataFrame:
    """Compute the observation count and first and last seen times per station id and name, including null names.

    All downstream station logic starts from this aggregate, so busy stations do not skew later
    joins or windows.
    """
    return aggregate_endpoint_observations(staged_trips).where(
        F.isnotnull("historical_station_id")
    )


def aggregate_endpoint_observations(
    staged_trips: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate trip endpoints as in ``aggregate_name_observations``, but keep those with a null station id."""
    endpoint_structs = [
        F.struct(
            F.col(f"{endpoint}_station_id").alias("historical_station_id"),
            F.col(f"{endpoint}_station_name").alias("station_name"),
            F.col(time_column).alias("seen_at"),
        )
        for endpoint, time_column in zip(TRIP_ENDPOINTS, ("started_at", "ended_at"))
    ]
    observations = staged_trips.select(
        *extra_keys, F.inline(F.array(*endpoint_structs))
    )
    return observations.groupBy(
        *extra_keys, "historical_station_id", "station_name"
    ).agg(
        F.count("*").alias("observation_count"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def named_snapshot(staged_stations: DataFrame) -> DataFrame:
    """Return the snapshot stations that have an id and a name, with ``gbfs_station_id`` and ``normalized_name``."""
    named_stations = staged_stations.dropna(subset=["station_id", "station_name"])
    return named_stations.withColumn(
        "normalized_name", normalize_name(F.col("station_name"))
    ).withColumnsRenamed(
        {
            column: f"gbfs_{column}"
            for column in ("station_id", "station_name", "snapshot_updated_at")
        }
    )


def latest_name() -> Column:
    """Aggregate to the latest ``(station_name, last_seen)``. Null times rank oldest; ties go to the smallest name."""
    age = F.expr("TIMESTAMP_NTZ '1970-01-01'") - F.col("last_seen")
    sort_key = F.struct(F.isnull("last_seen"), age, "station_name", "last_seen")
    return F.min(F.when(F.isnotnull("station_name"), sort_key))


def find_name_matches(
    observed_names: DataFrame, staged_stations: DataFrame
) -> DataFrame:
    """Find the minimum and maximum id of the snapshot stations that match each observed name.

    These two ids are enough to distinguish zero, one and multiple matches, which avoids join
    fan-out when many stations on both sides share a name.
    """
    candidates = (
        named_snapshot(staged_stations)
        .groupBy("normalized_name")
        .agg(
            F.min("gbfs_station_id").alias("first_candidate"),
            F.max("gbfs_station_id").alias("last_candidate"),
        )
    )
    normalized_names = observed_names.withColumn(
        "normalized_name", normalize_name(F.col("station_name"))
    )
    return lookup(normalized_names, candidates, ["normalized_name"]).select(
        "historical_station_id",
        "station_name",
        "last_seen",
        "first_candidate",
        "last_candidate",
    )


def decide_matches(evidence: DataFrame) -> DataFrame:
    """Aggregate candidate matches to one row per station id, and derive the ``MATCH_COLUMNS``.

    The output retains the ``evidence`` columns, so it can be unioned with new rows and resolved again.
    """
    station_candidates = evidence.groupBy("historical_station_id").agg(
        latest_name().alias("latest"),
        F.min("first_candidate").alias("first_candidate"),
        F.max("last_candidate").alias("last_candidate"),
    )
    candidate = F.col("first_candidate")
    is_unique_match = candidate == F.col("last_candidate")
    status = (
        F.when(candidate.isNull(), "unmatched")
        .when(is_unique_match, "matched")
        .otherwise("ambiguous")
    )
    return station_candidates.select(
        "historical_station_id",
        F.col("latest.station_name").alias("historical_station_name"),
        status.alias("matching_status"),
        F.when(is_unique_match, candidate).alias("gbfs_station_id"),
        "latest.station_name",
        "latest.last_seen",
        "first_candidate",
        "last_candidate",
    )


def match_stations(observed_names: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Return exactly one row per station id with its key, latest name, match status and snapshot id, if matched."""
    matches = decide_matches(find_name_matches(observed_names, staged_stations))
    return matches.select(
        station_key(F.col("historical_station_id")).alias("station_key"), *MATCH_COLUMNS
    )


def build_station_dimension(
    staged_trips: DataFrame, staged_stations: DataFrame
) -> DataFrame:
    """Build the dimension from all station ids in the staged trips, plus an ``unknown`` member for null ids.

    A matched id that is duplicated in the snapshot produces duplicate rows, for the quality checks to report.
    """
    return build_stations_from_observations(
        aggregate_endpoint_observations(staged_trips), staged_stations
    )


def build_stations_from_observations(
    observations: DataFrame, staged_stations: DataFrame
) -> DataFrame:
    """Build the station dimension from ``aggregate_endpoint_observations`` output at its default or a finer grain."""
    observed_names = observations.where(F.isnotnull("historical_station_id"))
    attributes = named_snapshot(staged_stations).select(
        "gbfs_station_id",
        "gbfs_station_name",
        "latitude",
        "longitude",
        "capacity",
        "has_kiosk",
        "station_type",
        "gbfs_snapshot_updated_at",
    )
    stations = lookup(
        match_stations(observed_names, staged_stations), attributes, ["gbfs_station_id"]
    )
    return _with_unknown_member(stations)


def label_stations(observed_names: DataFrame) -> DataFrame:
    """Build only the dimension's ``station_key`` and ``historical_station_name``, which need no snapshot."""
    by_station = observed_names.groupBy(
        station_key(F.col("historical_station_id")).alias("station_key")
    )
    labels = by_station.agg(
        latest_name()["station_name"].alias("historical_station_name")
    )
    return _with_unknown_member(labels).select(*labels.columns)


def _with_unknown_member(stations: DataFrame) -> DataFrame:
    unknown_member = stations.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(UNKNOWN_STATION).alias("station_key"),
        F.lit(UNKNOWN_STATION_NAME).alias("historical_station_name"),
        F.lit("unknown").alias("matching_status"),
    )
    return union_all([stations, unknown_member])
