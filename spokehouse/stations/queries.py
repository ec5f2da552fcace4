"""Station queries over a data directory. Tables are written to its default warehouse unless one is provided."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import inputs
from spokehouse.sources.tables import read_documents, read_table
from spokehouse.stations.crosswalk import (
    curate_crosswalk,
    combine_match_evidence,
    method_error_rates,
)
from spokehouse.stations.history import build_station_history, start_stations_as_of
from spokehouse.stations.names import (
    with_candidate_counts,
    resolve_station_identities,
    list_aliases,
    match_by_shared_names,
    suggest_fuzzy_matches,
)
from spokehouse.stations.places import (
    match_by_location,
    match_dockless_to_stations,
    estimate_station_locations,
)
from spokehouse.stations.succession import find_successors
from spokehouse.stations.turnover import dock_turnover
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import Warehouse


def station_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station id's name history as observed in trips."""
    return list_aliases(inputs.load_station_names(spark, data_dir))


def station_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs from name matching, with candidate counts for both sides."""
    names = inputs.load_station_names(spark, data_dir)
    snapshot = inputs.load_staged_stations(spark, data_dir)
    return with_candidate_counts(match_by_shared_names(names, snapshot))


def station_fuzzy_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: snapshot stations within edit distance 2 of an unmatched station's names."""
    return suggest_fuzzy_matches(
        inputs.load_station_names(spark, data_dir),
        inputs.load_staged_stations(spark, data_dir),
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station ids transitively linked by shared names, such as after renumbering or reuse."""
    return resolve_station_identities(inputs.load_station_names(spark, data_dir))


def station_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired station id to its successor with the same name, to track demand across a renumbering."""
    return find_successors(inputs.trips(spark, data_dir))


def station_geo_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's location from its trips and match it to the nearest snapshot station within 100 m."""
    locations = materialize(estimate_station_locations(inputs.trips(spark, data_dir)))
    return match_by_location(locations, inputs.load_staged_stations(spark, data_dir))


def dockless_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each dockless trip endpoint to the nearest station within 500 m."""
    return match_dockless_to_stations(
        inputs.trips(spark, data_dir), inputs.load_staged_stations(spark, data_dir)
    )


def crosswalk_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate name, geo and combined matching against manual review verdicts."""
    return method_error_rates(_load_match_evidence(spark, data_dir))


def curated_station_crosswalk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each station's best snapshot match, preferring manual reviews, then name matches, then geo matches."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    return warehouse.store(
        "station_crosswalk", curate_crosswalk(_load_match_evidence(spark, data_dir))
    )


def station_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store an SCD Type 2 dimension with a new version each time a station changes or reappears."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    history = build_station_history(read_documents(spark, data_dir, "station_feeds"))
    return warehouse.store("station_history", history)


def trip_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the version of its start station that was valid at departure."""
    trips = inputs.trips(spark, data_dir)
    matches = inputs.station_matches(spark, data_dir)
    return start_stations_as_of(trips, matches, station_history(spark, data_dir))


def station_dock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly traffic with dock capacity at the time, to find over- and underutilized stations."""
    trips = inputs.trips(spark, data_dir)
    matches = inputs.station_matches(spark, data_dir)
    return dock_turnover(
        trips,
        matches,
        station_history(spark, data_dir),
        read_table(spark, data_dir, "station_feeds"),
    )


def _load_match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    name_matches = inputs.station_matches(spark, data_dir)
    geo_matches = station_geo_crosswalk(spark, data_dir)
    return combine_match_evidence(
        name_matches, geo_matches, read_table(spark, data_dir, "station_reviews")
    )
