"""Streaming queries that process all available data in a source table and return the resulting table.

With an explicit ``warehouse`` or a persistent default one, later calls process only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import inputs
from spokehouse.models.station_dimension import MATCH_COLUMNS
from spokehouse.sources.tables import stream_table
from spokehouse.storage.warehouse import Warehouse
from spokehouse.streaming.archives import start_archive_stream, summarize_landing
from spokehouse.streaming.stations import (
    MATCHES,
    start_station_catalog_stream,
    start_station_match_stream,
    read_station_catalog,
)
from spokehouse.streaming.trip_summaries import (
    BUSY_SESSIONS,
    HOURLY_DEMAND,
    STATION_DEMAND,
)
from spokehouse.streaming.trips import LIVE_TRIPS, start_trip_stream


def stream_archive_landing(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest each new archive into ``landed_trips`` exactly once and return archive counts by month and status."""
    warehouse = warehouse or Warehouse.lasting_or_new(spark, data_dir)
    start_archive_stream(
        stream_table(spark, data_dir, "trip_archives"), warehouse
    ).awaitTermination()
    return summarize_landing(warehouse)


def stream_trip_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append deduplicated trips to ``live_trips``, with no cutoff for late arrivals."""
    return _process_available_trips(spark, data_dir, warehouse).read(LIVE_TRIPS)


def stream_station_demand(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally aggregate demand by start station and segment."""
    warehouse = _process_available_trips(spark, data_dir, warehouse, STATION_DEMAND)
    return warehouse.read(STATION_DEMAND).drop("total_valid_seconds")


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally aggregate demand by start hour. Late-arriving trips are counted and stored separately."""
    return _process_available_trips(spark, data_dir, warehouse, HOURLY_DEMAND).read(
        HOURLY_DEMAND
    )


def stream_station_busy_spells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize each station's departures with a maximum gap of 15 minutes to find when it may run out of bikes."""
    return _process_available_trips(spark, data_dir, warehouse, BUSY_SESSIONS).read(
        BUSY_SESSIONS
    )


def stream_station_matching(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each station's name and match from the names observed in incoming trips."""
    warehouse = warehouse or Warehouse.lasting_or_new(spark, data_dir)
    raw_trips = stream_table(spark, data_dir, "raw_trips")
    staged_stations = inputs.load_staged_stations(spark, data_dir)
    start_station_match_stream(raw_trips, staged_stations, warehouse).awaitTermination()
    return warehouse.read(MATCHES).select(*MATCH_COLUMNS)


def stream_station_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process station feeds and return each station's latest attributes and whether it is still listed."""
    warehouse = warehouse or Warehouse.lasting_or_new(spark, data_dir)
    start_station_catalog_stream(
        stream_table(spark, data_dir, "station_feeds"), warehouse
    ).awaitTermination()
    return read_station_catalog(warehouse)


def _process_available_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, *summaries: str
) -> Warehouse:
    warehouse = warehouse or Warehouse.lasting_or_new(spark, data_dir)
    start_trip_stream(
        stream_table(spark, data_dir, "raw_trips"), warehouse, summaries
    ).awaitTermination()
    return warehouse
