"""Load query inputs from a data directory or a warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.facts import build_trip_fact
from spokehouse.models.staging import stage_stations, stage_trips
from spokehouse.models.station_dimension import (
    match_stations,
    aggregate_name_observations,
)
from spokehouse.sources.tables import read_table
from spokehouse.storage.warehouse import Warehouse


def raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_trips"), read_table(
        spark, data_dir, "raw_stations"
    )


def load_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_trips(read_table(spark, data_dir, "raw_trips"))


def load_staged_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_stations(read_table(spark, data_dir, "raw_stations"))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored trip fact table if it is up to date, otherwise build it from the raw trips.

    Reading it from the warehouse skips cleaning and deduplication. The stored table is used only if it
    was built from the current raw tables, so it is always consistent with the other inputs.
    """
    stored_tables = Warehouse(spark, data_dir).current()
    if stored_tables.is_current("fct_trips"):
        return stored_tables.read("fct_trips")
    return build_trip_fact(load_staged_trips(spark, data_dir))


def load_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_name_observations(load_staged_trips(spark, data_dir))


def station_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_stations(
        load_station_names(spark, data_dir), load_staged_stations(spark, data_dir)
    )
