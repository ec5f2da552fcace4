"""Staging models that parse raw strings into typed columns without dropping rows or shuffling."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.json_text import is_json, is_json_object, extract_json_values
from spokehouse.functions.parsing import (
    parse_boolean,
    parse_double,
    parse_integer,
    parse_time,
)
from spokehouse.functions.text import blank_to_null
from spokehouse.operators.evaluation import add_pushdown_barrier
from spokehouse.schemas import LINEAGE_COLUMNS

# Maps each raw trip column to its staged column name and cleaning function.
TRIP_CLEANING = {
    "ride_id": ("ride_id", blank_to_null),
    "rideable_type": ("rideable_type", blank_to_null),
    "started_at": ("started_at", parse_time),
    "ended_at": ("ended_at", parse_time),
    "start_station_name": ("start_station_name", blank_to_null),
    "start_station_id": ("start_station_id", blank_to_null),
    "end_station_name": ("end_station_name", blank_to_null),
    "end_station_id": ("end_station_id", blank_to_null),
    "start_lat": ("start_latitude", parse_double),
    "start_lng": ("start_longitude", parse_double),
    "end_lat": ("end_latitude", parse_double),
    "end_lng": ("end_longitude", parse_double),
    "member_casual": ("member_casual", blank_to_null),
}

# Maps each extracted station JSON key to its staged column name and cleaning function.
STATION_CLEANING = {
    "station_id": ("station_id", blank_to_null),
    "name": ("station_name", blank_to_null),
    "short_name": ("short_name", blank_to_null),
    "external_id": ("external_id", blank_to_null),
    "lat": ("latitude", parse_double),
    "lon": ("longitude", parse_double),
    "capacity": ("capacity", parse_integer),
    "has_kiosk": ("has_kiosk", parse_boolean),
    "station_type": ("station_type", blank_to_null),
}

# Inclusive bounds of the years 1 to 9999, in Unix epoch seconds.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


@functools.cache
def cleaned_trip_column(raw_column: str) -> Column:
    """Return the cleaning expression for a raw trip column, aliased to its staged name."""
    staged_name, clean = TRIP_CLEANING[raw_column]
    return clean(F.col(raw_column)).alias(staged_name)


def stage_trips(raw_trips: DataFrame, *carried: str) -> DataFrame:
    """Trim strings and parse timestamps and coordinates, converting blank or unparseable values to null.

    The ``carried`` columns pass through unchanged.
    """
    return raw_trips.select(
        *map(cleaned_trip_column, TRIP_CLEANING), *LINEAGE_COLUMNS, *carried
    )


def with_station_attributes(stations: DataFrame) -> DataFrame:
    """Add typed columns parsed from ``station_json``; they are null if it is not a valid JSON object."""
    parsed = add_pushdown_barrier(
        stations.withColumn("_texts", _extract_raw_attributes()), "_texts"
    )
    return parsed.withColumns(_clean_attributes()).drop("_texts")


@functools.cache
def _extract_raw_attributes() -> Column:
    raw_json = F.col("station_json")
    return extract_json_values(
        F.when(is_json_object(raw_json) & is_json(raw_json), raw_json), STATION_CLEANING
    )


@functools.cache
def _clean_attributes() -> dict[str, Column]:
    return {
        name: clean(F.get("_texts", index))
        for index, (name, clean) in enumerate(STATION_CLEANING.values())
    }


def stage_stations(raw_stations: DataFrame) -> DataFrame:
    """Extract each station's attributes, keeping its raw JSON, and add the snapshot timestamp."""
    epoch_seconds = F.col("snapshot_last_updated")
    return with_station_attributes(raw_stations).select(
        "station_json",
        *(name for name, _ in STATION_CLEANING.values()),
        "source_snapshot",
        epoch_seconds,
        F.timestamp_seconds(
            F.when(epoch_seconds.between(*_EPOCH_RANGE), epoch_seconds)
        ).alias("snapshot_updated_at"),
    )
