"""Station documents in the GBFS layout: ``{"last_updated": 0, "data": {"stations": [...]}}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.json_text import (
    is_json,
    object_fields,
    is_json_object,
    extract_json_array,
    parse_strict_json,
)
from spokehouse.operators.evaluation import add_pushdown_barrier
from spokehouse.operators.ranking import first_per_group

# The string schema accepts and preserves any value. The typed schema returns null on a type mismatch.
_ENVELOPE_AS_TEXT = "last_updated string"
_ENVELOPE_WITH_TYPES = (
    "last_updated bigint, data struct<stations: array<struct<station_id: string>>>"
)


def inspect_feeds(feeds: DataFrame) -> DataFrame:
    """Validate each feed, replacing ``payload`` with ``status`` and, if ``ok``, ``stations`` and ``last_updated``.

    An invalid feed's status is its first failed check: ``invalid_json``, ``root_not_object``,
    ``no_station_list``, ``station_not_object`` or ``bad_last_updated``. ``stations`` holds each object
    as compact JSON, preserving the original number formatting.
    """
    payload = F.col("payload")
    parsed = F.struct(
        is_json(payload).alias("is_json"),
        is_json_object(payload).alias("is_object"),
        parse_strict_json(payload, _ENVELOPE_AS_TEXT).alias("text"),
        parse_strict_json(payload, _ENVELOPE_WITH_TYPES).alias("typed"),
        extract_json_array(payload, "data", "stations").alias("stations"),
    )
    stations = F.col("read.stations")
    typed_stations = F.col("read.typed.data.stations")
    last_updated = F.col("read.typed.last_updated")
    status = (
        F.when(~F.col("read.is_json"), "invalid_json")
        .when(~F.col("read.is_object"), "root_not_object")
        .when(stations.isNull(), "no_station_list")
        .when(
            typed_stations.isNull() | F.exists(typed_stations, F.isnull),
            "station_not_object",
        )
        .when(
            ~last_updated.cast("string").eqNullSafe(F.col("read.text.last_updated")),
            "bad_last_updated",
        )
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return (
        add_pushdown_barrier(feeds.withColumn("read", parsed), "read")
        .withColumn("status", status)
        .withColumns(
            {
                "stations": F.when(is_ok, stations),
                "last_updated": F.when(is_ok, last_updated),
            }
        )
        .drop("payload", "read")
    )


def explode_station_objects(inspected_feeds: DataFrame) -> DataFrame:
    """Explode valid feeds into one raw row per station object, with a 1-based ``object_number``."""
    return (
        inspected_feeds.select(
            "*", F.posexplode("stations").alias("object_number", "station_json")
        )
        .withColumn("object_number", F.col("object_number") + 1)
        .withColumnRenamed("last_updated", "snapshot_last_updated")
        .drop("stations", "status")
    )


def describe_objects(station_objects: DataFrame) -> DataFrame:
    """Add each object's raw ``station_id`` (null unless it is a string) and its distinct key count."""
    id_field = F.try_element_at(
        F.filter("fields", lambda field: field["name"] == "station_id"), F.lit(-1)
    )
    return (
        station_objects.withColumn("fields", object_fields(F.col("station_json")))
        .withColumn(
            "station_id", F.when(id_field["json_type"] == "string", id_field["text"])
        )
        .withColumn("key_count", F.array_size(F.array_distinct("fields.name")))
        .drop("fields")
    )


def newest_feeds(feeds: DataFrame) -> DataFrame:
    """Return the most recently fetched feed for each system."""
    return first_per_group(
        feeds, ["system_id"], [F.desc("fetched_at"), F.desc("feed_id")]
    )
