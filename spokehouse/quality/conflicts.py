"""Detect and classify duplicate ride ids in the trip fact table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.models.facts import is_retained
from spokehouse.models.staging import cleaned_trip_column, stage_trips
from spokehouse.operators.joins import (
    lookup,
    bloom_filter_join,
    materialize_bloom_filter,
)
from spokehouse.operators.multisets import find_duplicate_keys
from spokehouse.schemas import LINEAGE_COLUMNS
from spokehouse.storage.scratch import materialize


class ScreenedTrips(NamedTuple):
    """Staged trips split into distinct rows whose ride id may be duplicated and rows whose ride id is unique."""

    suspects: DataFrame
    cleared: DataFrame


def screen_trips(raw_trips: DataFrame) -> ScreenedTrips:
    """Prefilter trips by ride id counts, so only the few duplicate candidates are materialized and compared."""
    keyed_trips = raw_trips.withColumn("ride_key", cleaned_trip_column("ride_id"))
    bloom_filter = materialize_bloom_filter(
        materialize(find_duplicate_keys(keyed_trips, ["ride_key"])), "ride_key"
    )
    candidates = stage_trips(
        bloom_filter_join(keyed_trips, bloom_filter, "ride_key", "left_semi")
    )
    unique_trips = stage_trips(
        bloom_filter_join(keyed_trips, bloom_filter, "ride_key", "left_anti")
    )
    return ScreenedTrips(
        materialize(candidates.where(is_retained()).distinct()), unique_trips
    )


def find_conflicting_versions(raw_trips: DataFrame | ScreenedTrips) -> DataFrame:
    """Return the distinct staged trips that share a ride id. Accepts raw or already screened trips."""
    versions, _ = (
        raw_trips if isinstance(raw_trips, ScreenedTrips) else screen_trips(raw_trips)
    )
    return lookup(
        versions, find_duplicate_keys(versions, ["ride_id"]), ["ride_id"], "left_semi"
    )


def explain_conflicts(versions: DataFrame) -> DataFrame:
    """Classify each ride id as ``refiled`` (only lineage differs) or ``conflicting``, listing the differing columns."""

    def has_differing_values(column: str) -> Column:
        return (F.min(column) != F.max(column)) | F.count(column).between(
            1, F.count("*") - 1
        )

    data_columns = [
        column for column in versions.columns if column not in LINEAGE_COLUMNS
    ]
    conflicts = versions.groupBy("ride_id").agg(
        F.count("*").alias("version_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.concat_ws(
            ",",
            *(F.when(has_differing_values(column), column) for column in data_columns)
        ).alias("differing_columns"),
    )
    conflict_kind = F.when(F.col("differing_columns") == "", "refiled").otherwise(
        "conflicting"
    )
    return conflicts.withColumn("conflict_kind", conflict_kind)
