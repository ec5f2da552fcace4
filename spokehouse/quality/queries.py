"""Data quality queries over a data directory. Queries that write tables default to that directory's warehouse."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import inputs
from spokehouse.models.queries import fct_trips
from spokehouse.models.staging import stage_trips
from spokehouse.models.star_schema import derive_models, rebuild_models
from spokehouse.models.station_dimension import match_stations
from spokehouse.quality.checks import AcceptedValues, NotNull, Relationship, Unique
from spokehouse.quality.conflicts import find_conflicting_versions, explain_conflicts
from spokehouse.quality.gate import list_violations, run_checks, trace_failing_rows
from spokehouse.quality.monitors import (
    classify_durations,
    flag_daily_volume,
    monthly_coverage,
    summarize_matches,
)
from spokehouse.quality.profiling import (
    header_layouts,
    profile_csv_headers,
    profile_station_fields,
)
from spokehouse.quality.quarantine import dropped_rows, summarize_dropped
from spokehouse.quality.reconciliation import reconcile_trips
from spokehouse.quality.suite import get_checks_by_type
from spokehouse.sources.archives import inspect_archives
from spokehouse.sources.feeds import inspect_feeds, explode_station_objects
from spokehouse.sources.tables import read_documents, read_table
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import Warehouse


def quality_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the models and count the failures for each check. Any failure blocks the export."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    return run_checks(
        rebuild_models(warehouse, *inputs.raw_tables(spark, data_dir))
    ).results


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row and source file of each not-null violation."""
    return trace_failing_rows(
        derive_models(*inputs.raw_tables(spark, data_dir)), get_checks_by_type(NotNull)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate key with its row count."""
    duplicates = list_violations(
        derive_models(*inputs.raw_tables(spark, data_dir)), get_checks_by_type(Unique)
    )
    return duplicates.withColumnRenamed("value", "key_value")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each unexpected bike type, segment, status or flag with its row count."""
    violations = list_violations(
        derive_models(*inputs.raw_tables(spark, data_dir)),
        get_checks_by_type(AcceptedValues),
    )
    return violations.withColumnRenamed("value", "bad_value")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station and date keys that must be added to the dimensions before loading the reissued trips."""
    current_models = derive_models(*inputs.raw_tables(spark, data_dir))
    reissued_models = derive_models(
        read_table(spark, data_dir, "trip_reissues"), current_models["raw_stations"]
    )
    models = reissued_models | {
        dimension: current_models[dimension]
        for dimension in ("dim_station", "dim_date")
    }
    orphan_keys = list_violations(models, get_checks_by_type(Relationship))
    return orphan_keys.withColumnsRenamed(
        {"value": "missing_key", "row_count": "orphan_rows"}
    )


def trip_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the trip fact table and reconcile its row counts against the raw trips by month."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    return reconcile_trips(
        raw_trips, stage_trips(raw_trips), fct_trips(spark, data_dir, warehouse)
    )


def quarantine_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write raw rows dropped from the fact table to ``quarantined_trips``, and return a summary with reasons."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    dropped_trips = dropped_rows(read_table(spark, data_dir, "raw_trips"))
    return summarize_dropped(warehouse.store("quarantined_trips", dropped_trips))


def ride_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate ride ids as harmless redeliveries or true conflicts, listing the differing columns."""
    return explain_conflicts(
        find_conflicting_versions(read_table(spark, data_dir, "raw_trips"))
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, unparseable and distinct values by month and column to detect format changes."""
    return profile_csv_headers(read_table(spark, data_dir, "raw_trips"))


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV headers that publishers have used, with their extra, missing and reordered columns."""
    return header_layouts(
        inspect_archives(read_documents(spark, data_dir, "trip_archives"))
    )


def station_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of station objects to detect new fields and type changes."""
    return profile_station_fields(
        explode_station_objects(
            inspect_feeds(read_documents(spark, data_dir, "station_feeds"))
        )
    )


def daily_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with under half or over twice their baseline volume, a sign of a missing or duplicated file."""
    return flag_daily_volume(inputs.trips(spark, data_dir))


def monthly_coverage_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly shares of dockless, matched, ambiguous, invalid and late-arriving trips per segment."""
    return monthly_coverage(
        inputs.trips(spark, data_dir), inputs.station_matches(spark, data_dir)
    )


def duration_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many trips are excluded from mean durations, and why, by month and bike type."""
    return classify_durations(inputs.trips(spark, data_dir))


def station_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many stations match the snapshot by name, and how much traffic they account for."""
    station_names = materialize(inputs.load_station_names(spark, data_dir))
    return summarize_matches(
        station_names,
        match_stations(station_names, inputs.load_staged_stations(spark, data_dir)),
    )
