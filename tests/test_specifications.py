"""Test that every batch query with a SQL specification matches it exactly on a mix of typical and edge-case rows."""

import pytest

from spokehouse.cli import discover_queries
from spokehouse.schemas import INPUT_SCHEMAS
from spokehouse.specifications import load_specification
from tests.builders import add_parquet_files
from tests.support import assert_matches_spec

SPECIFIED_NAMES = (
    "build_models",
    "export_reports",
    "validate_station_feeds",
    "selected_month_audit",
    "archive_checksums",
    "stg_trips",
    "stg_stations",
    "fct_trips",
    "dim_date",
    "dim_station",
    "mart_station_demand",
    "mart_usage_patterns",
    "mart_bike_mix",
    "report_station_demand",
    "report_usage_patterns",
    "report_bike_mix",
    "quality_gate",
    "station_schema_drift",
    "raw_column_profile",
    "check_not_null",
    "check_unique",
    "check_accepted_values",
    "check_relationships",
    "trip_reconciliation",
    "quarantine_trips",
    "ride_id_conflicts",
    "daily_volume_monitor",
    "monthly_coverage_monitor",
    "duration_quality_summary",
    "station_match_summary",
    "station_aliases",
    "station_match_candidates",
    "station_geo_crosswalk",
    "crosswalk_error_rate",
    "curated_station_crosswalk",
    "station_history",
    "trip_station_as_of",
    "dockless_nearest_station",
    "station_identity_groups",
    "station_succession",
    "station_dock_turnover",
    "warehouse_refresh",
    "incremental_fact_refresh",
    "incremental_station_demand",
    "trip_upsert",
    "reissue_diff",
    "frequent_routes",
    "station_daily_balance",
    "route_demand",
    "station_peak_hours",
    "trips_in_progress",
    "duration_percentiles",
    "trip_distance_speed",
    "demand_cube",
    "monthly_station_trend",
    "route_duration_outliers",
    "dockless_hotspots",
)


@pytest.mark.parametrize("name", SPECIFIED_NAMES)
def test_query_matches_sql_spec(spark, odd_dir, name):
    assert_matches_spec(discover_queries()[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize(
    "name",
    ["dim_station", "quality_gate", "trip_reconciliation", "crosswalk_error_rate"],
)
def test_query_returns_default_rows_for_empty_input(spark, tmp_path, name):
    empty_dir = add_parquet_files(tmp_path, **dict.fromkeys(INPUT_SCHEMAS, []))
    result = discover_queries()[name](spark, empty_dir)
    assert not result.isEmpty()
    assert_matches_spec(result, name, empty_dir)


def test_unknown_specification_raises_lookup_error():
    with pytest.raises(LookupError, match="nonsense"):
        load_specification("nonsense")
