"""Test that each type of data quality check passes on valid models and fails on deliberately corrupted ones."""

from collections import Counter

from pyspark.sql import functions as F

from spokehouse.models.staging import stage_trips
from spokehouse.quality import queries
from spokehouse.quality.checks import Grain, ValidDuration
from spokehouse.quality.gate import get_failing_rows, list_duplicate_grains, run_checks
from spokehouse.quality.reconciliation import reconcile_trips
from spokehouse.quality.suite import CHECKS
from spokehouse.schemas import TRIP_FIELDS
from tests.builders import (
    add_parquet_files,
    archive,
    make_csv_text,
    fact,
    make_feed,
    make_df,
    make_trip,
    make_zip,
)
from tests.support import collect_sorted_tuples


def test_all_checks_pass_on_valid_models(ten_trips):
    report = run_checks(ten_trips)
    assert report.export_allowed
    assert (
        collect_sorted_tuples(report.results, "failures", "passed", "export_allowed")
        == [(0, True, True)] * 41
    )
    expected_counts = dict(
        not_null=21,
        unique=7,
        accepted_values=4,
        relationships=4,
        grain=3,
        valid_duration=1,
        reconciliation=1,
    )
    assert Counter(check.name for check in CHECKS) == expected_counts


def test_every_check_type_detects_violations(ten_trips):
    def override_for_ride(ride_id: str, column: str, value):
        return {
            column: F.when(F.col("ride_id") == ride_id, value).otherwise(F.col(column))
        }

    trips = ten_trips["fct_trips"]
    bike_mix = ten_trips["mart_bike_mix"]
    overrides = override_for_ride("r1", "member_casual", None) | override_for_ride(
        "r2", "duration_is_valid", False
    )
    invalid_models = {
        "fct_trips": trips.union(trips.where("ride_id = 'r3'"))
        .withColumns(overrides)
        .replace("classic_bike", "scooter"),
        "dim_station": ten_trips["dim_station"].where("station_key != 'historical:A'"),
        "mart_bike_mix": bike_mix.union(
            bike_mix.where("mart_key = 'classic_bike|member'")
        ),
    }
    report = run_checks(ten_trips | invalid_models)
    assert report.failed == [
        "accepted_values on fct_trips.rideable_type: 1",
        "grain on mart_bike_mix: 1",
        "not_null on fct_trips.member_casual: 1",
        "reconciliation on fct_trips: 1",
        "relationships on fct_trips.start_station_key: 2",
        "relationships on mart_station_demand.station_key: 1",
        "unique on fct_trips.ride_id: 1",
        "unique on mart_bike_mix.mart_key: 1",
        "valid_duration on fct_trips: 1",
    ]
    assert collect_sorted_tuples(report.results, "export_allowed") == [(False,)] * 41

    failed_checks = set(
        collect_sorted_tuples(
            report.results.where("not passed"), "model", "check_name", "column_name"
        )
    )
    failing_row_counts = {
        (check.name, check.model): get_failing_rows(
            ten_trips | invalid_models, check
        ).count()
        for check in CHECKS
        if (check.model, check.name, check.column) in failed_checks
    }
    assert [failing_row_counts[key] for key in sorted(failing_row_counts)] == [
        3,
        2,
        1,
        2,
        2,
        1,
        2,
        2,
        1,
    ]


def test_reconciliation_detects_missing_row_and_distinguishes_null_positions(spark):
    rows = [
        make_trip(start_station_name=None, start_station_id="A"),
        make_trip(start_station_name="A", start_station_id=None),
    ]
    raw_df = make_df(spark, rows * 2, "raw_trips")
    reconciliations = [
        reconcile_trips(raw_df, stage_trips(raw_df), fact(spark, fact_rows))
        for fact_rows in (rows, rows[:1])
    ]
    assert [collect_sorted_tuples(df)[-1] for df in reconciliations] == [
        (None, 4, 2, 0, 2, True),
        (None, 4, 2, 0, 1, False),
    ]


def test_grain_check_groups_nulls(spark):
    models = {
        "mart": make_df(
            spark,
            [("a", None), ("a", None), ("A", None), (None, "A")],
            "key string, segment string",
        )
    }
    checks = [Grain("mart", columns=("key", "segment"))]
    assert collect_sorted_tuples(list_duplicate_grains(models, checks)) == [
        ("a", None, 2, "mart")
    ]
    assert run_checks(models, checks).failed == ["grain on mart: 1"]


def test_duration_check_detects_inconsistent_flags_and_measures(spark):
    valid_rows = [
        (1, True, 1),
        (86_400, True, 86_400),
        (0, False, None),
        (None, False, None),
    ]
    wrong_flag = [
        (None, None, None),
        (None, True, None),
        (86_401, True, 86_401),
        (5, False, None),
    ]
    wrong_measure = [(5, True, 6), (5, True, None), (-5, False, 0)]
    schema = "duration_seconds bigint, duration_is_valid boolean, valid_duration_seconds bigint"
    failing_df = get_failing_rows(
        {"fact": make_df(spark, valid_rows + wrong_flag + wrong_measure, schema)},
        ValidDuration("fact"),
    )
    assert set(collect_sorted_tuples(failing_df)) == {*wrong_flag, *wrong_measure}


def test_quarantine_stores_rejected_rows_unmodified(spark, tmp_path, warehouse):
    duplicate_id_rows = [
        make_trip(" r1"),
        make_trip("r1"),
        make_trip("r1"),
        make_trip("r1", source_file="other.zip"),
        make_trip("r1", end_lat="1"),
    ]
    invalid_rows = [
        make_trip(" ", started_at="n/a"),
        make_trip("r2", started_at="n/a"),
        make_trip("r2", started_at="never"),
    ]
    queries.quarantine_trips(
        spark,
        add_parquet_files(tmp_path, raw_trips=duplicate_id_rows + invalid_rows),
        warehouse,
    )
    assert collect_sorted_tuples(
        warehouse.read("quarantined_trips"), "ride_id", "started_at", "reason"
    ) == [
        (" ", "n/a", "missing_ride_id"),
        ("r1", "2025-01-06 08:00:00", "duplicate"),
        ("r1", "2025-01-06 08:00:00", "duplicate"),
        ("r2", "n/a", "unreadable_start"),
        ("r2", "never", "unreadable_start"),
    ]


def test_archive_schema_drift_reports_header_layouts(spark, tmp_path):
    drifted_header = ("fee", TRIP_FIELDS[1], TRIP_FIELDS[0], *TRIP_FIELDS[2:-1], " fee")
    csv_texts = [
        ("202501", make_csv_text([])),
        ("202503", "\ufeff" + make_csv_text([]) + "ragged\n"),
    ]
    csv_texts += [
        ("202502", make_csv_text([], drifted_header)),
        ("202504", ""),
        ("202505", b"\xff"),
    ]
    csv_texts += [("202506", '"a,b","c""d"'), ("202507", 'a,"b",c"d')]
    rows = [
        archive(archive_id, make_zip({"t.csv": text}), month)
        for archive_id, (month, text) in enumerate(csv_texts)
    ]
    assert collect_sorted_tuples(
        queries.archive_schema_drift(
            spark, add_parquet_files(tmp_path, trip_archives=rows)
        )
    ) == [
        ("", 1, "202504", "202504", "", ",".join(TRIP_FIELDS), False),
        (
            '"a,b","c""d"',
            1,
            "202506",
            "202506",
            '"a,b","c""d"',
            ",".join(TRIP_FIELDS),
            False,
        ),
        (
            'a,b,"c""d"',
            1,
            "202507",
            "202507",
            'a,b,"c""d"',
            ",".join(TRIP_FIELDS),
            False,
        ),
        (
            ",".join(drifted_header),
            1,
            "202502",
            "202502",
            "fee, fee",
            "member_casual",
            True,
        ),
        (",".join(TRIP_FIELDS), 2, "202501", "202503", "", "", False),
    ]


def test_station_schema_drift_uses_last_value_of_duplicate_json_key(spark, tmp_path):
    feed = make_feed(1, '{"data": {"stations": [{"lat": 1, "Lat": [], "lat": "1"}]}}')
    fields = queries.station_schema_drift(
        spark, add_parquet_files(tmp_path, station_feeds=[feed])
    )
    actual = collect_sorted_tuples(
        fields, "field_name", "json_type", "object_count", "is_staged"
    )
    assert actual == [("Lat", "array", 1, False), ("lat", "string", 1, True)]
