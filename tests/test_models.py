"""Tests for the star schema, using ten synthetic trips with hand-computed expected results."""

from datetime import date

from pyspark.sql import functions as F

from spokehouse.models import queries
from spokehouse.models.calendar import build_calendar
from spokehouse.models.marts import (
    build_bike_mix,
    build_marts,
    build_station_demand,
    build_usage_patterns,
    compute_grain_totals,
    build_marts_from_totals,
)
from spokehouse.models.reports import (
    build_bike_mix_report,
    build_station_demand_report,
    build_usage_patterns_report,
)
from spokehouse.models.staging import stage_trips
from spokehouse.storage.warehouse import Warehouse
from tests.builders import add_parquet_files, make_df, make_trip
from tests.support import assert_same_rows, collect_sorted_tuples


def test_fact_duration_counts_wall_clock_second_boundaries(ten_trips):
    assert collect_sorted_tuples(
        ten_trips["fct_trips"], "ride_id", "duration_seconds", "duration_is_valid"
    ) == [
        ("r1", 1, True),
        ("r2", 86_400, True),
        ("r3", 86_401, False),
        ("r4", 4_800, True),
        ("r5", 0, False),
        ("r6", None, False),
        ("r7", -60, False),
    ]


def test_calendar_has_no_gaps_and_covers_excluded_trips(ten_trips):
    days = collect_sorted_tuples(ten_trips["dim_date"])
    assert [day[0] for day in days] == list(range(20250301, 20250311))
    assert days[1] == (20250302, date(2025, 3, 2), 2025, 3, 2, 0, "Sunday")


def test_calendar_supports_full_date_range(spark):
    trips_df = make_df(
        spark,
        [make_trip(started_at="9999-12-31 23:59:59", ended_at="0001-01-01")],
        "raw_trips",
    )
    date_range_df = build_calendar(stage_trips(trips_df)).agg(
        F.count("*"), F.min("date_key"), F.max("date_key")
    )
    assert collect_sorted_tuples(date_range_df) == [
        (date.max.toordinal(), 10101, 99991231)
    ]


def test_stations_match_only_if_all_their_names_agree(ten_trips):
    columns = (
        "station_key",
        "historical_station_name",
        "matching_status",
        "gbfs_station_id",
    )
    assert collect_sorted_tuples(ten_trips["dim_station"], *columns) == [
        ("historical:A", "ALPHA ST **", "matched", "g1"),
        ("historical:B", "Beta Ave", "ambiguous", None),
        ("historical:C", "Delta Sq", "ambiguous", None),
        ("historical:D", "Nowhere", "unmatched", None),
        ("historical:E", "Yew", "unmatched", None),
        ("historical:F", None, "unmatched", None),
        ("historical:G", "alpha st", "matched", "g1"),
        ("historical:H", "Gamma Rd", "matched", "g4"),
        ("unknown", "Unknown station", "unknown", None),
    ]


def test_station_report_breaks_ties_by_key_and_lists_unknown_separately(ten_trips):
    report_df = build_station_demand_report(
        ten_trips["mart_station_demand"], ten_trips["dim_station"], top=2
    )
    assert list(map(tuple, report_df.collect())) == [
        ("named_station", "casual", "historical:B", "Beta Ave", 1, 3, 0, None, None, 1),
        (
            "named_station",
            "casual",
            "historical:C",
            "Delta Sq",
            1,
            3,
            1,
            4_800,
            None,
            2,
        ),
        (
            "unknown_station",
            "casual",
            "unknown",
            "Unknown station",
            1,
            3,
            0,
            None,
            1 / 3,
            None,
        ),
        (
            "named_station",
            "member",
            "historical:A",
            "ALPHA ST **",
            2,
            4,
            2,
            43_200.5,
            None,
            1,
        ),
        ("named_station", "member", "historical:E", "Yew", 1, 4, 0, None, None, 2),
    ]


def test_usage_report_is_in_calendar_order(ten_trips):
    assert list(
        map(
            tuple,
            build_usage_patterns_report(ten_trips["mart_usage_patterns"]).collect(),
        )
    ) == [
        (0, "Sunday", 1, "casual", 1, 1, 4_800),
        (0, "Sunday", 8, "member", 2, 2, 43_200.5),
        (1, "Monday", 9, "member", 2, 0, None),
        (1, "Monday", 17, "casual", 2, 0, None),
    ]


def test_bike_mix_report_sorts_nulls_last(ten_trips):
    bike_mix_df = ten_trips["mart_bike_mix"].replace("casual", None)
    assert list(map(tuple, build_bike_mix_report(bike_mix_df).collect())) == [
        ("classic_bike", "member", 1, 1 / 4, 1, 1),
        ("electric_bike", "member", 3, 3 / 4, 1, 86_400),
        ("classic_bike", None, 2, 2 / 3, 1, 4_800),
        ("electric_bike", None, 1, 1 / 3, 0, None),
    ]


def test_rerun_overwrites_stored_model(spark, tmp_path, warehouse):
    queries.fct_trips(
        spark,
        add_parquet_files(tmp_path / "january", raw_trips=[make_trip("r1")]),
        warehouse,
    )
    queries.fct_trips(
        spark,
        add_parquet_files(
            tmp_path / "march", raw_trips=[make_trip("r2", source_month="202503")]
        ),
        warehouse,
    )
    assert collect_sorted_tuples(
        warehouse.read("fct_trips"), "ride_id", "source_month"
    ) == [("r2", "202503")]


def test_rerun_overwrites_table_in_default_warehouse(spark, tmp_path):
    queries.mart_bike_mix(
        spark, add_parquet_files(tmp_path, raw_trips=[make_trip("r1")])
    )
    queries.mart_bike_mix(
        spark, add_parquet_files(tmp_path, raw_trips=[make_trip("r2")])
    )
    assert collect_sorted_tuples(
        Warehouse.default(spark, str(tmp_path)).read("mart_bike_mix"), "trip_count"
    ) == [(2,)]


def test_single_pass_marts_match_separately_built_marts(ten_trips):
    trips_df = ten_trips["fct_trips"].replace(["casual", "classic_bike"], None)
    expected_marts = build_marts(trips_df, ten_trips["dim_date"])
    for name, mart_df in build_marts_from_totals(
        compute_grain_totals(trips_df)
    ).items():
        assert_same_rows(mart_df, expected_marts[name])


def test_build_marts_matches_individual_mart_builders(ten_trips):
    with_nulls_df = ten_trips["fct_trips"].replace(["casual", "classic_bike"], None)
    calendar_df = ten_trips["dim_date"]
    for trips_df in (with_nulls_df.union(with_nulls_df), with_nulls_df.limit(0)):
        expected_marts = (
            build_station_demand(trips_df),
            build_usage_patterns(trips_df, calendar_df),
            build_bike_mix(trips_df),
        )
        for mart_df, expected_df in zip(
            build_marts(trips_df, calendar_df).values(), expected_marts
        ):
            assert_same_rows(mart_df, expected_df)
