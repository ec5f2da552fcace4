"""Tests that incremental refreshes match a full rebuild when deliveries are reordered, replayed or interrupted."""

from collections import Counter
from datetime import datetime

import pytest

from spokehouse.incremental import queries
from spokehouse.incremental.demand_refresh import (
    MART_TABLE,
    refresh_demand,
    store_refreshable_demand,
)
from spokehouse.incremental.fact_refresh import (
    FACT_TABLE,
    refresh_fact,
    store_refreshable_fact,
)
from spokehouse.incremental.ride_merge import (
    CONFLICTS_TABLE,
    RIDES_TABLE,
    merge_rides,
    initialize_ride_tables,
)
from spokehouse.incremental.warehouse_refresh import refresh_warehouse
from spokehouse.models.marts import build_station_demand
from spokehouse.models.star_schema import MODEL_TABLES, rebuild_from_stored
from spokehouse.plans.load import store_raw_tables
from spokehouse.storage.warehouse import Version
from tests.builders import add_parquet_files, fact, make_df, station, make_trip
from tests.support import assert_matches_spec, assert_same_rows, collect_sorted_tuples

FEBRUARY = {"source_month": "202502", "source_file": "202502.zip"}
UNCHANGED_TRIPS = [
    make_trip("r3", source_file="sibling.zip"),
    make_trip("r4", **FEBRUARY),
]
INITIAL_TRIPS = [
    make_trip("r1"),
    make_trip("r2", start_station_id="Closed"),
    *UNCHANGED_TRIPS,
]
CORRECTED_TRIPS = [
    make_trip("r1", member_casual=None),
    make_trip("r5", ended_at="2025-01-06 09:00"),
]


@pytest.fixture
def delivery(spark):
    def make_delivery(delivery_id: int, day: int, trips: list[dict]):
        metadata = {"delivery_id": delivery_id, "issued_at": datetime(2025, 6, day)}
        return make_df(spark, [row | metadata for row in trips], "trip_reissues")

    return make_delivery


def test_fact_refresh_replaces_files_without_rewriting_other_months(
    spark, warehouse, delivery, interrupted
):
    warehouse.store(FACT_TABLE, fact(spark, INITIAL_TRIPS), "source_month")
    february_files = warehouse.current().read(FACT_TABLE, ["202502"]).inputFiles()
    newer_df = delivery(1, 2, CORRECTED_TRIPS)
    older_df = delivery(2, 1, [make_trip("stale")])

    interrupted(lambda: refresh_fact(warehouse, newer_df))
    assert_same_rows(warehouse.read(FACT_TABLE), fact(spark, INITIAL_TRIPS))

    assert [
        refresh_fact(warehouse, reissues_df)
        for reissues_df in (newer_df, older_df, newer_df)
    ] == [["202501"], [], []]
    assert_same_rows(
        warehouse.read(FACT_TABLE), fact(spark, CORRECTED_TRIPS + UNCHANGED_TRIPS)
    )
    assert (
        warehouse.current().read(FACT_TABLE, ["202502"]).inputFiles() == february_files
    )

    warehouse.store(FACT_TABLE, fact(spark, INITIAL_TRIPS), "source_month")
    assert refresh_fact(warehouse, newer_df) == ["202501"]


def test_corrected_file_rewrites_only_its_bucket_even_if_it_changes_month(
    spark, warehouse, delivery
):
    sibling_trips = [
        make_trip(f"s{number}", source_file=f"sibling-{number}.zip")
        for number in range(20)
    ]
    store_refreshable_fact(
        warehouse, fact(spark, INITIAL_TRIPS + sibling_trips), buckets=4
    )
    initial_folders = set(warehouse.current().tables[FACT_TABLE].folders)
    moved_trips = [row | {"source_month": "202503"} for row in CORRECTED_TRIPS]

    assert refresh_fact(warehouse, delivery(1, 1, moved_trips)) == ["202501", "202503"]
    assert (
        len(initial_folders) == 5
        and len(initial_folders - set(warehouse.current().tables[FACT_TABLE].folders))
        == 1
    )
    assert_same_rows(
        warehouse.read(FACT_TABLE),
        fact(spark, moved_trips + UNCHANGED_TRIPS + sibling_trips),
    )

    renamed_trips = [row | {"ride_id": "renamed"} for row in sibling_trips]
    assert refresh_fact(warehouse, delivery(2, 2, CORRECTED_TRIPS + renamed_trips)) == [
        "202501",
        "202503",
    ]
    assert_same_rows(
        warehouse.read(FACT_TABLE),
        fact(spark, CORRECTED_TRIPS + UNCHANGED_TRIPS + renamed_trips),
    )


def test_warehouse_refresh_updates_all_tables_atomically(
    spark, warehouse, delivery, interrupted, tmp_path
):
    snapshot = [station("g1", "Alpha St")]
    store_raw_tables(
        warehouse,
        make_df(spark, INITIAL_TRIPS, "raw_trips"),
        make_df(spark, snapshot, "raw_stations"),
    )
    rebuild_from_stored(warehouse)
    initial_version = warehouse.current()
    interim_df = delivery(
        2,
        1,
        [
            make_trip(
                "gone",
                start_station_id="Gone",
                started_at="2024-12-30",
                source_month="202412",
            )
        ],
    )

    interrupted(lambda: refresh_warehouse(warehouse, interim_df))
    assert warehouse.current().number == initial_version.number
    months = [
        refresh_warehouse(warehouse, reissues_df)
        for reissues_df in (interim_df, delivery(1, 2, CORRECTED_TRIPS), interim_df)
    ]
    assert months == [["202412", "202501"], ["202412", "202501"], []]

    refreshed_version = warehouse.current()
    assert refreshed_version.number == initial_version.number + 2
    for table in ("raw_trips", FACT_TABLE):
        assert (
            refreshed_version.read(table, ["202502"]).inputFiles()
            == initial_version.read(table, ["202502"]).inputFiles()
        )
    corrected_dir = add_parquet_files(
        tmp_path, raw_trips=CORRECTED_TRIPS + UNCHANGED_TRIPS, raw_stations=snapshot
    )
    for table in MODEL_TABLES:
        assert refreshed_version.is_current(table)
        assert_matches_spec(refreshed_version.read(table), table, corrected_dir)


def test_warehouse_refresh_rebuilds_stale_models(spark, warehouse, delivery):
    store_raw_tables(
        warehouse,
        make_df(spark, INITIAL_TRIPS, "raw_trips"),
        make_df(spark, [], "raw_stations"),
    )
    warehouse.store(
        FACT_TABLE,
        fact(spark, [make_trip("stale", source_file="stale.zip")]),
        "source_month",
    )
    refresh_warehouse(warehouse, delivery(1, 2, CORRECTED_TRIPS))
    assert_same_rows(
        warehouse.read(FACT_TABLE), fact(spark, CORRECTED_TRIPS + UNCHANGED_TRIPS)
    )


@pytest.mark.parametrize(
    "delivered",
    [
        pytest.param([], id="nothing"),
        pytest.param([make_trip(None)], id="no usable trip"),
        pytest.param(
            [
                *CORRECTED_TRIPS,
                make_trip("r1"),
                make_trip(None),
                make_trip("r4", **FEBRUARY | {"source_month": ""}),
            ]
            + [make_trip("r6", source_file=None, source_month="202503")] * 2,
            id="repeats, nulls and a moved file",
        ),
    ],
)
def test_refresh_metrics_match_full_table_diff(spark, warehouse, tmp_path, delivered):
    null_file_trips = [
        make_trip("r6", source_file=None, source_month=month)
        for month in ("202501", "202503")
    ]
    loaded_trips = [*INITIAL_TRIPS, make_trip("r1"), make_trip(None), *null_file_trips]
    reissues = [
        row | {"delivery_id": 1, "issued_at": datetime(2025, 6, 1)} for row in delivered
    ]
    data_dir = add_parquet_files(
        tmp_path, raw_trips=loaded_trips, raw_stations=[], trip_reissues=reissues
    )
    metrics = {
        row[0]: row[1:5]
        for row in collect_sorted_tuples(
            queries.warehouse_refresh(spark, data_dir, warehouse)
        )
    }

    initial_version = Version(spark, warehouse.root, 2)
    for table in ("raw_trips", *MODEL_TABLES):
        old, new = (
            Counter(collect_sorted_tuples(source.read(table)))
            for source in (initial_version, warehouse)
        )
        assert metrics[table] == (
            old.total(),
            new.total(),
            (old - new).total(),
            (new - old).total(),
        )


def test_fact_refresh_is_noop_for_new_file_without_valid_trips(
    spark, warehouse, delivery
):
    warehouse.store(FACT_TABLE, fact(spark, INITIAL_TRIPS), "source_month")
    initial_metadata = warehouse.current().tables[FACT_TABLE]
    assert (
        refresh_fact(
            warehouse, delivery(1, 1, [make_trip(None, source_file="new.zip")])
        )
        == []
    )
    assert (
        warehouse.current().tables[FACT_TABLE] == initial_metadata
        and not warehouse.unused_folders()
    )


def test_demand_refresh_applies_each_delivery_once(
    spark, warehouse, delivery, interrupted
):
    store_refreshable_demand(warehouse, fact(spark, INITIAL_TRIPS))
    refresh_demand(
        warehouse, delivery(2, 1, [make_trip("interim", start_station_id="Interim")])
    )
    interrupted(
        lambda: refresh_demand(warehouse, delivery(1, 2, CORRECTED_TRIPS)),
        after_publishing=True,
    )
    refresh_demand(warehouse, delivery(1, 2, CORRECTED_TRIPS))
    rebuilt_df = build_station_demand(fact(spark, CORRECTED_TRIPS + UNCHANGED_TRIPS))
    assert_same_rows(warehouse.read(MART_TABLE).select(*rebuilt_df.columns), rebuilt_df)


def test_merge_quarantines_conflicts_and_is_idempotent(
    spark, warehouse, delivery, interrupted
):
    initialize_ride_tables(
        warehouse, make_df(spark, [*INITIAL_TRIPS, make_trip("r3")], "raw_trips")
    )
    moved_trip = make_trip("r4")
    conflicting_trips = [make_trip("r2", end_lat="1"), make_trip("r2", end_lat="2")]
    reissues_df = delivery(1, 2, [*CORRECTED_TRIPS, moved_trip, *conflicting_trips])

    interrupted(lambda: merge_rides(warehouse, reissues_df))
    assert collect_sorted_tuples(warehouse.read(RIDES_TABLE), "ride_id") == [
        ("r1",),
        ("r2",),
        ("r4",),
    ]

    assert collect_sorted_tuples(merge_rides(warehouse, reissues_df)) == [
        ("r1", "updated"),
        ("r4", "updated"),
        ("r5", "inserted"),
    ]
    files = warehouse.read(RIDES_TABLE).inputFiles()
    assert merge_rides(warehouse, reissues_df).isEmpty()
    assert warehouse.read(RIDES_TABLE).inputFiles() == files
    assert_same_rows(
        warehouse.read(RIDES_TABLE),
        fact(spark, [*CORRECTED_TRIPS, moved_trip, INITIAL_TRIPS[1]]),
    )
    assert (
        collect_sorted_tuples(warehouse.read(CONFLICTS_TABLE), "ride_id", "delivery_id")
        == [("r2", 1)] * 2 + [("r3", None)] * 2
    )
