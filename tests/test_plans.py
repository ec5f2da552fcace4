"""End-to-end tests for the warehouse jobs. The malformed inputs are synthetic."""

import csv
import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from spokehouse import cli
from spokehouse.models import inputs
from spokehouse.models.queries import report_station_demand
from spokehouse.models.star_schema import MODEL_TABLES, StoredModels, register_models
from spokehouse.plans import drills, queries
from spokehouse.plans.load import LoadError, load_raw_tables
from spokehouse.storage.warehouse import Warehouse
from tests import brute_force
from tests.builders import (
    add_parquet_files,
    archive,
    make_csv_text,
    make_feed,
    make_df,
    read_rows,
    station,
    make_trip,
    make_zip,
)
from tests.support import get_spec_rows, collect_sorted_tuples

STATIONS = [
    {"station_id": "g1", "name": "Alpha St"},
    {"station_id": "g2", "name": "Beta Ave"},
]


def build_monthly_archive(
    archive_id: int, month: str, trip_count: int, **overrides
) -> dict:
    return archive(
        archive_id,
        [make_trip(f"{month}-{index}", **overrides) for index in range(trip_count)],
        month,
    )


@pytest.fixture
def deliveries_dir(tmp_path) -> str:
    """Write inputs where December fails a quality check, April is corrupt and only the older station feed is invalid."""
    archives = [
        build_monthly_archive(month, f"20250{month}", 10 ** (month - 1))
        for month in (1, 2, 3, 4)
    ]
    archives += [
        build_monthly_archive(5, "202412", 2, rideable_type="scooter"),
        archive(6, b"cut off", "202504"),
    ]
    return add_parquet_files(
        tmp_path / "data",
        trip_archives=archives,
        station_feeds=[make_feed(2, "{", 1), make_feed(1, STATIONS, 2)],
    )


def test_warehouse_run_matches_sql_spec_on_unpacked_inputs(spark, small_dir, tmp_path):
    archives = [
        row
        for row in read_rows(small_dir, "trip_archives")
        if "202501" <= row["source_month"] <= "202503"
    ]
    feeds = sorted(
        read_rows(small_dir, "station_feeds"),
        key=lambda row: (row["fetched_at"], row["feed_id"]),
    )
    latest_feeds = {row["system_id"]: row for row in feeds}
    unpacked_dir = add_parquet_files(
        tmp_path,
        raw_trips=sum(map(brute_force.archive_records, archives), []),
        raw_stations=sum(map(brute_force.feed_stations, latest_feeds.values()), []),
    )
    reports = [
        ("01_station_demand", "{station_key}", "unknown_trip_share"),
        ("02_usage_patterns", "{day_of_week}|{start_hour}", None),
        ("03_bike_mix", "{rideable_type}", "trip_share_within_segment"),
    ]
    measures = (
        "member_casual",
        "trip_count",
        "valid_duration_trip_count",
        "avg_valid_duration_seconds",
    )
    expected = [
        (
            report,
            row_number,
            key_template.format(**row),
            *map(row.get, (*measures, share_column)),
        )
        for report, key_template, share_column in reports
        for row_number, row in enumerate(
            get_spec_rows(f"report_{report[3:]}", unpacked_dir), start=1
        )
    ]
    assert (
        expected
        and collect_sorted_tuples(queries.warehouse_run(spark, small_dir)) == expected
    )


def test_load_keeps_duplicate_archives_and_reports_zero_stations(spark, tmp_path):
    archives = [
        build_monthly_archive(1, "202501", 2),
        build_monthly_archive(2, "202501", 2),
        build_monthly_archive(3, "202502", 0),
    ]
    data_dir = add_parquet_files(
        tmp_path, trip_archives=archives, station_feeds=[make_feed(1, [])]
    )
    assert collect_sorted_tuples(
        queries.raw_load(spark, data_dir, "202501,202502")
    ) == [("stations", None, 0), ("trips", "202501", 4)]


def test_failed_load_reports_each_error(spark, warehouse):
    archives = [
        archive(7, make_zip({"t.csv": "ride_id"})),
        archive(8, b"", "202502"),
        archive(9, b"", "202502"),
    ]
    feeds = make_df(spark, [make_feed(4, "[]")], "station_feeds")
    with pytest.raises(LoadError) as exc_info:
        load_raw_tables(warehouse, make_df(spark, archives, "trip_archives"), feeds)
    errors = str(exc_info.value).split("; ")
    assert errors[:2] == [
        "no archive for month 202503",
        "station document 4 (s1-1.json): root_not_object",
    ]
    assert errors[2].startswith(
        "archive 7 (202501.zip): missing_columns rideable_type,started_at,"
    )
    assert errors[3:] == ["archive 8 (202502.zip): corrupt (and 1 more)"]
    assert not warehouse.current().tables


def test_failed_load_produces_no_rows_or_reports(spark, deliveries_dir, tmp_path):
    assert queries.raw_load(spark, deliveries_dir, "202504").isEmpty()
    assert queries.warehouse_run(
        spark, deliveries_dir, "202504", str(tmp_path / "reports")
    ).isEmpty()
    assert not (tmp_path / "reports").exists()


def test_reloads_overwrite_atomically(spark, deliveries_dir):
    assert collect_sorted_tuples(drills.raw_reload(spark, deliveries_dir)) == [
        (1, True, "202501,202502", 11, 2),
        (2, True, "202501,202502", 11, 2),
        (3, True, "202501,202503", 101, 2),
        (4, False, "202501,202503", 101, 2),
        (5, False, "202501,202503", 101, 2),
        (6, False, "202501,202503", 101, 2),
        (7, True, "202502", 10, 2),
    ]


def test_interrupted_load_writes_one_table_and_publishes_none(
    spark, deliveries_dir, warehouse
):
    with pytest.raises(InterruptedError):
        queries.raw_load(
            spark,
            deliveries_dir,
            warehouse=drills._FailAfterFirstWrite(spark, warehouse.root),
        )
    assert len(warehouse.unused_folders()) == 1 and not warehouse.current().tables


def test_stale_models_block_export_until_rebuilt(spark, deliveries_dir):
    assert collect_sorted_tuples(
        drills.stored_warehouse_export(spark, deliveries_dir)
    ) == [
        (1, 0, True, 111, 111, 3, 111),
        (2, 1, False, 10, 111, 3, 111),
        (3, 0, True, 10, 10, 3, 10),
    ]


def test_warehouse_queries_reflect_refresh_and_reload(
    spark, deliveries_dir, tmp_path, warehouse
):
    def get_demand_ranking() -> list[tuple]:
        return collect_sorted_tuples(
            report_station_demand(spark, warehouse.root),
            "demand_rank",
            "station_name",
            "trip_count",
        )

    def run_cli(command: str) -> int:
        return cli.main(f"{command} --warehouse {warehouse.root}".split())

    queries.warehouse_run(spark, deliveries_dir, "202501", warehouse=warehouse)
    new_file = {
        "source_month": "202505",
        "source_file": "new.zip",
        "delivery_id": 1,
        "issued_at": datetime(2025, 6, 1),
    }
    reissues = [
        make_trip(
            ride_id, start_station_id="N", start_station_name="New Quay", **new_file
        )
        for ride_id in ("n1", "n2")
    ]
    assert (
        run_cli(f"refresh --data {add_parquet_files(tmp_path, trip_reissues=reissues)}")
        == 0
    )
    assert get_demand_ranking() == [(1, "New Quay", 2), (2, "Alpha St", 1)]
    assert all(
        "/fct_trips/" in file
        for file in inputs.trips(spark, warehouse.root).inputFiles()
    )
    assert run_cli(f"export --reports {tmp_path / 'reports'}") == 0
    assert "New Quay" in (tmp_path / "reports" / "01_station_demand.csv").read_text()

    queries.raw_load(spark, deliveries_dir, "202502", warehouse)
    assert get_demand_ranking() == [(1, "Alpha St", 10)]
    run_cli(
        f"offenders --checks reconciliation grain valid_duration --output {tmp_path / 'offenders'}"
    )
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "offenders")), "check_name"
        )
    ) == {("reconciliation",)}


def test_backfill_loads_one_valid_archive_per_file_and_reconciles_row_counts(
    spark, tmp_path, warehouse
):
    january_trips = [
        make_trip("r1"),
        make_trip("r1"),
        make_trip(None),
        make_trip("r2"),
        make_trip("r3", member_casual="Member"),
    ]
    january_trips += [
        make_trip("r4", rideable_type=None),
        make_trip("r5", rideable_type="scooter"),
    ]
    ragged_zip = make_zip({"t.csv": make_csv_text([make_trip("half")]) + "x\n"})
    archives = [
        archive(1, [make_trip("old")]),
        archive(2, january_trips),
        archive(3, ragged_zip),
    ]
    archives += [
        archive(4, january_trips) | {"source_file": "copy.zip"},
        archive(5, [make_trip("r5"), make_trip("r6")], "202502"),
    ]
    archives += [archive(6, b"", "202503"), archive(7, ragged_zip, "202503")]
    archives += [archive(8, [], "202503") | {"system_id": "s2"}]
    data_dir = add_parquet_files(tmp_path, trip_archives=archives)
    for _ in range(2):
        assert collect_sorted_tuples(
            queries.trip_history_backfill(spark, data_dir, warehouse)
        ) == [
            ("202501", 1, 0, 7, 2, 1, 2, 2),
            ("202502", 1, 0, 2, 0, 1, 0, 1),
            ("202503", 1, 1, 0, 0, 0, 0, 0),
        ]
    assert collect_sorted_tuples(warehouse.read("fct_trips"), "ride_id") == [
        ("r1",),
        ("r2",),
        ("r6",),
    ]
    reasons = [
        ("r3", "unaccepted"),
        ("r4", "unaccepted"),
        ("r5", "conflicting"),
        ("r5", "conflicting"),
    ]
    assert (
        collect_sorted_tuples(warehouse.read("set_aside_trips"), "ride_id", "reason")
        == reasons
    )
    assert collect_sorted_tuples(
        warehouse.read("loaded_files"), "archive_id", "loaded_archive_id"
    ) == [(2, 2), (4, 2), (5, 5), (8, 8)]
    assert collect_sorted_tuples(
        warehouse.read("lost_files"), "archive_id", "status"
    ) == [(6, "corrupt"), (7, "ragged")]


def test_catalog_describes_every_column_and_persists_across_sessions(
    spark, tmp_path, warehouse
):
    data_dir = add_parquet_files(
        tmp_path,
        raw_trips=[make_trip(), make_trip(None)],
        raw_stations=[station("g1", "Alpha St")],
    )
    catalog = {
        row[:2]: row
        for row in queries.model_catalog(spark, data_dir, warehouse).collect()
    }
    descriptions = {
        (row.model, row.column_description)
        for row in catalog.values()
        if row.column_description
    }
    assert len(catalog) == len(descriptions) == 87
    assert (
        len(
            {row.model_description for row in catalog.values() if row.model_description}
        )
        == 8
    )
    metadata = {
        key: (row.column_number, row.data_type, row.checks, row.null_count)
        for key, row in catalog.items()
    }
    assert metadata["stg_trips", "ride_id"] == (1, "string", "", 1)
    assert metadata["fct_trips", "start_date_key"] == (
        6,
        "int",
        "not_null,relationships",
        0,
    )
    new_session = spark.newSession()
    register_models(StoredModels(Warehouse(new_session, warehouse.root)))
    for model in ("stg_trips", "mart_bike_mix"):
        for column, _, comment in new_session.sql(f"describe {model}").collect():
            assert comment == catalog[model, column].column_description


def test_failed_checks_keep_new_tables_and_old_reports(spark, deliveries_dir):
    assert collect_sorted_tuples(drills.warehouse_rerun(spark, deliveries_dir)) == [
        (1, "exported", 0, 11, 11),
        (2, "checks_failed", 1, 3, 11),
        (4, "exported", 0, 100, 100),
    ]


def test_rerun_is_idempotent_and_switching_months_produces_diff(spark, tmp_path):
    trips = [
        make_trip("r1"),
        make_trip("r2", source_month="202412", member_casual="casual"),
        make_trip("r3", source_month="202412"),
    ]
    data_dir = add_parquet_files(
        tmp_path,
        raw_trips=trips,
        raw_stations=[station("g1", "Alpha St", lat="NaN")] * 2,
    )
    diff = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(drills.model_build_diff(spark, data_dir))
    }
    assert [diff[model, "rerun"] for model in MODEL_TABLES] == [
        (row_count, 0, 0, True) for row_count in (3, 1, 4, 2, 2, 2)
    ]
    core = [(1, 2, 0, False), (1, 0, 0, True), (4, 0, 0, True)]
    marts = [(0, 2, 1, False)] * 3
    assert [diff[model, "switch"] for model in MODEL_TABLES] == core + marts


def test_export_overwrites_existing_files(spark, tmp_path):
    data_dir = add_parquet_files(tmp_path, raw_trips=[], raw_stations=[])
    reports_dir = tmp_path / "reports"
    empty_export = queries.export_reports(spark, data_dir, str(reports_dir))
    add_parquet_files(tmp_path, raw_trips=[make_trip()])
    populated_export = queries.export_reports(
        spark, data_dir, str(reports_dir), {"rides": "select ride_id from fct_trips"}
    )
    count_columns = "record_count", "trip_count", "first_trip_count"
    assert (
        collect_sorted_tuples(empty_export, *count_columns),
        collect_sorted_tuples(populated_export, *count_columns),
    ) == ([(0, 0, None)] * 3, [(1, 1, 1)] * 3)
    assert (reports_dir / "rides.csv").read_text() == "ride_id\nr1\n"


def test_cli_runs_from_downloaded_files(spark, tmp_path):
    downloads_dir, sql_dir, reports_dir, warehouse_dir = (
        tmp_path / name for name in ("downloads", "sql", "reports", "warehouse")
    )
    downloads_dir.mkdir()
    (downloads_dir / "202501-trips.zip").write_bytes(
        build_monthly_archive(1, "202501", 3)["content"]
    )
    (downloads_dir / "202502-trips.zip").write_bytes(b"not selected")
    (downloads_dir / "stations.json").write_text(
        json.dumps({"data": {"stations": STATIONS}}, indent=2)
    )
    sql_dir.mkdir()
    (sql_dir / "04_matches.sql").write_text(
        "select gbfs_station_id, station_key from dim_station order by 2 desc;\n"
    )

    run_args = f"run --downloads {downloads_dir} --warehouse {warehouse_dir} --reports {reports_dir} --sql {sql_dir} --months".split()
    assert cli.main([*run_args, "202501"]) == 0
    assert cli.main([*run_args, "202502"]) == 1
    assert len(list(reports_dir.glob("*.csv"))) == 4
    matches = list(
        csv.reader((reports_dir / "04_matches.csv").read_text().splitlines())
    )
    assert matches[1:] == [
        ["", "unknown"],
        ["g2", "historical:B"],
        ["g1", "historical:A"],
    ]

    statement = "select source_file, count(*) as n from stg_trips group by 1"
    cli.main(
        [
            "sql",
            statement,
            "--warehouse",
            str(warehouse_dir),
            "--output",
            str(tmp_path / "counted"),
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "counted"))) == [
        ("202501-trips.zip", 3)
    ]

    cli.main(
        f"query frequent_routes --data {warehouse_dir} --output {tmp_path / 'routes'}".split()
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "routes"))) == [
        ("historical:A", "historical:B", 3, 3)
    ]
    assert all(
        "/fct_trips/" in file
        for file in inputs.trips(spark, str(warehouse_dir)).inputFiles()
    )


def test_every_query_is_listed_and_documented(capsys):
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(
        cli.discover_queries()
    )
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.discover_queries()
    )
