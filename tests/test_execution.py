"""Test the query plan properties required to scale to large datasets."""

import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokehouse.cli import discover_queries
from spokehouse.incremental.ride_merge import (
    RIDES_TABLE,
    merge_rides,
    initialize_ride_tables,
)
from spokehouse.models import inputs
from spokehouse.models.calendar import build_calendar
from spokehouse.models.marts import build_bike_mix
from spokehouse.models.star_schema import MODEL_TABLES
from spokehouse.quality.checks import Reconciliation
from spokehouse.quality.gate import list_violations
from spokehouse.quality.suite import CHECKS
from spokehouse.sources.months import filter_by_months
from tests.builders import add_parquet_files, make_df, make_trip
from tests.support import assert_matches_spec, collect_sorted_tuples

# The JVM does not JIT-compile methods whose bytecode exceeds this size, so they run several times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_fact_table_uses_one_scan_and_one_shuffle(spark, small_dir, explain):
    operators = get_plan_operators(explain(inputs.trips(spark, small_dir)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not any("Join" in operator or "Python" in operator for operator in operators)


def test_fact_table_filters_do_not_duplicate_parsing(spark, small_dir, explain):
    trips_df = inputs.trips(spark, small_dir)
    filtered_plan = explain(
        filter_by_months(
            trips_df.where("duration_is_valid and abs(start_latitude) <= 90"),
            "202501,202502",
        )
    )
    assert filtered_plan.count("try_cast") == explain(trips_df).count("try_cast")
    assert "PushedFilters: [In(source_month, [202501,202502])]" in filtered_plan


@pytest.mark.parametrize(
    "name", ["report_bike_mix", "raw_column_profile", "stg_stations"]
)
def test_generated_methods_stay_within_jit_size_limit(
    spark, small_dir, configure, explain, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain(discover_queries()[name](spark, small_dir), "codegen"),
    )
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    ("name", "reads"),
    [("report_station_demand", 1), ("route_demand", 1), ("check_unique", 2)],
)
def test_branches_reuse_deduplication_exchange(spark, small_dir, explain, name, reads):
    result_df = discover_queries()[name](spark, small_dir)
    result_df.collect()
    lines = explain(result_df, "simple").partition("== Initial Plan ==")[0].splitlines()
    full_row_lines = [
        line for line in lines if "ride_id" in line and "end_latitude" in line
    ]
    assert sum("- Exchange" in line for line in full_row_lines) == 1
    assert sum("- ReusedExchange" in line for line in full_row_lines) == reads - 1


def test_calendar_reads_only_timestamp_columns(spark, small_dir, explain):
    plan = explain(build_calendar(inputs.load_staged_trips(spark, small_dir)))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<started_at:string,ended_at:string>"
    ]


def test_fact_table_scan_prunes_partitions_and_columns(ten_trips, explain):
    plan = explain(build_bike_mix(filter_by_months(ten_trips["fct_trips"], "202501")))
    assert re.search(r"PartitionFilters: \[.*source_month.*202501", plan)
    assert (
        "ReadSchema: struct<rideable_type:string,member_casual:string,valid_duration_seconds:bigint>"
        in plan
    )


def test_checks_scan_each_stored_model_once(ten_trips, configure, explain):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    checks = [check for check in CHECKS if not isinstance(check, Reconciliation)]
    scanned_tables = re.findall(
        r"^Location: .*?/(\w+)/write_id=",
        explain(list_violations(ten_trips, checks)),
        re.MULTILINE,
    )
    assert sorted(scanned_tables) == sorted(MODEL_TABLES)


def test_top_stations_apply_limit_before_shuffle_without_broadcast(
    spark, small_dir, explain, as_on_a_cluster
):
    operators = get_plan_operators(
        explain(discover_queries()["report_station_demand"](spark, small_dir))
    )
    assert operators.count("WindowGroupLimit") == 2
    assert not any(
        "Broadcast" in operator or "Cartesian" in operator for operator in operators
    )


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


def measure_max_exchange_rows(df, explain) -> int:
    """Execute ``df`` and return the largest row count of any shuffle or broadcast stage."""
    df.collect()
    row_counts = re.findall(
        r"(?:Shuffle|Broadcast)QueryStage .*rowCount=([\d.E+]+)", explain(df)
    )
    return int(max(map(float, row_counts), default=0))


def test_build_and_checks_shuffle_full_trip_rows_once(
    spark, small_dir, warehouse, written_frames, explain
):
    discover_queries()["quality_gate"](spark, small_dir, warehouse)
    shuffles = [
        columns
        for df in written_frames
        for columns in get_shuffled_columns(explain(df))
    ]
    assert sum("end_longitude" in columns for columns in shuffles) == 1


def test_refresh_counts_do_not_shuffle_full_trip_rows(spark, tmp_path, explain):
    reissues = [make_trip("r2", delivery_id=1, issued_at=datetime(2025, 6, 1))]
    data_dir = add_parquet_files(
        tmp_path, raw_trips=[make_trip()], raw_stations=[], trip_reissues=reissues
    )
    shuffles = get_shuffled_columns(
        explain(discover_queries()["warehouse_refresh"](spark, data_dir))
    )
    assert shuffles and not any("ride_id" in columns for columns in shuffles)


def test_refresh_reads_unchanged_rows_only_for_summary(
    spark, tmp_path, warehouse, written_frames
):
    reissues = [make_trip("r2", delivery_id=1, issued_at=datetime(2025, 6, 1))]
    existing_trips = [make_trip(), make_trip("kept", source_file="sibling.zip")]
    data_dir = add_parquet_files(
        tmp_path, raw_trips=existing_trips, raw_stations=[], trip_reissues=reissues
    )
    result_df = discover_queries()["warehouse_refresh"](spark, data_dir, warehouse)
    scanned_files = [
        Path(file).name
        for df in (*written_frames, result_df)
        for file in df.inputFiles()
    ]
    for table in ("raw_trips", "fct_trips"):
        [(file,)] = collect_sorted_tuples(
            warehouse.read(table).where("ride_id = 'kept'").select(F.input_file_name())
        )
        assert scanned_files.count(Path(file).name) == 1


def test_build_diff_does_not_shuffle_full_trip_rows(spark, tmp_path, explain):
    data_dir = add_parquet_files(tmp_path, raw_trips=[make_trip()], raw_stations=[])
    shuffles = get_shuffled_columns(
        explain(discover_queries()["model_build_diff"](spark, data_dir))
    )
    assert shuffles and not any("ride_id" in columns for columns in shuffles)


def test_each_fact_table_is_read_once_for_marts_and_once_for_diff(
    spark, tmp_path, written_frames
):
    discover_queries()["model_build_diff"](
        spark, add_parquet_files(tmp_path, raw_trips=[make_trip()], raw_stations=[])
    )
    read_counts = Counter(
        file
        for df in written_frames
        for file in df.inputFiles()
        if "/fct_trips/" in file
    )
    assert list(read_counts.values()) == [2, 2, 2]


def test_small_upsert_does_not_shuffle_existing_rides(
    spark, typical_dir, warehouse, written_frames, configure, explain
):
    initialize_ride_tables(warehouse, inputs.raw_tables(spark, typical_dir)[0])
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    merge_rides(
        warehouse,
        make_df(
            spark,
            [make_trip(delivery_id=1, issued_at=datetime(2025, 6, 1))],
            "trip_reissues",
        ),
    )
    lines = [
        line for df in written_frames for line in explain(df, "simple").splitlines()
    ]
    operators = [line for line in lines if re.search("Exchange|Join|FileScan", line)]
    scan_parents = [
        parent
        for parent, operator in zip(operators, operators[1:])
        if "/rides/" in operator
    ]
    assert len(scan_parents) == 2 and all(
        "BroadcastHashJoin" in parent for parent in scan_parents
    )


def test_large_upsert_shuffles_few_unaffected_rides(
    spark, warehouse, as_on_a_cluster, written_frames, explain
):
    initialize_ride_tables(
        warehouse,
        make_df(spark, [make_trip(f"r{i}") for i in range(30_000)], "raw_trips"),
    )
    delivery_metadata = {"delivery_id": 1, "issued_at": datetime(2025, 6, 1)}
    incoming_trips = [
        make_trip(f"r{i}", member_casual="casual", **delivery_metadata)
        for i in range(25_000, 31_000)
    ]
    written_frames.clear()
    actions_df = merge_rides(warehouse, make_df(spark, incoming_trips, "trip_reissues"))
    assert (
        6_000
        <= max(measure_max_exchange_rows(df, explain) for df in written_frames)
        < 8_000
    )
    assert collect_sorted_tuples(actions_df.groupBy("merge_action").count()) == [
        ("inserted", 1_000),
        ("updated", 5_000),
    ]
    assert collect_sorted_tuples(
        warehouse.read(RIDES_TABLE).groupBy("member_casual").count()
    ) == [("casual", 6_000), ("member", 25_000)]


def test_large_upsert_scans_all_rides_at_most_once_per_step(
    spark, tmp_path, warehouse, as_on_a_cluster, written_frames, configure, explain
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    existing_trips = [make_trip(f"r{i % 9_000}") for i in range(15_000)]
    existing_trips += [
        make_trip(None),
        make_trip(None),
        make_trip(" "),
        make_trip(" r1 ", end_lat=None),
        make_trip("moved", source_month=""),
    ]
    unchanged_trips = [
        make_trip(f"s{i}", source_month="202412", end_lat="NaN", member_casual=None)
        for i in range(200)
    ]
    incoming_trips = [
        make_trip(f"r{i}", member_casual=None) for i in range(5_000, 11_000)
    ]
    incoming_trips += [
        *unchanged_trips[:100],
        make_trip(None),
        make_trip("r1"),
        make_trip("r5000"),
        make_trip("moved"),
        make_trip("moved"),
    ]
    reissues = [
        row | {"delivery_id": 1, "issued_at": datetime(2025, 6, 1)}
        for row in incoming_trips
    ]
    data_dir = add_parquet_files(
        tmp_path, raw_trips=existing_trips + unchanged_trips, trip_reissues=reissues
    )

    result_df = discover_queries()["trip_upsert"](spark, data_dir, warehouse)
    scans = [
        scan
        for df in (*written_frames, result_df)
        for scan in re.findall("FileScan .*", explain(df, "simple"))
    ]
    initial_write_dir, copy_write_dir, *_ = (
        folder.partition("/")[0]
        for folder in warehouse.current().tables[RIDES_TABLE].folders
    )
    assert [
        sum(name in scan for scan in scans)
        for name in ("raw_trips.parquet", initial_write_dir, copy_write_dir)
    ] == [3, 3, 1]
    assert_matches_spec(result_df, "trip_upsert", data_dir)


def test_upsert_without_deliveries_leaves_every_ride_unchanged(spark, tmp_path):
    result_df = discover_queries()["trip_upsert"](
        spark, add_parquet_files(tmp_path, raw_trips=[make_trip()], trip_reissues=[])
    )
    assert collect_sorted_tuples(result_df, "ride_id", "merge_action") == [
        ("r1", "unchanged")
    ]


def test_quarantine_does_not_fan_out_rides_with_few_duplicates(
    spark, tmp_path, written_frames, explain
):
    trips = [make_trip(f"r{i}") for i in range(500)] * 2
    quarantined_df = discover_queries()["quarantine_trips"](
        spark, add_parquet_files(tmp_path, raw_trips=trips)
    )
    assert (
        collect_sorted_tuples(quarantined_df, "reason", "rows_dropped")
        == [("duplicate", 1)] * 500
    )
    assert (
        500
        <= max(measure_max_exchange_rows(df, explain) for df in written_frames)
        <= len(trips)
    )


def test_cube_does_not_shuffle_a_row_per_cell_and_station(spark, tmp_path, explain):
    trips = [make_trip(f"r{i}", start_station_id=f"s{i}") for i in range(40_000)]
    trips += [
        make_trip("dockless", start_station_id=None),
        make_trip("again", start_station_id="s1", member_casual=None),
    ]
    cube_df = discover_queries()["demand_cube"](
        spark, add_parquet_files(tmp_path, raw_trips=trips)
    )
    assert 40_000 <= measure_max_exchange_rows(cube_df, explain) <= len(trips)
    counts = sorted(
        (row.trip_count, row.start_station_count) for row in cube_df.collect()
    )
    assert counts == [(1, 1)] * 8 + [(40_001, 40_000)] * 8 + [(40_002, 40_000)] * 8


@pytest.mark.parametrize(
    "name", ["quarantine_trips", "incremental_fact_refresh", "trip_station_as_of"]
)
def test_known_hot_keys_are_distributed_without_aqe_skew_join(
    spark, tmp_path, configure, as_on_a_cluster, written_frames, name
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    timestamps = [
        str(datetime(2025, 1, 1) + timedelta(minutes=minute)) for minute in range(3_000)
    ]
    trips = [
        make_trip(f"d{ts}", started_at=ts, start_station_id=None) for ts in timestamps
    ]
    trips += [
        make_trip(ts, started_at=ts, start_station_id=ts[-5:], source_file=ts[-5:])
        for ts in timestamps
    ]
    trips += [make_trip()] * 3_000
    reissues = [
        make_trip(source_file="00:00", delivery_id=1, issued_at=datetime(2025, 6, 1))
    ]
    data_dir = add_parquet_files(
        tmp_path,
        raw_trips=trips,
        raw_stations=[],
        station_feeds=[],
        trip_reissues=reissues,
    )
    discover_queries()[name](spark, data_dir)
    partition_count_dfs = [
        df.groupBy(F.spark_partition_id()).count() for df in written_frames
    ]
    partition_sizes = [
        count for counts_df in partition_count_dfs for _, count in counts_df.collect()
    ]
    assert (
        sum(partition_sizes) > len(trips) / 2 and max(partition_sizes) < len(trips) / 5
    )
