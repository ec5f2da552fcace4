"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import random

import pytest

from spokehouse.sources.tables import stream_table
from spokehouse.storage.warehouse import DEFAULT_ROOT_SETTING
from spokehouse.streaming import queries
from spokehouse.streaming.archives import LANDED_TRIPS
from spokehouse.streaming.sink import start_stream
from spokehouse.streaming.stations import DEFECTIVE_FEEDS
from spokehouse.streaming.trip_summaries import BUSY_SESSIONS, LATE_TRIPS, SUMMARIES
from spokehouse.streaming.trips import start_trip_stream
from tests.builders import add_parquet_files, archive, read_rows, make_trip
from tests.support import assert_matches_spec, get_spec_rows, collect_sorted_tuples


@pytest.fixture
def arrive_in_batches(tmp_path, interrupted, monkeypatch):
    """Randomly split rows into three files and ingest each in turn, interrupting the second and third runs."""
    monkeypatch.setattr("spokehouse.streaming.sink.BATCHES_PER_COMPACTION", 3)

    def ingest_batches(table: str, rows: list[dict], run_stream) -> str:
        rows = random.Random(0).sample(rows, len(rows))
        data_dir = add_parquet_files(tmp_path, **{table: rows[0::3]})
        run_stream(data_dir)
        add_parquet_files(tmp_path, **{table: rows[1::3]})
        interrupted(lambda: run_stream(data_dir), after_publishing=True)
        add_parquet_files(tmp_path, **{table: rows[2::3]})
        interrupted(lambda: run_stream(data_dir))
        return data_dir

    return ingest_batches


def test_trip_fact_and_summaries_match_spec(
    spark, odd_dir, warehouse, arrive_in_batches
):
    def run_stream(data_dir: str) -> None:
        start_trip_stream(
            stream_table(spark, data_dir, "raw_trips"), warehouse, SUMMARIES
        ).awaitTermination()

    data_dir = arrive_in_batches(
        "raw_trips", read_rows(odd_dir, "raw_trips"), run_stream
    )
    assert_matches_spec(
        queries.stream_trip_fact(spark, data_dir, warehouse), "fct_trips", odd_dir
    )
    assert_matches_spec(
        queries.stream_station_demand(spark, data_dir, warehouse),
        "mart_station_demand",
        odd_dir,
    )
    assert_matches_spec(
        queries.stream_hourly_demand(spark, data_dir, warehouse),
        "hourly_demand",
        odd_dir,
    )
    assert_matches_spec(
        queries.stream_station_busy_spells(spark, data_dir, warehouse),
        "busy_spells",
        odd_dir,
    )
    expected_late_count = sum(
        row["late_trip_count"] for row in get_spec_rows("hourly_demand", odd_dir)
    )
    assert warehouse.read(LATE_TRIPS).count() == expected_late_count > 0


def test_late_departure_merges_sessions_across_weeks_without_rewriting_others(
    spark, tmp_path, warehouse
):
    start_times = [
        "2024-12-01 10:00",
        "2025-02-02 23:50",
        "2025-02-03 00:20",
        "2025-02-12 09:00",
        "2025-04-02 09:00",
    ]
    data_dir = add_parquet_files(
        tmp_path, raw_trips=[make_trip(time, started_at=time) for time in start_times]
    )
    queries.stream_trip_fact(spark, data_dir, warehouse)
    assert queries.stream_station_busy_spells(spark, data_dir, warehouse).count() == 5
    original_files = set(warehouse.read(BUSY_SESSIONS).inputFiles())

    add_parquet_files(
        tmp_path,
        raw_trips=[
            make_trip("late", started_at=time)
            for time in ("2025-02-03 00:05", "2024-12-01 09:00")
        ],
    )
    assert collect_sorted_tuples(
        queries.stream_station_busy_spells(spark, data_dir, warehouse), "trip_count"
    ) == [(1,)] * 4 + [(3,)]
    assert len(original_files & set(warehouse.read(BUSY_SESSIONS).inputFiles())) == 3


def test_stream_counts_trips_exactly_once_after_checkpoint_loss(
    spark, tmp_path, warehouse, monkeypatch
):
    queries.stream_station_demand(
        spark, add_parquet_files(tmp_path, raw_trips=[make_trip("r1")]), warehouse
    )
    monkeypatch.setattr("spokehouse.streaming.sink.PROGRESS_FOLDER", "_started_over")
    demand_df = queries.stream_station_demand(
        spark, add_parquet_files(tmp_path, raw_trips=[make_trip("r2")]), warehouse
    )
    assert collect_sorted_tuples(demand_df, "trip_count") == [(2,)]


def test_stream_resumes_in_persistent_default_warehouse(spark, tmp_path, configure):
    configure({DEFAULT_ROOT_SETTING: str(tmp_path / "kept")})
    first_df = queries.stream_trip_fact(
        spark, add_parquet_files(tmp_path, raw_trips=[make_trip("r1")])
    )
    second_df = queries.stream_trip_fact(
        spark, add_parquet_files(tmp_path, raw_trips=[make_trip("r1"), make_trip("r2")])
    )
    assert collect_sorted_tuples(second_df, "ride_id") == [("r1",), ("r2",)]
    assert set(first_df.inputFiles()) < set(second_df.inputFiles()) and all(
        "/kept/" in file for file in second_df.inputFiles()
    )


def test_replayed_batch_is_skipped(spark, tmp_path, warehouse, interrupted):
    def copy_rows() -> None:
        source_df = stream_table(spark, str(tmp_path), "raw_trips")
        start_stream(
            "copy",
            source_df,
            warehouse,
            lambda update, batch_df: update.append("copy", batch_df),
        ).awaitTermination()

    add_parquet_files(tmp_path, raw_trips=[make_trip()])
    interrupted(copy_rows, after_publishing=True)
    copy_rows()
    assert warehouse.read("copy").count() == 1


def test_single_file_can_be_streamed(spark, small_dir):
    assert_matches_spec(
        queries.stream_trip_fact(spark, small_dir), "fct_trips", small_dir
    )


def test_station_matching_output_matches_spec(
    spark, odd_dir, tmp_path, warehouse, arrive_in_batches
):
    def run_stream(data_dir: str):
        return queries.stream_station_matching(spark, data_dir, warehouse)

    add_parquet_files(tmp_path, raw_stations=read_rows(odd_dir, "raw_stations"))
    data_dir = arrive_in_batches(
        "raw_trips", read_rows(odd_dir, "raw_trips"), run_stream
    )
    assert_matches_spec(run_stream(data_dir), "station_matches", odd_dir)


def test_station_catalog_matches_spec(spark, odd_dir, warehouse, arrive_in_batches):
    def run_stream(data_dir: str):
        return queries.stream_station_catalog(spark, data_dir, warehouse)

    data_dir = arrive_in_batches(
        "station_feeds", read_rows(odd_dir, "station_feeds"), run_stream
    )
    assert_matches_spec(run_stream(data_dir), "station_catalog", odd_dir)
    feed_statuses = [
        (row["feed_id"], row["status"])
        for row in get_spec_rows("validate_station_feeds", odd_dir)
    ]
    expected_defects = sorted(item for item in feed_statuses if item[1] != "ok")
    assert (
        collect_sorted_tuples(warehouse.read(DEFECTIVE_FEEDS), "feed_id", "status")
        == expected_defects
    )


def test_each_archive_is_ingested_exactly_once(spark, warehouse, arrive_in_batches):
    def run_stream(data_dir: str):
        return queries.stream_archive_landing(spark, data_dir, warehouse)

    duplicate_trips = [make_trip("r1"), make_trip("r1")]
    distinct_archives = [
        archive(0, duplicate_trips),
        archive(0, duplicate_trips) | {"source_file": "copy.zip"},
        archive(0, [make_trip("r2")]),
    ]
    distinct_archives += [archive(0, [], "202502"), archive(0, b"made-up damage")]
    downloads = [
        row | {"archive_id": archive_id}
        for archive_id, row in enumerate(distinct_archives * 4)
    ]
    data_dir = arrive_in_batches("trip_archives", downloads, run_stream)
    assert collect_sorted_tuples(run_stream(data_dir)) == [
        ("202501", "corrupt", 1, 0),
        ("202501", "ok", 3, 5),
        ("202502", "ok", 1, 0),
    ]
    assert collect_sorted_tuples(warehouse.read(LANDED_TRIPS), "ride_id") == [
        ("r1",)
    ] * 4 + [("r2",)]
