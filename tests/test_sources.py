"""Tests for month selection, trip archives and station feeds. The malformed inputs are synthetic."""

import json
import zipfile

import pytest

from spokehouse.models.queries import stg_stations
from spokehouse.schemas import TRIP_FIELDS
from spokehouse.sources import archives, queries, trip_file
from spokehouse.sources.feeds import (
    describe_objects,
    inspect_feeds,
    newest_feeds,
    explode_station_objects,
)
from spokehouse.sources.months import (
    DEFAULT_SELECTION,
    InvalidSelection,
    parse_month_selection,
)
from tests import brute_force
from tests.builders import (
    add_parquet_files,
    archive,
    make_arrow_table,
    make_csv_text,
    make_feed,
    make_df,
    read_rows,
    make_trip,
    make_zip,
)
from tests.support import assert_same_rows, get_spec_rows, collect_sorted_tuples

SINGLE_TRIP_CSV = make_csv_text([make_trip()])


def test_months_are_trimmed_sorted_and_deduplicated():
    assert parse_month_selection(" 202503,202412 ,202503") == ["202412", "202503"]
    assert parse_month_selection(DEFAULT_SELECTION) == ["202501", "202502", "202503"]


@pytest.mark.parametrize(
    "selection",
    ["", "202501,", "202500", "202501,202513", "20251", "2025-01", "２０２５01"],
)
def test_invalid_selection_is_rejected(selection):
    with pytest.raises(InvalidSelection):
        parse_month_selection(selection)


def test_audit_lists_months_in_order_and_then_stations(spark, small_dir):
    audit = queries.selected_month_audit(spark, small_dir, "202504,209901,202411")
    assert [row[:2] for row in audit.collect()] == [
        ("trips", "202411"),
        ("trips", "202504"),
        ("stations", None),
    ]


def test_inspect_archives_reports_first_error_per_archive(spark):
    def make_corrupt_zip(content: bytes) -> bytes:
        return make_zip({"t.csv": content}, zipfile.ZIP_STORED).replace(
            b"Alpha", b"Alpho"
        )

    padding = SINGLE_TRIP_CSV.encode() * 9_000
    cases = [
        (
            make_zip(
                {
                    "a/T.CSV": SINGLE_TRIP_CSV,
                    "__MACOSX/a/x.csv": "",
                    "a/._T.CSV": "",
                    "notes.txt": "",
                }
            ),
            "ok",
            None,
            1,
        ),
        (make_zip({"t.csv": "\ufeff\n" + make_csv_text([]) + "\r\n\n"}), "ok", None, 0),
        (b"", "corrupt", None, None),
        (make_zip({"t.csv": SINGLE_TRIP_CSV})[:-30], "corrupt", None, None),
        (make_corrupt_zip(SINGLE_TRIP_CSV.encode()), "corrupt", None, None),
        (make_corrupt_zip(b"\xff" + padding), "corrupt", None, None),
        (make_zip({"t.txt": SINGLE_TRIP_CSV, "d.csv/": ""}), "no_csv", None, None),
        (
            make_zip({"a.csv": SINGLE_TRIP_CSV, "b.csv": SINGLE_TRIP_CSV}),
            "several_csv",
            None,
            None,
        ),
        (make_zip({"t.csv": b"x\n" + padding + b"\xe9"}), "not_utf8", None, None),
        (make_zip({"t.csv": ""}), "missing_columns", ",".join(TRIP_FIELDS), None),
        (
            make_zip({"t.csv": SINGLE_TRIP_CSV.replace(",end_lng", "")}),
            "missing_columns",
            "end_lng",
            None,
        ),
        (
            make_zip({"t.csv": SINGLE_TRIP_CSV.replace("ride", "RIDE")}),
            "missing_columns",
            "ride_id,rideable_type",
            None,
        ),
        (make_zip({"t.csv": SINGLE_TRIP_CSV + "a,b\n"}), "ragged", None, None),
        (
            make_zip({"t.csv": SINGLE_TRIP_CSV.replace(",member\r", ',"member\r')}),
            "ragged",
            None,
            None,
        ),
    ]
    archives_df = make_df(
        spark,
        [archive(archive_id, case[0]) for archive_id, case in enumerate(cases)],
        "trip_archives",
    )
    actual = collect_sorted_tuples(
        archives.inspect_archives(archives_df),
        "archive_id",
        "status",
        "missing_columns",
        "record_count",
    )
    assert actual == [(archive_id, *case[1:]) for archive_id, case in enumerate(cases)]
    assert archives.unpack_archives(archives_df).trips.count() == 1


@pytest.mark.parametrize("chunk_size", [1 << 22, 1])
def test_unpack_archives_maps_columns_by_name_and_preserves_raw_values(
    spark, monkeypatch, chunk_size
):
    monkeypatch.setattr(trip_file, "_CHUNK_SIZE", chunk_size)
    names = [
        'Quay "7", East',
        "two\r\nlines",
        " back\\ ",
        "NULL",
        "東" * 2_000_000,
        "\x01r\r",
        None,
    ]
    trips = [make_trip(start_station_name=name) for name in names] * 2
    reordered_csv = make_csv_text(trips, ("extra", *reversed(TRIP_FIELDS)))
    duplicate_column_csv = SINGLE_TRIP_CSV.replace(
        "casual\r", "casual,ride_id\r"
    ).replace(",member\r", ',"",second\r')
    csv_texts = (
        reordered_csv,
        duplicate_column_csv,
        make_csv_text(trips) + "ragged at the end\n",
    )
    rows = [
        archive(archive_id, make_zip({"t.csv": text}))
        for archive_id, text in enumerate(csv_texts)
    ]
    expected = make_arrow_table([*trips, make_trip(member_casual=None)], "raw_trips")
    assert_same_rows(
        archives.unpack_archives(make_df(spark, rows, "trip_archives")).trips.drop(
            "archive_id"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("written", "read"),
    [
        ('"Alpha" St', "Alpha St"),
        ('"Alpha St" ', "Alpha St "),
        ("Alpha\rSt", "Alpha\rSt"),
    ],
)
def test_csv_parser_preserves_text_after_closing_quote_and_bare_carriage_return(
    written, read
):
    file = trip_file.TripFile(
        make_zip({"t.csv": SINGLE_TRIP_CSV.replace("Alpha St", written)})
    )
    assert [
        row["start_station_name"]
        for batch in file.batches()
        for row in batch.to_pylist()
    ] == [read]
    assert (file.status, file.record_count) == ("ok", 1)


def test_reads_valid_archives_and_reports_rejected_ones(
    spark, odd_dir, warehouse, caplog
):
    expected = {
        row["archive_id"]: brute_force.read_archive(row)
        for row in read_rows(odd_dir, "trip_archives")
    }
    trips_df = queries.read_trip_archives(spark, odd_dir, warehouse)
    assert_same_rows(
        trips_df,
        make_arrow_table(
            [row for _, rows in expected.values() for row in rows], "raw_trips"
        ),
    )
    actual = collect_sorted_tuples(
        queries.validate_archives(spark, odd_dir),
        "archive_id",
        "status",
        "record_count",
    )
    assert actual == sorted(
        (archive_id, status, len(rows) if status == "ok" else None)
        for archive_id, (status, rows) in expected.items()
    )
    rejected = collect_sorted_tuples(
        warehouse.read("rejected_archives"), "archive_id", "status", "record_count"
    )
    assert (
        rejected == [row for row in actual if row[1] != "ok"] != []
        and "rejected_archives" in caplog.text
    )


def test_inspect_feeds_reports_first_error_per_feed(spark):
    def make_payload(stations: str = "[]", last_updated: str = "1") -> str:
        return f'{{"last_updated": {last_updated}, "data": {{"stations": {stations}}}}}'

    cases = {
        "ok": [
            make_payload(),
            make_payload("[{}]", "null"),
            make_payload('[{"a": 1, "a": 2}]', "-5"),
            '{"data":{"stations":[]}}\n',
        ],
        "invalid_json": [
            "",
            "<html>",
            make_payload()[:-1],
            make_payload() + "{}",
            make_payload("[{}, ]"),
            make_payload("[]", "NaN"),
        ],
        "root_not_object": [
            "null",
            "[]",
            f"[{make_payload()}]",
            json.dumps(make_payload()),
        ],
        "no_station_list": [
            '{"data": {}}',
            '{"Data": {"stations": []}}',
            '{"data": [{"stations": []}]}',
        ]
        + [make_payload(stations, "true") for stations in ("{}", "null", '"[]"')],
        "station_not_object": [
            make_payload(f"[{{}}, {item}, {{}}]", "true")
            for item in ("3", "null", '"{}"', "[{}]", '""')
        ],
        "bad_last_updated": [
            make_payload("[{}]", value)
            for value in ("true", '"1"', "1.0", "1e3", str(2**63), "[1]", '""')
        ],
    }
    expected = [
        (payload, status) for status, payloads in cases.items() for payload in payloads
    ]
    feeds = make_df(
        spark,
        [make_feed(feed_id, payload) for feed_id, (payload, _) in enumerate(expected)],
        "station_feeds",
    )
    actual = collect_sorted_tuples(inspect_feeds(feeds), "feed_id", "status")
    assert [(expected[feed_id][0], status) for feed_id, status in actual] == expected


def test_explode_station_objects_preserves_content_and_order(spark):
    objects = [
        '{"z":{"b":[1,null],"a":"x y"},"station_id":" s1 ","z":null}',
        '{"station_id":7}',
        "{}",
    ]
    payload = (
        '{"data": {"stations": [\n' + " ,\n".join(objects).replace('":', '" : ') + "]}}"
    )
    objects_df = describe_objects(
        explode_station_objects(
            inspect_feeds(make_df(spark, [make_feed(1, payload)], "station_feeds"))
        )
    )
    assert collect_sorted_tuples(
        objects_df,
        "object_number",
        "station_json",
        "station_id",
        "key_count",
        "snapshot_last_updated",
    ) == [
        (1, objects[0], " s1 ", 2, None),
        (2, objects[1], None, 1, None),
        (3, objects[2], None, 0, None),
    ]


def test_json_number_literals_are_preserved(spark, tmp_path):
    numbers = [
        "5329.10",
        "5329.1",
        "12345678.0",
        "0.0001",
        "1e400",
        "-0",
        "0.12345678901234567890123",
    ]
    other_fields = '"short_name":[1.50,{"n1":"s2"}],"name":"n7 \\"8\\" 1.0"'
    objects = [
        f'{{"station_id":{number},"lat":{number},{other_fields}}}' for number in numbers
    ]
    data_dir = add_parquet_files(
        tmp_path,
        station_feeds=[
            make_feed(1, f'{{"data": {{"stations": [{", ".join(objects)}]}}}}')
        ],
    )
    raw_df = queries.read_station_feeds(spark, data_dir)
    assert collect_sorted_tuples(raw_df, "object_number", "station_json") == list(
        enumerate(objects, start=1)
    )
    staged_df = stg_stations(
        spark, add_parquet_files(tmp_path, raw_stations=raw_df.toArrow().to_pylist())
    )
    expected = [
        (number, float(number), '[1.50,{"n1":"s2"}]', 'n7 "8" 1.0')
        for number in sorted(numbers)
    ]
    assert (
        collect_sorted_tuples(
            staged_df, "station_id", "latitude", "short_name", "station_name"
        )
        == expected
    )


def test_reads_valid_feeds_and_reports_rejected_ones(spark, odd_dir, warehouse):
    parse_ordered_json = json.JSONDecoder(object_pairs_hook=list).decode
    statuses = {
        row["feed_id"]: row["status"]
        for row in get_spec_rows("validate_station_feeds", odd_dir)
    }
    expected = {
        (row["feed_id"], object_number): (
            parse_ordered_json(raw["station_json"]),
            raw["snapshot_last_updated"],
        )
        for row in read_rows(odd_dir, "station_feeds")
        if statuses[row["feed_id"]] == "ok"
        for object_number, raw in enumerate(brute_force.feed_stations(row), start=1)
    }
    rows = queries.read_station_feeds(spark, odd_dir, warehouse).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (
            parse_ordered_json(row.station_json),
            row.snapshot_last_updated,
        ) == expected[row[:2]]
    rejected = collect_sorted_tuples(
        warehouse.read("rejected_feeds"), "feed_id", "status"
    )
    assert rejected == sorted(item for item in statuses.items() if item[1] != "ok")


def test_latest_feed_is_selected_by_fetch_time_then_id(spark):
    feeds = [
        make_feed(9, [], day=1),
        make_feed(2, [], day=2),
        make_feed(3, [], day=2),
        make_feed(1, [], system_id="s2"),
    ]
    assert collect_sorted_tuples(
        newest_feeds(make_df(spark, feeds, "station_feeds")), "feed_id"
    ) == [(1,), (3,)]
