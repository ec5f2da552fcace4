"""Builders for small test inputs. All trips, stations and reviews are synthetic."""

import csv
import io
import json
import uuid
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.facts import build_trip_fact
from spokehouse.models.staging import stage_trips
from spokehouse.schemas import INPUT_SCHEMAS, TRIP_FIELDS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(ride_id: str | None = "r1", **overrides) -> dict:
    """Build a valid raw trip record, then apply ``overrides``."""
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": "2025-01-06 08:00:00",
        "ended_at": "2025-01-06 08:10:00",
        "start_station_name": "Alpha St",
        "start_station_id": "A",
        "end_station_name": "Beta Ave",
        "end_station_id": "B",
        "start_lat": "10.0",
        "start_lng": "20.0",
        "end_lat": "10.01",
        "end_lng": "20.01",
        "member_casual": "member",
        "source_month": "202501",
        "source_file": "202501.zip",
    } | overrides


def station(station_id: str | None, name: str | None, **extra_fields) -> dict:
    """Build a raw station snapshot row."""
    station_json = json.dumps({"station_id": station_id, "name": name, **extra_fields})
    return {
        "station_json": station_json,
        "source_snapshot": "stations.json",
        "snapshot_last_updated": 1_735_689_600,
    }


def make_feed(
    feed_id: int, stations: list[dict] | str, day: int = 1, system_id: str = "s1"
) -> dict:
    """Build a station feed record from a list of stations or a raw payload string."""
    payload = (
        stations
        if isinstance(stations, str)
        else json.dumps({"last_updated": 1, "data": {"stations": stations}})
    )
    return {
        "feed_id": feed_id,
        "system_id": system_id,
        "source_snapshot": f"{system_id}-{day}.json",
        "fetched_at": datetime(2025, 3, day),
        "payload": payload,
    }


def make_csv_text(trips: list[dict], columns: tuple[str, ...] = TRIP_FIELDS) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [columns, *([row.get(column) for column in columns] for row in trips)]
    )
    return buffer.getvalue()


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, data in members.items():
            zip_file.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def archive(archive_id: int, trips: list[dict] | bytes, month: str = "202501") -> dict:
    """Build a trip archive record from a list of trips or raw archive bytes."""
    content = (
        trips
        if isinstance(trips, bytes)
        else make_zip({"trips.csv": make_csv_text(trips)})
    )
    return {
        "archive_id": archive_id,
        "system_id": "s1",
        "source_month": month,
        "source_file": f"{month}.zip",
        "content": content,
    }


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is a DDL string or an input table name."""
    fields = [field.split() for field in INPUT_SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), INPUT_SCHEMAS.get(schema, schema)
    )


def fact(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return build_trip_fact(stage_trips(make_df(spark, trips, "raw_trips")))


def add_parquet_files(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each of the given input tables in ``data_dir``."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, table), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_sample_raw_trips() -> list[dict]:
    """Build one trip for each fact table and name matching rule. Timestamps are in March 2025."""
    columns = "ride_id rideable_type member_casual started_at ended_at".split()
    columns += (
        "start_station_id start_station_name end_station_id end_station_name".split()
    )
    rows = [
        (
            "r1",
            "classic",
            "member",
            "02 08:00:00.9",
            "02 08:00:01.1",
            "A",
            "Alpha St",
            "B",
            "Beta Ave",
        ),
        (
            " r1 ",
            "classic",
            "member",
            "02 08:00:00.9",
            "02 08:00:01.1",
            "A",
            "Alpha St",
            "B",
            "Beta Ave",
        ),
        (
            "r2",
            "electric",
            "member",
            "02 08:30:00",
            "03 08:30:00",
            "A",
            "ALPHA ST **",
            None,
            None,
        ),
        (
            "r3",
            "electric",
            "casual",
            "03 17:00:00",
            "04 17:00:01",
            " ",
            "Alpha St",
            "C",
            "Gamma Rd",
        ),
        (
            "r4",
            "classic",
            "casual",
            "09 01:50:00",
            "09 03:10:00",
            "C",
            "Delta Sq",
            "D",
            "Nowhere",
        ),
        (
            "r5",
            "electric",
            "member",
            "03 09:00:00",
            "03 09:00:00",
            "E",
            "Zed",
            "E",
            "Yew",
        ),
        ("r6", "electric", "member", "03 09:10:00", "bad", "F", None, "G", "alpha st"),
        (
            "r7",
            "classic",
            "casual",
            "03 17:30:00",
            "03 17:29:00",
            "B",
            "Beta Ave",
            "B",
            "Beta Ave",
        ),
        (
            " ",
            "classic",
            "member",
            "01 10:00:00",
            "01 10:05:00",
            "H",
            "Gamma Rd",
            None,
            None,
        ),
        ("r8", "classic", "member", "bad", "10 00:00:00", None, None, None, None),
    ]
    return [
        make_trip(
            **dict(
                zip(
                    columns,
                    (
                        ride_id,
                        f"{bike_type}_bike",
                        segment,
                        f"2025-03-{start}",
                        f"2025-03-{end}",
                        *stations,
                    ),
                )
            )
        )
        for ride_id, bike_type, segment, start, end, *stations in rows
    ]
