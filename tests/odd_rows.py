"""Edge-case rows for every input table: nulls, duplicates, ties, malformed text and boundary coordinates.

All data is synthetic, and the invalid values are intentional.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from spokehouse.schemas import INPUT_SCHEMAS
from tests.builders import (
    add_parquet_files,
    archive,
    make_feed,
    read_rows,
    station,
    make_trip,
)

_IDS = [
    "A",
    "a",
    " A\u00a0",
    "007",
    "7",
    "B|member",
    "unknown",
    "é",
    "\U0001f6b2",
    "\uffee",
    "C",
    "D",
    "",
    None,
]
_NAMES = [
    "Alpha St",
    "ALPHA ST **",
    "Alpha St\t",
    "***",
    " * ",
    'Quay "7", East',
    "Two\r\nLines",
    "Ülv 東口",
    " ",
    None,
]
_COORDINATES = [
    (10, 20),
    (10.0004, 20),
    (0, 179.9998),
    (0, -179.9997),
    (89.9998, 10),
    (89.9997, -170),
    (-0.0004, -0.0004),
]
_BAD_NUMBERS = [None, "", "n/a", "NaN", "-Infinity", "1,5", "91", "0", " 1e1 ", "-0.0"]
_BAD_TIMES = [
    None,
    " ",
    "2025-03",
    "2025-03-09 02",
    "2025-02-30 10:00:00",
    "03/09/2025 10:00",
    "0000-00-00 00:00:00",
]
_TIME_FORMATS = ["%Y-%m-%d %H:%M:%S.%f"] * 4 + [
    "%Y/%m/%d %H:%M",
    "%Y-%m-%dT%H:%M:%SZ",
    " %Y-%m-%d %H:%M:%S-03:00 ",
]
# The first two fall just before a daylight saving transition in the session time zone.
_BASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 1, 45),
    datetime(2024, 11, 3, 0, 45),
    datetime(2025, 2, 27, 23, 45),
]
_BASE_TIMESTAMPS += [
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 3, 3),
    datetime(2025, 3, 6),
    datetime(2025, 4, 2, 12),
]
_DURATIONS_SECONDS = [
    -60,
    0,
    0.2,
    1,
    59,
    300,
    300,
    600,
    600,
    900,
    900,
    3_600,
    20_000,
    86_400,
    86_401,
]
_FILES = [
    ("202503", "odd-1.zip"),
    ("202503", "odd-2.zip"),
    ("202504", "odd-2.zip"),
    ("", "odd-3.zip"),
]
_FILES += [("202513", "odd-4.zip"), ("n/a: 5%=*", "odd-5.zip")]


def write_edge_case_tables(data_dir: Path, base_dir: str | None, seed: int = 0) -> str:
    """Write edge-case rows to ``data_dir``, along with the tables from ``base_dir`` if provided."""
    if base_dir:
        add_parquet_files(
            data_dir, **{table: read_rows(base_dir, table) for table in INPUT_SCHEMAS}
        )
    rng = random.Random(seed)
    trips = generate_edge_case_trips(rng, 600)
    return add_parquet_files(
        data_dir,
        raw_trips=trips,
        raw_stations=_generate_snapshot(rng),
        trip_archives=[
            archive(9_001, trips[:50], "202506"),
            archive(9_002, trips[:50], "202506"),
        ],
        station_feeds=generate_edge_case_feeds(rng),
        trip_reissues=_generate_redeliveries(rng, trips),
        station_reviews=[
            _generate_review(rng, review_id) for review_id in range(9_001, 9_060)
        ],
    )


def generate_edge_case_trips(rng: random.Random, count: int) -> list[dict]:
    """Generate trips that include exact, whitespace-padded, cross-file and conflicting duplicates."""
    trips = [_generate_trip(rng) for _ in range(count)]
    for original in rng.choices(trips, k=count // 4):
        month, file = rng.choice(_FILES)
        padding_override = {
            "rideable_type": " " + (original["rideable_type"] or "") + "\u3000"
        }
        source_override = {"source_month": month, "source_file": file}
        trips.append(
            original
            | rng.choice([{}, padding_override, {"end_lat": None}, source_override])
        )
    rng.shuffle(trips)
    return trips


def generate_edge_case_feeds(rng: random.Random) -> list[dict]:
    """Generate feeds for systems that share station IDs, with duplicate fetch times, gaps and empty lists."""
    feeds = [make_feed(9_000, '{"data": {"stations": [', 5, "odd-a")]
    for feed_id in range(9_001, 9_040):
        stations = [
            {
                "station_id": station_id,
                "name": "Dock",
                "lat": "NaN",
                "capacity": rng.choice([10, "10.4", 11, None]),
            }
            for station_id in rng.choices(
                ["g0", "g1", " g1", "g2", "g3", "g4", None], k=rng.choice([0, 6, 9])
            )
        ]
        feeds.append(
            make_feed(
                feed_id,
                stations,
                rng.randint(1, 12),
                rng.choice(["odd-a", "odd-b", "Odd-c"]),
            )
        )
    return feeds


def _generate_trip(rng: random.Random) -> dict:
    def maybe_corrupt(value: str, bad_values: list) -> str | None:
        return rng.choice(bad_values) if rng.random() < 0.06 else value

    start = rng.choice(_BASE_TIMESTAMPS) + timedelta(
        minutes=15 * rng.randrange(8), seconds=rng.choice([0, 0, 0.9])
    )
    end = start + timedelta(seconds=rng.choice(_DURATIONS_SECONDS))
    month, file = rng.choice(_FILES)
    row = make_trip(
        maybe_corrupt(f"odd{rng.randrange(10**6)}", [None, " ", "4.10E+15"]),
        rideable_type=maybe_corrupt(
            rng.choice(["classic_bike", "electric_bike"]), [None, "scooter", "a|b", "a"]
        ),
        member_casual=maybe_corrupt(
            rng.choice(["member", "casual"]), [None, "Member", "b|member", "x,\ny"]
        ),
        started_at=maybe_corrupt(start.strftime(rng.choice(_TIME_FORMATS)), _BAD_TIMES),
        ended_at=maybe_corrupt(end.strftime(rng.choice(_TIME_FORMATS)), _BAD_TIMES),
        source_month=month,
        source_file=file,
    )
    for endpoint in ("start", "end"):
        index = rng.randrange(len(_IDS))
        latitude, longitude = (
            _COORDINATES[index % len(_COORDINATES)]
            if _IDS[index]
            else rng.choice(_COORDINATES)
        )
        row[f"{endpoint}_station_id"] = _IDS[index]
        row[f"{endpoint}_station_name"] = (
            f"Dock {index}" if index > 3 else rng.choice(_NAMES[2 * index :][:4])
        )
        row[f"{endpoint}_lat"], row[f"{endpoint}_lng"] = maybe_corrupt(
            str(latitude), _BAD_NUMBERS
        ), maybe_corrupt(str(longitude), _BAD_NUMBERS)
    return row


def _generate_snapshot(rng: random.Random) -> list[dict]:
    id_name_pairs = [
        ("g0", "Dock 4"),
        ("g1", "dock 5*"),
        ("g1", "Dock five"),
        ("g1", None),
        ("g2", "Dock 6"),
        ("g3", "Dock 7"),
    ]
    id_name_pairs += [
        ("g4", "Dock 7"),
        ("g5", "alpha st"),
        ("g6", "*"),
        (None, "Dock 8"),
        (" ", "Dock 9"),
        ("g7", "Dokc 10"),
    ]
    rows = [
        station(
            station_id,
            name,
            lat=latitude,
            lon=str(longitude),
            capacity=rng.choice([14.5, "1e2", "many", 3e9]),
        )
        for station_id, name in id_name_pairs
        for latitude, longitude in [rng.choice(_COORDINATES)]
    ]
    malformed_rows = [
        rows[0] | {"station_json": text}
        for text in ("", "[]", '{"station_id": "g9"', '{"name": "x"} y')
    ]
    return [*rows, rows[0], *malformed_rows, rows[4] | {"snapshot_last_updated": 2**62}]


def _generate_redeliveries(rng: random.Random, trips: list[dict]) -> list[dict]:
    def make_delivery(
        delivery_id: int, day: int, month: str, file: str, rows: list[dict]
    ) -> list[dict]:
        delivery_metadata = {
            "delivery_id": delivery_id,
            "issued_at": datetime(2025, 6, day),
        }
        return [
            row | delivery_metadata | {"source_month": month, "source_file": file}
            for row in rows
        ]

    first_file_trips = [row for row in trips if row["source_file"] == "odd-1.zip"]
    return [
        *make_delivery(
            9_002,
            1,
            "202503",
            "odd-1.zip",
            generate_edge_case_trips(rng, 20) + trips[:20],
        ),
        *make_delivery(
            9_001,
            2,
            "202503",
            "odd-1.zip",
            first_file_trips[10:] + generate_edge_case_trips(rng, 20),
        ),
        *make_delivery(
            9_003,
            2,
            "202507",
            "odd-2.zip",
            trips[10:40] + [make_trip("new", start_station_id="Z")],
        ),
        *make_delivery(9_004, 2, "", "odd-3.zip", [make_trip(None)]),
        *make_delivery(
            9_005,
            2,
            "202508",
            "odd-6.zip",
            [make_trip("later", started_at="2026-08-01 10:00")],
        ),
    ]


def _generate_review(rng: random.Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "historical_station_id": rng.choice(
            ["A", "a", "7", "é", "C", "unknown", "nowhere"]
        ),
        "gbfs_station_id": rng.choice(["g0", "g1", "g2", "g5", "gone"]),
        "is_same": rng.choice([True, False, False, False, None]),
        "reviewed_at": datetime(2025, 5, 31) + timedelta(days=rng.randrange(2)),
    }
