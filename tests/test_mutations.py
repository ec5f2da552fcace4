"""Fuzz tests comparing the parsers with pure-Python reference implementations on randomly mutated inputs."""

import json
import math
import random
import re
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from spokehouse.functions.parsing import parse_double, parse_time
from spokehouse.schemas import TRIP_FIELDS
from spokehouse.sources import trip_file
from spokehouse.sources.feeds import inspect_feeds
from tests import brute_force
from tests.builders import archive, make_csv_text, make_df, make_trip, make_zip

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def generate_mutations(
    seed_inputs: list[str], tokens: list[str], count: int = 6_000
) -> list[tuple[str]]:
    rng, texts = random.Random(0), set(seed_inputs)
    for text in rng.choices(seed_inputs, k=count):
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *tokens])
                + text[position + rng.choice([0, 1, 1, 3]) :]
            )
        texts.add(text)
    return [(text,) for text in sorted(texts)]


def reference_parse_timestamp(text: str) -> datetime | None:
    date_part, separator, time_part = re.fullmatch(
        r"([^ T]*)([ T]?)(.*)", text.strip(ASCII_WHITESPACE), re.DOTALL
    ).groups()
    time_part = re.sub(
        r"(\.\d{6})\d+", r"\1", re.sub(r"(Z|[+-]\d\d(:?\d\d)?)\Z", "", time_part)
    )
    if " " in time_part or not re.match(r"\d{4}\D", date_part):
        return None
    for date_format in ("%Y-%m-%d", "%Y/%m/%d"):
        for time_format in ("%H:%M", "%H:%M:%S", "%H:%M:%S.%f") if separator else ("",):
            try:
                return datetime.strptime(
                    f"{date_part}@{time_part}", f"{date_format}@{time_format}"
                )
            except ValueError:
                continue
    return None


def reference_parse_number(text: str) -> float | None:
    try:
        return float(text)
    except ValueError:
        return None


def reference_parse_envelope(payload: str) -> tuple[str, list | None]:
    try:
        document = json.loads(payload, parse_constant=int)
    except ValueError:
        return "invalid_json", None
    match document:
        case {"data": {"stations": list(stations)}}:
            if not all(isinstance(station, dict) for station in stations):
                return "station_not_object", None
            epoch = document.get("last_updated")
            is_valid_epoch = epoch is None or (
                type(epoch) is int and -(2**63) <= epoch < 2**63
            )
            return ("ok", stations) if is_valid_epoch else ("bad_last_updated", None)
        case dict():
            return "no_station_list", None
    return "root_not_object", None


def test_parse_time_matches_reference(spark):
    seed_inputs = [
        "2025-03-09 02:30:00",
        "2024/02/29T23:59:59.1234567Z",
        " 1999-12-31 10:15-03:00 ",
        "2025-01-31",
    ]
    mutated_df = make_df(
        spark, generate_mutations(seed_inputs, list("01269-/:. TZ+\t")), "text string"
    )
    parsed = dict(mutated_df.select("text", parse_time(F.col("text"))).collect())
    assert parsed == {text: reference_parse_timestamp(text) for text in parsed}
    assert len(set(parsed.values())) > 100


def test_parse_double_matches_reference(spark):
    seed_inputs = ["33.050586", "-4.99e+01", " .5 ", "0", "Infinity", "-inf"]
    mutated_df = make_df(
        spark, generate_mutations(seed_inputs, list("019-+.,eEdfxp \n")), "text string"
    )
    parsed = dict(mutated_df.select("text", parse_double(F.col("text"))).collect())
    assert parsed == {text: reference_parse_number(text) for text in parsed}
    assert {None, math.inf, -math.inf} < set(parsed.values())


def test_trip_file_reader_matches_reference(monkeypatch):
    rng, status_counts = random.Random(2), Counter()
    trips = [
        make_trip(start_station_name=name, member_casual=name)
        for name in ("a", 'b,"c"', "d\n\ne\r\n", None)
    ]
    seed_inputs = [
        make_csv_text(trips),
        make_csv_text(trips, (*TRIP_FIELDS, "extra")).replace("\r", "").rstrip(),
    ]
    for (text,) in generate_mutations(
        seed_inputs,
        [*'""",\n\r \x00\x01\ufeff', '""', "\r\n", '\n"', ',"'],
        count=3_000,
    ):
        monkeypatch.setattr(trip_file, "_CHUNK_SIZE", rng.choice([1, 150, 10_000]))
        download = archive(1, make_zip({"t.csv": text}))
        reader = trip_file.TripFile(download["content"])
        parsed_trips = [
            make_trip(**record)
            for batch in reader.batches()
            for record in batch.to_pylist()
        ]
        assert (
            reader.status,
            parsed_trips if reader.status == "ok" else [],
        ) == brute_force.read_archive(download), repr(text)
        status_counts[reader.status] += 1
    assert (
        min(status_counts[status] for status in ("ok", "ragged", "missing_columns"))
        > 100
    )


def test_inspect_feeds_matches_reference(spark):
    rng = random.Random(1)

    def generate_value(depth: int) -> object:
        match rng.randrange(4 if depth else 1):
            case 0:
                return rng.choice(
                    [None, True, 7, -(2**63), 2**63, 1.5, "", "7", "{}", {}, []]
                )
            case 1:
                return [generate_value(depth - 1) for _ in range(rng.randrange(3))]
        return {
            key: generate_value(depth - 1)
            for key in rng.sample(["data", "stations", "station_id", "last_updated"], 2)
        }

    def generate_document() -> str:
        fields = [
            (
                "data",
                {"stations": [generate_value(2) for _ in range(rng.randrange(3))]},
            ),
            ("last_updated", generate_value(1)),
        ]
        fields += [
            (rng.choice(["data", "ttl", "ttl"]), generate_value(3)),
            ("last_updated", generate_value(0)),
        ]
        return json.dumps(dict(rng.sample(fields, 3)))

    seed_inputs = [generate_document() for _ in range(1_500)] + ["[]", "7"]
    mutated_df = make_df(
        spark,
        generate_mutations(
            seed_inputs, [*'{}[],:"\\ \n\x0c0.e-', "null", "NaN", "/**/"]
        ),
        "text string",
    )
    rows = inspect_feeds(mutated_df.withColumn("payload", F.col("text"))).collect()
    for row in rows:
        assert (
            row.status,
            row.stations and list(map(json.loads, row.stations)),
        ) == reference_parse_envelope(row.text), row.text
    assert len(Counter(row.status for row in rows)) == 6
