"""Tests for column expressions on edge cases where Spark's built-in functions behave differently."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spokehouse.functions import clock, geo, json_text, parsing, text
from tests.builders import make_df


@pytest.fixture
def apply(spark):
    def apply_to_values(function, values, data_type="string") -> dict:
        result_df = make_df(
            spark, [(value,) for value in values], f"value {data_type}"
        ).select(function(F.col("value")))
        return dict(zip(values, (row[0] for row in result_df.collect())))

    return apply_to_values


def test_blank_to_null_strips_space_separators_only(apply):
    cases = {
        " a b ": "a b",
        "\u3000é\u00a0 ": "é",
        "\ta\n": "\ta\n",
        "\u200ba": "\u200ba",
        " \u2009": None,
        "": None,
    }
    assert apply(text.blank_to_null, cases) == cases


def test_normalize_name_strips_trailing_asterisks_then_trims_and_lowercases(apply):
    cases = {
        "ALPHA St **": "alpha st",
        "*Ü*x": "*ü*x",
        "a* *": "a*",
        "***": "",
        "a  b.": "a  b.",
        None: None,
    }
    assert apply(text.normalize_name, cases) == cases


def test_composite_key_is_null_if_any_part_is_null(spark):
    df = make_df(spark, [(0, "member"), (0, None)], "day bigint, segment string")
    assert [
        key for (key,) in df.select(text.composite_key("day", "segment")).collect()
    ] == ["0|member", None]


def test_parse_time_accepts_supported_formats(apply):
    cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025/03/04T05:06": datetime(2025, 3, 4, 5, 6),
        "\t2025-03-04\n": datetime(2025, 3, 4),
        "2025-03-04 05:06Z": datetime(2025, 3, 4, 5, 6),
        "2025-03-04 05:06:07-03:00": datetime(2025, 3, 4, 5, 6, 7),
        "2025-03-04 05:06:07.1234569": datetime(2025, 3, 4, 5, 6, 7, 123456),
        "2024-02-29 23:59:59.5+0530 ": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "0500-01-02": datetime(500, 1, 2),
    }
    assert apply(parsing.parse_time, cases) == cases


def test_parse_time_returns_null_for_invalid_input(apply):
    incomplete = [
        "2025",
        "2025-03",
        "2025-03-04 05",
        "2025-03-04T",
        "2025-03-04 05:06:07.",
        "05:06:07",
        "",
        None,
    ]
    out_of_range = [
        "2025-02-29",
        "2025-03-04 24:00:00",
        "2025-03-04 05:60",
        "0000-01-01",
        "12025-01-01",
    ]
    unsupported = [
        "03/04/2025 05:06",
        "2025-03-04Z",
        "2025-03-04 05:06:07 UTC",
        "epoch",
        "\u00a02025-03-04",
    ]
    assert set(
        apply(parsing.parse_time, incomplete + out_of_range + unsupported).values()
    ) == {None}


def test_parse_double(apply):
    valid = {
        "33.5": 33.5,
        " -4.9e+01\t": -49.0,
        ".5": 0.5,
        "+5.": 5.0,
        "0": 0.0,
        "INF": math.inf,
    }
    valid["-Infinity"] = -math.inf
    invalid = dict.fromkeys(
        ["1.5d", "1f", "0x1p3", "-0x1p3", "33,5", "1_0", "1e", "n/a", "", None]
    )
    invalid |= dict.fromkeys(["\x011", "1\x01"])
    assert apply(parsing.parse_double, valid | invalid) == valid | invalid
    assert all(map(math.isnan, apply(parsing.parse_double, ["NaN", " nan "]).values()))


def test_parse_integer_rounds_half_away_from_zero(apply):
    cases = {"14.5": 15, "-2.5": -3, "1e2": 100, "2147483647.4": 2**31 - 1}
    cases |= dict.fromkeys(["2147483647.5", "1e400", "NaN", "many"])
    assert apply(parsing.parse_integer, cases) == cases


def test_parse_boolean(apply):
    cases = {
        "Yes": True,
        "T": True,
        "1": True,
        "FALSE": False,
        "n": False,
        "0": False,
        "maybe": None,
        " true": None,
    }
    assert apply(parsing.parse_boolean, cases) == cases


def test_clock_ignores_daylight_saving(apply):
    times = [
        datetime(2025, 3, 9, 2, 30, 0, 900000),
        datetime(2024, 11, 3, 1, 59, 59),
        datetime(1969, 1, 1, 0, 0, 0, 1),
    ]
    expected_seconds = {
        time: int((time.replace(microsecond=0) - datetime.min).total_seconds())
        for time in times
    }
    assert apply(clock.clock_seconds, times, "timestamp_ntz") == expected_seconds
    expected_hours = {
        time: time.replace(minute=0, second=0, microsecond=0) for time in times
    }
    assert apply(clock.hour_start, times, "timestamp_ntz") == expected_hours


def test_previous_month_key_handles_year_boundary(apply):
    assert apply(clock.previous_month_key, [202501, 202512], "bigint") == {
        202501: 202412,
        202512: 202511,
    }


def test_distance_across_the_date_line_and_to_the_antipode(spark):
    degree_m = geo.EARTH_RADIUS_M * math.pi / 180
    pairs = [
        (0, 179.5, 0, -179.5),
        (30, 20, -30, -160),
        (33.1, -49.2, 33.1, -49.2),
        (None, 0, 1, 1),
    ]
    df = make_df(spark, pairs, "a double, b double, c double, d double").select(
        geo.distance_m(*map(F.col, "abcd"))
    )
    assert [metres for (metres,) in df.collect()] == [
        pytest.approx(degree_m),
        pytest.approx(180 * degree_m),
        0.0,
        None,
    ]


def test_is_json_requires_exactly_one_valid_value(apply):
    valid = ["{}", " null\n", '"text"', '{"a": 1, "a": {"b": 1, "b": 2}}']
    invalid = [
        "",
        "{} {}",
        "{}]",
        "1, 2",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "[1,]",
        '"\t"',
        None,
    ]
    assert apply(json_text.is_json, valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_object_fields_distinguishes_strings_from_other_json_types(apply):
    long_text = '\\"x' * 50_000
    document = f'{{"a":"1","b":1,"c":"{{}}","d":{{}},"e":[],"":null,"a":true,"s\\\\":"{long_text}"}}'
    fields = apply(json_text.object_fields, [document])[document]
    assert [field.name for field in fields] == ["a", "b", "c", "d", "e", "", "a", "s\\"]
    assert [
        field.json_type for field in fields
    ] == "string number string object array null boolean string".split()
    assert fields[-1].text == '"x' * 50_000
