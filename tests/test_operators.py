"""Test the generic operators against brute-force results, with rows spread across partitions as on a cluster."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spokehouse.operators.joins import (
    bloom_filter_join,
    materialize_bloom_filter,
    with_group_aggregates,
)
from spokehouse.operators.multisets import compare_multisets
from spokehouse.operators.periods import (
    resolve_overlapping_periods,
    join_as_of,
    merge_sessions,
)
from spokehouse.operators.quantiles import exact_percentiles, lower_medians
from spokehouse.operators.ranking import with_rank
from spokehouse.operators.similarity import edit_distance_join
from spokehouse.operators.spatial import nearest_within, pairs_within
from tests import brute_force
from tests.builders import make_df
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

MIDNIGHT = datetime(2025, 3, 9)


def test_group_aggregates_join_splits_skewed_key(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 > 0, null, id) as key"
    )
    joined = with_group_aggregates(df, ["key"], F.count("*").alias("size"))
    assert {(row.key is None, row.size) for row in joined.collect()} == {
        (True, 40_000),
        (False, 1),
    }
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_rank_is_consecutive_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), rng.randrange(3), row_id)
        for row_id in range(500)
    ]
    ranked = with_rank(
        make_df(spark, rows, "g string, n bigint, id bigint"),
        ["g"],
        [F.desc("n"), F.asc("id")],
        "rank",
    )
    rank_counters = defaultdict(lambda: itertools.count(1))
    expected = {
        (*row, next(rank_counters[row[0]]))
        for row in sorted(rows, key=lambda row: (-row[1], row[2]))
    }
    assert set(collect_sorted_tuples(ranked)) == expected


def test_percentiles_and_medians_are_not_interpolated(spark):
    rng = random.Random(2)
    groups = {
        f"of {size}": sorted(rng.randrange(40) for _ in range(size))
        for size in (1, 2, 4, 20, 100, 301)
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [(None, None)]
    rows = make_df(spark, rows, "g string, v bigint")
    expected = {
        (
            name,
            len(values),
            values[math.ceil(len(values) / 4) - 1],
            values[math.ceil(len(values) * 95 / 100) - 1],
        )
        for name, values in groups.items()
    }
    percentiles = exact_percentiles(rows, ["g"], "v", {"low": 25, "high": 95}, "n")
    assert set(collect_sorted_tuples(percentiles)) == expected | {(None, 0, None, None)}
    medians = [
        (name, statistics.median_low(values), -statistics.median_high(values))
        for name, values in groups.items()
    ]
    actual = lower_medians(
        rows.selectExpr("g", "double(v)", "double(-v) as w"), ["g"], ["v", "w"]
    )
    assert collect_sorted_tuples(actual) == [*sorted(medians), (None, None, None)]


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join(spark, how):
    left_df = spark.range(20_000).selectExpr(
        "string(nullif(id % 15000, 7)) as key", "id"
    )
    right_df = spark.range(6_000).selectExpr(
        "string(nullif(id % 5000 * 5, 10)) as key", "id as value"
    )
    assert collect_sorted_tuples(
        bloom_filter_join(left_df, right_df, "key", how)
    ) == collect_sorted_tuples(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("key_count", [0, 100, 6_000])
def test_materialized_bloom_filter_splits_rows_without_false_negatives(
    spark, key_count
):
    left_df = spark.range(20_000).selectExpr(
        "string(nullif(id % 15000, 7)) as key", "id"
    )
    right_df = spark.range(key_count).selectExpr(
        "string(nullif(id % 5000 * 5, 10)) as key"
    )
    bloom_filter = materialize_bloom_filter(right_df, "key")
    candidates, excluded = (
        bloom_filter_join(left_df, bloom_filter, "key", how)
        for how in ("left_semi", "left_anti")
    )
    assert collect_sorted_tuples(candidates.union(excluded)) == collect_sorted_tuples(
        left_df
    )
    assert excluded.join(right_df, "key").isEmpty() and candidates.count() < 5_000


def test_compare_multisets_counts_duplicates_and_is_null_and_nan_safe(spark):
    old = make_df(
        spark, [(1.0,), (1.0,), (1.0,), (None,), (math.nan,), (2.0,)], "v double"
    )
    new = make_df(spark, [(1.0,), (None,), (None,), (math.nan,)], "v double")
    assert collect_sorted_tuples(compare_multisets(old, new)) == [
        (6, 4, 3, 3, 1, False)
    ]
    assert collect_sorted_tuples(compare_multisets(old.limit(0), new.limit(0))) == [
        (0, 0, 0, 0, 0, True)
    ]


@pytest.mark.parametrize("parts", [[], ["part"]])
def test_compare_multisets_matches_brute_force_counts(spark, parts):
    shared_rows = [("same", "a", "b", 1.0)] * 2 + [
        (None, "a", None, None),
        ("mixed", "x", "y", 2.0),
    ]
    old = shared_rows + [
        ("gone", "a", "b", 1.0),
        ("zero", "", "", 0.0),
        (None, "a", None, 1.0),
        ("mixed", "ab", "c", 1.0),
    ]
    new = shared_rows + [
        ("come", "a", "b", 1.0),
        ("zero", "", "", -0.0),
        (None, None, "a", 1.0),
        ("mixed", "a", "bc", 1.0),
    ]
    old += [("pairs", "a", "", 1.0)] * 2 + [("copies", "a", "b", 1.0)] * 3
    new += [("pairs", "a", None, 1.0)] * 2 + [("copies", "a", "b", 1.0)]
    common_count = sum((Counter(old) & Counter(new)).values())
    tables = [
        make_df(spark, rows, "part string, a string, b string, v double")
        for rows in (old, new)
    ]
    expected = (
        len(old),
        len(new),
        common_count,
        len(old) - common_count,
        len(new) - common_count,
        False,
    )
    assert collect_sorted_tuples(compare_multisets(*tables, parts=parts)) == [expected]


@pytest.mark.parametrize("parts", [[], ["part"]])
def test_compare_multisets_handles_multiple_tables_independently(spark, parts):
    old = [("a", 1.0), ("a", 1.0), ("a", None), ("b", 2.0), (None, 3.0), (None, None)]
    variants = {
        "same": old,
        "fewer": old[:3],
        "none": [],
        "changed": [*old[1:5], (None, 4.0), ("c", 2.0)],
    }
    tables = {
        name: make_df(spark, rows, "part string, v double")
        for name, rows in variants.items()
    }
    comparison = compare_multisets(
        make_df(spark, old, "part string, v double"), tables, parts=parts
    )
    assert collect_sorted_tuples(comparison) == [
        ("changed", 6, 6, 4, 2, 2, False),
        ("fewer", 6, 3, 3, 3, 0, False),
        ("none", 6, 0, 0, 6, 0, False),
        ("same", 6, 6, 6, 0, 0, True),
    ]


def test_compare_multisets_distinguishes_null_positions_in_arrays(spark):
    old, new = (
        spark.sql(f"select 1 as part, array({values}) as v")
        for values in ("1, null", "null, 1")
    )
    assert collect_sorted_tuples(compare_multisets(old, new, parts=["part"])) == [
        (1, 1, 0, 1, 1, False)
    ]


def test_distance_join_finds_every_pair_once_at_poles_and_date_line(spark):
    rng = random.Random(3)

    def generate_points() -> list[tuple[float, float]]:
        polar = [
            (pole * rng.uniform(89.99, 90), rng.uniform(-180, 180))
            for pole in (1, -1) * 25
        ]
        dateline = [
            (rng.uniform(-0.01, 0.01), side * rng.uniform(179.99, 180))
            for side in (1, -1) * 25
        ]
        return (
            polar
            + dateline
            + [(rng.uniform(60, 60.02), rng.uniform(-0.02, 0.02)) for _ in range(50)]
        )

    points = generate_points()
    sites = generate_points()
    actual = pairs_within(
        make_df(spark, points, "latitude double, longitude double"),
        make_df(spark, sites, "site_latitude double, site_longitude double"),
        500,
    )
    expected = sorted(
        point + site
        for point in points
        for site in sites
        if brute_force.great_circle_distance_m(*point, *site) <= 500
    )
    assert len(expected) > 500
    assert collect_sorted_tuples(actual.drop("distance_m")) == expected


def test_nearest_site_in_and_around_a_dense_cluster(spark):
    rng = random.Random(5)

    def generate_cluster(count: int, stddev: float) -> list[tuple[float, float]]:
        return [(rng.gauss(33, stddev), rng.gauss(-49, stddev)) for _ in range(count)]

    points = generate_cluster(200, 0.0002) + generate_cluster(200, 0.003)
    site_coords = generate_cluster(300, 0.0002)
    sites = [
        (*coords, f"site {index}")
        for index, coords in enumerate(site_coords + site_coords[:50])
    ]
    actual = nearest_within(
        make_df(spark, points * 2, "latitude double, longitude double"),
        make_df(
            spark, sites, "site_latitude double, site_longitude double, name string"
        ),
        "name",
        radius_m=500,
        crowd=8,
    )
    nearest = {
        point: min(
            (brute_force.great_circle_distance_m(*point, *coords), name)
            for *coords, name in sites
        )
        for point in points
    }
    expected = sorted(
        (*point, name)
        for point, (distance_m, name) in nearest.items()
        if distance_m <= 500
    )
    assert sorted(actual.drop("distance_m").collect()) == expected and len(
        expected
    ) < len(points)


@pytest.mark.parametrize("crowd", [1_000, 2])
def test_edit_distance_join_finds_all_pairs(spark, crowd):
    rng = random.Random(crowd)
    alphabet = "ab\U0001f6b2"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text

    reference_texts = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(14), 40, 150] * 4
    }
    reference_texts |= {
        f"public rack on the long road, number {number}"
        for number in range(0, 2_000, 67)
    }
    query_texts = {apply_random_edits(text) for text in sorted(reference_texts) * 2}
    actual = edit_distance_join(
        *(
            make_df(spark, [(text,) for text in texts], "text string")
            for texts in (query_texts, reference_texts)
        ),
        crowd,
    )
    assert collect_sorted_tuples(actual) == sorted(
        brute_force.edit_distance_pairs(query_texts, reference_texts)
    )


def test_as_of_join_matches_highest_priority_overlapping_period(spark):
    rng = random.Random(4)
    hours = [MIDNIGHT + timedelta(hours=hour) for hour in range(90)]
    periods = [
        (
            key,
            rng.random(),
            hours[start],
            rng.choice([None] + hours[start + 1 : start + 25]),
        )
        for key, count in (("crowded", 60), ("sparse", 3), ("single", 1))
        for start in rng.choices(range(2, 80), k=count)
    ]
    events = list(itertools.product(["crowded", "single", "sparse", "unlisted"], hours))
    schema = "key string, cost double, valid_from timestamp_ntz, valid_to timestamp_ntz"
    timeline = resolve_overlapping_periods(
        make_df(spark, periods, schema), ["key"], [F.asc("cost")]
    )
    joined = join_as_of(
        make_df(spark, events, "key string, time timestamp_ntz"),
        timeline,
        ["key"],
        "time",
    )

    def get_min_cost(key: str, time: datetime) -> float | None:
        costs = (
            cost
            for period_key, cost, start, end in periods
            if period_key == key and start <= time < (end or datetime.max)
        )
        return min(costs, default=None)

    assert collect_sorted_tuples(joined, "key", "time", "cost") == [
        (*event, get_min_cost(*event)) for event in events
    ]


def test_as_of_join_carries_period_forward_across_days_until_valid_to(spark):
    def make_timestamp(hours: int | None) -> datetime | None:
        return None if hours is None else MIDNIGHT + timedelta(hours=hours)

    bounds = {
        "early": (1, 2),
        "long": (2, 500),
        "empty": (30, 30),
        "open": (600, None),
        "unstarted": (None, None),
    }
    expected = {
        0: None,
        1: "early",
        2: "long",
        30: "long",
        499: "long",
        500: None,
        599: None,
        9000: "open",
        None: None,
    }
    periods = [
        (key, name, make_timestamp(start), make_timestamp(end))
        for key in ("k", None)
        for name, (start, end) in bounds.items()
    ]
    events = [
        (key, make_timestamp(hours), name)
        for key in ("k", None)
        for hours, name in expected.items()
        for _ in range(2)
    ]
    joined = join_as_of(
        make_df(
            spark, [event[:2] for event in events], "key string, time timestamp_ntz"
        ),
        make_df(
            spark,
            periods,
            "key string, name string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        ),
        ["key"],
        "time",
    )
    assert collect_sorted_tuples(joined, "key", "time", "name") == events


def test_sessions_merge_when_nested_or_within_max_gap(spark):
    def make_timestamp(minutes: int, microseconds: int = 0) -> datetime:
        return MIDNIGHT + timedelta(minutes=minutes, microseconds=microseconds)

    sessions = [
        (make_timestamp(0), make_timestamp(120)),
        (make_timestamp(20), make_timestamp(20)),
        (make_timestamp(90), make_timestamp(90)),
        (make_timestamp(135), make_timestamp(135)),
        (make_timestamp(150, 1), make_timestamp(150, 1)),
    ]
    schema = "key string, spell_start timestamp_ntz, spell_end timestamp_ntz, n bigint"
    df = make_df(spark, [("k", *session, 1) for session in sessions], schema)
    merged = merge_sessions(df, ["key"], timedelta(minutes=15), "n")
    assert collect_sorted_tuples(merged) == [
        ("k", make_timestamp(0), make_timestamp(135), 4),
        ("k", make_timestamp(150, 1), make_timestamp(150, 1), 1),
    ]
