"""Test that approximate aggregates stay within their documented error bounds."""

import bisect
import random
from collections import defaultdict

import pytest

from spokehouse.analytics import queries
from spokehouse.analytics.durations import estimate_percentiles_by_station
from spokehouse.analytics.sketches import estimate_distinct_counts
from spokehouse.sources.months import filter_by_months
from tests.builders import make_df
from tests.support import get_spec_rows, collect_sorted_tuples


def assert_within_rank_error(
    estimates: list[tuple], durations: dict[str, list[int]]
) -> None:
    assert [row[0] for row in estimates] == sorted(durations)
    for station, count, *quantiles in estimates:
        sorted_durations = sorted(durations[station])
        assert count == len(sorted_durations) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(sorted_durations, value) + 1
            max_rank = bisect.bisect_right(sorted_durations, value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_duration_quantiles(spark, odd_dir):
    durations = defaultdict(list)
    for row in get_spec_rows("fct_trips", odd_dir):
        if row["duration_is_valid"]:
            durations[row["start_station_key"]].append(row["duration_seconds"])
    assert_within_rank_error(
        collect_sorted_tuples(queries.approx_duration_quantiles(spark, odd_dir)),
        durations,
    )


def test_duration_quantiles_for_station_spanning_many_partitions(spark):
    durations = random.Random(0).choices(range(1, 86_401), k=60_000)
    schema = "start_station_key string, duration_is_valid boolean, valid_duration_seconds bigint"
    trips_df = make_df(
        spark, [("hot", True, value) for value in durations], schema
    ).repartition(40)
    assert_within_rank_error(
        collect_sorted_tuples(estimate_percentiles_by_station(trips_df)),
        {"hot": durations},
    )


@pytest.mark.parametrize("data", ["odd_dir", "typical_dir"])
def test_approx_distinct_counts_for_any_month_selection(
    spark, warehouse, request, data
):
    data_dir = request.getfixturevalue(data)
    staged_rows = get_spec_rows("stg_trips", data_dir)

    def get_expected_counts(months: set[str]) -> tuple:
        rows = [row for row in staged_rows if row["source_month"] in months]
        keys = [
            ["ride_id"],
            ["start_station_id"],
            ["start_station_id", "end_station_id"],
        ]
        counts = [
            sum(
                None not in value
                for value in {tuple(map(row.get, key)) for row in rows}
            )
            for key in keys
        ]
        return len(rows), *(pytest.approx(count, rel=0.05, abs=2) for count in counts)

    months = sorted({row["source_month"] for row in staged_rows})
    expected = [(month, *get_expected_counts({month})) for month in months] + [
        (None, *get_expected_counts(set(months)))
    ]
    assert (
        collect_sorted_tuples(
            queries.approx_distinct_counts(spark, data_dir, warehouse)
        )
        == expected
    )
    sketches_df = filter_by_months(warehouse.read("monthly_sketches"), "202411,202503")
    assert collect_sorted_tuples(estimate_distinct_counts(sketches_df))[-1] == (
        None,
        *get_expected_counts({"202411", "202503"}),
    )
