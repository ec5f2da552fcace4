"""Test the station queries against brute-force results and on small synthetic cases."""

from collections import defaultdict

from spokehouse.stations import queries
from spokehouse.stations.history import build_station_history
from spokehouse.stations.succession import find_successors
from tests import brute_force
from tests.builders import fact, make_feed, make_df, make_trip
from tests.support import get_spec_rows, collect_sorted_tuples


def test_fuzzy_matches_are_suggested_for_unmatched_stations(spark, odd_dir):
    matches = get_spec_rows("station_matches", odd_dir)
    statuses = {row["historical_station_id"]: row["matching_status"] for row in matches}
    unmatched_aliases = defaultdict(set)
    snapshot_names = defaultdict(set)
    for row in get_spec_rows("station_aliases", odd_dir):
        if statuses[row["historical_station_id"]] == "unmatched":
            unmatched_aliases[row["historical_station_id"]].add(row["normalized_name"])
    for row in get_spec_rows("named_snapshot", odd_dir):
        snapshot_names[row["station_id"]].add(row["normalized_name"])

    expected = []
    for station_id, aliases in unmatched_aliases.items():
        pairs_by_candidate = {
            candidate_id: brute_force.edit_distance_pairs(aliases, names)
            for candidate_id, names in snapshot_names.items()
        }
        ranked = sorted(
            (min(distance for *_, distance in pairs), candidate_id)
            for candidate_id, pairs in pairs_by_candidate.items()
            if pairs
        )
        expected += [
            (station_id, candidate_id, distance, rank)
            for rank, (distance, candidate_id) in enumerate(ranked, start=1)
        ]
    assert expected and collect_sorted_tuples(
        queries.station_fuzzy_candidates(spark, odd_dir)
    ) == sorted(expected)


def test_successor_must_open_after_its_predecessor_has_closed(spark):
    departures = [
        ("A", "Quay", 1),
        ("A", None, 2),
        ("B", "QUAY *", 3),
        ("B", "Quay", 5),
        ("C", "Quay", 4),
    ]
    departures += [("D", "*", 1), ("E", "**", 2)]
    trips = [
        make_trip(
            start_station_id=station_id,
            start_station_name=name,
            started_at=f"2025-01-0{day}",
        )
        for station_id, name, day in departures
    ]
    actual = find_successors(fact(spark, trips))
    assert collect_sorted_tuples(actual, "station_key", "successor_key") == [
        ("historical:A", "historical:B")
    ]


def test_transient_station_id_does_not_break_successor_chain(spark):
    departures = [
        ("A", 1),
        ("A", 4),
        ("X", 2),
        ("Y", 4),
        ("B", 6),
        ("B", 7),
        ("C", 8),
        ("C", 9),
    ]
    trips = [
        make_trip(start_station_id=station_id, started_at=f"2025-01-0{day}")
        for station_id, day in departures
    ]
    actual = collect_sorted_tuples(
        find_successors(fact(spark, trips)), "station_key", "successor_key"
    )
    assert [predecessor[-1] + successor[-1] for predecessor, successor in actual] == [
        "AB",
        "BC",
        "XY",
        "YB",
    ]


def test_history_closes_version_on_change_or_removal_and_ignores_invalid_feeds(spark):
    low_capacity, high_capacity = (
        [{"station_id": "g1", "capacity": capacity}] for capacity in (10, 20)
    )
    payloads = [
        low_capacity,
        "{ made-up damage",
        high_capacity + low_capacity,
        high_capacity,
        [],
        high_capacity,
    ]
    feeds = make_df(
        spark,
        [make_feed(day, payload, day) for day, payload in enumerate(payloads, start=1)],
        "station_feeds",
    )
    versions = build_station_history(feeds).selectExpr(
        "version_number", "capacity", "day(valid_from)", "day(valid_to)", "ended_by"
    )
    assert collect_sorted_tuples(versions) == [
        (1, 10, 1, 4, "changed"),
        (2, 20, 4, 5, "removed"),
        (3, 20, 6, None, None),
    ]
