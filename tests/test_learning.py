"""Tests for the ML models: holdout accuracy, data leakage, and behaviour with little or no training data."""

import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.learning import queries
from spokehouse.learning.demand_forecast import backtest_forecast
from spokehouse.learning.ride_durations import predict_durations
from spokehouse.learning.rider_segments import score_segments
from spokehouse.learning.station_matching import score_candidates
from spokehouse.learning.station_types import cluster_profiles
from spokehouse.models import inputs
from spokehouse.storage.warehouse import Warehouse
from tests.brute_force import pairwise_auc
from tests.builders import add_parquet_files, fact, make_df, read_rows, make_trip
from tests.support import get_spec_rows, collect_sorted_tuples

CUTOFF = datetime(2025, 4, 1)
MINIMAL_APRIL_TRIP = dict.fromkeys(make_trip()) | {
    "ride_id": "bare",
    "started_at": "2025-04-01",
    "source_month": "202504",
    "source_file": "202504.zip",
}


@pytest.fixture(scope="module")
def trips(typical_dir) -> list[dict]:
    return get_spec_rows("fct_trips", typical_dir)


def test_casual_rides_score_above_member_rides(spark, typical_dir, trips, warehouse):
    scores = defaultdict(list)
    for row in queries.rider_segment_model(spark, typical_dir, warehouse).collect():
        assert 0 <= row.casual_probability <= 1
        scores[row.member_casual].append(row.casual_probability)
    holdout_counts = Counter(
        row["member_casual"] for row in trips if row["started_at"] >= CUTOFF
    )
    assert {
        segment: len(values) for segment, values in scores.items()
    } == holdout_counts
    assert pairwise_auc(scores["casual"], scores["member"]) > 0.75

    same_features_df = fact(
        spark,
        [make_trip("r1", member_casual="casual"), make_trip("r2", member_casual=None)],
    )
    assert (
        score_segments(Warehouse(spark, warehouse.root), same_features_df)
        .distinct()
        .count()
        == 1
    )


def test_duration_model_beats_median_baseline(spark, typical_dir, trips, warehouse):
    predictions_df = queries.trip_duration_model(spark, typical_dir, warehouse)
    rows = collect_sorted_tuples(
        predictions_df, "valid_duration_seconds", "predicted_seconds"
    )
    assert len(rows) == sum(row["started_at"] >= CUTOFF for row in trips)
    assert all(0 < predicted <= 86_400 for _, predicted in rows)
    train_durations = [
        row["duration_seconds"]
        for row in trips
        if row["duration_is_valid"] and row["started_at"] < CUTOFF
    ]
    log_actual, log_predicted = np.log([row for row in rows if row[0]]).T
    assert (
        np.abs(log_predicted - log_actual).mean()
        < 0.7 * np.abs(np.log(statistics.median(train_durations)) - log_actual).mean()
    )

    same_features_df = fact(spark, [make_trip("r1"), make_trip("r2", ended_at=None)])
    assert (
        predict_durations(Warehouse(spark, warehouse.root), same_features_df)
        .distinct()
        .count()
        == 1
    )


def test_trip_models_without_training_trips(spark, tmp_path):
    data_dir = add_parquet_files(tmp_path, raw_trips=[MINIMAL_APRIL_TRIP])
    assert collect_sorted_tuples(
        queries.rider_segment_model(spark, data_dir), "casual_probability"
    ) == [(0.5,)]
    assert collect_sorted_tuples(
        queries.trip_duration_model(spark, data_dir), "predicted_seconds"
    ) == [(None,)]


def test_trip_models_with_a_single_training_trip(spark, tmp_path):
    data_dir = add_parquet_files(tmp_path, raw_trips=[make_trip(), MINIMAL_APRIL_TRIP])
    assert (
        0
        <= queries.rider_segment_model(spark, data_dir).first().casual_probability
        < 0.5
    )
    assert queries.trip_duration_model(
        spark, data_dir
    ).first().predicted_seconds == pytest.approx(600)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, typical_dir, trips
):
    departures = Counter(
        (row["start_station_key"], row["started_at"].date()) for row in trips
    )
    stations = sorted(
        {key for key, day in departures if day < CUTOFF.date()} - {"unknown"}
    )
    days = [
        (CUTOFF.date() + timedelta(offset), date(2025, 3, 25 + offset % 7))
        for offset in range(14)
    ]
    rows = collect_sorted_tuples(queries.station_demand_forecast(spark, typical_dir))
    assert [row[:4] for row in rows] == [
        (key, day, departures[key, day], departures[key, baseline_day])
        for key in stations
        for day, baseline_day in days
    ]
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert (
        predicted.min() >= 0
        and np.abs(predicted - actual).sum() < 0.85 * np.abs(baseline - actual).sum()
    )

    train_df = inputs.trips(spark, typical_dir).where("start_date_key < 20250401")
    assert [
        row[-1]
        for row in collect_sorted_tuples(backtest_forecast(train_df, CUTOFF.date()))
    ] == predicted.tolist()


def test_station_clusters_are_compact(spark, typical_dir, trips):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in trips:
        hourly_counts[row["start_station_key"]][row["started_at"].hour] += 1
    keys, counts, clusters, distances = map(
        np.array,
        zip(*collect_sorted_tuples(queries.station_usage_clusters(spark, typical_dir))),
    )
    assert dict(zip(keys, counts)) == {
        k: n.sum() for k, n in hourly_counts.items() if n.sum() >= 30 and k != "unknown"
    }
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]

    profiles = np.array([hourly_counts[key] / hourly_counts[key].sum() for key in keys])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(keys)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert (distances**2).sum() <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    ("shares", "clusters"),
    [
        ([0.5, 0.1, 0.5], [0, 1, 0]),
        ([0.9] * 50 + [0.5, 0.3, 0.1, 0.1001], [0] * 50 + [1, 2, 3, 3]),
    ],
)
def test_few_distinct_profiles_use_as_many_clusters_as_possible(
    spark, shares, clusters
):
    stations = [(f"s{number:02}", 30, share) for number, share in enumerate(shares)]
    stations_df = make_df(
        spark, stations, "station_key string, trip_count bigint, x double"
    )
    profiles_df = stations_df.withColumn(
        "profile", F.concat(F.array("x", 1 - F.col("x")), F.lit([0.0] * 22))
    ).drop("x")
    assert [
        row[2] for row in collect_sorted_tuples(cluster_profiles(profiles_df))
    ] == clusters


def test_station_matches_score_above_non_matches(spark, large_dir):
    """Use the large dataset, which has enough holdout pairs to outweigh label noise in the reviews."""

    def get_pair_key(row: dict) -> tuple[str, str]:
        return row["historical_station_id"], row["gbfs_station_id"]

    candidates = get_spec_rows("station_match_candidates", large_dir) + get_spec_rows(
        "proposed_matches", large_dir
    )
    expected = dict.fromkeys(
        map(get_pair_key, candidates + read_rows(large_dir, "station_reviews")),
        (None, "unreviewed"),
    )
    for review in get_spec_rows("review_verdicts", large_dir):
        expected[get_pair_key(review)] = review["is_same"], (
            "train" if review["reviewed_at"] < datetime(2025, 6, 1) else "test"
        )
    rows = collect_sorted_tuples(queries.station_match_model(spark, large_dir))
    assert [row[:4] for row in rows] == sorted(
        (*key, *label) for key, label in expected.items()
    )
    assert all(0 <= row[4] <= 1 for row in rows)
    positive_scores, negative_scores = (
        [row[4] for row in rows if row[2:4] == (is_same, "test")]
        for is_same in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 50
    assert pairwise_auc(positive_scores, negative_scores) > 0.9


def test_match_model_does_not_train_on_holdout_reviews(spark):
    schema = "historical_station_id string, gbfs_station_id string, shares_name boolean, name_likeness double"
    candidates_df = make_df(
        spark,
        [("A", "g1", True, 1, 5), ("A", "g2", False, None, None)],
        f"{schema}, distance_m double",
    )
    reviews = [
        (1, "A", "g1", False, datetime(2025, 5, 31)),
        (2, "A", "g1", True, datetime(2025, 6, 1)),
    ]
    scored_df = score_candidates(
        candidates_df, make_df(spark, reviews, "station_reviews"), date(2025, 6, 1)
    )
    assert collect_sorted_tuples(scored_df) == [
        ("A", "g1", True, "test", 0.5),
        ("A", "g2", None, "unreviewed", 0.5),
    ]
