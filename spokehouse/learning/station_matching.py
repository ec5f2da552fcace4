"""Match trip stations to snapshot stations with a classifier trained on manual reviews."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import distance_m
from spokehouse.functions.text import normalize_name
from spokehouse.learning.linear import Features, LinearModel, piecewise_linear_features
from spokehouse.models.station_dimension import latest_name, named_snapshot
from spokehouse.operators.joins import lookup, union_all
from spokehouse.stations.crosswalk import review_verdicts
from spokehouse.stations.names import STATION_PAIR_KEY, match_by_shared_names
from spokehouse.stations.places import match_by_location, snapshot_sites
from spokehouse.storage.scratch import materialize


def build_candidate_pairs(
    station_names: DataFrame,
    places: DataFrame,
    staged_stations: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Compute name similarity and distance for station pairs that share a name, are nearest by location or were reviewed.

    The first three inputs are read several times.
    """
    location_matches = (
        match_by_location(places, staged_stations).select(*STATION_PAIR_KEY).dropna()
    )
    candidates = union_all(
        [
            match_by_shared_names(station_names, staged_stations),
            location_matches,
            reviews.select(*STATION_PAIR_KEY),
        ]
    )
    pairs = candidates.groupBy(*STATION_PAIR_KEY).agg(
        (F.count("shared_names") > 0).alias("shares_name")
    )

    trip_name = normalize_name(latest_name()["station_name"]).alias("trip_name")
    trip_stations = (
        station_names.groupBy("historical_station_id")
        .agg(trip_name)
        .join(places, "historical_station_id", "left")
    )
    snapshot_names = (
        named_snapshot(staged_stations)
        .select("gbfs_station_id", "normalized_name")
        .distinct()
    )
    snapshot_attributes = union_all([snapshot_names, snapshot_sites(staged_stations)])

    name_columns = F.col("trip_name"), F.col("normalized_name")
    name_similarity = 1 - F.try_divide(
        F.levenshtein(*name_columns), F.greatest(*map(F.length, name_columns))
    )
    pair_distance_m = distance_m(
        *map(F.col, ("latitude", "longitude", "site_latitude", "site_longitude"))
    )
    return (
        lookup(
            lookup(pairs, trip_stations, ["historical_station_id"]),
            snapshot_attributes,
            ["gbfs_station_id"],
        )
        .groupBy(*STATION_PAIR_KEY, "shares_name")
        .agg(
            F.max(name_similarity).alias("name_likeness"),
            F.min(pair_distance_m).alias("distance_m"),
        )
    )


def score_candidates(
    candidates: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each pair's ``match_probability`` with a model trained on pairs reviewed before ``cutoff``.

    ``pair_role`` is ``train`` for those pairs, ``test`` for pairs reviewed later, and ``unreviewed`` otherwise.
    """
    review_date = F.col("reviewed_at").cast("date")
    pair_role = (
        F.when(review_date < cutoff, "train")
        .when(review_date >= cutoff, "test")
        .otherwise("unreviewed")
    )
    pairs = candidates.join(review_verdicts(reviews), list(STATION_PAIR_KEY), "left")
    pairs = materialize(pairs.withColumn("pair_role", pair_role))
    # Some verdicts are wrong, so regularize to avoid overfitting to label noise.
    estimator = LogisticRegression(regParam=0.02, tol=1e-4)
    features = _build_features()
    train_df = pairs.where("pair_role = 'train'").withColumn("weight", F.lit(1))
    model = LinearModel.fit(estimator, train_df, features, F.col("verdict"))
    return pairs.select(
        *STATION_PAIR_KEY,
        "verdict",
        "pair_role",
        model.probability(features).alias("match_probability")
    )


def _build_features() -> Features:
    return {
        "shares_name": F.col("shares_name"),
        "lacks_name": F.isnull("name_likeness"),
        **piecewise_linear_features(
            "name_likeness", F.col("name_likeness"), (0.3, 0.7)
        ),
        "lacks_distance": F.isnull("distance_m"),
        **piecewise_linear_features(
            "closeness", -F.log1p("distance_m"), (-8, -6, -5, -4)
        ),
    }
