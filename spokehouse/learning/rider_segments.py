"""Classify rides as casual or member using time, speed and location features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.learning.linear import (
    Features,
    LinearModel,
    piecewise_linear_features,
    bin_midpoint,
)
from spokehouse.models.facts import is_station, trip_distance_m
from spokehouse.operators.evaluation import add_pushdown_barrier
from spokehouse.operators.joins import salted_lookup
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import Warehouse

WEIGHTS_TABLE = "rider_segment_weights"
STATION_RIDERS_TABLE = "rider_segment_stations"

# Prior strength, in trips, for shrinking a station's casual-rider share towards the global share.
_PRIOR_TRIPS = 20
_MAX_SPEED_MPS = 8
_BOOLEAN_FEATURES = ("is_weekend", "is_electric", "starts_dockless", "ends_dockless")


def train_segment_model(warehouse: Warehouse, trips: DataFrame) -> None:
    """Fit a logistic regression on member and casual trips, and store the model."""
    is_casual = (F.col("member_casual") == "casual").cast("int")
    rides = materialize(
        _extract_trip_attributes(
            trips.where(F.col("member_casual").isin("member", "casual")),
            "member_casual",
        )
    )
    global_share = rides.agg(F.avg(is_casual)).first()[0] or 0.0
    station_counts = rides.groupBy("start_station_key").agg(
        F.count("*").alias("station_trips"),
        (F.sum(is_casual) - F.count("*") * global_share).alias("casual_surplus"),
    )
    with warehouse.update() as update:
        rides = _with_station_counts(
            rides, update.replace(STATION_RIDERS_TABLE, station_counts)
        )
        # Leave-one-out encoding: exclude each trip from its station's counts to avoid target leakage.
        share_deviation = _casual_share_deviation(
            F.col("casual_surplus") - (is_casual - global_share),
            F.col("station_trips") - 1,
        )
        feature_groups = rides.groupBy(
            "member_casual",
            *_BOOLEAN_FEATURES,
            "hour",
            "log_seconds",
            "metres_a_second",
            share_deviation,
        )
        train_df = materialize(feature_groups.agg(F.count("*").alias("weight")))
        model = LinearModel.fit(
            LogisticRegression(regParam=1e-3, tol=1e-4),
            train_df,
            _build_features(),
            is_casual,
        )
        update.replace(WEIGHTS_TABLE, model.to_table(warehouse.spark))


def score_segments(
    warehouse: Warehouse, trips: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Score each trip with the stored model, returning ``passthrough_columns`` and ``casual_probability``."""
    version = warehouse.current()
    probability = LinearModel.from_table(version.read(WEIGHTS_TABLE)).probability(
        _build_features()
    )
    rides = _with_station_counts(
        _extract_trip_attributes(trips, *passthrough_columns),
        version.read(STATION_RIDERS_TABLE),
    )
    rides = rides.select(
        "*", _casual_share_deviation(F.col("casual_surplus"), F.col("station_trips"))
    )
    # Fusing feature extraction and scoring into one generated method would make it too large for the JVM to compile.
    return add_pushdown_barrier(rides, *rides.columns).select(
        *passthrough_columns, probability.alias("casual_probability")
    )


def _with_station_counts(rides: DataFrame, station_counts: DataFrame) -> DataFrame:
    return salted_lookup(
        rides, station_counts, ["start_station_key"], F.struct("hour", "log_seconds")
    )


def _extract_trip_attributes(trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    started_at = F.col("started_at")
    duration_seconds = F.col("valid_duration_seconds")
    speed = F.col("_speed")
    return trips.withColumn("_speed", trip_distance_m() / duration_seconds).select(
        *dict.fromkeys([*passthrough_columns, "start_station_key"]),
        (F.weekday(started_at) >= 5).alias("is_weekend"),
        (F.col("rideable_type") == "electric_bike").alias("is_electric"),
        (~is_station("start_station_key")).alias("starts_dockless"),
        (~is_station("end_station_key")).alias("ends_dockless"),
        F.hour(started_at).alias("hour"),
        bin_midpoint(F.log(duration_seconds), 0.5).alias("log_seconds"),
        bin_midpoint(
            F.when(speed > _MAX_SPEED_MPS, _MAX_SPEED_MPS).otherwise(speed), 0.5
        ).alias("metres_a_second"),
    )


def _casual_share_deviation(casual_surplus: Column, trip_count: Column) -> Column:
    """Return the start station's smoothed casual-rider share minus the global share, binned."""
    return bin_midpoint(casual_surplus / (trip_count + _PRIOR_TRIPS), 0.05).alias(
        "station_leaning"
    )


def _build_features() -> Features:
    speed = F.col("metres_a_second")
    fourier_terms = {
        f"{trig_fn.__name__}_{cycles_per_day}_a_day": trig_fn(
            F.col("hour") * (cycles_per_day * math.tau / 24)
        )
        for cycles_per_day in (1, 2, 3)
        for trig_fn in (F.sin, F.cos)
    }
    return {
        **{flag: F.col(flag) for flag in _BOOLEAN_FEATURES},
        **fourier_terms,
        **{
            f"weekend_{name}": F.when(F.col("is_weekend"), term)
            for name, term in fourier_terms.items()
        },
        "lacks_duration": F.isnull("log_seconds"),
        **piecewise_linear_features("log_seconds", F.col("log_seconds"), (4, 6, 7, 8)),
        "lacks_speed": speed.isNull(),
        **piecewise_linear_features("speed", speed, (0.25, 0.75, 1.25, 2, 3)),
        **piecewise_linear_features(
            "electric_speed", F.when(F.col("is_electric"), speed), (0.25, 1.5, 3)
        ),
        "station_leaning": F.col("station_leaning"),
    }
