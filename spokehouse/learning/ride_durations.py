"""Predict ride duration without using the ride's end time."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.learning.linear import (
    Features,
    LinearModel,
    piecewise_linear_features,
    bin_midpoint,
)
from spokehouse.models.facts import (
    MAX_VALID_DURATION_SECONDS,
    is_station,
    trip_distance_m,
)
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import Warehouse

WEIGHTS_TABLE = "ride_duration_weights"

_BOOLEAN_FEATURES = (
    "is_weekend",
    "is_electric",
    "is_classic",
    "is_casual",
    "is_loop",
    "starts_dockless",
    "ends_dockless",
)


def train_duration_model(warehouse: Warehouse, trips: DataFrame) -> None:
    """Fit a least-squares regression of log duration on trips with a valid duration, and store the model."""
    feature_groups = _extract_trip_attributes(
        trips.where("duration_is_valid"), "duration_seconds"
    ).groupBy(*_BOOLEAN_FEATURES, "log_metres")
    train_df = feature_groups.agg(
        F.count("*").alias("weight"),
        F.avg(F.log("duration_seconds")).alias("log_seconds"),
    )
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    model = LinearModel.fit(
        estimator, materialize(train_df), _build_features(), F.col("log_seconds")
    )
    warehouse.store(WEIGHTS_TABLE, model.to_table(warehouse.spark))


def predict_durations(
    warehouse: Warehouse, trips: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return ``passthrough_columns`` and ``predicted_seconds``, clipped to the valid range (null if the model is unfitted)."""
    model = LinearModel.from_table(warehouse.read(WEIGHTS_TABLE))
    predicted_seconds = F.exp(model.score(_build_features()))
    if model.weights:
        predicted_seconds = F.least(
            F.greatest(predicted_seconds, F.lit(1)), F.lit(MAX_VALID_DURATION_SECONDS)
        )
    return _extract_trip_attributes(trips, *passthrough_columns).select(
        *passthrough_columns, predicted_seconds.alias("predicted_seconds")
    )


def _extract_trip_attributes(trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    starts_docked = is_station("start_station_key")
    return trips.select(
        *passthrough_columns,
        (F.weekday("started_at") >= 5).alias("is_weekend"),
        (F.col("rideable_type") == "electric_bike").alias("is_electric"),
        (F.col("rideable_type") == "classic_bike").alias("is_classic"),
        (F.col("member_casual") == "casual").alias("is_casual"),
        (
            starts_docked & (F.col("start_station_key") == F.col("end_station_key"))
        ).alias("is_loop"),
        (~starts_docked).alias("starts_dockless"),
        (~is_station("end_station_key")).alias("ends_dockless"),
        bin_midpoint(F.log1p(trip_distance_m()), 0.05).alias("log_metres"),
    )


def _build_features() -> Features:
    return {
        **{flag: F.col(flag) for flag in _BOOLEAN_FEATURES},
        "lacks_distance": F.isnull("log_metres"),
        **piecewise_linear_features(
            "log_metres", F.col("log_metres"), (0, 4, 4.5, 5, 5.5, 6, 7, 8, 9, 10)
        ),
    }
