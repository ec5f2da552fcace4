"""Trip duration distributions: percentiles and outliers that the mean does not capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.facts import ROUTE_KEYS, filter_station_to_station_trips
from spokehouse.operators.joins import lookup
from spokehouse.operators.quantiles import exact_percentiles
from spokehouse.storage.scratch import materialize

EXACT_PERCENTILES = (25, 50, 75, 95, 99)
APPROX_PERCENTILES = (50, 90, 99)


def compute_percentiles_by_type(trips: DataFrame) -> DataFrame:
    """Compute exact percentiles of valid durations by bike type and segment."""
    percentiles = {
        f"p{percentile}_seconds": percentile for percentile in EXACT_PERCENTILES
    }
    group_cols = ["rideable_type", "member_casual"]
    return exact_percentiles(
        trips,
        group_cols,
        "valid_duration_seconds",
        percentiles,
        "valid_duration_trip_count",
    )


def estimate_percentiles_by_station(
    trips: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate median and tail durations per start station using mergeable, bounded-size quantile sketches."""
    fractions = [percentile / 100 for percentile in APPROX_PERCENTILES]
    estimates = F.percentile_approx(
        "valid_duration_seconds", fractions, int(1 / rank_error)
    )
    return (
        trips.where("duration_is_valid")
        .groupBy(F.col("start_station_key").alias("station_key"))
        .agg(
            F.count("*").alias("valid_duration_trip_count"),
            *(
                estimates[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(APPROX_PERCENTILES)
            ),
        )
    )


def find_duration_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return valid one-way station trips with a duration over ``iqr_multiplier`` IQRs outside the route's quartiles."""
    is_one_way = F.col("start_station_key") != F.col("end_station_key")
    valid_trips = filter_station_to_station_trips(trips).where(
        F.col("duration_is_valid") & is_one_way
    )
    valid_trips = materialize(
        valid_trips.select("ride_id", "source_file", *ROUTE_KEYS, "duration_seconds")
    )
    quartiles = {"q1_seconds": 25, "q3_seconds": 75}
    route_stats = exact_percentiles(
        valid_trips, ROUTE_KEYS, "duration_seconds", quartiles, "route_trip_count"
    )
    q1, q3 = map(F.col, quartiles)
    margin = iqr_multiplier * (q3 - q1)
    return (
        lookup(
            valid_trips,
            route_stats.where(F.col("route_trip_count") >= min_trips),
            ROUTE_KEYS,
            "inner",
        )
        .where(~F.col("duration_seconds").between(q1 - margin, q3 + margin))
        .select(*valid_trips.columns, *quartiles, "route_trip_count")
    )
