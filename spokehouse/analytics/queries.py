"""Trip analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics.demand import (
    build_demand_cube,
    compute_peak_hours,
    compute_station_trend,
)
from spokehouse.analytics.durations import (
    find_duration_outliers,
    estimate_percentiles_by_station,
    compute_percentiles_by_type,
)
from spokehouse.analytics.fleet import compute_daily_balance, compute_hourly_fleet_usage
from spokehouse.analytics.routes import (
    build_route_demand,
    summarize_distance_bands,
    find_frequent_routes,
)
from spokehouse.analytics.sketches import (
    estimate_distinct_counts,
    build_monthly_sketches,
)
from spokehouse.models import inputs
from spokehouse.storage.warehouse import Warehouse


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak demand hour of the week per segment, for each station and the whole network."""
    return compute_peak_hours(inputs.trips(spark, data_dir))


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips over all 16 grouping sets of month, weekday, bike type and segment, for dashboards."""
    return build_demand_cube(inputs.trips(spark, data_dir))


def monthly_station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank start stations by monthly trip count, with the month-over-month rank change."""
    return compute_station_trend(inputs.trips(spark, data_dir))


def route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips on each route in both directions to show flow imbalances."""
    return build_route_demand(inputs.trips(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of station-to-station trips."""
    return find_frequent_routes(inputs.trips(spark, data_dir))


def trip_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips by straight-line distance band, with average speed and a count of implausibly fast trips."""
    return summarize_distance_bands(inputs.trips(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five exact trip duration percentiles per bike type and segment."""
    return compute_percentiles_by_type(inputs.trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of trip duration per start station."""
    return estimate_percentiles_by_station(inputs.trips(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips whose duration is valid but an outlier for their route."""
    return find_duration_outliers(inputs.trips(spark, data_dir))


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net bike flow and the minimum and maximum running balance per station and day."""
    return compute_daily_balance(inputs.trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly active trips and peak concurrency per bike type, for fleet sizing."""
    return compute_hourly_fleet_usage(inputs.trips(spark, data_dir))


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store ``monthly_sketches`` and use them to estimate distinct ride, start station and route counts."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    sketches = build_monthly_sketches(inputs.load_staged_trips(spark, data_dir))
    return estimate_distinct_counts(warehouse.store("monthly_sketches", sketches))
