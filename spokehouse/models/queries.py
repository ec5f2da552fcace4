"""Entry points that build a single model or report from a data directory.

Facts, dimensions and marts overwrite their table in ``warehouse``, or in the directory's default warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import inputs
from spokehouse.models.calendar import build_calendar
from spokehouse.models.facts import build_trip_fact
from spokehouse.models.marts import (
    build_bike_mix,
    build_station_demand,
    build_usage_patterns,
)
from spokehouse.models.reports import (
    build_bike_mix_report,
    build_station_demand_report,
    build_usage_patterns_report,
)
from spokehouse.models.station_dimension import build_station_dimension, label_stations
from spokehouse.storage.warehouse import Warehouse


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw trips into typed columns, converting blank or unparseable values to null."""
    return inputs.load_staged_trips(spark, data_dir)


def stg_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each snapshot station into typed columns, keeping its raw JSON."""
    return inputs.load_staged_stations(spark, data_dir)


def fct_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the deduplicated usable trips with dimension keys and durations, partitioned by source month."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    trips = build_trip_fact(inputs.load_staged_trips(spark, data_dir))
    return warehouse.store("fct_trips", trips, "source_month")


def dim_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one row per day from the earliest to the latest trip timestamp, including days without trips."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    return warehouse.store(
        "dim_date", build_calendar(inputs.load_staged_trips(spark, data_dir))
    )


def dim_station(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the stations referenced by trips, with snapshot attributes for unambiguous matches."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    stations = build_station_dimension(
        inputs.load_staged_trips(spark, data_dir),
        inputs.load_staged_stations(spark, data_dir),
    )
    return warehouse.store("dim_station", stations)


def mart_station_demand(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write trip counts and mean duration by start station and rider segment."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    demand = build_station_demand(inputs.trips(spark, data_dir))
    return warehouse.store("mart_station_demand", demand)


def mart_usage_patterns(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write trip counts and mean duration by weekday, start hour and rider segment."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    usage = build_usage_patterns(inputs.trips(spark, data_dir))
    return warehouse.store("mart_usage_patterns", usage)


def mart_bike_mix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the breakdown of each rider segment's trips by bike type."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    return warehouse.store(
        "mart_bike_mix", build_bike_mix(inputs.trips(spark, data_dir))
    )


def report_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider segment's top ten start stations and its share of trips with an unknown start station."""
    demand = build_station_demand(inputs.trips(spark, data_dir))
    return build_station_demand_report(
        demand, label_stations(inputs.load_station_names(spark, data_dir))
    )


def report_usage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly trip starts for each rider segment, from Sunday to Saturday."""
    return build_usage_patterns_report(
        build_usage_patterns(inputs.trips(spark, data_dir))
    )


def report_bike_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bike type usage for each rider segment."""
    return build_bike_mix_report(build_bike_mix(inputs.trips(spark, data_dir)))
