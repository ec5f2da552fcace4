"""The three standard reports, sorted for presentation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.facts import is_station
from spokehouse.operators.evaluation import shared
from spokehouse.operators.joins import lookup
from spokehouse.operators.ranking import top_per_group

TOP_STATIONS = 10


def build_station_demand_report(
    demand: DataFrame, stations: DataFrame, top: int = TOP_STATIONS
) -> DataFrame:
    """List each rider segment's busiest start stations, followed by its ``unknown`` station row.

    ``unknown`` is not a real location, so it is not ranked; its share of the segment shows how much
    demand is excluded from the ranking. Trips with a null segment are dropped.
    """
    is_named_station = is_station("station_key")
    demand = shared(demand.where(F.isnotnull("member_casual")))
    segment_totals = demand.groupBy("member_casual").agg(
        F.sum("trip_count").alias("segment_trip_count")
    )
    labelled_demand = demand.withColumn(
        "station_group",
        F.when(is_named_station, "named_station").otherwise("unknown_station"),
    )
    rank_order = [F.desc("trip_count"), F.asc("station_key")]
    top_stations = top_per_group(
        labelled_demand, ["member_casual", "station_group"], rank_order, top, "position"
    )
    station_names = stations.select(
        "station_key", F.col("historical_station_name").alias("station_name")
    ).distinct()
    report = (
        lookup(top_stations, segment_totals, ["member_casual"], "inner")
        .join(station_names, "station_key")
        .select(
            "station_group",
            "member_casual",
            "station_key",
            "station_name",
            "trip_count",
            "segment_trip_count",
            "valid_duration_trip_count",
            "avg_valid_duration_seconds",
            F.when(
                ~is_named_station, F.col("trip_count") / F.col("segment_trip_count")
            ).alias("unknown_trip_share"),
            F.when(is_named_station, F.col("position")).alias("demand_rank"),
        )
    )
    return _sort_nulls_last(report, "member_casual", "station_group", "demand_rank")


def build_usage_patterns_report(usage: DataFrame) -> DataFrame:
    """Sort the usage mart by weekday (Sunday first), start hour and rider segment."""
    return _sort_nulls_last(
        usage.drop("mart_key"), "day_of_week", "start_hour", "member_casual"
    )


def build_bike_mix_report(bike_mix: DataFrame) -> DataFrame:
    """Sort the bike mix mart by rider segment and bike type."""
    return _sort_nulls_last(bike_mix.drop("mart_key"), "member_casual", "rideable_type")


def _sort_nulls_last(df: DataFrame, *columns: str) -> DataFrame:
    return df.orderBy(*map(F.asc_nulls_last, columns))
