"""Trip demand by start station and time."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import month_key, previous_month_key, weekday_number
from spokehouse.models.facts import is_station
from spokehouse.models.measures import (
    MEASURES,
    sum_additive_measures,
    total_trips,
    with_mean_duration,
)
from spokehouse.operators.ranking import with_rank

ALL_STATIONS = "all"

# Stations are hashed into buckets and indexed per bucket to avoid a single-partition sort.
_STATION_BUCKETS = 512


def compute_peak_hours(trips: DataFrame) -> DataFrame:
    """Return the busiest weekday and hour per segment, for each start station and overall (``all``)."""
    started_at = F.col("started_at")
    group_cols = ("station_key", "member_casual")
    time_cols = ("day_of_week", "start_hour")
    with_time_cols = trips.withColumns(
        {
            "day_of_week": weekday_number(started_at),
            "start_hour": F.hour(started_at).cast("long"),
        }
    )
    exploded = with_time_cols.withColumn(
        "station_key", F.explode(F.array("start_station_key", F.lit(ALL_STATIONS)))
    )
    # Each window partition has at most 168 rows, one per hour of the week.
    group_window = Window.partitionBy(*group_cols)
    ranked = with_mean_duration(
        total_trips(exploded, *group_cols, *time_cols)
    ).withColumns(
        {
            "position": F.row_number().over(
                group_window.orderBy(F.desc("trip_count"), *time_cols)
            ),
            "peak_share": F.col("trip_count") / F.sum("trip_count").over(group_window),
        }
    )
    return ranked.where("position = 1").select(
        *group_cols, *time_cols, *MEASURES, "peak_share"
    )


def build_demand_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trip measures and distinct start station counts by month, weekday, bike type and segment.

    ``rolled_up`` is the grouping ID, with one bit per rolled-up dimension, which distinguishes subtotals from
    nulls in the data. Trips are pre-aggregated by station, so the cube expands groups rather than trips.
    Distinct stations are counted with 64-bit bitmaps to avoid keeping one row per cell and station.
    """
    started_at = F.col("started_at")
    dimensions = ("start_month", "day_of_week", "rideable_type", "member_casual")
    station = F.when(is_station("start_station_key"), F.col("start_station_key")).alias(
        "station"
    )
    with_date_cols = trips.withColumns(
        {
            "start_month": month_key(started_at),
            "day_of_week": weekday_number(started_at),
        }
    )
    station_totals = _with_station_bits(
        total_trips(with_date_cols, *dimensions, station)
    )
    grouping_sets = [
        ["block", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    block_totals = station_totals.groupingSets(grouping_sets, "block", *dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sum_additive_measures(),
        F.bit_or("bit").alias("bits")
    )
    station_count = F.sum(F.bit_count("bits")).alias("start_station_count")
    cube = block_totals.groupBy("rolled_up", *dimensions).agg(
        *sum_additive_measures(), station_count
    )
    return with_mean_duration(cube).select(
        "rolled_up", *dimensions, *MEASURES, "start_station_count"
    )


def compute_station_trend(trips: DataFrame) -> DataFrame:
    """Return each start station's monthly trip count and rank, compared with the previous calendar month."""
    month = F.col("start_month")
    monthly_counts = (
        trips.where(is_station("start_station_key"))
        .groupBy(
            F.col("start_station_key").alias("station_key"),
            month_key(F.col("started_at")).alias("start_month"),
        )
        .agg(F.count("*").alias("trip_count"))
    )
    ranked = with_rank(
        monthly_counts,
        ["start_month"],
        [F.desc("trip_count"), F.asc("station_key")],
        "demand_rank",
    )
    station_window = Window.partitionBy("station_key").orderBy(month)
    has_previous_month = F.lag(month).over(station_window) == previous_month_key(month)
    return ranked.withColumns(
        {
            "previous_trip_count": F.when(
                has_previous_month, F.lag("trip_count").over(station_window)
            ).otherwise(0),
            "rank_change": F.when(
                has_previous_month,
                F.lag("demand_rank").over(station_window) - F.col("demand_rank"),
            ),
        }
    )


def _with_station_bits(df: DataFrame) -> DataFrame:
    """Assign each ``station`` a unique ``bit`` within a 64-bit bitmap ``block``. A null station sets no bit."""
    bucketed = df.withColumn(
        "lane", F.pmod(F.xxhash64("station"), F.lit(_STATION_BUCKETS))
    )
    indexed = bucketed.withColumn(
        "number", F.dense_rank().over(Window.partitionBy("lane").orderBy("station")) - 1
    )
    return indexed.withColumns(
        {
            "block": F.expr("number div 64") * _STATION_BUCKETS + F.col("lane"),
            "bit": F.when(
                F.isnotnull("station"), F.expr("shiftleft(1L, number % 64)")
            ).otherwise(0),
        }
    )
