"""Volume and completeness monitors for data that passes every check but may still be incomplete."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import month_key
from spokehouse.models.calendar import build_date_spine
from spokehouse.models.facts import is_station
from spokehouse.storage.scratch import materialize


def flag_daily_volume(
    trips: DataFrame, lookback_weeks: int = 4, threshold_factor: float = 2.0
) -> DataFrame:
    """Compare each day's trip count with the mean for the same weekday over the previous ``lookback_weeks``.

    A day is ``low`` or ``high`` if it deviates by more than ``threshold_factor``. Days with no trips are
    included, since that is how a missing file shows up.
    """
    day = F.col("date_day")
    trip_count = F.col("trip_count")
    baseline = F.col("baseline")
    start_day = F.col("started_at").cast("date").alias("date_day")
    daily_counts = materialize(
        trips.groupBy(start_day).agg(F.count("*").alias("trip_count"))
    )
    lookback_window = (
        Window.partitionBy(F.dayofweek(day))
        .orderBy(day)
        .rowsBetween(-lookback_weeks, -1)
    )
    status = (
        F.when(baseline.isNull(), "no_baseline")
        .when(trip_count < baseline / threshold_factor, "low")
        .when(trip_count > baseline * threshold_factor, "high")
        .otherwise("ok")
    )
    return (
        build_date_spine(daily_counts, day, day)
        .join(daily_counts, "date_day", "left")
        .fillna({"trip_count": 0})
        .withColumn(
            "baseline",
            F.when(
                F.count(trip_count).over(lookback_window) == lookback_weeks,
                F.avg(trip_count).over(lookback_window),
            ),
        )
        .withColumn("volume_status", status)
    )


def monthly_coverage(trips: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute unknown-station, station-match, invalid-duration and late-arriving trip shares by month and segment."""
    group_keys = ("source_month", "member_casual")
    start_month = F.lpad(month_key(F.col("started_at")).cast("string"), 6, "0")
    station_counts = trips.groupBy(
        *group_keys, F.col("start_station_key").alias("station_key")
    ).agg(
        F.count("*").alias("trips"),
        F.count_if(~is_station("end_station_key")).alias("unknown_ends"),
        F.count_if(~F.col("duration_is_valid")).alias("invalid_durations"),
        F.count_if(start_month < F.col("source_month")).alias("late_trips"),
    )

    def count_trips_if(condition: Column) -> Column:
        return F.when(condition, F.col("trips")).otherwise(0)

    numerators = {
        "unknown_start_share": count_trips_if(~is_station("station_key")),
        "unknown_end_share": F.col("unknown_ends"),
        "matched_start_share": count_trips_if(F.col("matching_status") == "matched"),
        "ambiguous_start_share": count_trips_if(
            F.col("matching_status") == "ambiguous"
        ),
        "invalid_duration_share": F.col("invalid_durations"),
        "late_share": F.col("late_trips"),
    }
    shares = [
        (F.sum(numerator) / F.sum("trips")).alias(name)
        for name, numerator in numerators.items()
    ]
    counts_with_status = station_counts.join(
        matches.select("station_key", "matching_status"), "station_key", "left"
    )
    return counts_with_status.groupBy(*group_keys).agg(
        F.sum("trips").alias("trip_count"), *shares
    )


def classify_durations(trips: DataFrame) -> DataFrame:
    """Compute trip counts and shares by month, bike type and duration quality (``valid`` or the failure reason)."""
    duration = F.col("duration_seconds")
    group_keys = ("source_month", "rideable_type")
    quality = (
        F.when(F.col("duration_is_valid"), "valid")
        .when(duration.isNull(), "no_end")
        .when(duration < 0, "negative")
        .when(duration == 0, "zero")
        .otherwise("too_long")
    )
    counts = trips.groupBy(*group_keys, quality.alias("duration_quality")).agg(
        F.count("*").alias("trip_count")
    )
    return counts.withColumn(
        "trip_share",
        F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy(*group_keys)),
    )


def summarize_matches(station_names: DataFrame, matches: DataFrame) -> DataFrame:
    """Count stations, their trip starts and ends, and distinct matched snapshot stations per matching status."""
    station_usage = station_names.groupBy("historical_station_id").agg(
        F.sum("observation_count").alias("observation_count")
    )
    return (
        matches.join(station_usage, "historical_station_id")
        .groupBy("matching_status")
        .agg(
            F.count("*").alias("station_count"),
            F.sum("observation_count").alias("observation_count"),
            F.count_distinct("gbfs_station_id").alias("snapshot_station_count"),
        )
    )
