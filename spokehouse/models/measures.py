"""Trip measures shared by all marts.

Measures are kept as additive integer totals for as long as possible. Integer addition and
subtraction are exact, so means do not depend on partitioning or row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDITIVE_MEASURES = ("trip_count", "valid_duration_trip_count", "total_valid_seconds")
MEASURES = ("trip_count", "valid_duration_trip_count", "avg_valid_duration_seconds")


def total_trips(trips: DataFrame, *grain: str | Column) -> DataFrame:
    """Compute the trip count and the count and sum of valid durations for each group."""
    return trips.groupBy(*grain).agg(
        F.count("*").alias("trip_count"),
        F.count("valid_duration_seconds").alias("valid_duration_trip_count"),
        F.coalesce(F.sum("valid_duration_seconds"), F.lit(0)).alias(
            "total_valid_seconds"
        ),
    )


def sum_additive_measures() -> list[Column]:
    """Return a sum expression for each additive measure."""
    return [F.sum(measure).alias(measure) for measure in ADDITIVE_MEASURES]


def roll_up(totals: DataFrame, *grain: str | Column) -> DataFrame:
    """Re-aggregate totals at the same or a coarser grain."""
    return totals.groupBy(*grain).agg(*sum_additive_measures())


def with_mean_duration(totals: DataFrame) -> DataFrame:
    """Add the mean valid duration, which is null for groups with no valid durations."""
    mean_duration = F.try_divide("total_valid_seconds", "valid_duration_trip_count")
    return totals.withColumn("avg_valid_duration_seconds", mean_duration)
