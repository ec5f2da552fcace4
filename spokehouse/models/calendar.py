"""The date dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import date_key, weekday_name, weekday_number

_DAYS_PER_CHUNK = 1_000


def build_date_spine(df: DataFrame, start_col: Column, end_col: Column) -> DataFrame:
    """Generate one ``date_day`` row per day from the minimum ``start_col`` to the maximum ``end_col``, inclusive.

    A single mistyped year can extend the range to millions of days, so it is exploded in chunks
    rather than as one array.
    """
    date_range = df.agg(
        F.unix_date(F.min(start_col).cast("date")).alias("first_day"),
        F.unix_date(F.max(end_col).cast("date")).alias("last_day"),
    )
    chunks = date_range.withColumn(
        "stride", F.explode(F.sequence("first_day", "last_day", F.lit(_DAYS_PER_CHUNK)))
    )
    days = F.sequence(
        "stride", F.least(F.col("stride") + (_DAYS_PER_CHUNK - 1), "last_day")
    )
    return chunks.select(F.explode(days).alias("day")).select(
        F.date_from_unix_date("day").alias("date_day")
    )


def with_date_attributes(df: DataFrame) -> DataFrame:
    """Add the date key and calendar attributes derived from ``date_day``."""
    day = F.col("date_day")
    return df.select(
        date_key(day).alias("date_key"),
        "*",
        F.year(day).cast("long").alias("calendar_year"),
        F.month(day).cast("long").alias("calendar_month"),
        F.dayofmonth(day).cast("long").alias("day_of_month"),
        weekday_number(day).alias("day_of_week"),
        weekday_name(day).alias("day_name"),
    )


def build_calendar(staged_trips: DataFrame) -> DataFrame:
    """Build a gap-free calendar covering all parseable trip timestamps, including rows excluded from the fact table."""
    timestamp_cols = ("started_at", "ended_at")
    return with_date_attributes(
        build_date_spine(
            staged_trips, F.least(*timestamp_cols), F.greatest(*timestamp_cols)
        )
    )


def build_calendar_from_observations(observations: DataFrame) -> DataFrame:
    """Build the same calendar from the output of ``aggregate_endpoint_observations``, avoiding a scan of the trips."""
    return with_date_attributes(
        build_date_spine(observations, F.col("first_seen"), F.col("last_seen"))
    )
