"""The three marts. Each aggregates the fact table before computing keys, joins and window functions.

Each mart's builder accepts either trips or the output of ``compute_grain_totals``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.text import composite_key
from spokehouse.models.calendar import with_date_attributes
from spokehouse.models.measures import (
    MEASURES,
    ADDITIVE_MEASURES,
    roll_up,
    total_trips,
    with_mean_duration,
)
from spokehouse.operators.evaluation import shared
from spokehouse.storage.scratch import materialize

MART_GRAINS = {
    "mart_station_demand": ("station_key", "member_casual"),
    "mart_usage_patterns": ("day_of_week", "start_hour", "member_casual"),
    "mart_bike_mix": ("rideable_type", "member_casual"),
}

_BY_STATION, _BY_WEEK_HOUR, _BY_TYPE = MART_GRAINS.values()
_BY_HOUR = ("date_day", "start_hour", "member_casual")
_GRAINS = (_BY_STATION, _BY_HOUR, _BY_TYPE)
_GRAIN_KEYS = sorted(set().union(*_GRAINS))


def build_station_demand(trips: DataFrame) -> DataFrame:
    """Compute trip counts and mean duration by start station (including ``unknown``) and rider segment."""
    return _station_demand_from_totals(compute_station_totals(trips))


def build_usage_patterns(
    trips: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Compute trip counts and mean duration by weekday, start hour and rider segment, omitting empty groups.

    Weekdays are joined from ``calendar`` if provided. Otherwise they are derived from the date, which
    avoids the scan needed to find the calendar's date range.
    """
    return _usage_patterns_from_totals(
        _compute_totals_at_grain(trips, _BY_HOUR), calendar
    )


def build_bike_mix(trips: DataFrame) -> DataFrame:
    """Compute trip counts, mean duration and share of segment trips by bike type and rider segment."""
    return _bike_mix_from_totals(_compute_totals_at_grain(trips, _BY_TYPE))


def build_marts(trips: DataFrame, calendar: DataFrame) -> dict[str, DataFrame]:
    """Build all three marts, keyed by name, from a single scan of a stored fact table."""
    totals = materialize(compute_grain_totals(trips))
    marts = (
        build_station_demand(totals),
        build_usage_patterns(totals, calendar),
        build_bike_mix(totals),
    )
    return dict(zip(MART_GRAINS, marts))


def compute_grain_totals(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute trip totals at the grains of all three marts in a single pass.

    Grouping sets are implemented manually because Spark does not reuse the shuffle for its built-in ones.
    """
    grain_number = F.col("grain_number")
    group_keys = [
        F.when(
            grain_number.isin(
                [index for index, grain in enumerate(_GRAINS) if key in grain]
            ),
            F.col(key),
        ).alias(key)
        for key in _GRAIN_KEYS
    ]
    exploded_trips = _with_grain_columns(trips).withColumn(
        "grain_number", F.explode(F.lit([0, 1, 2]))
    )
    return total_trips(exploded_trips, *extra_keys, grain_number, *group_keys)


def build_marts_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """Build all three marts, keyed by name, sharing one evaluation of ``compute_grain_totals`` output per query."""
    totals = shared(roll_up(totals, "grain_number", *_GRAIN_KEYS))
    by_station, by_hour, by_type = (
        totals.where(F.col("grain_number") == index) for index in range(len(_GRAINS))
    )
    return dict(
        zip(
            MART_GRAINS,
            (
                _station_demand_from_totals(by_station),
                _usage_patterns_from_totals(by_hour),
                _bike_mix_from_totals(by_type),
            ),
        )
    )


def build_separate_marts_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """Build the marts for separate queries. These share no computation, so each rolls up only its own grain."""
    totals_by_mart = {
        name: totals.where(F.col("grain_number") == index)
        for index, name in enumerate(MART_GRAINS)
    }
    return {
        name: build_marts_from_totals(mart_totals)[name]
        for name, mart_totals in totals_by_mart.items()
    }


def trip_count_agg(table_name: str) -> Column:
    """Return the total ``trip_count`` aggregate for the fact table or a mart, or null for any other table."""
    count_exprs = {
        "fct_trips": F.count("*"),
        **dict.fromkeys(MART_GRAINS, F.coalesce(F.sum("trip_count"), F.lit(0))),
    }
    return count_exprs.get(table_name, F.lit(None)).cast("long").alias("trip_count")


def compute_station_totals(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute trip totals by start station and rider segment."""
    return _compute_totals_at_grain(trips, _BY_STATION, *extra_keys)


def demand_from_totals(totals: DataFrame) -> DataFrame:
    """Roll up station totals into the demand mart, keeping ``total_valid_seconds`` for incremental updates."""
    return _station_demand_from_totals(
        roll_up(totals, *_BY_STATION), "total_valid_seconds"
    )


def _compute_totals_at_grain(
    trips: DataFrame, grain: tuple[str, ...], *extra_keys: str
) -> DataFrame:
    """Aggregate trips to one grain, or select it from ``compute_grain_totals`` output with the same ``extra_keys``."""
    if "grain_number" in trips.columns:
        return trips.where(F.col("grain_number") == _GRAINS.index(grain)).select(
            *extra_keys, *grain, *ADDITIVE_MEASURES
        )
    return total_trips(_with_grain_columns(trips), *extra_keys, *grain)


def _with_grain_columns(trips: DataFrame) -> DataFrame:
    day = F.col("started_at").cast("date")
    hour = F.hour("started_at").cast("long")
    return trips.withColumns(
        {"station_key": F.col("start_station_key"), "date_day": day, "start_hour": hour}
    )


def _station_demand_from_totals(
    totals: DataFrame, *passthrough_columns: str
) -> DataFrame:
    mart_key = composite_key(*_BY_STATION).alias("mart_key")
    return with_mean_duration(totals).select(
        mart_key, *_BY_STATION, *MEASURES, *passthrough_columns
    )


def _usage_patterns_from_totals(
    hourly_totals: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    with_weekdays = (
        with_date_attributes(hourly_totals)
        if calendar is None
        else hourly_totals.join(calendar, "date_day")
    )
    group_keys = ("day_of_week", "day_name", "start_hour", "member_casual")
    mart_key = composite_key(*_BY_WEEK_HOUR).alias("mart_key")
    return with_mean_duration(roll_up(with_weekdays, *group_keys)).select(
        mart_key, *group_keys, *MEASURES
    )


def _bike_mix_from_totals(totals: DataFrame) -> DataFrame:
    segment_trip_count = F.sum("trip_count").over(Window.partitionBy("member_casual"))
    return with_mean_duration(totals).select(
        composite_key(*_BY_TYPE).alias("mart_key"),
        *_BY_TYPE,
        "trip_count",
        (F.col("trip_count") / segment_trip_count).alias("trip_share_within_segment"),
        "valid_duration_trip_count",
        "avg_valid_duration_seconds",
    )
