"""Incremental summaries of the trip stream. Each ``fold_*`` function merges new, deduplicated trips into a table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import date_key, hour_start
from spokehouse.models.facts import is_station
from spokehouse.models.marts import demand_from_totals, compute_station_totals
from spokehouse.operators.joins import lookup
from spokehouse.operators.periods import merge_sessions, find_adjacent_sessions
from spokehouse.sources.months import MONTH_PATTERN
from spokehouse.storage.scratch import materialize, release
from spokehouse.storage.upserts import partition_values, upsert, upsert_by_hash
from spokehouse.storage.warehouse import Update

STATION_DEMAND = "live_station_demand"
HOURLY_DEMAND = "live_hourly_demand"
LATE_TRIPS = "late_trips"
BUSY_SESSIONS = "live_busy_spells"

ALLOWED_LATENESS = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=15)


def fold_station_demand(update: Update, trips: DataFrame) -> None:
    """Aggregate the trips and upsert the totals into the station demand mart."""
    upsert_by_hash(
        update,
        STATION_DEMAND,
        compute_station_totals(trips),
        demand_from_totals,
        "station_key",
    )


def fold_hourly_demand(update: Update, trips: DataFrame) -> None:
    """Upsert trip counts by start hour and segment. Late trips are counted separately and saved to ``late_trips``."""
    is_late = is_late_arriving()
    conditions = {
        "trip_count": ~is_late,
        "unknown_start_count": ~is_late & ~is_station("start_station_key"),
        "invalid_duration_count": ~is_late & ~F.col("duration_is_valid"),
        "late_trip_count": is_late,
    }

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start", "member_casual").agg(
            *(F.sum(name).alias(name) for name in conditions)
        )

    hourly_counts = trips.groupBy(
        hour_start(F.col("started_at")).alias("hour_start"), "member_casual"
    ).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    upsert(update, HOURLY_DEMAND, hourly_counts, sum_counts, F.year("hour_start"))
    update.append(LATE_TRIPS, trips.where(is_late))


def is_late_arriving() -> Column:
    """Flag trips that started over 24 hours before their source month began. False if ``source_month`` is invalid."""
    source_month = F.col("source_month")
    first_day = F.concat_ws(
        "-", source_month.substr(1, 4), source_month.substr(5, 2), F.lit("01")
    )
    month_start = F.when(
        source_month.rlike(rf"\A{MONTH_PATTERN}\z"), first_day
    ).try_cast("timestamp_ntz")
    return F.coalesce(
        month_start - F.col("started_at") > F.lit(ALLOWED_LATENESS), F.lit(False)
    )


def fold_busy_spells(update: Update, trips: DataFrame) -> None:
    """Merge departures into each station's sessions. A late-arriving departure may bridge two sessions.

    Sessions are partitioned by end week. Only those within the session gap of a new departure are merged
    again, and only their partitions are rewritten, so a late row does not rewrite all subsequent weeks.
    """

    def sessionize(sessions: DataFrame) -> DataFrame:
        return merge_sessions(sessions, ["station_key"], SESSION_GAP, "trip_count")

    def write_sessions(sessions: DataFrame, replacing: list[int]) -> None:
        rebalanced_df = (
            sessions.withColumn("_week", end_week)
            .hint("rebalance", "_week")
            .drop("_week")
        )
        update.append(BUSY_SESSIONS, rebalanced_df, end_week, replacing)

    end_week = _week_key(F.col("spell_end"))
    departures = trips.where(is_station("start_station_key")).selectExpr(
        "start_station_key as station_key",
        "started_at as spell_start",
        "started_at as spell_end",
        "1L as trip_count",
    )
    if BUSY_SESSIONS not in update:
        return write_sessions(sessionize(departures), replacing=[])
    (min_week,) = departures.agg(
        _week_key(F.min("spell_start") - F.lit(SESSION_GAP))
    ).first()
    if min_week is not None:
        new_df = materialize(sessionize(departures))
        scan_weeks = [
            week for week in update.partitions(BUSY_SESSIONS) if int(week) >= min_week
        ]
        affected_df = materialize(
            find_adjacent_sessions(
                update.read(BUSY_SESSIONS, scan_weeks),
                new_df,
                ["station_key"],
                SESSION_GAP,
            )
        )
        weeks = partition_values(affected_df, end_week)
        unchanged_df = lookup(
            update.read(BUSY_SESSIONS, weeks),
            affected_df,
            ["station_key", "spell_start"],
            "left_anti",
        )
        write_sessions(
            unchanged_df.unionByName(sessionize(new_df.unionByName(affected_df))),
            replacing=weeks,
        )
        release(new_df, affected_df)


def _week_key(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week as a YYYYMMDD integer."""
    return date_key(F.trunc(timestamp.cast("date"), "week"))


SUMMARIES = {
    STATION_DEMAND: fold_station_demand,
    HOURLY_DEMAND: fold_hourly_demand,
    BUSY_SESSIONS: fold_busy_spells,
}
