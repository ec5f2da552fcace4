"""Monthly dock turnover per station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import SECONDS_PER_DAY, month_key
from spokehouse.models.facts import is_station
from spokehouse.operators.joins import lookup
from spokehouse.stations.history import SYSTEM_STATION_KEY
from spokehouse.storage.scratch import materialize

_GRAIN = [*SYSTEM_STATION_KEY, "usage_month"]


def dock_turnover(
    trips: DataFrame, matches: DataFrame, history: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Compute each station's monthly departures, arrivals, ``dock_days`` and turnover (events per dock-day).

    Only versions with positive capacity are included, and only events at matched stations while such a
    version was valid. Open-ended versions extend through the month of the last fetch. Arrivals require a
    valid trip duration. Versions are exploded by day, so each event joins only to that day's versions,
    and a busy station's events are shuffled once, across one join key per day, which limits skew.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    default_end = feeds.agg(_first_of_next_month(F.max("fetched_at"))).scalar()
    versions = history.where("capacity > 0").withColumn(
        "valid_to", F.coalesce(end, default_end)
    )
    months = F.sequence(
        _first_of_month(start), _first_of_month(end), F.expr("interval 1 month")
    )
    month = F.col("month")
    monthly_periods = versions.withColumn("month", F.explode(months)).select(
        *SYSTEM_STATION_KEY,
        month_key(month).alias("usage_month"),
        "capacity",
        F.greatest(start, month.cast("timestamp_ntz")).alias("valid_from"),
        F.least(end, _first_of_next_month(month)).alias("valid_to"),
    )
    monthly_periods = materialize(monthly_periods.where(start < end))
    dock_seconds = F.sum(F.col("capacity") * (end - start).cast("decimal(18, 6)"))
    dock_days = monthly_periods.groupBy(_GRAIN).agg(
        (dock_seconds.cast("double") / SECONDS_PER_DAY).alias("dock_days")
    )

    crosswalk = matches.selectExpr(
        "gbfs_station_id as station_id", "station_key"
    ).dropna()
    days = F.explode(F.sequence(start.cast("date"), end.cast("date")))
    daily_versions = lookup(
        monthly_periods, crosswalk, ["station_id"], "inner"
    ).withColumn("day", days)
    is_in_period = (start <= F.col("time")) & (F.col("time") < end)
    events = lookup(
        _station_events(trips),
        daily_versions,
        ["station_key", "day"],
        "inner",
        is_in_period,
    )
    is_departure = F.col("departs")
    counts = events.groupBy(_GRAIN).agg(
        F.count_if(is_departure).alias("departures"),
        F.count_if(~is_departure).alias("arrivals"),
    )
    usage = dock_days.join(counts, _GRAIN, "left").fillna(0, ["departures", "arrivals"])
    return usage.withColumn(
        "turnover", (F.col("departures") + F.col("arrivals")) / F.col("dock_days")
    )


def _station_events(trips: DataFrame) -> DataFrame:
    events = trips.selectExpr(
        "stack(2, true, start_station_key, started_at, false, end_station_key, if(duration_is_valid, ended_at, null))"
        " as (departs, station_key, time)"
    )
    return events.where(is_station("station_key") & F.isnotnull("time")).withColumn(
        "day", F.col("time").cast("date")
    )


def _first_of_month(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def _first_of_next_month(timestamp: Column) -> Column:
    return F.add_months(_first_of_month(timestamp), 1).cast("timestamp_ntz")
