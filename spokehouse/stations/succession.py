"""Detect stations that were assigned a new id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.text import normalize_name
from spokehouse.models.facts import is_station
from spokehouse.operators.evaluation import shared
from spokehouse.operators.joins import lookup, with_group_aggregates
from spokehouse.operators.ranking import with_running_total


def find_successors(trips: DataFrame) -> DataFrame:
    """For each of a station's names, find the first station with that name to open after it closed.

    A station is open from its first departure to its last. The dimension treats the two ids as separate
    stations, so without this mapping a renumbering looks like a shift in demand. To avoid pairwise
    comparisons, a running count of openings per name is the join key from each closing to the next opening.
    """
    name = normalize_name(F.col("start_station_name")).alias("name")
    departures = trips.where(is_station("start_station_key"))
    name_periods = departures.groupBy(
        F.col("start_station_key").alias("station_key"), name
    ).agg(F.min("started_at").alias("first"), F.max("started_at").alias("last"))
    lifetime_aggs = F.min("first").alias("opened"), F.max("last").alias(
        "last_departure"
    )
    aliases = with_group_aggregates(
        shared(name_periods), ["station_key"], *lifetime_aggs
    ).where("name != ''")
    events = aliases.selectExpr(
        "name",
        "station_key",
        "stack(2, opened, 1, last_departure, 0) as (time, openings)",
    )
    event_order = [F.col("time"), F.desc("openings"), F.col("station_key")]
    running_counts = shared(
        with_running_total(events, ["name"], event_order, F.col("openings"), "turn")
    )
    closings = running_counts.where("openings = 0").selectExpr(
        "name", "turn", "station_key", "time as last_departure"
    )
    successors = running_counts.where("openings = 1").selectExpr(
        "name",
        "turn - 1 as turn",
        "station_key as successor_key",
        "time as successor_first_departure",
    )
    return (
        lookup(closings, successors, ["name", "turn"], "inner")
        .drop("name", "turn")
        .distinct()
    )
