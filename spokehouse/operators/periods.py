"""Operators on wall-clock time intervals.

A period is the half-open interval [``valid_from``, ``valid_to``). A null ``valid_to`` means it is open-ended.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import time_bucket
from spokehouse.operators.joins import lookup, union_all
from spokehouse.operators.ranking import first_per_group
from spokehouse.storage.scratch import materialize


def join_as_of(
    events: DataFrame, periods: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each event to the period containing its ``time_col``, with nulls if there is none.

    Periods for the same key must not overlap. An event is compared only with periods that start on its
    day and the latest one that starts before that day, so hot keys are partitioned by day. That latest
    period is forward-filled over one row per day, which bounds a task's work by the number of days.
    Both tables are read twice.
    """
    day = F.col("_day")
    start = F.col("valid_from")
    end = F.col("valid_to")
    events = events.withColumn("_day", F.col(time_col).cast("date"))
    period = F.struct(
        *(column for column in periods.columns if column not in keys)
    ).alias("_period")
    valid_periods = periods.where(start.isNotNull() & (end.isNull() | (start < end)))
    period_starts = valid_periods.select(
        *keys, start.cast("date").alias("_day"), period
    )

    latest_period = F.max_by("_period", "_period.valid_from").alias("_period")
    days = (
        union_all([period_starts, events.select(*keys, day).distinct()])
        .groupBy(*keys, day)
        .agg(latest_period)
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = days.withColumn(
        "_period", F.last("_period", ignorenulls=True).over(prior_days_window)
    )
    daily_periods = period_starts.union(forward_filled).select(*keys, day, "_period.*")
    contains_event = (start <= F.col(time_col)) & (
        end.isNull() | (end > F.col(time_col))
    )
    return lookup(events, daily_periods, [*keys, "_day"], "left", contains_event).drop(
        "_day"
    )


def resolve_overlapping_periods(
    periods: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Split each key's overlapping periods into disjoint ones, taking columns from the first period by ``order_by``.

    A key's period boundaries divide its timeline into numbered segments. Instead of joining each segment
    to every period that covers it, each period is assigned to the few segment tree nodes that cover it
    exactly. Each node keeps its highest-priority period, and each segment takes the highest-priority one
    among its ancestors, so n periods produce O(n log n) rows regardless of overlap.
    """
    time_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("valid_from"))
    bounds = periods.select(
        *keys, F.explode(F.array("valid_from", "valid_to")).alias("valid_from")
    ).distinct()
    segments = materialize(
        bounds.select(
            "*",
            F.lead("valid_from").over(time_window).alias("valid_to"),
            (F.row_number().over(time_window) - 1).alias("_step"),
            F.count("*").over(Window.partitionBy(*keys)).alias("_steps"),
        )
    )

    def explode_levels(segment_count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), F.length(F.bin(segment_count)) - 1))

    node_keys = [*keys, "_level", "_node"]
    width = F.pow(F.lit(2), "_level")
    low = F.ceil(F.col("_first") / width)
    high = F.floor(F.col("_after") / width)
    unpaired_nodes = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    )
    for bound_col, index_col in (("valid_from", "_first"), ("valid_to", "_after")):
        segment_indices = segments.select(
            *keys, F.col("valid_from").alias(bound_col), F.col("_step").alias(index_col)
        )
        periods = lookup(periods, segment_indices, [*keys, bound_col], "inner").drop(
            bound_col
        )
    nodes = (
        periods.withColumn("_level", explode_levels(F.col("_after") - F.col("_first")))
        .where(low < high)
        .withColumn("_node", F.explode(unpaired_nodes))
    )
    ancestors = segments.withColumn(
        "_level", explode_levels(F.col("_steps"))
    ).withColumn("_node", F.floor(F.col("_step") / width))
    candidates = lookup(
        ancestors, first_per_group(nodes, node_keys, order_by), node_keys, "inner"
    )
    resolved = first_per_group(candidates, [*keys, "_step"], order_by)
    return resolved.drop("_step", "_steps", "_first", "_after", "_level", "_node")


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta, count_col: str
) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap`` apart, summing ``count_col``.

    A session runs from ``spell_start`` to ``spell_end``; a single event is a zero-length session.
    Sessions that start in the same ``gap``-wide time bucket always merge, so they are pre-aggregated
    before the shuffle. The rows a task then sorts are bounded by the time range, even for a hot key.
    """

    def aggregate_sessions(df: DataFrame, session_id: Column) -> DataFrame:
        bounds = F.min("spell_start").alias("spell_start"), F.max("spell_end").alias(
            "spell_end"
        )
        labelled = df.withColumn("_spell", session_id)
        return (
            labelled.groupBy(*keys, "_spell")
            .agg(*bounds, F.sum(count_col).alias(count_col))
            .drop("_spell")
        )

    bucketed = aggregate_sessions(
        sessions, time_bucket(F.col("spell_start"), gap // timedelta(seconds=1))
    )
    time_window = Window.partitionBy(*keys).orderBy("spell_start")
    max_prior_end = F.max("spell_end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "_opens", F.col("spell_start") - max_prior_end > F.lit(gap)
    )
    return aggregate_sessions(
        flagged, F.count(F.when(F.col("_opens"), 1)).over(time_window)
    )


def find_adjacent_sessions(
    sessions: DataFrame, others: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return the ``sessions`` that overlap or are within ``gap`` of a session in ``others`` with the same key.

    The range join is bucketed by day.
    """

    def explode_days(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return df.withColumn(
            "_day",
            F.explode(
                F.sequence(F.col(start_col).cast("date"), F.col(end_col).cast("date"))
            ),
        )

    start = F.col("spell_start")
    end = F.col("spell_end")
    padded_ranges = explode_days(
        others.select(*keys, (start - gap).alias("_from"), (end + gap).alias("_to")),
        "_from",
        "_to",
    )
    overlaps = (start <= F.col("_to")) & (end >= F.col("_from"))
    daily_sessions = explode_days(sessions, "spell_start", "spell_end")
    return (
        lookup(daily_sessions, padded_ranges, [*keys, "_day"], "left_semi", overlaps)
        .drop("_day")
        .distinct()
    )
