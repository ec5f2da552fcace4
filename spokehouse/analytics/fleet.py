"""Station balances and fleet usage over time.

Both analyses compute a running total. A busy station or bike type could account for a large share of
all events, so the windows are also partitioned by hour to limit skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import (
    SECONDS_PER_HOUR,
    clock_seconds,
    from_clock_seconds,
)
from spokehouse.models.facts import is_station


def compute_daily_balance(trips: DataFrame) -> DataFrame:
    """Return each station's daily departures, arrivals, net flow, and min and max balance relative to midnight."""
    event_time, step = F.col("time"), F.col("step")

    def build_event(endpoint: str, time_col: str, delta: int) -> Column:
        station = F.col(f"{endpoint}_station_key").alias("station_key")
        return F.struct(
            station, F.col(time_col).alias("time"), F.lit(delta).alias("step")
        )

    events = (
        trips.where("duration_is_valid")
        .select(
            F.inline(
                F.array(
                    build_event("start", "started_at", -1),
                    build_event("end", "ended_at", 1),
                )
            )
        )
        .where(is_station("station_key"))
    )
    event_counts = events.groupBy("station_key", event_time).agg(
        F.count_if(step < 0).alias("departures"), F.count_if(step > 0).alias("arrivals")
    )
    station_day_cols = ("station_key", "date_day")
    net_flow = F.col("arrivals") - F.col("departures")
    flow_aggs = [F.sum(flow).alias(flow) for flow in ("departures", "arrivals")]
    hourly_flows = (
        event_counts.withColumns(
            {"date_day": event_time.cast("date"), "hour": F.hour(event_time)}
        )
        .withColumn(
            "within_hour",
            F.sum(net_flow).over(
                Window.partitionBy(*station_day_cols, "hour").orderBy(event_time)
            ),
        )
        .groupBy(*station_day_cols, "hour")
        .agg(
            *flow_aggs,
            F.min("within_hour").alias("lowest"),
            F.max("within_hour").alias("highest"),
        )
    )
    opening_balance = (
        F.sum(net_flow).over(Window.partitionBy(*station_day_cols).orderBy("hour"))
        - net_flow
    )
    return (
        hourly_flows.withColumn("opening", opening_balance)
        .groupBy(*station_day_cols)
        .agg(
            *flow_aggs,
            F.sum(net_flow).alias("net_flow"),
            F.least(F.min(F.col("opening") + F.col("lowest")), F.lit(0)).alias(
                "lowest_balance"
            ),
            F.greatest(F.max(F.col("opening") + F.col("highest")), F.lit(0)).alias(
                "highest_balance"
            ),
        )
    )


def compute_hourly_fleet_usage(trips: DataFrame) -> DataFrame:
    """Return active trips, total ride seconds and peak concurrency per bike type and wall-clock hour.

    Each trip is split across the hours it overlaps (at most 25), with an entry and an exit event in each.
    Every hour can then be aggregated independently and has at most one row per second.
    """
    begin = F.col("begin")
    end = F.col("end")
    hour = F.col("hour")
    second = F.col("second")
    overlapping_hours = F.sequence(
        begin - begin % SECONDS_PER_HOUR, end - 1, F.lit(SECONDS_PER_HOUR)
    )
    entry_event = F.struct(
        F.greatest(begin - hour, F.lit(0)).alias("second"), F.lit(1).alias("step")
    )
    exit_event = F.struct(
        F.least(end - hour, F.lit(SECONDS_PER_HOUR)).alias("second"),
        F.lit(-1).alias("step"),
    )
    per_second_deltas = (
        trips.where("duration_is_valid")
        .withColumn("begin", clock_seconds(F.col("started_at")))
        .withColumn("end", begin + F.col("duration_seconds"))
        .withColumn("hour", F.explode(overlapping_hours))
        .select("rideable_type", hour, F.inline(F.array(entry_event, exit_event)))
        .groupBy("rideable_type", hour, second)
        .agg(
            F.count_if(F.col("step") > 0).alias("entered"),
            F.sum("step").alias("change"),
        )
    )
    concurrent_trips = F.sum("change").over(
        Window.partitionBy("rideable_type", hour).orderBy(second)
    )
    hourly_usage = (
        per_second_deltas.withColumn("under_way", concurrent_trips)
        .groupBy("rideable_type", hour)
        .agg(
            F.sum("entered").alias("active_trips"),
            F.sum(-F.col("change") * second).alias("ride_seconds"),
            F.max("under_way").alias("peak_concurrent"),
        )
    )
    return hourly_usage.withColumn("hour", from_clock_seconds(hour)).withColumnRenamed(
        "hour", "hour_start"
    )
