"""Forecast daily departures per station."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.models.facts import is_station
from spokehouse.storage.scratch import materialize

_DAYS_PER_WEEK = 7
# Half-life of the exponential weights used to estimate a station's demand level.
_HALF_LIFE_DAYS = 10
# Prior strength, in trips, for shrinking a station's weekday profile towards the global profile.
_PRIOR_TRIPS = 200


def count_daily_departures(trips: DataFrame) -> DataFrame:
    """Count ``departures`` per ``station_key`` and ``date_day``. Days without departures are omitted."""
    day = F.col("started_at").cast("date").alias("date_day")
    docked_trips = trips.where(is_station("start_station_key"))
    return docked_trips.groupBy(
        F.col("start_station_key").alias("station_key"), day
    ).agg(F.count("*").alias("departures"))


def forecast_departures(
    daily_departures: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return ``predicted_trips`` for ``horizon_days`` days from ``start_date``, using only earlier departures.

    A station's expected departures are its exponentially smoothed level times its day-of-week
    seasonal factor. The forecast is the median of a Poisson distribution with that mean, which
    minimizes absolute error at the many low-volume stations.
    """
    day = F.col("date_day")
    departures = F.col("departures")
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    age_days = F.datediff(F.lit(start_date), day)
    history = daily_departures.where(age_days > 0)
    # Average a station's level over the days since its first trip, with a minimum window of one week.
    total_weight = (
        1 - F.pow(decay, F.greatest(F.max(age_days), F.lit(_DAYS_PER_WEEK)))
    ) / (1 - decay)
    weekday_totals = [
        F.sum(F.when(F.weekday(day) == weekday, departures).otherwise(0))
        for weekday in range(_DAYS_PER_WEEK)
    ]
    station_stats = history.groupBy("station_key").agg(
        (F.sum(departures * F.pow(decay, age_days - 1)) / total_weight).alias("level"),
        F.sum(departures).alias("trips"),
        F.array(*weekday_totals).alias("own_profile"),
    )
    global_profile = history.agg(
        F.array(*(total / F.sum(departures) for total in weekday_totals))
    ).scalar()

    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
    )
    smoothed_count = F.get("own_profile", F.weekday(day)) + _PRIOR_TRIPS * F.get(
        global_profile, F.weekday(day)
    )
    mean = (
        F.col("level")
        * _DAYS_PER_WEEK
        * smoothed_count
        / (F.col("trips") + _PRIOR_TRIPS)
    )
    expected_departures = station_stats.withColumn(
        "date_day", F.explode(forecast_dates)
    ).select("station_key", day, mean.alias("mean"))
    return expected_departures.select(
        "station_key", day, _poisson_median(F.col("mean")).alias("predicted_trips")
    )


def backtest_forecast(
    trips: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Return the forecast with actuals and a seasonal naive baseline that repeats the week before ``start_date``."""
    daily_departures = materialize(count_daily_departures(trips))
    day = F.col("date_day")
    baseline_day = F.date_add(
        F.lit(start_date),
        F.datediff(day, F.lit(start_date)) % _DAYS_PER_WEEK - _DAYS_PER_WEEK,
    )
    return (
        forecast_departures(daily_departures, start_date, horizon_days)
        .withColumn("baseline_day", baseline_day)
        .join(
            daily_departures.toDF("station_key", "date_day", "actual_trips"),
            ["station_key", "date_day"],
            "left",
        )
        .join(
            daily_departures.toDF("station_key", "baseline_day", "baseline_trips"),
            ["station_key", "baseline_day"],
            "left",
        )
        .fillna(0, ["actual_trips", "baseline_trips"])
        .select("station_key", day, "actual_trips", "baseline_trips", "predicted_trips")
    )


def _poisson_median(mean: Column) -> Column:
    """Return the standard Poisson median approximation, inexact only very near a jump to the next integer."""
    return (
        F.when(mean > 0.5, F.floor(mean + 1 / 3 - 0.02 / mean))
        .otherwise(0)
        .cast("double")
    )
