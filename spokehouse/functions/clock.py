"""Calendar and wall-clock arithmetic that ignores the session's time zone and locale.

Trip timestamps have no time zone. ``timestamp_diff``, ``date_trunc`` and ``unix_timestamp`` are avoided
because they would apply the session time zone and shift values near a daylight-saving transition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# English weekday names, indexed by weekday number.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def clock_seconds(time: Column) -> Column:
    """Return whole wall-clock seconds since 0001-01-01 00:00:00."""
    return (time - F.expr(_MIN_TIMESTAMP_SQL)).cast("long")


def from_clock_seconds(seconds: Column) -> Column:
    """Convert ``seconds`` to a wall-clock timestamp. Inverse of ``clock_seconds``."""
    return F.expr(_MIN_TIMESTAMP_SQL) + seconds.cast("interval second")


def time_bucket(time: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains ``time``."""
    return F.floor(clock_seconds(time) / width_seconds)


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return from_clock_seconds(time_bucket(time, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def month_key(date: Column) -> Column:
    """Return the month as a YYYYMM integer."""
    return F.year(date) * 100 + F.month(date)


def date_key(date: Column) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return month_key(date) * 100 + F.dayofmonth(date)


def previous_month_key(month: Column) -> Column:
    """Return the YYYYMM integer for the month before ``month``."""
    return F.when(month % 100 == 1, month - 100 + 11).otherwise(month - 1)


def weekday_number(date: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(date) - 1).cast("long")


def weekday_name(date: Column) -> Column:
    """Return the full English weekday name."""
    return F.element_at(F.lit(list(DAY_NAMES)), F.dayofweek(date))
