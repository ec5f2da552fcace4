"""Source month selection. The source month labels a file and is not derived from its trips."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import union_all

DEFAULT_SELECTION = "202501,202502,202503"
MONTH_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"


class InvalidSelection(ValueError):
    """Raised when a month selection contains a value that is not a valid YYYYMM month."""


def parse_month_selection(selection: str) -> list[str]:
    """Parse comma-separated YYYYMM values into a sorted list of distinct months."""
    months = sorted({item.strip() for item in selection.split(",")})
    for month in months:
        if not re.fullmatch(MONTH_PATTERN, month):
            raise InvalidSelection(
                f"{month!r} in the selection {selection!r} is not a month written as YYYYMM"
            )
    return months


def filter_by_months(df: DataFrame, selection: str) -> DataFrame:
    """Filter to the selected source months. Partition pruning applies to tables partitioned by month."""
    return df.where(F.col("source_month").isin(parse_month_selection(selection)))


def audit_raw_tables(raw_trips: DataFrame, raw_stations: DataFrame) -> DataFrame:
    """Return raw trip counts by month in ascending order, followed by the raw station count."""
    counts = union_all(
        [
            raw_trips.groupBy("source_month")
            .count()
            .withColumn("raw_table", F.lit("trips")),
            raw_stations.groupBy().count().withColumn("raw_table", F.lit("stations")),
        ]
    )
    audit = counts.select(
        "raw_table", "source_month", F.col("count").alias("row_count")
    )
    return audit.orderBy(F.asc_nulls_last("source_month"))
