"""Identify and summarize the raw rows excluded from the trip fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.facts import is_retained
from spokehouse.models.staging import stage_trips
from spokehouse.operators.multisets import with_duplicate_counts
from spokehouse.schemas import LINEAGE_COLUMNS, RAW_TRIP_COLUMNS
from spokehouse.storage.scratch import materialize


def dropped_rows(raw_trips: DataFrame) -> DataFrame:
    """Return every raw row dropped from the fact table, as received, with its ``reason``.

    The reason is the first that applies of ``missing_ride_id``, ``unreadable_start`` and ``duplicate``.
    Duplicates share a ride id and source file, so counting by a hash of those two columns narrows the
    search to a few candidates, and only those are compared in full.
    """
    staged = stage_trips(
        raw_trips.withColumn("raw", F.struct(*RAW_TRIP_COLUMNS)), "raw"
    )
    staged_columns = staged.columns[:-1]
    ride_hash = F.xxhash64("ride_id", "source_file").alias("ride_hash")
    hashed = staged.select("raw", is_retained().alias("is_trip"), ride_hash)
    # Duplicates differ only in scan position, so use a row id as the salt to spread them across tasks.
    with_row_ids = hashed.withColumn("row_id", F.monotonically_increasing_id())
    with_counts = with_duplicate_counts(with_row_ids, "ride_hash", F.col("row_id"))
    raw_candidates = materialize(
        with_counts.where(~F.col("is_trip") | F.isnotnull("row_count")).select(
            "raw", "row_id"
        )
    )
    candidates = stage_trips(raw_candidates.select("raw.*", "*"), "raw", "row_id")
    first_row_id = F.min(F.struct("raw", "row_id"))["row_id"].alias("row_id")
    retained = (
        candidates.where(is_retained()).groupBy(*staged_columns).agg(first_row_id)
    )
    reason = F.when(F.isnull("ride_id"), "missing_ride_id").when(
        F.isnull("started_at"), "unreadable_start"
    )
    return candidates.join(retained, "row_id", "left_anti").select(
        "raw.*", reason.otherwise("duplicate").alias("reason")
    )


def summarize_dropped(dropped_trips: DataFrame) -> DataFrame:
    """Group dropped rows that are identical after cleaning, and count the rows in each group."""
    staged = stage_trips(dropped_trips, "reason")
    counts = staged.groupBy(*staged.columns).agg(F.count("*").alias("rows_dropped"))
    return counts.select(
        "ride_id", "started_at", "ended_at", *LINEAGE_COLUMNS, "reason", "rows_dropped"
    )
