"""Maintain the trip fact table and its summaries from a single stream of raw trips."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.models.facts import build_trip_fact
from spokehouse.models.staging import stage_trips
from spokehouse.operators.joins import lookup
from spokehouse.schemas import LINEAGE_COLUMNS
from spokehouse.storage.warehouse import Update, Warehouse
from spokehouse.streaming.sink import start_stream
from spokehouse.streaming.trip_summaries import SUMMARIES

LIVE_TRIPS = "live_trips"


def start_trip_stream(
    raw_trips: DataFrame,
    warehouse: Warehouse,
    summaries: Collection[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends deduplicated trips to ``live_trips`` and merges them into summary tables.

    ``summaries`` names the tables in ``SUMMARIES`` to maintain. New ones are first backfilled from
    previously ingested trips. Existing ones are always updated, even if they are not listed.
    """
    backfill = warehouse.begin()
    merge_fns = {
        table: SUMMARIES[table]
        for table in {*summaries, *(SUMMARIES.keys() & backfill.tables)}
    }
    missing_tables = merge_fns.keys() - backfill.tables
    if missing_tables and LIVE_TRIPS in backfill:
        for table in missing_tables:
            merge_fns[table](backfill, backfill.read(LIVE_TRIPS))
        backfill.publish()

    def apply_batch(update: Update, batch_df: DataFrame) -> None:
        new_trips = update.append(
            LIVE_TRIPS, _filter_new_trips(update, batch_df), "source_month"
        )
        for merge_fn in merge_fns.values():
            merge_fn(update, new_trips)

    return start_stream("trips", raw_trips, warehouse, apply_batch, interval)


def _filter_new_trips(update: Update, batch_df: DataFrame) -> DataFrame:
    """Return the trips in the batch that are not yet in ``live_trips``.

    A duplicate has the same source month and file as its original, so only existing rows from the batch's
    source files are compared: partition pruning skips other months, and Parquet statistics skip other files.
    """
    trips = build_trip_fact(stage_trips(batch_df))
    if LIVE_TRIPS not in update:
        return trips
    files = batch_df.select(*LINEAGE_COLUMNS).distinct()
    months, min_file, max_file = files.agg(
        F.collect_set("source_month"), F.min("source_file"), F.max("source_file")
    ).first()
    existing_df = update.read(LIVE_TRIPS, months).where(
        F.col("source_file").between(min_file, max_file)
    )
    return lookup(
        trips,
        lookup(existing_df, files, LINEAGE_COLUMNS, "left_semi"),
        trips.columns,
        "left_anti",
    )
