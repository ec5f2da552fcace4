"""Backfill the trip fact table from the full download history, which includes invalid and duplicate files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.facts import build_trip_fact
from spokehouse.models.staging import stage_trips
from spokehouse.operators.joins import lookup, union_all, with_group_aggregates
from spokehouse.operators.multisets import with_duplicate_counts
from spokehouse.operators.ranking import first_per_group
from spokehouse.quality.suite import BIKE_TYPES, RIDER_SEGMENTS
from spokehouse.schemas import LINEAGE_COLUMNS
from spokehouse.session import run_concurrently
from spokehouse.sources.archives import digest_archives, unpack_archives
from spokehouse.storage.scratch import materialize, release
from spokehouse.storage.warehouse import Warehouse

FACT_TABLE = "fct_trips"
QUARANTINED_TRIPS = "set_aside_trips"
LOADED_FILES = "loaded_files"
LOST_FILES = "lost_files"

_FILE_KEY = ("system_id", *LINEAGE_COLUMNS)


def backfill_trips(warehouse: Warehouse, archives: DataFrame) -> None:
    """Rebuild the fact table from each file's latest valid download, and publish it with its audit tables.

    - ``loaded_files`` lists each file's download and the ``loaded_archive_id`` that supplied its rows. They
      differ if a system published the same content under two names in one month; that content is loaded once.
    - ``lost_files`` lists the invalid downloads of files with no valid download, so they can be fetched again.
    - ``set_aside_trips`` holds quarantined trips with their ``reason``: all versions of a ``conflicting``
      ride id, and trips whose bike type or rider segment is ``unaccepted``.
    """
    raw_trips, findings, scratch = unpack_archives(archives)
    downloads = materialize(
        digest_archives(archives).join(
            findings.drop(*LINEAGE_COLUMNS, "header"), "archive_id"
        )
    )
    latest_valid = first_per_group(
        downloads.where("status = 'ok'"), _FILE_KEY, [F.desc("archive_id")]
    )
    canonical_id = F.min("archive_id").alias("loaded_archive_id")
    latest_valid = with_group_aggregates(
        latest_valid, ["system_id", "source_month", "sha256"], canonical_id
    )

    with warehouse.update() as update:
        latest_valid = update.replace(
            LOADED_FILES,
            latest_valid.select(
                *_FILE_KEY, "archive_id", "loaded_archive_id", "record_count"
            ),
        )
        loaded_trips = lookup(
            raw_trips,
            latest_valid.where("archive_id = loaded_archive_id"),
            ["archive_id"],
            "left_semi",
        )
        trips = materialize(build_trip_fact(stage_trips(loaded_trips)))
        is_accepted = F.col("rideable_type").isin(*BIKE_TYPES) & F.col(
            "member_casual"
        ).isin(*RIDER_SEGMENTS)
        reason = F.when(F.isnotnull("row_count"), "conflicting").when(
            ~is_accepted.eqNullSafe(True), "unaccepted"
        )
        classified_trips = with_duplicate_counts(
            trips, "ride_id", F.col("started_at")
        ).withColumn("reason", reason)
        lost_files = lookup(downloads, latest_valid, _FILE_KEY, "left_anti")
        tables = {
            FACT_TABLE: (
                classified_trips.where("reason is null").select(*trips.columns),
                "source_month",
            ),
            QUARANTINED_TRIPS: (
                classified_trips.where("reason is not null").drop("row_count"),
                None,
            ),
            LOST_FILES: (
                lost_files.select(
                    *_FILE_KEY, "archive_id", "status", "missing_columns"
                ),
                None,
            ),
        }
        run_concurrently(
            update.spark, lambda name: update.replace(name, *tables[name]), tables
        )
    release(trips, *scratch)


def reconcile_backfill(warehouse: Warehouse) -> DataFrame:
    """Count loaded archives and lost files per source month, and break down its raw rows by outcome."""
    tables = warehouse.current()
    reason = F.col("reason")
    loaded_archives = tables.read(LOADED_FILES).where("archive_id = loaded_archive_id")
    aggregations = [
        (
            loaded_archives,
            {"loaded_archives": F.count("*"), "raw_rows": F.sum("record_count")},
        ),
        (
            tables.read(LOST_FILES),
            {"lost_files": F.count_distinct("system_id", "source_file")},
        ),
        (
            tables.read(QUARANTINED_TRIPS),
            {
                f"{code}_trips": F.count_if(reason == code)
                for code in ("conflicting", "unaccepted")
            },
        ),
        (tables.read(FACT_TABLE), {"published_trips": F.count("*")}),
    ]
    monthly = union_all(
        df.groupBy("source_month").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        for df, metrics in aggregations
    )
    totals = (
        monthly.groupBy("source_month")
        .agg(*(F.sum(name).alias(name) for name in monthly.columns[1:]))
        .fillna(0)
    )
    trip_count_cols = ("conflicting_trips", "unaccepted_trips", "published_trips")
    dropped_rows = (F.col("raw_rows") - sum(map(F.col, trip_count_cols))).alias(
        "dropped_rows"
    )
    return totals.select(
        "source_month",
        "loaded_archives",
        "lost_files",
        "raw_rows",
        dropped_rows,
        *trip_count_cols,
    )
