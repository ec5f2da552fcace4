"""Ingestion queries over a data directory. Tables are written to its default warehouse unless one is provided."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.archives import (
    digest_archives,
    inspect_archives,
    flag_duplicate_archives,
    unpack_archives,
)
from spokehouse.sources.feeds import (
    describe_objects,
    inspect_feeds,
    explode_station_objects,
)
from spokehouse.sources.months import audit_raw_tables, filter_by_months
from spokehouse.sources.tables import read_documents, read_table
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Order, surrounding whitespace and duplicates in a selection are ignored.
AUDITED_MONTHS = " 202503,202501,202503,202412 "

_MAX_LOGGED_REJECTS = 100
_ARCHIVE_FINDING_COLUMNS = (
    "archive_id",
    "source_month",
    "source_file",
    "status",
    "missing_columns",
    "record_count",
)


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded archive's validation status, with error details to report to its publisher."""
    return inspect_archives(read_documents(spark, data_dir, "trip_archives")).select(
        *_ARCHIVE_FINDING_COLUMNS
    )


def read_trip_archives(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Unpack valid archives into raw trips. Invalid archives are logged and recorded in ``rejected_archives``."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    unpacked = unpack_archives(read_documents(spark, data_dir, "trip_archives"))
    _report_rejects(
        warehouse,
        "rejected_archives",
        unpacked.findings.select(*_ARCHIVE_FINDING_COLUMNS),
    )
    return unpacked.trips.drop("archive_id")


def validate_station_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched station feed's validation status: ``ok`` or the reason it cannot be loaded."""
    inspected_feeds = inspect_feeds(read_documents(spark, data_dir, "station_feeds"))
    station_count = F.array_size("stations").cast("long").alias("station_count")
    return inspected_feeds.select(
        "feed_id", "system_id", "status", station_count, "last_updated"
    )


def read_station_feeds(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Explode valid feeds into station objects. Invalid feeds are logged and recorded in ``rejected_feeds``."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    _report_rejects(
        warehouse, "rejected_feeds", validate_station_feeds(spark, data_dir)
    )
    station_objects = explode_station_objects(
        inspect_feeds(read_documents(spark, data_dir, "station_feeds"))
    )
    lineage_columns = ("source_snapshot", "snapshot_last_updated")
    enriched = describe_objects(station_objects)
    return enriched.select(
        "feed_id",
        "object_number",
        "station_json",
        "station_id",
        "key_count",
        *lineage_columns
    )


def selected_month_audit(
    spark: SparkSession, data_dir: str, selection: str = AUDITED_MONTHS
) -> DataFrame:
    """Count raw rows in the selected months and the snapshot, to reconcile with the publisher's figures."""
    raw_trips = filter_by_months(read_table(spark, data_dir, "raw_trips"), selection)
    return audit_raw_tables(raw_trips, read_table(spark, data_dir, "raw_stations"))


def archive_checksums(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each archive's SHA-256 checksum to detect duplicate downloads and silently modified files."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    digests = digest_archives(read_table(spark, data_dir, "trip_archives"))
    digests = materialize(
        digests.select("archive_id", "source_file", "byte_count", "sha256")
    )
    return warehouse.store("archive_checksums", flag_duplicate_archives(digests))


def _report_rejects(
    warehouse: Warehouse, table: str, validation_results: DataFrame
) -> None:
    """Record all rejected inputs, logging at most ``_MAX_LOGGED_REJECTS`` to keep the log readable."""
    rejects = warehouse.store(table, validation_results.where("status != 'ok'")).take(
        _MAX_LOGGED_REJECTS
    )
    for reject in rejects:
        log.warning(
            "Left out %s",
            {key: value for key, value in reject.asDict().items() if value is not None},
        )
    if rejects:
        log.warning(
            "The table %s in %s lists every input that was left out",
            table,
            warehouse.root,
        )
