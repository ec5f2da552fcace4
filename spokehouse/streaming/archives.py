"""Streaming ingestion of downloaded trip archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.operators.joins import lookup
from spokehouse.operators.ranking import first_per_group
from spokehouse.schemas import LINEAGE_COLUMNS
from spokehouse.sources.archives import digest_archives, unpack_archives
from spokehouse.storage.scratch import materialize, release
from spokehouse.storage.warehouse import Update, Warehouse
from spokehouse.streaming.sink import start_stream

LANDED_TRIPS = "landed_trips"
RECEIVED_ARCHIVES = "received_archives"

_DEDUP_KEY = [*LINEAGE_COLUMNS, "sha256"]


def start_archive_stream(
    archives: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates archives and appends the rows of valid ones to ``landed_trips``.

    Every distinct archive is recorded in ``received_archives`` with its checksum and status, so an
    invalid one is skipped without failing the stream.
    """

    def apply_batch(update: Update, batch_df: DataFrame) -> None:
        # Deduplicate on checksums to avoid shuffling the archive contents.
        new_df = first_per_group(
            digest_archives(batch_df), _DEDUP_KEY, [F.asc("archive_id")]
        )
        if RECEIVED_ARCHIVES in update:
            new_df = lookup(
                new_df, update.read(RECEIVED_ARCHIVES), _DEDUP_KEY, "left_anti"
            )
        new_df = materialize(new_df)
        unpacked = unpack_archives(batch_df.join(new_df, "archive_id", "left_semi"))
        update.append(
            RECEIVED_ARCHIVES,
            new_df.join(
                unpacked.findings.drop(*LINEAGE_COLUMNS, "header"), "archive_id"
            ),
        )
        update.append(LANDED_TRIPS, unpacked.trips.drop("archive_id"), "source_month")
        release(new_df, *unpacked.scratch)

    return start_stream("archives", archives, warehouse, apply_batch, interval)


def summarize_landing(warehouse: Warehouse) -> DataFrame:
    """Count received archives, and the rows landed from valid ones, by month and status."""
    snapshot = warehouse.current()
    keys = ["source_month", "status"]
    archive_counts = (
        snapshot.read(RECEIVED_ARCHIVES)
        .groupBy(keys)
        .agg(F.count("*").alias("archive_count"))
    )
    landed_df = snapshot.read(LANDED_TRIPS).withColumn("status", F.lit("ok"))
    return archive_counts.join(
        landed_df.groupBy(keys).agg(F.count("*").alias("landed_rows")), keys, "left"
    ).fillna(0)
