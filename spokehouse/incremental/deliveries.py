"""Deliveries are complete files that arrive after the initial load. A file's latest delivery supersedes all others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup
from spokehouse.operators.multisets import compare_multisets
from spokehouse.schemas import RAW_TRIP_COLUMNS, TRIP_FIELDS
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import Update

# Columns that identify a delivery, in the sort order used to pick the latest.
DELIVERY_COLUMNS = ("issued_at", "delivery_id")


def get_latest_deliveries(df: DataFrame) -> DataFrame:
    """Return the ``issued_at`` and ``delivery_id`` of the latest delivery for each source file in ``df``."""
    deliveries = df.select("source_file", *DELIVERY_COLUMNS).distinct()
    latest = deliveries.groupBy("source_file").agg(
        F.max(F.struct(*DELIVERY_COLUMNS)).alias("newest")
    )
    return latest.select("source_file", "newest.*")


def get_delivery_rows(reissues: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the raw trip rows that belong to the given deliveries."""
    return lookup(
        reissues, deliveries, ["source_file", *DELIVERY_COLUMNS], "left_semi"
    ).select(*RAW_TRIP_COLUMNS)


def delivery_log_name(table: str) -> str:
    """Return the name of the table that logs the deliveries applied to ``table`` since its last rebuild."""
    return f"{table}.deliveries"


def register_new_deliveries(
    update: Update, table: str, reissues: DataFrame
) -> DataFrame:
    """Log and return the deliveries that are newer than those already applied to ``table``.

    The log is committed together with the updated table, so each delivery is applied exactly once and
    late-arriving older deliveries are ignored.
    """
    pending = get_latest_deliveries(reissues)
    if delivery_log_name(table) in update:
        applied = update.read(delivery_log_name(table))
        pending = get_latest_deliveries(pending.unionByName(applied)).join(
            applied, pending.columns, "left_anti"
        )
    return update.append(delivery_log_name(table), pending)


def diff_deliveries(raw_trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Compare each file's latest delivery with its loaded rows as raw text, ignoring row order."""
    latest = materialize(get_latest_deliveries(reissues))
    loaded = lookup(raw_trips, latest, ["source_file"], "left_semi").select(
        "source_file", *TRIP_FIELDS
    )
    delivered = get_delivery_rows(reissues, latest).select(*loaded.columns)
    return latest.drop("issued_at").join(
        compare_multisets(loaded, delivered, ["source_file"]), "source_file"
    )
