"""Upsert corrected and new trips into a table with exactly one row per ride ID.

If a ride ID arrives in several versions at once, the conflict is not resolved automatically: all
versions are quarantined in a conflicts table, and the rides table is left unchanged for that ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.incremental.deliveries import DELIVERY_COLUMNS
from spokehouse.models.facts import build_trip_fact
from spokehouse.models.staging import stage_trips
from spokehouse.operators.joins import (
    lookup,
    bloom_filter_join,
    materialize_bloom_filter,
)
from spokehouse.quality.conflicts import find_conflicting_versions, screen_trips
from spokehouse.storage.scratch import materialize
from spokehouse.storage.upserts import partition_values
from spokehouse.storage.warehouse import Warehouse

RIDES_TABLE = "rides"
CONFLICTS_TABLE = "ride_conflicts"


def initialize_ride_tables(warehouse: Warehouse, raw_trips: DataFrame) -> None:
    """Rebuild the rides and conflicts tables from the loaded trips. Initial conflicts have a null ``delivery_id``."""
    with warehouse.update() as update:
        screened = screen_trips(raw_trips)
        conflicts = build_trip_fact(find_conflicting_versions(screened)).withColumn(
            "delivery_id", F.lit(None).cast("long")
        )
        conflicting_ids = materialize(
            update.replace(CONFLICTS_TABLE, conflicts).select("ride_id").distinct()
        )
        non_conflicting_trips = lookup(
            screened.suspects, conflicting_ids, ["ride_id"], "left_anti"
        )
        update.replace(
            RIDES_TABLE,
            build_trip_fact(screened.cleared.unionByName(non_conflicting_trips)),
            "source_month",
        )


def merge_rides(warehouse: Warehouse, reissues: DataFrame) -> DataFrame:
    """Upsert each ride's full row from the latest delivery in ``reissues`` that contains it.

    ``reissues`` should include all deliveries to date, so a late-arriving older one cannot overwrite a
    newer one. Nothing is deleted, and only months with a changed ride are rewritten. Returns the
    ``ride_id`` and ``merge_action`` of the rides that were ``inserted`` or ``updated``. These are all in
    the merge's last write, separate from most of the rides that were copied unchanged.
    """
    incoming_rides = materialize(_get_latest_versions(reissues))
    with warehouse.update() as update:
        existing_conflicts = update.read(CONFLICTS_TABLE)
        conflicts = incoming_rides.where("versions > 1").select(
            *existing_conflicts.columns
        )
        update.append(
            CONFLICTS_TABLE,
            lookup(
                conflicts, existing_conflicts, existing_conflicts.columns, "left_anti"
            ),
        )

        # Join only the existing rides that pass the Bloom filter. The rest are copied without a shuffle.
        bloom_filter = materialize_bloom_filter(
            incoming_rides.select("ride_id"), "ride_id"
        )
        candidate_rides = bloom_filter_join(
            update.read(RIDES_TABLE), bloom_filter, "ride_id", "left_semi"
        )
        merged_rides = materialize(
            _apply_upserts(candidate_rides, incoming_rides.where("versions = 1"))
        )
        changes = merged_rides.where(F.isnotnull("merge_action"))
        changes = materialize(
            changes.select("ride_id", "merge_action", "old_month", "source_month")
        )

        changed_months = partition_values(
            changes, F.explode(F.array_compact(F.array("old_month", "source_month")))
        )
        if changed_months:
            unmatched_rides = bloom_filter_join(
                update.read(RIDES_TABLE, changed_months),
                bloom_filter,
                "ride_id",
                "left_anti",
            )
            update.append(
                RIDES_TABLE, unmatched_rides, "source_month", replacing=changed_months
            )
            needs_write = F.isnotnull("merge_action") | F.col("old_month").isin(
                changed_months
            )
            update.append(
                RIDES_TABLE,
                merged_rides.where(needs_write).select(*candidate_rides.columns),
                "source_month",
            )
    return changes.select("ride_id", "merge_action")


def _apply_upserts(existing_rides: DataFrame, incoming_rides: DataFrame) -> DataFrame:
    """Return the merged row for each ride in either input, with ``old_month`` and ``merge_action`` (null if unchanged)."""
    row_struct = F.struct(*existing_rides.columns)
    old_row = F.col("old")
    new_row = F.col("new")
    joined = existing_rides.select("ride_id", row_struct.alias("old")).join(
        incoming_rides.select("ride_id", row_struct.alias("new")), "ride_id", "full"
    )
    merge_action = F.when(old_row.isNull(), "inserted").when(
        new_row.isNotNull() & ~new_row.eqNullSafe(old_row), "updated"
    )
    return joined.withColumn("ride", F.coalesce(new_row, old_row)).select(
        "ride.*",
        old_row["source_month"].alias("old_month"),
        merge_action.alias("merge_action"),
    )


def _get_latest_versions(reissues: DataFrame) -> DataFrame:
    """Return each ride's fact rows from the latest delivery that contains it, with their count as ``versions``."""
    delivered_rides = materialize(
        build_trip_fact(stage_trips(reissues, *DELIVERY_COLUMNS), *DELIVERY_COLUMNS)
    )
    version_counts = delivered_rides.groupBy("ride_id", *DELIVERY_COLUMNS).agg(
        F.count("*").alias("versions")
    )
    latest_deliveries = version_counts.groupBy("ride_id").agg(
        F.max(F.struct(*DELIVERY_COLUMNS, "versions")).alias("newest")
    )
    return lookup(
        delivered_rides,
        latest_deliveries.select("ride_id", "newest.*"),
        ["ride_id", *DELIVERY_COLUMNS],
        "inner",
    )
