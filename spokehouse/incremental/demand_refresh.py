"""Incrementally refresh the station demand mart by applying deltas from delivered files.

A companion table stores each source file's contribution to the mart. When a file is replaced, its
old contribution is subtracted and its new one added, so stored trips are never rescanned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.incremental.deliveries import register_new_deliveries, get_delivery_rows
from spokehouse.models.facts import build_trip_fact
from spokehouse.models.marts import (
    MART_GRAINS,
    demand_from_totals,
    compute_station_totals,
)
from spokehouse.models.measures import MEASURES, ADDITIVE_MEASURES, roll_up
from spokehouse.models.staging import stage_trips
from spokehouse.operators.joins import lookup
from spokehouse.storage.upserts import upsert_by_hash
from spokehouse.storage.warehouse import Update, Warehouse

MART_TABLE = "mart_station_demand"
CONTRIBUTIONS_TABLE = f"{MART_TABLE}.contributions"


def store_refreshable_demand(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Build the mart from all trips, store it in the layout ``refresh_demand`` requires, and return it."""
    with warehouse.update() as update:
        update.drop(MART_TABLE)
        _upsert_contributions(update, compute_station_totals(trips, "source_file"))
        return update.read(MART_TABLE)


def refresh_demand(warehouse: Warehouse, reissues: DataFrame) -> None:
    """Insert, update and delete mart rows for every file that has a newer delivery."""
    with warehouse.update() as update:
        new_deliveries = register_new_deliveries(update, MART_TABLE, reissues)
        stale_totals = lookup(
            update.read(CONTRIBUTIONS_TABLE),
            new_deliveries,
            ["source_file"],
            "left_semi",
        )
        retractions = stale_totals.withColumns(
            {measure: -F.col(measure) for measure in ADDITIVE_MEASURES}
        )
        additions = compute_station_totals(
            build_trip_fact(stage_trips(get_delivery_rows(reissues, new_deliveries))),
            "source_file",
        )
        deltas = roll_up(
            retractions.unionByName(additions), "source_file", *MART_GRAINS[MART_TABLE]
        )
        _upsert_contributions(
            update, deltas.where(F.greatest(*map(F.abs, ADDITIVE_MEASURES)) > 0)
        )


def compare_demand(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each mart row in ``after`` with its ``trip_count_change`` relative to ``before``."""
    grain = MART_GRAINS[MART_TABLE]
    previous_counts = before.select(*grain, F.col("trip_count").alias("earlier_count"))
    count_change = F.col("trip_count") - F.coalesce("earlier_count", F.lit(0))
    return lookup(after, previous_counts, grain).select(
        *grain, *MEASURES, count_change.alias("trip_count_change")
    )


def _upsert_contributions(update: Update, file_totals: DataFrame) -> None:
    deltas = update.append(CONTRIBUTIONS_TABLE, file_totals).drop("source_file")
    upsert_by_hash(update, MART_TABLE, deltas, _build_nonempty_demand, "station_key")


def _build_nonempty_demand(totals: DataFrame) -> DataFrame:
    return demand_from_totals(totals).where("trip_count > 0")
