"""Incrementally refresh the trip fact table from delivered files."""

from pyspark.sql import DataFrame

from spokehouse.incremental.deliveries import (
    register_new_deliveries,
    get_delivery_rows,
    delivery_log_name,
    get_latest_deliveries,
)
from spokehouse.incremental.monthly import (
    FILE_BUCKETS,
    write_bucketed_by_file,
    replace_file_rows,
)
from spokehouse.models.facts import build_trip_fact
from spokehouse.models.measures import ADDITIVE_MEASURES, total_trips
from spokehouse.models.staging import stage_trips
from spokehouse.schemas import LINEAGE_COLUMNS
from spokehouse.storage.warehouse import Warehouse

FACT_TABLE = "fct_trips"


def store_refreshable_fact(
    warehouse: Warehouse, trips: DataFrame, buckets: int = FILE_BUCKETS
) -> None:
    """Write the fact table with ``buckets`` buckets per month, so a corrected file rewrites only one of them."""
    with warehouse.update() as update:
        write_bucketed_by_file(update, FACT_TABLE, trips, buckets)


def refresh_fact(warehouse: Warehouse, reissues: DataFrame) -> list[str]:
    """Replace the fact rows of every file that has a newer delivery, and return the months that changed.

    Only affected months are rewritten, or only affected buckets if the table was written by
    ``store_refreshable_fact``. Changes are published atomically, so an interrupted refresh has no
    effect and is safe to retry. Use this for a standalone fact table; ``refresh_warehouse`` also keeps
    raw rows, dimensions and marts in sync.
    """
    with warehouse.update() as update:
        new_deliveries = register_new_deliveries(update, FACT_TABLE, reissues)
        return replace_file_rows(
            update,
            FACT_TABLE,
            new_deliveries,
            build_trip_fact(stage_trips(get_delivery_rows(reissues, new_deliveries))),
        )


def describe_fact_files(warehouse: Warehouse) -> DataFrame:
    """Return trip totals per source file in a refreshed fact table, with the applied delivery ID, if any."""
    version = warehouse.current()
    applied_deliveries = get_latest_deliveries(
        version.read(delivery_log_name(FACT_TABLE))
    )
    file_totals = total_trips(version.read(FACT_TABLE), *LINEAGE_COLUMNS).join(
        applied_deliveries, "source_file", "left"
    )
    return file_totals.select(*LINEAGE_COLUMNS, *ADDITIVE_MEASURES, "delivery_id")
