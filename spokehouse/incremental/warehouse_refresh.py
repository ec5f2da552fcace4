"""Apply delivered files to the whole warehouse, producing the same result as a full rebuild from the corrected raw rows."""

from pyspark.sql import DataFrame

from spokehouse.incremental.deliveries import register_new_deliveries, get_delivery_rows
from spokehouse.incremental.monthly import refresh_monthly_summary, replace_file_rows
from spokehouse.models.facts import build_trip_fact
from spokehouse.models.marts import (
    compute_grain_totals,
    build_separate_marts_from_totals,
)
from spokehouse.models.staging import stage_stations, stage_trips
from spokehouse.models.star_schema import (
    MODEL_TABLES,
    RAW_TABLES,
    build_dimensions,
    replace_tables,
    write_models,
)
from spokehouse.models.station_dimension import aggregate_endpoint_observations
from spokehouse.session import run_concurrently
from spokehouse.storage.warehouse import Update, Warehouse

_OBSERVATIONS_SUMMARY = "sightings"


def refresh_warehouse(warehouse: Warehouse, reissues: DataFrame) -> list[str]:
    """Apply each file's latest delivery, refresh all models, and return the months that changed.

    Other months are not rewritten, and are not read after the first refresh, because dimensions and
    marts are built from small monthly summaries. Changes are published atomically, so readers never see
    new raw rows with stale models, and an interrupted refresh is safe to retry. Models that were already
    out of sync with the raw tables are fully rebuilt. No data quality checks are run.
    """
    update = warehouse.begin()
    models_in_sync = all(map(update.is_current, MODEL_TABLES))
    new_deliveries = register_new_deliveries(update, "raw_trips", reissues)
    if models_in_sync and new_deliveries.isEmpty():
        return []
    delivered = get_delivery_rows(reissues, new_deliveries)
    if models_in_sync:
        steps = [_refresh_raw_rows_and_dimensions, _refresh_fact_and_marts]
        changed_months, _ = run_concurrently(
            update.spark,
            lambda refresh: refresh(update, new_deliveries, delivered),
            steps,
        )
    else:
        changed_months = replace_file_rows(
            update, "raw_trips", new_deliveries, delivered
        )
        update.drop(f"raw_trips.{_OBSERVATIONS_SUMMARY}")
        write_models(update, *map(update.read, RAW_TABLES))
    update.record_sources(MODEL_TABLES, RAW_TABLES)
    update.publish()
    return changed_months


def _refresh_raw_rows_and_dimensions(
    update: Update, due: DataFrame, delivered: DataFrame
) -> list[str]:
    changed_months = replace_file_rows(update, "raw_trips", due, delivered)
    observations = refresh_monthly_summary(
        update,
        "raw_trips",
        _OBSERVATIONS_SUMMARY,
        changed_months,
        lambda raw_trips: aggregate_endpoint_observations(
            stage_trips(raw_trips), "source_month"
        ),
    )
    replace_tables(
        update,
        build_dimensions(observations, stage_stations(update.read("raw_stations"))),
    )
    return changed_months


def _refresh_fact_and_marts(
    update: Update, due: DataFrame, delivered: DataFrame
) -> None:
    changed_months = replace_file_rows(
        update, "fct_trips", due, build_trip_fact(stage_trips(delivered))
    )
    totals = refresh_monthly_summary(
        update,
        "fct_trips",
        "totals",
        changed_months,
        lambda trips: compute_grain_totals(trips, "source_month"),
    )
    replace_tables(update, build_separate_marts_from_totals(totals))
