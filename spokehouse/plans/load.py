"""The full-refresh load of the two raw tables."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokehouse.operators.evaluation import repartition_small_scan
from spokehouse.schemas import RAW_STATION_COLUMNS, RAW_TRIP_COLUMNS
from spokehouse.session import run_concurrently
from spokehouse.sources.archives import inspect_archives, scan_archives
from spokehouse.sources.feeds import (
    inspect_feeds,
    newest_feeds,
    explode_station_objects,
)
from spokehouse.sources.months import (
    DEFAULT_SELECTION,
    InvalidSelection,
    filter_by_months,
    parse_month_selection,
)
from spokehouse.storage.warehouse import Update, Warehouse


class LoadError(Exception):
    """The selected inputs cannot be loaded. The message lists the inputs and their errors."""


def load_raw_tables(
    warehouse: Warehouse,
    archives: DataFrame,
    feeds: DataFrame,
    selection: str = DEFAULT_SELECTION,
) -> None:
    """Replace ``raw_trips`` and ``raw_stations`` atomically, or raise ``LoadError`` and change nothing.

    Trips come from all archives of the selected months, and stations from each system's latest
    feed document. Nothing is cleaned or deduplicated, and unselected months are removed.
    Each archive is parsed once, directly into directories that are committed only if all inputs are valid.
    """
    try:
        months = parse_month_selection(selection)
    except InvalidSelection as error:
        raise LoadError(str(error)) from error
    archives, documents = repartition_small_scan(
        filter_by_months(archives, selection)
    ), inspect_feeds(newest_feeds(feeds))
    with warehouse.update() as update:
        tasks = [
            lambda: _land_trips(update, archives, months),
            lambda: documents.where("status != 'ok'").isEmpty(),
            lambda: update.replace(
                "raw_stations",
                explode_station_objects(documents).select(*RAW_STATION_COLUMNS),
            ),
        ]
        trips_are_valid, stations_are_valid, _ = run_concurrently(
            update.spark, lambda task: task(), tasks
        )
        if not (trips_are_valid and stations_are_valid):
            errors = _describe_load_errors(
                inspect_archives(archives), documents, months
            )
            raise LoadError(
                "; ".join(errors)
                or "the landed trips do not add up to the archives' record counts"
            )


def store_raw_tables(
    warehouse: Warehouse, raw_trips: DataFrame, raw_stations: DataFrame
) -> None:
    """Replace both raw tables with rows that were ingested elsewhere."""
    with warehouse.update() as update:
        update.replace("raw_trips", raw_trips, "source_month")
        update.replace("raw_stations", raw_stations)


def _land_trips(update: Update, archives: DataFrame, months: list[str]) -> bool:
    """Write ``raw_trips`` and return whether every month has an archive, all are valid, and row counts match."""
    status = F.col("finding.status")
    observation = Observation()
    scanned = scan_archives(archives).observe(
        observation,
        F.size(F.collect_set(F.when(status.isNotNull(), F.col("source_month")))).alias(
            "months"
        ),
        F.count(F.when(status != "ok", 1)).alias("defects"),
        F.coalesce(F.sum("finding.record_count"), F.lit(0)).alias("records"),
    )
    raw_trips = update.replace(
        "raw_trips",
        scanned.where(status.isNull()).select(*RAW_TRIP_COLUMNS),
        "source_month",
    )
    return observation.get == {
        "months": len(months),
        "defects": 0,
        "records": raw_trips.count(),
    }


def _describe_load_errors(
    archives: DataFrame, documents: DataFrame, months: list[str]
) -> list[str]:
    """List the missing months and, per month and error status, the first affected input and how many more there are."""
    findings = archives.selectExpr(
        "source_month",
        "status",
        "concat_ws(' ', 'archive', archive_id, concat('(', source_file, '):'), status, missing_columns) as finding",
    ).unionByName(
        documents.selectExpr(
            "'' as source_month",
            "status",
            "concat_ws(' ', 'station document', feed_id, concat('(', source_snapshot, '):'), status) as finding",
        )
    )
    status_groups = (
        findings.groupBy("source_month", "status")
        .agg(F.min("finding"), F.count("*"))
        .collect()
    )
    present_months = {month for month, *_ in status_groups}
    errors = [
        f"no archive for month {month}"
        for month in months
        if month not in present_months
    ]
    for _, status, first_finding, count in sorted(status_groups):
        if status != "ok":
            errors.append(
                first_finding
                if count == 1
                else f"{first_finding} (and {count - 1} more)"
            )
    return errors
