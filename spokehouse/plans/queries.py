"""Entry points that run a warehouse job on a data directory and read back its results.

They use the directory's default warehouse unless given one, and a report directory within the warehouse.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.text import composite_key
from spokehouse.models import inputs
from spokehouse.models.marts import trip_count_agg
from spokehouse.models.star_schema import (
    MODEL_TABLES,
    STAGING_VIEWS,
    StoredModels,
    rebuild_from_stored,
    rebuild_models,
    register_models,
)
from spokehouse.operators.joins import union_all
from spokehouse.plans.backfill import reconcile_backfill, backfill_trips
from spokehouse.plans.export import (
    BIKE_MIX,
    STATION_DEMAND,
    USAGE_PATTERNS,
    write_reports,
)
from spokehouse.plans.load import LoadError, load_raw_tables, store_raw_tables
from spokehouse.plans.run import EXPORTED, run_warehouse
from spokehouse.quality.catalog import data_dictionary
from spokehouse.session import run_concurrently
from spokehouse.sources.months import DEFAULT_SELECTION, audit_raw_tables
from spokehouse.sources.tables import read_documents, read_table
from spokehouse.storage.csv_files import read_csv_file
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# For each report, the key columns that make up ``report_item``, and its share column if it has one.
_REPORT_ITEMS = {
    STATION_DEMAND: (("station_key",), "unknown_trip_share"),
    USAGE_PATTERNS: (("day_of_week", "start_hour"), None),
    BIKE_MIX: (("rideable_type",), "trip_share_within_segment"),
}
_RECORD_TYPES = {
    "report": "string",
    "record_number": "bigint",
    "report_item": "string",
    "member_casual": "string",
    "trip_count": "bigint",
    "valid_duration_trip_count": "bigint",
    "avg_valid_duration_seconds": "double",
    "trip_share": "double",
}


def warehouse_run(
    spark: SparkSession,
    data_dir: str,
    selection: str = DEFAULT_SELECTION,
    report_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the full pipeline and return the records of the three CSV reports; no rows if the load or a check fails."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    archives = read_table(spark, data_dir, "trip_archives")
    feeds = read_table(spark, data_dir, "station_feeds")
    result = run_warehouse(
        warehouse, archives, feeds, report_dir or f"{warehouse.root}/reports", selection
    )
    if result.outcome != EXPORTED:
        return spark.createDataFrame(
            [], ", ".join(map(" ".join, _RECORD_TYPES.items()))
        )
    return _read_exported_reports(spark, result.report_files, _normalize_report_records)


def raw_load(
    spark: SparkSession,
    data_dir: str,
    selection: str = DEFAULT_SELECTION,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replace the raw tables with the selected months and latest stations; return row counts, or no rows on failure."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    archives = read_table(spark, data_dir, "trip_archives")
    feeds = read_table(spark, data_dir, "station_feeds")
    try:
        load_raw_tables(warehouse, archives, feeds, selection)
    except LoadError as error:
        log.error("The load failed: %s", error)
        return spark.createDataFrame(
            [], "raw_table string, source_month string, row_count bigint"
        )
    tables = warehouse.current()
    return audit_raw_tables(tables.read("raw_trips"), tables.read("raw_stations"))


def build_models(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all eight models, register their names for SQL, and count the rows and trips of each."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    register_models(rebuild_models(warehouse, *inputs.raw_tables(spark, data_dir)))
    return union_all(
        spark.table(model).agg(
            F.lit(model).alias("model"),
            F.lit("view" if model in STAGING_VIEWS else "table").alias("stored_as"),
            F.count("*").alias("row_count"),
            trip_count_agg(model),
        )
        for model in STAGING_VIEWS + MODEL_TABLES
    )


def export_reports(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    extra_queries: Mapping[str, str] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild the models, write the reports without running any checks, and summarize the three standard files."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    models = rebuild_models(warehouse, *inputs.raw_tables(spark, data_dir))
    files = write_reports(
        models, report_dir or f"{warehouse.root}/unchecked_reports", extra_queries
    )
    return _read_exported_reports(spark, files, _describe_file)


def model_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the raw tables and models, and return each column's type, description, checks and null count."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    store_raw_tables(warehouse, *inputs.raw_tables(spark, data_dir))
    rebuild_from_stored(warehouse)
    models = StoredModels(warehouse)
    register_models(models)
    return data_dictionary(models)


def trip_history_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fact table from one valid download per file, quarantine invalid trips, and reconcile row counts."""
    warehouse = warehouse or Warehouse.default(spark, data_dir)
    backfill_trips(warehouse, read_documents(spark, data_dir, "trip_archives"))
    return reconcile_backfill(warehouse)


def _read_exported_reports(
    spark: SparkSession,
    files: Mapping[str, str],
    transform: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Read and transform the standard reports eagerly, since the next export overwrites them."""
    report_dfs = run_concurrently(
        spark,
        lambda report: transform(report, read_csv_file(spark, files[report])),
        _REPORT_ITEMS,
    )
    return materialize(union_all(report_dfs))


def _normalize_report_records(report: str, records: DataFrame) -> DataFrame:
    key_cols, share_col = _REPORT_ITEMS[report]
    common_cols = {
        "report": F.lit(report),
        "report_item": composite_key(*key_cols),
        "trip_share": F.col(share_col) if share_col else F.lit(None),
    }
    return records.withColumns(common_cols).select(
        *(F.col(column).cast(data_type) for column, data_type in _RECORD_TYPES.items())
    )


def _describe_file(report: str, records: DataFrame) -> DataFrame:
    trip_count = F.col("trip_count").cast("long")
    return records.agg(
        F.lit(f"{report}.csv").alias("file_name"),
        F.lit(",".join(records.columns[:-1])).alias("header"),
        F.count("*").alias("record_count"),
        F.coalesce(F.sum(trip_count), F.lit(0)).alias("trip_count"),
        F.min_by(trip_count, "record_number").alias("first_trip_count"),
        F.max_by(trip_count, "record_number").alias("last_trip_count"),
    )
