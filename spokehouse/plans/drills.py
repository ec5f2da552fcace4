"""Simulate reruns, month selection changes and interruptions on real inputs, in a temporary warehouse.

These drills verify that the jobs are idempotent on a given cluster and file system before
production use.
"""

import logging
import threading

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.models.star_schema import (
    MODEL_TABLES,
    rebuild_from_stored,
    rebuild_models,
)
from spokehouse.operators.joins import union_all
from spokehouse.operators.multisets import compare_multisets
from spokehouse.plans.export import (
    BIKE_MIX,
    STATION_DEMAND,
    USAGE_PATTERNS,
    report_file,
)
from spokehouse.plans.load import LoadError, load_raw_tables
from spokehouse.plans.run import EXPORTED, export_stored, run_warehouse
from spokehouse.session import run_concurrently
from spokehouse.sources.months import (
    DEFAULT_SELECTION,
    audit_raw_tables,
    filter_by_months,
)
from spokehouse.sources.tables import read_table
from spokehouse.storage.csv_files import read_csv_file
from spokehouse.storage.paths import SharedPath
from spokehouse.storage.scratch import scratch_location
from spokehouse.storage.warehouse import Partitioning, Update, Version, Warehouse

log = logging.getLogger(__name__)

# Each step is a month selection and whether the job is interrupted partway through.
RELOAD_STEPS = (
    ("202501,202502", False),
    ("202501,202502", False),
    (" 202503,202501,202503", False),
    ("202503,202504", False),
    ("202501,202513", False),
    ("202502", True),
    ("202502", False),
)
RERUN_STEPS = (
    ("202501,202502", False),
    ("202412,202501", False),
    ("202503", True),
    ("202503", False),
)

Steps = tuple[tuple[str, bool], ...]


def raw_reload(
    spark: SparkSession, data_dir: str, steps: Steps = RELOAD_STEPS
) -> DataFrame:
    """Reload one warehouse repeatedly, and record its committed state after each attempt.

    Reruns are idempotent, deselected months are removed, and a failed or interrupted load keeps the previous data.
    """
    warehouse, (archives, feeds) = Warehouse(spark), _read_source_tables(
        spark, data_dir
    )
    summaries = []
    for attempt, (selection, interrupted) in enumerate(steps, start=1):
        before = warehouse.current()
        try:
            target = (
                _FailAfterFirstWrite(spark, warehouse.root)
                if interrupted
                else warehouse
            )
            load_raw_tables(target, archives, feeds, selection)
        except (LoadError, InterruptedError) as error:
            log.warning("Load attempt %d failed: %s", attempt, error)
        after = warehouse.current()
        summaries.append(
            {
                "attempt": attempt,
                "succeeded": after.number > before.number,
                **_summarize_raw_tables(after),
            }
        )
    schema = "attempt int, succeeded boolean, stored_months string, trip_rows bigint, station_rows bigint"
    return spark.createDataFrame(pa.Table.from_pylist(summaries), schema)


def warehouse_rerun(
    spark: SparkSession, data_dir: str, steps: Steps = RERUN_STEPS
) -> DataFrame:
    """Rerun the pipeline on one warehouse with different months, recording stored and reported counts per run.

    An interrupted run stops after the load stage and is not recorded.
    """
    warehouse, (archives, feeds) = Warehouse(spark), _read_source_tables(
        spark, data_dir
    )
    report_dir = scratch_location(spark)
    summaries = []
    for run_number, (selection, interrupted) in enumerate(steps, start=1):
        if interrupted:
            try:
                load_raw_tables(warehouse, archives, feeds, selection)
            except LoadError as error:
                log.warning(
                    "Run %d failed before it could be interrupted: %s",
                    run_number,
                    error,
                )
            continue
        result = run_warehouse(warehouse, archives, feeds, report_dir, selection)
        tables = warehouse.current()
        summaries.append(
            {
                "run_number": run_number,
                "outcome": result.outcome,
                "failed_checks": len(result.verdict.failed) if result.verdict else None,
                "fact_rows": (
                    tables.read("fct_trips").count() if "fct_trips" in tables else None
                ),
                "reported_trips": _sum_reported_trips(
                    spark, report_file(report_dir, BIKE_MIX)
                ),
            }
        )
    schema = "run_number int, outcome string, failed_checks bigint, fact_rows bigint, reported_trips bigint"
    return spark.createDataFrame(pa.Table.from_pylist(summaries), schema)


def stored_warehouse_export(
    spark: SparkSession, data_dir: str, reload_selection: str = "202502"
) -> DataFrame:
    """Check and export one stored warehouse in three states: freshly built, stale after a reload, and rebuilt.

    Return an empty DataFrame if the first load fails.
    """
    warehouse, (archives, feeds) = Warehouse(spark), _read_source_tables(
        spark, data_dir
    )
    report_dir = scratch_location(spark)
    summaries = []
    schema = (
        "call_number int, failed_checks bigint, exported boolean, raw_rows bigint, fact_rows bigint, "
        "report_records bigint, reported_trips bigint"
    )
    try:
        load_raw_tables(warehouse, archives, feeds)
    except LoadError as error:
        log.error("The load failed: %s", error)
        return spark.createDataFrame([], schema)

    def load_only(target: Warehouse) -> None:
        load_raw_tables(target, archives, feeds, reload_selection)

    for call_number, step in enumerate(
        [rebuild_from_stored, load_only, rebuild_from_stored], start=1
    ):
        step(warehouse)
        result = export_stored(warehouse, report_dir)
        summaries.append(
            {
                "call_number": call_number,
                "failed_checks": len(result.verdict.failed),
                "exported": result.outcome == EXPORTED,
                "raw_rows": warehouse.read("raw_trips").count(),
                "fact_rows": warehouse.read("fct_trips").count(),
                "report_records": _count_report_records(spark, report_dir),
                "reported_trips": _sum_reported_trips(
                    spark, report_file(report_dir, BIKE_MIX)
                ),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(summaries), schema)


def model_build_diff(
    spark: SparkSession, data_dir: str, new_selection: str = DEFAULT_SELECTION
) -> DataFrame:
    """Build the models three times and compare the stored tables row by row.

    A ``rerun`` on the same input must equal the first build; ``switch`` shows the effect of ``new_selection``.
    """
    raw_trips = read_table(spark, data_dir, "raw_trips")
    raw_stations = read_table(spark, data_dir, "raw_stations")
    baseline, rerun, switch = run_concurrently(
        spark,
        lambda trips: rebuild_models(Warehouse(spark), trips, raw_stations),
        [raw_trips, raw_trips, filter_by_months(raw_trips, new_selection)],
    )

    def compare_builds(model: str) -> DataFrame:
        other_builds = {"rerun": rerun[model], "switch": switch[model]}
        return compare_multisets(
            baseline[model],
            other_builds,
            parts=["source_file"] if model == "fct_trips" else [],
        ).select(
            F.lit(model).alias("model"),
            F.col("new_table").alias("other_build"),
            "common_rows",
            F.col("removed_rows").alias("only_first_rows"),
            F.col("added_rows").alias("only_other_rows"),
            "is_equal",
        )

    return union_all(map(compare_builds, MODEL_TABLES))


def _read_source_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trip_archives"), read_table(
        spark, data_dir, "station_feeds"
    )


class _FailAfterFirstWrite(Warehouse):
    """A warehouse that allows one table write across all updates, then raises ``InterruptedError``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._writes_left = threading.Semaphore(1)

    def begin(self) -> Update:
        writes_left = self._writes_left

        class FailingUpdate(Update):
            def replace(
                self, table: str, df: DataFrame, partition_by: Partitioning = None
            ) -> DataFrame:
                if not writes_left.acquire(blocking=False):
                    raise InterruptedError(f"stopped before {table} was written")
                return super().replace(table, df, partition_by)

        return FailingUpdate(self.spark, self.root, self.current().number)


def _summarize_raw_tables(tables: Version) -> dict:
    counts_by_month = {}
    if "raw_trips" in tables:
        audit = audit_raw_tables(tables.read("raw_trips"), tables.read("raw_stations"))
        counts_by_month = {month: row_count for _, month, row_count in audit.collect()}
    station_rows = counts_by_month.pop(None, 0)
    return {
        "stored_months": ",".join(counts_by_month),
        "trip_rows": sum(counts_by_month.values()),
        "station_rows": station_rows,
    }


def _count_report_records(spark: SparkSession, report_dir: str) -> int | None:
    files = [
        report_file(report_dir, report)
        for report in (STATION_DEMAND, USAGE_PATTERNS, BIKE_MIX)
    ]
    if not all(SharedPath(spark, file).exists() for file in files):
        return None
    return sum(
        run_concurrently(spark, lambda file: read_csv_file(spark, file).count(), files)
    )


def _sum_reported_trips(spark: SparkSession, path: str) -> int | None:
    if not SharedPath(spark, path).exists():
        return None
    return (
        read_csv_file(spark, path)
        .agg(F.sum(F.col("trip_count").cast("long")))
        .first()[0]
        or 0
    )
