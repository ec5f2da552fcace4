"""Run data quality checks to gate the export, and report failures for troubleshooting."""

import functools
import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.text import composite_key
from spokehouse.models.star_schema import StoredModels
from spokehouse.operators.joins import union_all
from spokehouse.operators.multisets import find_duplicate_keys
from spokehouse.quality.checks import (
    TRIP_ACCOUNTS,
    Check,
    Grain,
    Models,
    ValueSelector,
    RowCheck,
    ValidDuration,
)
from spokehouse.quality.reconciliation import reconcile_trips
from spokehouse.quality.suite import CHECKS, KEYS
from spokehouse.session import run_concurrently
from spokehouse.storage.scratch import materialize
from spokehouse.storage.warehouse import Warehouse

# Per model, the columns that form a human-readable row label and the column that records the row's source.
_ROW_LABEL_COLUMNS = {
    "stg_stations": ("station_name",),
    "dim_station": ("station_key",),
    "dim_date": ("date_day",),
    "fct_trips": ("ride_id",),
    "mart_station_demand": ("station_key",),
    "mart_usage_patterns": ("day_of_week", "start_hour"),
    "mart_bike_mix": ("rideable_type",),
}
_SOURCE_COLUMNS = {"stg_stations": "source_snapshot", "fct_trips": "source_file"}


@dataclass(frozen=True)
class ValidationResult:
    """One row of ``results`` per check, and a description of each check that failed."""

    results: DataFrame
    failed: list[str]

    @property
    def export_allowed(self) -> bool:
        return not self.failed


def run_checks(models: Models, checks: Sequence[Check] = CHECKS) -> ValidationResult:
    """Evaluate every check, whether or not others fail."""
    violations = _compute_violations(models, checks)
    counts = violations.groupBy("check").agg(
        F.sum("row_count").alias("rows"), F.count("*").alias("values")
    )
    results = (
        _build_check_metadata(violations.sparkSession, checks)
        .join(counts, "check", "left")
        .selectExpr(
            "model",
            "check_name",
            "column_name",
            "coalesce(if(fails_per_row, rows, values), 0) as failures",
        )
    )
    results = materialize(results).withColumn("passed", F.col("failures") == 0)
    failed_checks = sorted(
        _format_failure(*row)
        for row in results.where("not passed").drop("passed").collect()
    )
    return ValidationResult(
        results.withColumn("export_allowed", F.lit(not failed_checks)), failed_checks
    )


def list_violations(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return each violating ``value`` as a string, with its ``row_count`` and the check's model and column."""
    violations = _compute_violations(models, checks)
    check_metadata = _build_check_metadata(violations.sparkSession, checks)
    return violations.join(check_metadata, "check").select(
        "model", "column_name", "value", "row_count"
    )


def list_duplicate_grains(models: Models, checks: Iterable[Grain]) -> DataFrame:
    """Return duplicate grain keys as typed columns. Columns outside a model's grain are null."""
    return union_all(
        find_duplicate_keys(models[check.model], check.columns).withColumn(
            "model", F.lit(check.model)
        )
        for check in checks
    )


def get_failing_rows(models: Models, check: Check) -> DataFrame:
    """Return the rows that fail a check, with all their columns."""
    return check.offenders(
        {
            selector.table: _resolve_table(models, selector.table)
            for selector in check.picks()
        }
    )


def list_stored_failures(
    warehouse: Warehouse, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return one row per check and failing warehouse row, with the row's key, source file and ``bad_value``.

    No models are built or modified. Use ``get_failing_rows`` to get the full rows for a single check.
    """
    models = StoredModels(warehouse)

    def build_failure_report(check: Check) -> DataFrame:
        failing_rows = get_failing_rows(models, check)
        column_mapping = {
            "row_label": KEYS[check.model],
            "source_file": "source_file",
            "bad_value": (
                "duration_seconds" if isinstance(check, ValidDuration) else check.column
            ),
        }
        details = {
            name: F.col(column) if column in failing_rows.columns else F.lit(None)
            for name, column in column_mapping.items()
        }
        metadata = {
            "model": F.lit(check.model),
            "check_name": F.lit(check.name),
            "column_name": F.lit(check.column),
        }
        return failing_rows.select(
            *(
                value.cast("string").alias(name)
                for name, value in (metadata | details).items()
            )
        )

    return union_all(run_concurrently(warehouse.spark, build_failure_report, checks))


def trace_failing_rows(models: Models, checks: Iterable[RowCheck]) -> DataFrame:
    """Return one row per check and failing model row, with the row's label and origin."""
    failure_exprs = defaultdict(list)
    for check in checks:
        failure_exprs[check.model].append(F.when(check.is_broken(), check.column))
    row_results = union_all(
        models[model].select(
            F.lit(model).alias("model"),
            F.explode(F.array(*exprs)).alias("column_name"),
            composite_key(*_ROW_LABEL_COLUMNS[model]).alias("row_label"),
            (
                F.col(_SOURCE_COLUMNS[model])
                if model in _SOURCE_COLUMNS
                else F.lit(None).cast("string")
            ).alias("origin"),
        )
        for model, exprs in failure_exprs.items()
    )
    return row_results.where("column_name is not null")


def _compute_violations(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return all violations as ``(check, value, row_count)``, where ``check`` is an index into ``checks``.

    Values are partially aggregated before the shuffle, so a hot key costs no more than a rare one.
    """
    selectors_by_table: dict[str, list[tuple[int, ValueSelector]]] = defaultdict(list)
    for check_index, check in enumerate(checks):
        for selector in check.picks():
            selectors_by_table[selector.table].append((check_index, selector))
    max_allowed_rows = F.get(F.lit([check.tolerated_rows for check in checks]), "check")
    return (
        union_all(
            _resolve_table(models, table).select(F.inline(_selected_values(selectors)))
            for table, selectors in selectors_by_table.items()
        )
        .where("value is not null")
        .groupBy("check", "value")
        .agg(F.count("*").alias("row_count"), F.bool_or("excuses").alias("is_excused"))
        .where((F.col("row_count") > max_allowed_rows) & ~F.col("is_excused"))
        .drop("is_excused")
    )


def _selected_values(selectors: list[tuple[int, ValueSelector]]) -> Column:
    """Build an array of the values selected from a row, omitting the ``is_rare`` entries when they are all null."""

    def build_entry(check_index: int, selector: ValueSelector) -> Column:
        fields = {
            "check": F.lit(check_index),
            "value": selector.value.cast("string"),
            "excuses": F.lit(selector.excuses),
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    entries = [
        (build_entry(check_index, selector), selector.is_rare)
        for check_index, selector in selectors
    ]
    is_valid = functools.reduce(
        operator.and_,
        (selector.value.isNull() for _, selector in selectors if selector.is_rare),
        F.lit(True),
    )
    common_entries = [entry for entry, is_rare in entries if not is_rare]
    return F.when(
        is_valid, F.array(*common_entries) if common_entries else None
    ).otherwise(F.array(*(entry for entry, _ in entries)))


def _resolve_table(models: Models, name: str) -> DataFrame:
    if name == TRIP_ACCOUNTS:
        return reconcile_trips(
            models["raw_trips"], models["stg_trips"], models["fct_trips"]
        )
    return models[name]


def _build_check_metadata(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    columns = {
        "check": pa.array(range(len(checks)), pa.int32()),
        "model": [check.model for check in checks],
        "check_name": [check.name for check in checks],
        "column_name": [check.column for check in checks],
        "fails_per_row": [check.fails_per_row for check in checks],
    }
    return spark.createDataFrame(pa.table(columns))


def _format_failure(
    model: str, check_name: str, column_name: str, failure_count: int
) -> str:
    target = f"{model}.{column_name}" if column_name else model
    return f"{check_name} on {target}: {failure_count}"
