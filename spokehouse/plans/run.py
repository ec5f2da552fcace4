"""Run the warehouse pipeline end to end, or only its check and export stages."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from spokehouse.models.star_schema import (
    StoredModels,
    rebuild_from_stored,
    register_models,
)
from spokehouse.plans.export import write_reports
from spokehouse.plans.load import LoadError, load_raw_tables
from spokehouse.quality.gate import ValidationResult, run_checks
from spokehouse.sources.months import DEFAULT_SELECTION
from spokehouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_FAILED = "load_failed"
CHECKS_FAILED = "checks_failed"
EXPORTED = "exported"


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run, with its failure reason, validation result and exported report files."""

    outcome: str
    reason: str = ""
    verdict: ValidationResult | None = None
    report_files: Mapping[str, str] = field(default_factory=dict)


def run_warehouse(
    warehouse: Warehouse,
    archives: DataFrame,
    feeds: DataFrame,
    report_dir: str,
    selection: str = DEFAULT_SELECTION,
    extra_queries: Mapping[str, str] | None = None,
) -> RunResult:
    """Load the selected months, rebuild all models, check them and export the reports.

    The run stops at the first stage that fails. A failed load changes nothing. Failed checks leave
    the new tables in place for inspection and keep the previous reports. A run interrupted
    at any point can be safely restarted.
    """
    try:
        load_raw_tables(warehouse, archives, feeds, selection)
    except LoadError as error:
        log.error("The load failed: %s", error)
        return RunResult(LOAD_FAILED, str(error))

    models = rebuild_from_stored(warehouse)
    register_models(models)
    return _check_and_export(models, report_dir, extra_queries)


def export_stored(
    warehouse: Warehouse,
    report_dir: str,
    extra_queries: Mapping[str, str] | None = None,
) -> RunResult:
    """Check the stored tables without modifying them, and export the reports if all checks pass.

    The stored fact table is reconciled with the stored raw trips, which detects a load not followed by a rebuild.
    """
    return _check_and_export(StoredModels(warehouse), report_dir, extra_queries)


def _check_and_export(
    models: dict[str, DataFrame],
    report_dir: str,
    extra_queries: Mapping[str, str] | None,
) -> RunResult:
    validation = run_checks(models)
    if not validation.export_allowed:
        reason = "; ".join(validation.failed)
        log.error("Failed checks block the export: %s", reason)
        return RunResult(CHECKS_FAILED, reason, validation)

    return RunResult(
        EXPORTED,
        verdict=validation,
        report_files=write_reports(models, report_dir, extra_queries),
    )
