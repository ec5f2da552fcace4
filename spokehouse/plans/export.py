"""Export reports as CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models.reports import (
    build_bike_mix_report,
    build_station_demand_report,
    build_usage_patterns_report,
)
from spokehouse.models.star_schema import register_models
from spokehouse.session import run_concurrently
from spokehouse.storage.csv_files import write_csv_file
from spokehouse.storage.paths import SharedPath

STATION_DEMAND = "01_station_demand"
USAGE_PATTERNS = "02_usage_patterns"
BIKE_MIX = "03_bike_mix"


def write_reports(
    models: dict[str, DataFrame],
    report_dir: str,
    extra_queries: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Write each report to ``<name>.csv``, overwriting any existing file, and return the paths by report name.

    ``extra_queries`` maps the names of additional reports to SQL queries over the models.
    """
    spark = models["fct_trips"].sparkSession
    reports = {
        STATION_DEMAND: build_station_demand_report(
            models["mart_station_demand"], models["dim_station"]
        ),
        USAGE_PATTERNS: build_usage_patterns_report(models["mart_usage_patterns"]),
        BIKE_MIX: build_bike_mix_report(models["mart_bike_mix"]),
    }
    if extra_queries:
        register_models(models)
        reports |= {name: spark.sql(query) for name, query in extra_queries.items()}
    files = {name: report_file(report_dir, name) for name in reports}
    run_concurrently(
        spark, lambda name: write_csv_file(reports[name], files[name]), reports
    )
    return files


def report_file(report_dir: str, name: str) -> str:
    return f"{report_dir}/{name}.csv"


def read_report_sql(spark: SparkSession, sql_dir: str) -> dict[str, str]:
    """Read the queries from a directory's ``.sql`` files, keyed by file name without the extension."""
    dir_path = SharedPath(spark, sql_dir)
    if not dir_path.exists():
        raise FileNotFoundError(sql_dir)
    return {
        name.removesuffix(".sql"): (dir_path / name).read_text()
        for name in dir_path.names()
        if name.endswith(".sql")
    }
