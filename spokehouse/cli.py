"""Command-line interface to run, refresh, check or export a warehouse, and to run named queries or SQL."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from spokehouse.incremental.warehouse_refresh import refresh_warehouse
from spokehouse.models.star_schema import StoredModels, register_models
from spokehouse.plans.export import read_report_sql
from spokehouse.plans.run import EXPORTED, RunResult, export_stored, run_warehouse
from spokehouse.quality.catalog import data_dictionary
from spokehouse.quality.gate import list_stored_failures
from spokehouse.quality.suite import CHECKS
from spokehouse.session import start_session
from spokehouse.sources.downloads import read_downloaded_archives, read_downloaded_feeds
from spokehouse.sources.months import (
    DEFAULT_SELECTION,
    InvalidSelection,
    parse_month_selection,
)
from spokehouse.sources.tables import read_table
from spokehouse.storage.warehouse import MissingTable, Warehouse

_QUERY_MODULES = (
    "plans.queries",
    "plans.drills",
    "sources.queries",
    "models.queries",
    "quality.queries",
    "stations.queries",
    "analytics.queries",
    "incremental.queries",
    "streaming.queries",
    "network.queries",
    "learning.queries",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir)`` query functions, keyed by name."""
    modules = [
        importlib.import_module(f"spokehouse.{module}") for module in _QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        return options.command(options)
    except (InvalidSelection, MissingTable, argparse.ArgumentError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokehouse", description="A bike-share trip warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run)
    input_group = run_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--data", help="a folder with the tables trip_archives and station_feeds"
    )
    input_group.add_argument(
        "--downloads",
        help="a folder with YYYYMM*.zip trip files and *.json station documents",
    )
    run_parser.add_argument(
        "--months",
        default=DEFAULT_SELECTION,
        help="comma-separated YYYYMM (default: %(default)s)",
    )

    export_parser = add_command("export", _export)
    for command_parser in (run_parser, export_parser):
        command_parser.add_argument(
            "--reports", required=True, help="where the CSV files go"
        )
        command_parser.add_argument(
            "--sql",
            help="a folder of *.sql files, each of which gives a further report",
        )

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--data", required=True, help="a folder with the table trip_reissues"
    )

    offenders_parser = add_command("offenders", _offenders)
    describe_parser = add_command("describe", _describe)
    check_names = sorted({check.name for check in CHECKS})
    offenders_parser.add_argument(
        "--checks",
        nargs="+",
        choices=check_names,
        default=check_names,
        help="kinds of check (default: all)",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="a folder of input tables, or a warehouse"
    )
    query_parser.add_argument(
        "--warehouse", help="where a query that stores tables keeps them"
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")

    for command_parser in (query_parser, sql_parser, offenders_parser, describe_parser):
        command_parser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet (default: a preview)",
        )

    add_command("list", _list)
    for command_parser in (
        run_parser,
        export_parser,
        refresh_parser,
        offenders_parser,
        describe_parser,
        sql_parser,
        add_command("unused", _unused),
    ):
        command_parser.add_argument(
            "--warehouse", required=True, help="where the tables are kept"
        )
    return parser


def _run(options: argparse.Namespace) -> int:
    """Load raw data, build the models, run quality checks and export reports."""
    months = parse_month_selection(options.months)
    spark = start_session()
    if options.data:
        sources = read_table(spark, options.data, "trip_archives"), read_table(
            spark, options.data, "station_feeds"
        )
    else:
        sources = read_downloaded_archives(
            spark, options.downloads, months
        ), read_downloaded_feeds(spark, options.downloads)
    extra_report_sql = read_report_sql(spark, options.sql) if options.sql else None
    warehouse = Warehouse(spark, options.warehouse)
    return _report_result(
        run_warehouse(
            warehouse, *sources, options.reports, options.months, extra_report_sql
        )
    )


def _export(options: argparse.Namespace) -> int:
    """Run quality checks on the stored tables and export reports, without loading or building."""
    spark = start_session()
    extra_report_sql = read_report_sql(spark, options.sql) if options.sql else None
    return _report_result(
        export_stored(
            Warehouse(spark, options.warehouse), options.reports, extra_report_sql
        )
    )


def _refresh(options: argparse.Namespace) -> int:
    """Apply corrected and new files to the raw trips and all models."""
    spark = start_session()
    months = refresh_warehouse(
        Warehouse(spark, options.warehouse),
        read_table(spark, options.data, "trip_reissues"),
    )
    print("refreshed", " ".join(months) or "nothing")
    return 0


def _offenders(options: argparse.Namespace) -> int:
    """List the stored rows that fail a quality check."""
    checks = [check for check in CHECKS if check.name in options.checks]
    return _output_rows(
        list_stored_failures(Warehouse(start_session(), options.warehouse), checks),
        options.output,
    )


def _describe(options: argparse.Namespace) -> int:
    """List each model's columns with their descriptions, checks and nulls."""
    return _output_rows(
        data_dictionary(StoredModels(Warehouse(start_session(), options.warehouse))),
        options.output,
    )


def _query(options: argparse.Namespace) -> int:
    """Run one named query."""
    query = discover_queries()[options.name]
    if options.warehouse and "warehouse" not in inspect.signature(query).parameters:
        raise argparse.ArgumentError(
            None, f"{options.name} stores no tables, so it takes no --warehouse"
        )
    spark = start_session()
    query_kwargs = (
        {"warehouse": Warehouse(spark, options.warehouse)} if options.warehouse else {}
    )
    return _output_rows(query(spark, options.data, **query_kwargs), options.output)


def _sql(options: argparse.Namespace) -> int:
    """Run SQL against the warehouse models."""
    spark = start_session()
    register_models(StoredModels(Warehouse(spark, options.warehouse)))
    return _output_rows(spark.sql(options.statement), options.output)


def _list(_: argparse.Namespace) -> int:
    """List the available queries with their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _unused(options: argparse.Namespace) -> int:
    """List the folders that a warehouse no longer uses."""
    for folder in Warehouse(start_session(), options.warehouse).unused_folders():
        print(folder)
    return 0


def _report_result(result: RunResult) -> int:
    print(result.outcome, result.reason or " ".join(result.report_files.values()))
    return 0 if result.outcome == EXPORTED else 1


def _output_rows(df: DataFrame, output_dir: str | None) -> int:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)
    return 0
