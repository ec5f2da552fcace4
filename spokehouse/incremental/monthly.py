"""Replace rows by source file in tables partitioned by source month, rewriting only the affected partitions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup, salted_lookup
from spokehouse.operators.multisets import compare_multisets
from spokehouse.schemas import LINEAGE_COLUMNS
from spokehouse.storage.upserts import partition_values
from spokehouse.storage.warehouse import Partitioning, Update, Version

FILE_BUCKETS = 16

_WRITERS_PER_BUCKET = 8
_FILE_INDEX = "file_counts"


def write_bucketed_by_file(
    update: Update, table: str, rows: DataFrame, buckets: int = FILE_BUCKETS
) -> None:
    """Overwrite a table, hashing each month's source files into ``buckets`` so later replacements rewrite less data.

    Rows are rebalanced by bucket first so that every task does not write a small file to every bucket.
    The rebalance key is salted, so a large source file is still spread across several tasks.
    """
    partitioning = _file_bucket(buckets)
    rebalance_key = F.hash(
        partitioning, F.pmod(F.hash("started_at"), F.lit(_WRITERS_PER_BUCKET))
    )
    update.replace(
        table,
        rows.withColumn("_writer", rebalance_key)
        .hint("rebalance", "_writer")
        .drop("_writer"),
        partitioning,
    )


def replace_file_rows(
    update: Update, table: str, files: DataFrame, new_rows: DataFrame
) -> list[str]:
    """Replace the rows of each ``source_file`` in ``files`` with ``new_rows``, and return the months that changed.

    Existing rows are located through a per-month file index, since a corrected file may have a different
    source month. Only those months are rewritten, or only the files' buckets within them if the table
    was written by ``write_bucketed_by_file``. New files are appended.
    """
    partitioning = _infer_partitioning(update, table)
    index_table = f"{table}.{_FILE_INDEX}"
    replaced_entries = refresh_monthly_summary(
        update, table, _FILE_INDEX, [], _count_rows_by_file
    ).join(files, "source_file", "left_semi")
    stale_partitions = partition_values(replaced_entries, partitioning)
    old_months = (
        partition_values(replaced_entries, "source_month")
        if isinstance(partitioning, Column)
        else stale_partitions
    )
    existing_rows = update.read(table, stale_partitions)
    if stale_partitions:
        retained_rows = salted_lookup(
            existing_rows, files, ["source_file"], F.col("started_at"), "left_anti"
        )
        update.append(table, retained_rows, partitioning, replacing=stale_partitions)
    elif new_rows.isEmpty():
        return []
    # Write the new rows last and separately, so they can be read back without the retained rows.
    written_rows = update.append(
        table, new_rows.select(*existing_rows.columns), partitioning
    )
    retained_entries = lookup(
        update.read(index_table, old_months), files, ["source_file"], "left_anti"
    )
    written_entries = update.append(
        index_table,
        _count_rows_by_file(written_rows).unionByName(retained_entries),
        "source_month",
        replacing=old_months,
    )
    return sorted({*old_months, *partition_values(written_entries, "source_month")})


def diff_replaced_rows(
    before: Version, after: Version, table: str, files: DataFrame
) -> DataFrame:
    """Count a table's ``removed_rows`` and ``added_rows`` across a single ``replace_file_rows`` call.

    Only rows from ``files``, which must list each file once, can differ. Old rows are read from the
    directories that ``after`` no longer references, and new rows from those of its last write.
    """
    old_rows = before.read_beyond(after, table)
    new_rows = after.read_beyond(before, table, last_write=True)
    return compare_multisets(
        old_rows, new_rows, parts=["source_file"], only=files
    ).select("removed_rows", "added_rows")


def file_counts(version: Version, table: str) -> DataFrame:
    """Return the ``row_count`` per source file and month. After ``replace_file_rows``, only the index is read."""
    index_table = f"{table}.{_FILE_INDEX}"
    return (
        version.read(index_table)
        if index_table in version
        else _count_rows_by_file(version.read(table))
    )


def refresh_monthly_summary(
    update: Update,
    table: str,
    summary_name: str,
    changed_months: list[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refresh a table's companion summary for the source months in ``changed_months``, and return the full summary.

    The summary is built from the whole table on first use and is dropped when the table is replaced.
    """
    summary_table = f"{table}.{summary_name}"
    if changed_months or summary_table not in update:
        source_rows = update.read(
            table, changed_months if summary_table in update else None
        )
        update.append(
            summary_table,
            summarize(source_rows),
            "source_month",
            replacing=changed_months,
        )
    return update.read(summary_table)


def _count_rows_by_file(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*LINEAGE_COLUMNS).agg(F.count("*").alias("row_count"))


def _file_bucket(buckets: int) -> Column:
    """Build the month and file bucket partition expression, with values like ``202501-3-of-16``."""
    bucket_id = F.pmod(F.xxhash64("source_file"), F.lit(buckets)).cast("string")
    return F.concat_ws("-", "source_month", bucket_id, F.lit(f"of-{buckets}"))


def _infer_partitioning(update: Update, table: str) -> Partitioning:
    partition_names = update.partitions(table)
    if update.tables[table].partition_column == "source_month":
        return "source_month"
    return _file_bucket(
        int(partition_names[0].rpartition("-")[2]) if partition_names else FILE_BUCKETS
    )
