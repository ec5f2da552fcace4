"""Partition-level upserts into summary tables."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.storage.warehouse import Update

_FULL_PARTITION_BYTES = 256 << 20


def upsert_by_hash(
    update: Update,
    table: str,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    key: str,
) -> None:
    """Upsert into a table hash-partitioned on ``key``, for keys with no useful ordering.

    Partitions are named like ``3-of-8``, and a new table gets one per core. The count doubles once all of
    them exceed the size threshold, so the data rewritten by a small upsert stays bounded as the table grows.
    """
    existing = update.partitions(table) if table in update else []
    num_buckets = (
        int(existing[0].rpartition("-")[2])
        if existing
        else update.spark.sparkContext.defaultParallelism
    )
    sizes = (update.byte_count(table, [name]) for name in existing)
    needs_rehash = len(existing) == num_buckets and all(
        size > _FULL_PARTITION_BYTES for size in sizes
    )
    num_buckets *= 2 if needs_rehash else 1
    partition_expr = F.concat(
        F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("string"),
        F.lit(f"-of-{num_buckets}"),
    )
    upsert(
        update,
        table,
        changes,
        merge_fn,
        partition_expr,
        also_rewritten=existing if needs_rehash else (),
    )


def partition_values(rows: DataFrame, partition_by: str | Column) -> list:
    """Collect the distinct partition values of ``rows``."""
    return [value for (value,) in rows.select(partition_by).distinct().collect()]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is preserved, so executor loss only causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def upsert(
    update: Update,
    table: str,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    partition_by: Column,
    also_rewritten: Iterable = (),
) -> None:
    """Merge ``changes`` into a table, rewriting only the affected partitions and those in ``also_rewritten``.

    ``merge_fn`` receives the union of the changes and the same columns of the existing rows, and reduces
    it to the table's new rows. ``partition_by`` must depend only on the key columns.
    """

    def merge_and_write(rows: DataFrame, replacing: list) -> None:
        # Rebalance so each partition gets a few large files instead of a small file from every task.
        rebalanced_df = (
            merge_fn(rows)
            .withColumn("_partition", partition_by)
            .hint("rebalance", "_partition")
        )
        update.append(table, rebalanced_df.drop("_partition"), partition_by, replacing)

    if table not in update:
        merge_and_write(changes, replacing=[])
        return
    with cached(changes):
        affected_partitions = [
            *partition_values(changes, partition_by),
            *also_rewritten,
        ]
        existing_df = update.read(table, affected_partitions).select(*changes.columns)
        merge_and_write(existing_df.unionByName(changes), replacing=affected_partitions)
