"""Ranks and running totals over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup
from spokehouse.storage.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_by, order_by, 1, "_position").drop("_position")


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    amount: Column,
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add the per-group running total of ``amount`` as ``output_col``, and optionally the group total as ``total_col``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned into evenly
    sized partitions, each partition is summed independently, and only its subtotal is accumulated
    across the group. The partitions are materialized so that both steps see the same range boundaries.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    if not group_by:
        # Use a constant key: Spark warns about any unpartitioned window, even over just the partition subtotals.
        partitioned = partitioned.withColumn("_whole", F.lit(0))
        group_by = ["_whole"]
    partitioned = materialize(partitioned)
    partition_keys = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    offset_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.groupBy(*partition_keys).agg(F.sum(amount).alias("_total"))
    offsets = offsets.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(offset_window), F.lit(0))
    )
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_total").over(group_window))
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup(partitioned, offsets, partition_keys, "inner")
        .withColumn(output_col, F.col("_offset") + F.sum(amount).over(running_window))
        .drop("_whole", "_slice", "_total", "_offset")
    )


def with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return with_running_total(df, group_by, order_by, F.lit(1), rank_col)
