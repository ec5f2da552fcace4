"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.ranking import with_running_total
from spokehouse.storage.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count_col: str,
) -> DataFrame:
    """Return one row per group with its non-null value count and a column for each of ``percentiles``.

    Uses the nearest-rank method: percentile p of n values is at position ceil(p * n / 100) in ascending
    order. Rows are first counted by value, so the work per group is bounded by its distinct values.
    This suits low-cardinality values, such as durations in whole seconds.
    """
    histogram = df.groupBy(*group_by, value_col).agg(F.count(value_col).alias("_rows"))
    group_window = Window.partitionBy(*group_by)
    cumulative = histogram.withColumns(
        {
            "_so_far": F.sum("_rows").over(group_window.orderBy(value_col)),
            "_all": F.sum("_rows").over(group_window),
        }
    )
    percentile_aggs = [
        F.min(
            F.when(
                F.col("_so_far") * 100 >= F.col("_all") * percentile, F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy(*group_by).agg(
        F.sum("_rows").alias(count_col), *percentile_aggs
    )


def lower_medians(
    df: DataFrame, group_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute exact per-group medians of the double columns ``value_cols``, taking the lower of two middle values.

    Values are counted first and then ranked across the cluster, so no group has to fit in a single task.
    """
    unpivoted = df.unpivot(list(group_by), list(value_cols), "_column", "_value")
    histogram = materialize(
        unpivoted.groupBy(*unpivoted.columns).agg(F.count("_value").alias("_rows"))
    )
    cumulative = with_running_total(
        histogram,
        [*group_by, "_column"],
        [F.col("_value")],
        F.col("_rows"),
        "_so_far",
        "_all",
    )
    median_aggs = [
        F.min(F.when(F.col("_column") == column, F.col("_value"))).alias(column)
        for column in value_cols
    ]
    return cumulative.where("2 * _so_far >= _all").groupBy(*group_by).agg(*median_aggs)
