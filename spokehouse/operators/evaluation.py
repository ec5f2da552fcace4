"""Query plan helpers that avoid recomputing expensive expressions and improve parallelism."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` so they are evaluated once per row. The data is unchanged.

    Spark pushes a filter below a projection by inlining the projected expression at every reference,
    so a range check on a parsed column parses it several times. Filters cannot be pushed below the
    generator that produces their columns, so ``columns`` are passed through a single-row generator.
    Filters on other columns are still pushed down to the scan.
    """
    other_columns = [column for column in df.columns if column not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def shared(df: DataFrame) -> DataFrame:
    """Let all branches of a query that read the result reuse its last shuffle. The data is unchanged.

    Spark only reuses identical exchanges, and per-branch filters and column pruning would make them differ.
    """
    return add_pushdown_barrier(df, *df.columns)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer input files than the cluster has cores.

    Spark sizes tasks by bytes on disk. Archives and documents expand so much when unpacked that
    one or two tasks would otherwise do all the work.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df
