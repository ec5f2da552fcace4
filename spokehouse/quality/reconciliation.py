"""Row count reconciliation between the raw trips and the trip fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.models.facts import is_retained
from spokehouse.operators.joins import union_all


def reconcile_trips(
    raw_trips: DataFrame, staged_trips: DataFrame, fact_trips: DataFrame
) -> DataFrame:
    """Reconcile the raw row count against the sum of removed duplicates, excluded rows and fact rows.

    Returns one row per source month, and always a total row with a null month. The fact table is counted
    as built, so any row lost in the pipeline shows up as an imbalance. Duplicates are detected by a
    128-bit row fingerprint, so the fact table's own deduplication remains the only full-row shuffle.
    """
    # The hash function skips nulls, so also hash each column's null indicator.
    hash_inputs = [*staged_trips.columns, *map(F.isnull, staged_trips.columns)]
    fingerprint = F.xxhash64(*hash_inputs).alias("forwards"), F.xxhash64(
        *reversed(hash_inputs)
    ).alias("backwards")
    counts = union_all(
        [
            raw_trips.groupBy("source_month").agg(F.count("*").alias("raw_rows")),
            staged_trips.select(
                "source_month", is_retained().alias("is_retained"), *fingerprint
            )
            .distinct()
            .groupBy("source_month")
            .agg(
                F.count("*").alias("distinct_rows"),
                F.count_if(~F.col("is_retained")).alias("excluded_rows"),
            ),
            fact_trips.groupBy("source_month").agg(F.count("*").alias("fact_rows")),
        ]
    )
    rollup_counts = counts.withColumn(
        "source_month", F.explode(F.array("source_month", F.lit(None)))
    )
    empty_total = raw_trips.sparkSession.sql("select 0L as raw_rows")
    raw_count, distinct_count, excluded_count, fact_count = (
        F.coalesce(F.sum(column), F.lit(0))
        for column in ("raw_rows", "distinct_rows", "excluded_rows", "fact_rows")
    )
    return (
        union_all([rollup_counts, empty_total])
        .groupBy("source_month")
        .agg(
            raw_count.alias("raw_rows"),
            (raw_count - distinct_count).alias("duplicate_rows_removed"),
            excluded_count.alias("excluded_rows"),
            fact_count.alias("fact_rows"),
            (distinct_count == excluded_count + fact_count).alias("is_balanced"),
        )
    )
