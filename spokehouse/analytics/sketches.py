"""Monthly HyperLogLog sketches for estimating distinct counts over any set of months without rescanning trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import union_all

# 2**15 registers take at most 32 KiB and give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
_DISTINCT_METRICS = ("rides", "start_stations", "routes")


def build_monthly_sketches(staged_trips: DataFrame) -> DataFrame:
    """Return one row per source month with its row count and HLL sketches of rides, start stations and routes."""
    start_id = F.col("start_station_id")
    end_id = F.col("end_station_id")
    values = (
        F.col("ride_id"),
        start_id,
        F.when(start_id.isNotNull() & end_id.isNotNull(), F.xxhash64(start_id, end_id)),
    )
    sketches = [
        F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
        for name, value in zip(_DISTINCT_METRICS, values)
    ]
    return staged_trips.groupBy("source_month").agg(
        F.count("*").alias("row_count"), *sketches
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each month in ``sketches``, plus a grand total row with a null month."""
    estimates = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"distinct_{name}")
            for name in _DISTINCT_METRICS
        ),
    ]
    return union_all(
        [sketches.groupBy("source_month").agg(*estimates), sketches.agg(*estimates)]
    )
