"""Queries that build a table from a data directory's loaded trips and then apply its reissues incrementally.

They use a temporary warehouse unless one is passed in or a persistent default is configured.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.incremental.deliveries import delivery_log_name, diff_deliveries
from spokehouse.incremental.demand_refresh import (
    MART_TABLE,
    compare_demand,
    refresh_demand,
    store_refreshable_demand,
)
from spokehouse.incremental.fact_refresh import (
    describe_fact_files,
    refresh_fact,
    store_refreshable_fact,
)
from spokehouse.incremental.monthly import diff_replaced_rows, file_counts
from spokehouse.incremental.ride_merge import (
    RIDES_TABLE,
    merge_rides,
    initialize_ride_tables,
)
from spokehouse.incremental.warehouse_refresh import refresh_warehouse
from spokehouse.models import inputs
from spokehouse.models.facts import build_trip_fact
from spokehouse.models.marts import MART_GRAINS, trip_count_agg
from spokehouse.models.star_schema import MODEL_TABLES, rebuild_from_stored
from spokehouse.operators.joins import bloom_filter_join, union_all
from spokehouse.operators.multisets import compare_multisets
from spokehouse.plans.load import store_raw_tables
from spokehouse.sources.tables import read_table
from spokehouse.storage.warehouse import Warehouse


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many raw rows the latest delivery of each file would keep, remove and add."""
    return diff_deliveries(
        read_table(spark, data_dir, "raw_trips"),
        read_table(spark, data_dir, "trip_reissues"),
    )


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the fact table, refresh only the delivered files' buckets, and return totals per file."""
    warehouse = warehouse or Warehouse.lasting_or_new(spark, data_dir)
    store_refreshable_fact(
        warehouse, build_trip_fact(inputs.load_staged_trips(spark, data_dir))
    )
    refresh_fact(warehouse, read_table(spark, data_dir, "trip_reissues"))
    return describe_fact_files(warehouse)


def incremental_station_demand(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the demand mart, apply deltas from the delivered files, and return it with trip count changes."""
    warehouse = warehouse or Warehouse.lasting_or_new(spark, data_dir)
    before = store_refreshable_demand(warehouse, inputs.trips(spark, data_dir))
    refresh_demand(warehouse, read_table(spark, data_dir, "trip_reissues"))
    return compare_demand(before, warehouse.read(MART_TABLE))


def trip_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one row per ride, upsert the delivered corrections, and return each ride with its merge action."""
    warehouse = warehouse or Warehouse.lasting_or_new(spark, data_dir)
    initialize_ride_tables(warehouse, read_table(spark, data_dir, "raw_trips"))
    before = warehouse.current()
    merge_actions = merge_rides(warehouse, read_table(spark, data_dir, "trip_reissues"))
    after = warehouse.current()
    merged_rides = bloom_filter_join(
        after.read_beyond(before, RIDES_TABLE, last_write=True),
        merge_actions,
        "ride_id",
        "left",
    )
    return union_all(
        [merged_rides, after.read_but_last_write(before, RIDES_TABLE)]
    ).select(
        "ride_id",
        "member_casual",
        "started_at",
        "ended_at",
        "end_station_key",
        "duration_seconds",
        "source_file",
        F.coalesce("merge_action", F.lit("unchanged")).alias("merge_action"),
    )


def warehouse_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write raw tables and models, apply the delivered files atomically, and return change counts per table."""
    warehouse = warehouse or Warehouse.lasting_or_new(spark, data_dir)
    store_raw_tables(warehouse, *inputs.raw_tables(spark, data_dir))
    rebuild_from_stored(warehouse)
    before = warehouse.current()
    changed_months = refresh_warehouse(
        warehouse, read_table(spark, data_dir, "trip_reissues")
    )
    after = warehouse.current()

    def compute_table_metrics(table: str) -> DataFrame:
        if table in ("raw_trips", "fct_trips"):
            row_count = F.coalesce(F.sum("row_count"), F.lit(0))
            trip_count = (
                row_count.alias("trip_count")
                if table == "fct_trips"
                else trip_count_agg(table)
            )
            metric_dfs = [
                file_counts(after, table).agg(row_count.alias("rows_after"), trip_count)
            ]
            if changed_months:
                metric_dfs.append(
                    diff_replaced_rows(
                        before, after, table, after.read(delivery_log_name("raw_trips"))
                    )
                )
        else:
            refreshed_rows = after.read(table)
            metric_dfs = [
                compare_multisets(before.read(table), refreshed_rows).withColumnRenamed(
                    "new_rows", "rows_after"
                )
            ]
            if table in MART_GRAINS:
                metric_dfs.append(refreshed_rows.agg(trip_count_agg(table)))
        return union_all(metric_dfs).withColumn("table_name", F.lit(table))

    metric_columns = ("rows_after", "removed_rows", "added_rows", "trip_count")
    rows_before = F.max("rows_after") - F.max("added_rows") + F.max("removed_rows")
    all_metrics = union_all(map(compute_table_metrics, ("raw_trips", *MODEL_TABLES)))
    by_table = all_metrics.fillna(0, ["removed_rows", "added_rows"]).groupBy(
        "table_name"
    )
    return by_table.agg(
        rows_before.alias("rows_before"),
        *(F.max(column).alias(column) for column in metric_columns)
    )
