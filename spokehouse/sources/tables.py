"""Readers for the input tables in a data directory. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.evaluation import repartition_small_scan
from spokehouse.schemas import INPUT_SCHEMAS
from spokehouse.storage.paths import SharedPath
from spokehouse.storage.warehouse import MissingTable, Warehouse

BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, preferring the published version if ``data_dir`` is a warehouse that contains it."""
    snapshot = Warehouse(spark, data_dir).current()
    if table in snapshot:
        return snapshot.read(table)
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of archives or station feeds, repartitioning small scans for jobs that unpack every row."""
    return repartition_small_scan(read_table(spark, data_dir, table))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's existing and newly added files, oldest first."""
    if not SharedPath(spark, f"{data_dir}/{table}.parquet").exists():
        raise MissingTable(f"There is no {table}.parquet to stream in {data_dir}")
    # The file source treats a plain path as a directory, but a glob can also match a single file.
    path_glob = f"{data_dir}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path_glob)
    )
