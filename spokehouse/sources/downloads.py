"""Read downloaded files as input tables, to run directly from a folder of ZIP and JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.months import MONTH_PATTERN


def read_downloaded_archives(
    spark: SparkSession, folder: str, months: list[str] | None = None
) -> DataFrame:
    """Recursively read ``<YYYYMM>*.zip`` files in ``folder`` as ``trip_archives``, optionally only for ``months``."""
    prefix = f"{{{','.join(months)}}}" if months else "[0-9]" * 6
    return _files(spark, folder, f"{prefix}*.[zZ][iI][pP]").select(
        F.col("file_id").alias("archive_id"),
        "system_id",
        F.regexp_extract("name", f"^{MONTH_PATTERN}", 0).alias("source_month"),
        F.col("name").alias("source_file"),
        "content",
    )


def read_downloaded_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read JSON files in ``folder`` as ``station_feeds``. ``fetched_at`` is the UTC modification time."""
    epoch_offset = F.unix_seconds("modificationTime").cast("interval second")
    return _files(spark, folder, "*.json").select(
        F.col("file_id").alias("feed_id"),
        "system_id",
        F.col("name").alias("source_snapshot"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_offset).alias("fetched_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("payload"),
    )


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read each matching file as one binary row, using its parent folder name as ``system_id``."""
    files = spark.read.format("binaryFile").load(
        str(folder), pathGlobFilter=pattern, recursiveFileLookup=True
    )
    path_parts = F.split("path", "/")
    return files.withColumns(
        {
            "file_id": F.xxhash64("path"),
            "system_id": F.element_at(path_parts, -2),
            "name": F.element_at(path_parts, -1),
        }
    )
