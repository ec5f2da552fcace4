"""Single-file CSV I/O for consumers that cannot read a directory of part files."""

import csv
import io
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.storage.paths import SharedPath
from spokehouse.storage.scratch import scratch_location

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write ``df`` in row order to a single CSV file with a header, atomically replacing any existing file.

    Executors write the part files in parallel; only their concatenation is sequential.
    """
    spark = df.sparkSession
    parts_dir = SharedPath(spark, scratch_location(spark))
    df.write.options(**_CSV_OPTIONS).csv(str(parts_dir), compression="none")
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    sorted_parts = (
        parts_dir / name for name in sorted(parts_dir.names(), key=_part_file_sort_key)
    )
    SharedPath(spark, path).write_text(
        header.getvalue(), followed_by=sorted_parts, replace=True
    )


def read_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by ``write_csv_file`` as string columns and append a 1-based ``record_number``."""
    # A multiline CSV file is not splittable, so the generated row ids are consecutive.
    records = spark.read.options(**_CSV_OPTIONS).csv(
        str(path), header=True, multiLine=True
    )
    return records.withColumn("record_number", F.monotonically_increasing_id() + 1)


def _part_file_sort_key(name: str) -> tuple[int, int]:
    partition_id, file_index = re.fullmatch(r"part-(\d+)-.*-c(\d+)\.csv", name).groups()
    return int(partition_id), int(file_index)
