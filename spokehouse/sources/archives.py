"""Read and validate zipped monthly trip files.

Spark cannot read ZIP files natively, so executors decompress them and parse them with Arrow as a stream,
without writing to disk. An archive is the unit of parallelism, since a compressed member is not splittable.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup
from spokehouse.schemas import (
    LINEAGE_COLUMNS,
    RAW_TRIP_COLUMNS,
    RAW_TRIP_SCHEMA,
    TRIP_FIELDS,
)
from spokehouse.sources.trip_file import TripFile
from spokehouse.storage.scratch import materialize

_ARCHIVE_LINEAGE_COLUMNS = (*LINEAGE_COLUMNS, "archive_id")
_FINDING = pa.struct(
    {"status": pa.string(), "header": pa.list_(pa.string()), "record_count": pa.int64()}
)
_SCAN_SCHEMA = (
    f"{RAW_TRIP_SCHEMA}, archive_id bigint, "
    "finding struct<status: string, header: array<string>, record_count: bigint>"
)


class UnpackedArchives(NamedTuple):
    """Raw ``trips`` from valid archives with their ``archive_id``, and validation ``findings`` for all archives."""

    trips: DataFrame
    findings: DataFrame
    # Scratch tables backing both DataFrames, exposed so that long-running jobs can release them.
    scratch: list[DataFrame]


def scan_archives(archives: DataFrame, with_records: bool = True) -> DataFrame:
    """Parse each archive once, emitting its records as raw trips followed by one row with its ``finding``.

    ``finding`` is null on trip rows. For an invalid archive, records parsed before the error are still emitted.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_output_batch(
            fields: list[pa.Array], findings: pa.Array
        ) -> pa.RecordBatch:
            lineage_arrays = [
                pa.repeat(value, len(findings)) for value in lineage_values
            ]
            return pa.record_batch(
                [*fields, *lineage_arrays, findings],
                [*TRIP_FIELDS, *_ARCHIVE_LINEAGE_COLUMNS, "finding"],
            )

        for batch in batches:
            for content, *lineage_values in zip(*batch.columns):
                trip_file = TripFile(content.as_py())
                for records in trip_file.batches():
                    if with_records:
                        yield build_output_batch(
                            records.columns, pa.nulls(len(records), _FINDING)
                        )
                finding = pa.array(
                    [(trip_file.status, trip_file.header, trip_file.record_count)],
                    _FINDING,
                )
                yield build_output_batch(
                    [pa.nulls(1, pa.string())] * len(TRIP_FIELDS), finding
                )

    return archives.select("content", *_ARCHIVE_LINEAGE_COLUMNS).mapInArrow(
        scan_partition, _SCAN_SCHEMA
    )


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's id, lineage, ``status``, ``header``, ``record_count`` and ``missing_columns``.

    The status is ``ok``, or the first error that applies of ``corrupt``, ``no_csv``, ``several_csv``,
    ``not_utf8``, ``missing_columns`` and ``ragged``. An invalid archive never fails the job.
    """
    return _extract_findings(scan_archives(archives, with_records=False))


def unpack_archives(archives: DataFrame) -> UnpackedArchives:
    """Read and validate all archives in one pass. All trips from an invalid archive are discarded.

    Columns are resolved by name in each file, values are kept as raw strings, and empty fields are null.
    """
    scanned = materialize(scan_archives(archives))
    findings = _extract_findings(scanned)
    invalid_archive_ids = materialize(
        findings.where("status != 'ok'").select("archive_id").distinct()
    )
    trips = lookup(
        scanned.where("finding is null"),
        invalid_archive_ids,
        ["archive_id"],
        "left_anti",
    )
    return UnpackedArchives(
        trips.select(*RAW_TRIP_COLUMNS, "archive_id"),
        findings,
        [scanned, invalid_archive_ids],
    )


def missing_columns(header: Column) -> Column:
    """Return the required columns missing from a header as a comma-separated string."""
    return F.array_join(F.array_except(F.lit(list(TRIP_FIELDS)), header), ",")


def digest_archives(archives: DataFrame) -> DataFrame:
    """Replace each archive's ``content`` with its ``byte_count`` and ``sha256``."""
    digests = {
        "byte_count": F.length("content").cast("long"),
        "sha256": F.sha2("content", 256),
    }
    return archives.withColumns(digests).drop("content")


def flag_duplicate_archives(digests: DataFrame) -> DataFrame:
    """Add ``duplicate_of`` (first archive with the same content) and ``name_conflict`` (same name, other content)."""
    originals = digests.groupBy("sha256").agg(F.min("archive_id").alias("duplicate_of"))
    name_conflicts = digests.groupBy("source_file").agg(
        (F.min("sha256") != F.max("sha256")).alias("name_conflict")
    )
    flagged = lookup(
        lookup(digests, originals, ["sha256"]), name_conflicts, ["source_file"]
    )
    return flagged.withColumn("duplicate_of", F.nullif("duplicate_of", "archive_id"))


def _extract_findings(scanned: DataFrame) -> DataFrame:
    findings = scanned.where("finding.status is not null").select(
        *_ARCHIVE_LINEAGE_COLUMNS, "finding.*"
    )
    has_missing_columns = F.col("status") == "missing_columns"
    return findings.withColumn(
        "missing_columns", F.when(has_missing_columns, missing_columns(F.col("header")))
    )
