"""Duplicate detection and comparison of tables as multisets of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from spokehouse.operators.joins import lookup, salted_lookup, union_all
from spokehouse.storage.scratch import materialize

_FINGERPRINT_COLUMNS = ("_forwards", "_backwards")

# Keys with more rows than this are salted across several tasks.
_HOT_KEY_THRESHOLD = 1_000
_NUM_SALTS = 16


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of ``keys`` that occur more than once, with their ``row_count``. Nulls group together."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count")).where("row_count > 1")


def with_duplicate_counts(df: DataFrame, key: str, salt_by: Column) -> DataFrame:
    """Add the ``row_count`` of each row's ``key``, or null if the key is unique. ``df`` is read twice.

    Hot keys are salted with a hash of ``salt_by``. Other keys are left unsalted, because salting
    replicates the counts table, which grows with the input.
    """
    duplicates = materialize(find_duplicate_keys(df, [key]))
    is_hot = F.col("row_count") > _HOT_KEY_THRESHOLD
    flagged = salted_lookup(df, materialize(duplicates.where(is_hot)), [key], salt_by)
    salted = flagged.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS))).otherwise(0)
    )
    counts = duplicates.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, _NUM_SALTS - 1).otherwise(0))),
    )
    return lookup(salted.drop("row_count"), counts, [key, "_salt"]).drop("_salt")


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes that together fingerprint a row's ``columns``. Nested columns are not supported."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    inputs = [F.lit(len(columns)), *columns, *map(F.isnull, columns)]
    return [
        F.xxhash64(*values).alias(name)
        for name, values in zip(_FINGERPRINT_COLUMNS, (inputs, reversed(inputs)))
    ]


def compare_multisets(
    old: DataFrame,
    new: DataFrame | Mapping[str, DataFrame],
    group_by: Sequence[str] = (),
    parts: Sequence[str] = (),
    only: DataFrame | None = None,
) -> DataFrame:
    """Count the common, removed and added rows between two tables, overall or per ``group_by`` group.

    Returns ``old_rows``, ``new_rows``, ``common_rows``, ``removed_rows``, ``added_rows`` and
    ``is_equal``. A row that occurs a times in one table and b times in the other counts as common
    min(a, b) times. Null equals null and NaN equals NaN. ``new`` may also map names to several tables,
    which then share one scan of ``old``; the ``new_table`` column identifies each table's counts.

    Rows are shuffled and compared as 128-bit fingerprints; only nested columns are shuffled unhashed.
    ``parts`` names extra bucketing columns by which differences tend to cluster, such as the source file.
    It does not affect the result: fingerprints are first summed into a checksum per bucket, and only
    buckets present in both tables with different checksums are re-read and shuffled. If the buckets that
    may differ are known, list each one once in ``only`` to count just those, in a single pass.
    """
    new_tables = new if isinstance(new, Mapping) else {"new": new}
    sides = {f"_new{index}": name for index, name in enumerate(new_tables)}
    bucket_keys = [*group_by, *parts]
    atomic_cols = [
        field.name for field in old.schema if isinstance(field.dataType, AtomicType)
    ]
    nested_cols = [
        column for column in old.columns if column not in atomic_cols + bucket_keys
    ]
    combined = old.withColumn("_side", F.lit("_old"))
    for side, name in sides.items():
        combined = combined.unionByName(
            new_tables[name].withColumn("_side", F.lit(side))
        )
    fingerprints = combined.select(
        *bucket_keys, *nested_cols, *row_fingerprint(atomic_cols), "_side"
    )
    resolved_counts = []
    count_aggs = [
        F.count_if(F.col("_side") == side).alias(side) for side in ("_old", *sides)
    ]
    if only is not None:
        fingerprints = lookup(fingerprints, only.select(*parts), parts, "inner")
    elif parts and not nested_cols:
        buckets = materialize(
            _summarize_buckets(fingerprints, bucket_keys, ["_old", *sides])
        )
        fingerprints = lookup(
            fingerprints,
            buckets.where("_is_open").select(*bucket_keys),
            bucket_keys,
            "inner",
        )
        resolved_counts = [buckets.where("not _is_open")]
    occurrences = union_all(
        [
            fingerprints.groupBy(*group_by, *nested_cols, *_FINGERPRINT_COLUMNS).agg(
                *count_aggs
            ),
            *resolved_counts,
        ]
    )
    comparison = (
        occurrences.groupBy(*group_by)
        .agg(
            F.array(*(_row_counts(side, name) for side, name in sides.items())).alias(
                "_tables"
            )
        )
        .select(*group_by, F.inline("_tables"))
        .withColumn("removed_rows", F.col("old_rows") - F.col("common_rows"))
        .withColumn("added_rows", F.col("new_rows") - F.col("common_rows"))
        .withColumn("is_equal", F.col("removed_rows") + F.col("added_rows") == 0)
    )
    return comparison if isinstance(new, Mapping) else comparison.drop("new_table")


def _summarize_buckets(
    fingerprints: DataFrame, bucket_keys: Sequence[str], sides: Sequence[str]
) -> DataFrame:
    """Count each side's rows per bucket. ``_is_open`` flags buckets with old rows and mismatched checksums."""
    checksums = [
        F.sum(F.col(column).cast("decimal(20)")).alias(column)
        for column in _FINGERPRINT_COLUMNS
    ]
    by_side = fingerprints.groupBy(*bucket_keys, "_side").agg(
        F.count("*").alias("_rows"), *checksums
    )
    counts = {
        side: F.sum(F.when(F.col("_side") == side, F.col("_rows")).otherwise(0))
        for side in sides
    }
    forward_mismatch, backward_mismatch = (
        F.min(column) != F.max(column) for column in _FINGERPRINT_COLUMNS
    )
    needs_diff = (counts["_old"] > 0) & (forward_mismatch | backward_mismatch)
    return by_side.groupBy(*bucket_keys).agg(
        *(counts[side].alias(side) for side in sides), needs_diff.alias("_is_open")
    )


def _row_counts(side: str, table_name: str) -> Column:
    """Aggregate row occurrences into a struct of old, new and common row counts for one new table."""
    sums = {
        "old_rows": F.sum("_old"),
        "new_rows": F.sum(side),
        "common_rows": F.sum(F.least("_old", side)),
    }
    counts = [
        F.coalesce(total, F.lit(0)).alias(column) for column, total in sums.items()
    ]
    return F.struct(F.lit(table_name).alias("new_table"), *counts)
