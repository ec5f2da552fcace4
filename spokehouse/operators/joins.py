"""Joins and unions."""

import functools
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.storage.scratch import materialize

# Up to this many keys, a table is as cheap to broadcast as its Bloom filter.
_SMALL_KEY_COUNT = 5_000
_KEYS_PER_BLOOM_WORD = 8
_MAX_BLOOM_WORDS = 1 << 21


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` on same-named ``keys``, using null-safe equality and tolerating skew.

    Spark broadcasts the table only if its measured size is small. Otherwise adaptive query execution
    (AQE) splits skewed partitions, but only when both sides are shuffled for the join itself, which
    is not the case for a table just grouped by the join keys. Null-safe keys are partitioned
    differently from plain keys, which forces those shuffles.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    predicates = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = df.join(
        table.withColumnsRenamed(key_aliases),
        functools.reduce(operator.and_, predicates),
        how,
    )
    return joined.drop(*key_aliases.values())


def salted_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "left",
    num_salts: int = 16,
) -> DataFrame:
    """Run a salted ``lookup`` on keys known to be skewed, without relying on AQE skew detection.

    Rows are salted with a hash of ``salt_by``, and the table is replicated ``num_salts`` times.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return lookup(salted, replicated, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the keys of ``table``. ``words`` holds the non-zero words, or is None for a small table."""

    table: DataFrame
    word_count: int = 0
    words: DataFrame | None = None


def bloom_filter_join(
    df: DataFrame, table: DataFrame | BloomFilter, key: str, how: str
) -> DataFrame:
    """Run a ``left``, ``left_semi`` or ``left_anti`` join, shuffling only the rows of ``df`` that might match.

    Each key of ``table`` sets three bits in a broadcast Bloom filter, and rows that it rejects skip
    the join. The filter's size is capped: a fuller filter has more false positives but gives the same result.
    Both sides are read more than once and should be materialized. Their join keys must have the same type.

    If ``table`` comes from ``materialize_bloom_filter``, only the filter is applied and ``df`` is read once:
    ``left_semi`` returns the rows that might match, and ``left_anti`` returns exactly the remaining rows.
    """
    bloom_filter = (
        table if isinstance(table, BloomFilter) else _build_bloom_filter(table, key)
    )
    if bloom_filter.words is None:
        return df.join(bloom_filter.table, key, how)
    word_index, mask = _bloom_word_and_mask(key, bloom_filter.word_count)
    probed = df.join(
        F.broadcast(bloom_filter.words), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.where(predicate).select(*df.columns)
        for predicate in (might_match, ~might_match)
    )
    if isinstance(table, BloomFilter):
        return {"left_semi": candidates, "left_anti": unmatched}[how]
    joined = candidates.join(table, key, how)
    return joined if how == "left_semi" else union_all([joined, unmatched])


def materialize_bloom_filter(table: DataFrame, key: str) -> BloomFilter:
    """Precompute a filter for ``bloom_filter_join``, for jobs that need both the candidate and the rejected rows."""
    bloom_filter = _build_bloom_filter(table, key)
    return (
        bloom_filter
        if bloom_filter.words is None
        else replace(bloom_filter, words=materialize(bloom_filter.words))
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group into one task. ``df`` is read twice."""
    return lookup(df, df.groupBy(*keys).agg(*aggregates), keys)


def remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using a ``mapping`` table of (old, new) pairs. Unmapped values are unchanged."""
    joined = lookup(df, mapping.toDF(column, "_replacement"), [column])
    return joined.withColumn(column, F.coalesce("_replacement", column)).drop(
        "_replacement"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def _build_bloom_filter(table: DataFrame, key: str) -> BloomFilter:
    key_count = table.count()
    if key_count <= _SMALL_KEY_COUNT:
        return BloomFilter(table)
    word_count = min(key_count // _KEYS_PER_BLOOM_WORD + 1, _MAX_BLOOM_WORDS)
    word_index, mask = _bloom_word_and_mask(key, word_count)
    return BloomFilter(
        table,
        word_count,
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
    )


def _bloom_word_and_mask(key: str, word_count: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of its three bits in that word."""
    key_hash = F.xxhash64(key)
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return F.pmod(F.shiftright(key_hash, 18), F.lit(word_count)), first.bitwiseOR(
        second
    ).bitwiseOR(third)
