"""An exact similarity join for strings within edit distance two, without a cross join.

Each reference string is split into segments. Two edits affect at most two segments, so a matching
string contains all the others unchanged. Each reference string is therefore indexed in one bucket
per segment pair, keyed by the remaining segments. A query string probes the buckets for every way
two edits can change the lengths of a pair. The number of buckets per string is independent of its length.

Strings that differ only in a small part, such as a number after a long prefix, cause bucket skew.
Skewed buckets are split by reapplying the method to just the excluded segments, until no bucket is
skewed or those segments are so short that the strings are similar anyway.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup, union_all
from spokehouse.storage.scratch import materialize

MAX_EDITS = 2

_NUM_SEGMENTS = 5
_LENGTH_DELTAS = [
    (first, second)
    for first, second in itertools.product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_EDITS
]


def edit_distance_join(
    queries: DataFrame, references: DataFrame, skew_threshold: int = 32
) -> DataFrame:
    """Return all ``(wanted, known, edit_distance)`` matches within two insertions, deletions or substitutions.

    Both inputs have a single ``text`` column; ``wanted`` comes from ``queries`` and ``known`` from
    ``references``. A bucket is split further if it has more than ``skew_threshold`` strings from
    each side; this affects only performance.
    """
    texts = union_all(
        [
            queries.withColumn("is_wanted", F.lit(True)),
            references.withColumn("is_wanted", F.lit(False)),
        ]
    )
    pending = (
        texts.dropna()
        .distinct()
        .withColumns({"bucket": F.lit(0), "rest": F.col("text")})
    )
    candidates = []
    while True:
        entries = materialize(_assign_buckets(pending))
        buckets = materialize(_find_shared_buckets(entries, skew_threshold))
        candidates.append(
            _build_candidate_pairs(
                lookup(
                    entries, buckets.where("not is_crowded"), ["bucket"], "left_semi"
                )
            )
        )
        if buckets.where("is_crowded").isEmpty():
            break
        pending = lookup(
            entries, buckets.where("is_crowded"), ["bucket"], "left_semi"
        ).distinct()
    scored_pairs = union_all(candidates).withColumn(
        "edit_distance", F.levenshtein("wanted", "known", MAX_EDITS)
    )
    return scored_pairs.where("edit_distance >= 0").distinct()


def _assign_buckets(texts: DataFrame) -> DataFrame:
    """For each segment pair in ``rest``, hash the other segments into a bucket and keep the pair as ``rest``."""
    remainder = F.col("rest")
    first_delta = F.col("first_stretch")
    second_delta = F.col("second_stretch")
    reference_length = F.length(remainder) - first_delta - second_delta

    def segment_offset(segment: Column) -> Column:
        return (segment * reference_length / _NUM_SEGMENTS).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return remainder.substr(start + 1, end - start)

    first_start = segment_offset(F.col("first"))
    first_end = segment_offset(F.col("first") + 1) + first_delta
    second_start = segment_offset(F.col("second")) + first_delta
    second_end = segment_offset(F.col("second") + 1) + first_delta + second_delta
    key_parts = (
        substring(F.lit(0), first_start),
        substring(first_end, second_start),
        substring(second_end, F.length(remainder)),
    )
    variants = F.when(F.col("is_wanted"), _segment_variants(_LENGTH_DELTAS)).otherwise(
        _segment_variants([(0, 0)])
    )
    return (
        texts.select("*", F.inline(variants))
        .where(
            (reference_length >= 0)
            & (first_end >= first_start)
            & (second_end >= second_start)
        )
        .select(
            "text",
            "is_wanted",
            F.xxhash64("bucket", reference_length, "first", "second", *key_parts).alias(
                "bucket"
            ),
            F.concat(
                substring(first_start, first_end), substring(second_start, second_end)
            ).alias("rest"),
        )
    )


def _segment_variants(length_deltas: list[tuple[int, int]]) -> Column:
    """Build a constant array of every segment pair combined with every pair of length deltas."""
    variants = itertools.product(
        itertools.combinations(range(_NUM_SEGMENTS), 2), length_deltas
    )
    template = "named_struct('first', {}, 'second', {}, 'first_stretch', {}, 'second_stretch', {})"
    return F.expr(
        f"array({', '.join(template.format(*segments, *deltas) for segments, deltas in variants)})"
    )


def _find_shared_buckets(entries: DataFrame, skew_threshold: int) -> DataFrame:
    """Return the buckets with strings from both sides of the join, flagging those that need further splitting."""
    sizes = entries.groupBy("bucket").agg(
        F.least(F.count_if("is_wanted"), F.count_if(~F.col("is_wanted"))).alias(
            "smaller_side"
        ),
        F.max(F.when(~F.col("is_wanted"), F.length("rest"))).alias("rest_length"),
    )
    needs_split = (F.col("smaller_side") > skew_threshold) & (
        F.col("rest_length") > MAX_EDITS
    )
    return sizes.where("smaller_side > 0").select(
        "bucket", needs_split.alias("is_crowded")
    )


def _build_candidate_pairs(entries: DataFrame) -> DataFrame:
    queries = entries.where("is_wanted").select("bucket", F.col("text").alias("wanted"))
    references = entries.where("not is_wanted").select(
        "bucket", F.col("text").alias("known")
    )
    return queries.join(references, "bucket").drop("bucket")
