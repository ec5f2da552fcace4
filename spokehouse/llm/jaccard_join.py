"""Exact Jaccard similarity join on word shingles, using prefix filtering under multiple global orderings.

If two sets meet the threshold, their prefixes overlap under any token ordering. The first ordering
generates candidate pairs, the others prune them, and only then are the full sets compared. See Rong et
al., "Efficient and scalable processing of string similarity join", TKDE 2013. Each ordering sorts
rarer shingles first, by floor(log2(frequency)), and breaks ties with its own hash.

Words are compared after ASCII lowercasing, and shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    Ragged,
    flatten_binary,
    hash_ngrams,
    ascii_lowercase,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    hash_words,
)
from spokehouse.llm.corpus import deduplicate_by_id, store, select_texts
from spokehouse.llm.fingerprints import Fingerprints, find_duplicate_fingerprints
from spokehouse.operators.components import with_components
from spokehouse.operators.evaluation import add_pushdown_barrier
from spokehouse.operators.joins import lookup, remap_values, with_group_aggregates
from spokehouse.operators.ranking import top_per_group
from spokehouse.storage.scratch import release

_BYTES_PER_WORD = 6
_PIVOT_GROWTH = 256


@dataclass(frozen=True)
class Similarity:
    """Two documents match if their shingles of length ``words`` have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 75
    orders: int = 3

    def __post_init__(self):
        if self.words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Similarity needs at least one word and one order, and 1 to 100 percent"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size + other_size
        )


class SimilarPairs(NamedTuple):
    """``members`` maps each ``doc_id`` to its shingle set's ``representative``; ``pairs`` holds matching representatives."""

    members: DataFrame
    pairs: DataFrame


def find_similarity_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    A text shorter than the shingle size yields one shingle. A null or blank text has no shingles and
    matches nothing. Texts are not truncated, and the threshold is inclusive. Rows with a null
    ``doc_id`` are dropped; for duplicate IDs, the text that sorts last is kept. Other columns are
    ignored, and empty input produces empty output.

    Identical shingle sets are deduplicated first. Each iteration then compares the documents sharing a
    prefix token against a few pivots among them (initially one) and merges the matches into components.
    Pairs within a component need no comparison, so pivots are chosen only from outside the token's
    largest component, and a token is resolved once a single component remains. A large cluster of
    near-duplicates therefore costs about one comparison per document, without missing any edge that
    would connect two components.
    """
    members, sets = _deduplicate_shingle_sets(docs, similarity)
    prefixes = _build_prefixes(sets, similarity)
    classes = prefixes.select("doc_id", F.col("doc_id").alias("class"))
    postings = _store_unresolved_postings(
        _build_postings(prefixes).withColumn("class", F.col("doc_id")), similarity
    )
    pivot_count = 1
    while not postings.isEmpty():
        eligible_pivots = postings.where(F.col("class") != F.col("largest_class"))
        pivots = store(
            top_per_group(
                eligible_pivots,
                ["token"],
                [F.desc("commonness"), F.col("doc_id")],
                pivot_count,
                "turn",
            )
        )
        candidates = _generate_candidate_pairs(
            pivots, postings, F.col("class") != F.col("other.class"), similarity
        )
        edges = store(_verified(candidates, prefixes, sets, similarity))
        to_release = [postings, pivots, edges]
        postings = lookup(
            postings, pivots.select("token", "doc_id"), ["token", "doc_id"], "left_anti"
        )
        if not edges.isEmpty():
            to_release.append(classes)
            classes = _merge_components(classes, edges)
            postings = postings.drop("class").join(classes, "doc_id")
        postings = _store_unresolved_postings(postings, similarity)
        pivot_count = pivot_count * _PIVOT_GROWTH
        release(*to_release)
    release(sets, postings)

    component_ids = with_group_aggregates(
        classes, ["class"], F.min("doc_id").alias("component_id")
    )
    members = members.withColumnRenamed("representative", "component_id")
    return remap_values(
        members, "component_id", component_ids.select("doc_id", "component_id")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Find all matching pairs of distinct shingle sets, as ``doc_id < other_id`` with their ``jaccard`` similarity.

    Edge cases are handled as in ``find_similarity_components``. Exact duplicates are not expanded, but the
    number of near-duplicate pairs is quadratic in cluster size, so prefer that function if only clusters are needed.
    """
    members, sets = _deduplicate_shingle_sets(docs, similarity)
    prefixes = _build_prefixes(sets, similarity)
    postings = _build_postings(prefixes).withColumn("class", F.col("doc_id"))
    candidates = _generate_candidate_pairs(
        postings, postings, F.col("doc_id") < F.col("other.doc_id"), similarity
    )
    edges = _verified(candidates, prefixes, sets, similarity)
    return SimilarPairs(members, edges.select("doc_id", "other_id", "jaccard"))


def _hash_shingles(text: Ragged, size: int) -> Ragged:
    """Hash each text's shingles, keeping duplicates. Short texts are zero-padded to one full shingle."""
    word_hashes = hash_words(ascii_lowercase(text))
    lengths = word_hashes.lengths()
    padding = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0
    )
    counts = np.maximum(lengths + padding - size + 1, 0)
    return Ragged(
        hash_ngrams(padded, size)[
            concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
        ],
        lengths_to_offsets(counts),
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``n_shingles`` and ``representative``, and the representatives' ``shingles``.

    Shingles that occur once in the corpus sort first in every ordering. A document whose prefix
    contains only such shingles cannot match, so its set is dropped. This prunes most documents.
    """
    texts = select_texts(docs)

    def fingerprint_shingles(text: Ragged) -> Fingerprints:
        shingles = _hash_shingles(text, similarity.words)
        doc_indices = shingles.owners()
        return Fingerprints(
            doc_indices, shingles.values, marks=shingles.lengths()[doc_indices]
        )

    def build_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = _hash_shingles(flatten_binary(batch["text"]), similarity.words)
            for doc_shingles in np.split(shingles.values, shingles.offsets[1:-1]):
                doc_shingles.sort()
            is_first = np.append(shingles.values != np.roll(shingles.values, 1), True)
            is_first[shingles.offsets] = True
            sets = shingles.where(is_first[:-1])
            candidate_sets = sets.where(
                np.repeat(
                    batch["may_link"].is_valid().to_numpy(zero_copy_only=False),
                    sets.lengths(),
                )
            )
            digests = [
                xxhash.xxh3_128_digest(set_bytes) if set_bytes else None
                for set_bytes in candidate_sets.as_binary().to_pylist()
            ]
            shingle_lists = Ragged(
                candidate_sets.values.view(np.int64), candidate_sets.offsets
            ).as_lists()
            columns = [
                batch["doc_id"],
                sets.lengths(),
                pa.array(digests, pa.binary()),
                shingle_lists,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "shingles"]
            )

    is_candidate = 100 * F.size("marks").cast(
        "long"
    ) >= similarity.percent * F.array_min("marks").cast("long")
    candidate_flags = find_duplicate_fingerprints(
        texts, fingerprint_shingles, _BYTES_PER_WORD
    ).select("doc_id", is_candidate.alias("may_link"))
    candidate_docs = store(candidate_flags.where("may_link"))
    schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
    all_sets = store(
        deduplicate_by_id(texts)
        .join(candidate_docs, "doc_id", "left")
        .mapInArrow(build_shingle_sets, schema)
    )

    candidate_sets = all_sets.where(F.col("digest").isNotNull())
    singletons = all_sets.where(F.col("digest").isNull())
    candidate_members = with_group_aggregates(
        candidate_sets.drop("shingles"),
        ["digest"],
        F.min("doc_id").alias("representative"),
    )
    members = store(
        candidate_members.drop("digest").union(
            singletons.select("doc_id", "n_shingles", "doc_id")
        )
    )
    sets = store(
        candidate_sets.drop("digest").join(
            members.where("doc_id != representative"), "doc_id", "left_anti"
        )
    )
    release(candidate_docs, all_sets)
    return members, sets


def _build_prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build each set's prefix under each ordering, as sort keys, excluding tokens unique to that set.

    ``shared`` counts the set's tokens that also occur in other sets. ``commonness`` is highest at the
    centre of a near-duplicate cluster, so it identifies the best pivot.
    """
    size = F.col("n_shingles")
    n_shared = F.col("shared")
    tokens = sets.select("doc_id", "n_shingles", F.explode("shingles").alias("token"))
    frequencies = tokens.groupBy("token").count().where(F.col("count") > 1)
    frequency_tier = F.shiftleft(F.least(F.floor(F.log2("count")), F.lit(31)), 58)
    sort_keys = [
        frequency_tier + F.shiftrightunsigned(F.xxhash64(F.lit(seed), "token"), 6)
        for seed in range(similarity.orders)
    ]
    tokens_by_doc = (
        lookup(tokens, frequencies, ["token"], "inner")
        .repartition("doc_id")
        .groupBy("doc_id", "n_shingles")
    )
    sorted_sets = tokens_by_doc.agg(
        F.count("*").alias("shared"),
        (F.sum("count") / size).alias("commonness"),
        F.array(*(F.sort_array(F.collect_list(key)) for key in sort_keys)).alias(
            "prefixes"
        ),
    )
    prefix_length = (n_shared + 1 - F.ceil(size * similarity.percent / 100)).cast("int")
    prefixes = F.transform("prefixes", lambda keys: F.slice(keys, 1, prefix_length))
    return store(sorted_sets.where(prefix_length > 0).withColumn("prefixes", prefixes))


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode the first ordering's prefixes to one row per token. ``rest`` counts the set's tokens from that one onward."""
    exploded = prefixes.select(
        "*", F.posexplode(F.col("prefixes")[0]).alias("place", "token")
    )
    return exploded.selectExpr(
        "token", "doc_id", "n_shingles", "commonness", "shared - place as rest"
    )


def _store_unresolved_postings(
    postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize the postings that could still connect two components, each with its token's ``largest_class``."""
    component_stats = postings.groupBy("token", "class").agg(
        F.count("*").alias("size"), F.min("n_shingles").alias("smallest")
    )
    token_stats = component_stats.groupBy("token").agg(
        F.count("*").alias("classes"),
        F.max(F.struct("size", "class"))["class"].alias("largest_class"),
        F.min("smallest").alias("smallest"),
    )
    can_meet_threshold = similarity.reached(
        F.col("rest"), F.col("n_shingles"), F.col("smallest")
    )
    unresolved_tokens = token_stats.where(F.col("classes") > 1).drop("classes")
    return store(
        lookup(
            postings.drop("largest_class"),
            unresolved_tokens,
            ["token"],
            "inner",
            can_meet_threshold,
        ).drop("smallest")
    )


def _generate_candidate_pairs(
    pivots: DataFrame,
    postings: DataFrame,
    join_condition: Column,
    similarity: Similarity,
) -> DataFrame:
    """Return pairs that share a prefix token and have enough tokens remaining to meet the threshold (positional filter)."""
    other_postings = postings.select(
        "token", F.struct("doc_id", "n_shingles", "rest", "class").alias("other")
    )
    can_meet_threshold = similarity.reached(
        F.least("rest", "other.rest"), F.col("n_shingles"), F.col("other.n_shingles")
    )
    pairs = lookup(
        pivots, other_postings, ["token"], "inner", join_condition & can_meet_threshold
    )
    edge_columns = [F.col("class").alias("src"), F.col("other.class").alias("dst")]
    return pairs.select(
        "doc_id", F.col("other.doc_id").alias("other_id"), *edge_columns
    ).distinct()


def _verified(
    candidates: DataFrame, prefixes: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidates whose prefixes overlap under all remaining orderings and whose full sets meet the threshold."""

    def join_both_sides(pairs: DataFrame, doc_values: DataFrame) -> DataFrame:
        pairs = lookup(
            pairs, doc_values.toDF("other_id", "theirs"), ["other_id"], "inner"
        )
        return lookup(pairs, doc_values.toDF("doc_id", "ours"), ["doc_id"], "inner")

    remaining_prefixes = prefixes.select(
        "doc_id", F.slice("prefixes", 2, similarity.orders - 1)
    )
    all_overlap = F.forall(
        F.zip_with("ours", "theirs", F.arrays_overlap), lambda overlaps: overlaps
    )
    filtered_pairs = (
        join_both_sides(candidates, remaining_prefixes)
        .where(all_overlap)
        .drop("ours", "theirs")
    )

    pair_stats = join_both_sides(
        filtered_pairs, sets.select("doc_id", "shingles")
    ).select(
        *filtered_pairs.columns,
        F.size(F.array_intersect("ours", "theirs")).alias("overlap"),
        F.size("ours").cast("long").alias("size"),
        F.size("theirs").cast("long").alias("other_size"),
    )
    overlap = F.col("overlap")
    size = F.col("size")
    other_size = F.col("other_size")
    jaccard = (overlap / (size + other_size - overlap)).alias("jaccard")
    edges = add_pushdown_barrier(pair_stats, "overlap").where(
        similarity.reached(overlap, size, other_size)
    )
    return edges.select(*filtered_pairs.columns, jaccard)


def _merge_components(classes: DataFrame, edges: DataFrame) -> DataFrame:
    components = with_components(classes.withColumnRenamed("class", "node"), edges)
    return store(components.select("doc_id", F.col("component").alias("class")))
