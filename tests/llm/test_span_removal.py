"""Test word- and byte-level span deduplication against brute-force window counting."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spokehouse.llm import queries, substring_dedup, suffix_dedup
from spokehouse.llm.corpus import select_texts
from spokehouse.llm.substring_dedup import remove_repeated_words
from spokehouse.llm.suffix_dedup import remove_repeated_bytes
from tests.builders import make_df, read_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    deduplicate_by_doc_id,
    generate_prose,
    generate_texts_with_duplicates,
    with_edge_case_ids,
)
from tests.support import collect_sorted_tuples


def generate_overlapping_texts(seed: int, symbols: list[str]) -> list[str]:
    """Generate texts from an alphabet small enough that windows often repeat, overlap and branch."""
    rng = random.Random(seed)
    return ["".join(rng.choices(symbols, k=rng.randint(0, 90))) for _ in range(60)]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("window", "texts"),
    [
        (20, generate_texts_with_duplicates(5)),
        (7, generate_overlapping_texts(6, ["a ", "A\n", "é  "])),
    ],
)
def test_word_dedup_keeps_only_first_occurrence(cluster, window, texts):
    rows = with_edge_case_ids(texts)
    texts_by_id = deduplicate_by_doc_id(rows)
    expected = brute_force.deduplicate_word_spans(texts_by_id, window)
    actual = collect_sorted_tuples(
        remove_repeated_words(documents(cluster, rows), window)
    )
    assert [(doc_id, brute_force.words(text)) for doc_id, *_, text in actual] == list(
        expected.items()
    )
    for doc_id, n_words, n_removed, text in actual:
        assert (n_words, n_words - n_removed) == (
            len(brute_force.words(texts_by_id[doc_id])),
            len(expected[doc_id]),
        )
        assert n_removed or text == texts_by_id[doc_id]


def test_passthrough_columns_come_from_retained_row(cluster):
    rows = [
        (1, "a b c", None, 7),
        (2, "a", "smaller text", 7),
        (2, "x a b c", "greater text", 7),
        (3, None, "none", 7),
    ]
    docs_df = make_df(
        cluster, rows, "doc_id bigint, text string, spans string, n_words bigint"
    )
    deduplicated_df = remove_repeated_words(docs_df, 3, carry=["spans", "n_words"])
    assert deduplicated_df.columns == [
        "doc_id",
        "n_words",
        "n_removed",
        "text",
        "spans",
    ]
    assert collect_sorted_tuples(deduplicated_df) == [
        (1, 3, 0, "a b c", None),
        (2, 4, 3, "x ", "greater text"),
        (3, 0, 0, "", "none"),
    ]


def test_unitigs_split_only_at_branches(spark):
    rows = [
        (1, "x a b c d e f g y"),
        (2, "a b c d e f g"),
        (3, "z a b c d e q"),
        (4, "p q r s"),
        (5, "p q r s"),
    ]
    occurrences_df = substring_dedup._edge_occurrences(
        select_texts(documents(spark, rows)), 3
    )
    unitigs_df = substring_dedup._build_unitigs(
        substring_dedup._find_repeated_edges(occurrences_df), 3
    )
    assert collect_sorted_tuples(unitigs_df, "source_id", "source_start", "words") == [
        (1, 1, 5),
        (1, 4, 4),
        (4, 0, 4),
    ]


def test_edge_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    original_edge_occurrences = substring_dedup._edge_occurrences

    def colliding_edge_occurrences(*args):
        return original_edge_occurrences(*args).withColumn(
            "edge", F.lit(7).cast("long")
        )

    monkeypatch.setattr(
        substring_dedup, "_edge_occurrences", colliding_edge_occurrences
    )
    rows = [(1, "a b c"), (2, "d e f"), (3, "a\tb  c"), (4, "d e f")]
    deduplicated_df = remove_repeated_words(documents(spark, rows), 3)
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "n_removed")[:3] == [
        (1, 0),
        (2, 0),
        (3, 3),
    ]


@pytest.mark.parametrize(
    ("window", "per_bucket", "texts"),
    [
        (400, 8192, generate_texts_with_duplicates(7)),
        (100, 3, generate_texts_with_duplicates(8)),
        (19, 40, generate_overlapping_texts(9, ["\x00", "é"])),
    ],
)
def test_byte_dedup_removes_all_occurrences(cluster, window, per_bucket, texts):
    rows = with_edge_case_ids(texts)
    texts_by_id = deduplicate_by_doc_id(rows)
    expected = brute_force.deduplicate_byte_spans(texts_by_id, window)
    actual = collect_sorted_tuples(
        remove_repeated_bytes(documents(cluster, rows), window, per_bucket)
    )
    assert actual == [
        (doc_id, len(texts_by_id[doc_id].encode()), *result)
        for doc_id, result in expected.items()
    ]


def test_splits_skewed_segments_around_frequent_phrase(spark):
    rng = random.Random(10)
    phrase = generate_prose(rng, 45)
    rows = [
        (doc_id, f"{generate_prose(rng, 80)} {phrase} {generate_prose(rng, 80)}")
        for doc_id in range(200)
    ]
    segments_df = suffix_dedup._store_candidate_segments(
        select_texts(documents(spark, rows)), 400
    )

    def get_max_group_size(df) -> int:
        return max(
            size
            for _, size in df.groupBy("key").agg(F.count_distinct("content")).collect()
        )

    assert (
        get_max_group_size(suffix_dedup._split_skewed_segments(segments_df, 400, 20)[0])
        <= 20
        < get_max_group_size(segments_df)
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_input_and_rejects_invalid_window(spark, remove):
    assert remove(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="window"):
        remove(documents(spark, []), window=0)


def test_span_removal_queries_match_brute_force(spark, small_dir):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_rows(small_dir, "documents")
        )
    )
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    assert collect_sorted_tuples(queries.repeated_word_removal(spark, small_dir)) == [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            sha256(" ".join(retained_words).encode()),
        )
        for doc_id, retained_words in brute_force.deduplicate_word_spans(
            texts, 20
        ).items()
    ]
    assert collect_sorted_tuples(queries.repeated_byte_removal(spark, small_dir)) == [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, (spans, retained_bytes) in brute_force.deduplicate_byte_spans(
            texts, 400
        ).items()
    ]
