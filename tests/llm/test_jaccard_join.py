"""Tests of the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from spokehouse.llm import jaccard_join, queries
from spokehouse.llm.jaccard_join import (
    Similarity,
    find_similar_pairs,
    find_similarity_components,
)
from tests.builders import read_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    deduplicate_by_doc_id,
    generate_prose,
    generate_texts_with_duplicates,
    with_edge_case_ids,
)
from tests.support import collect_sorted_tuples


def test_components_match_reference_for_chains_loose_clusters_and_edge_cases(cluster):
    rng = random.Random(1)
    chain = [generate_prose(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    base_text = generate_prose(rng, 150)
    variants = [
        apply_random_edits(rng, base_text, rng.randint(2, 6)) for _ in range(60)
    ]
    # Sets of 3 and 4 shingles meet the threshold exactly; an overlap of 74 out of 99 falls just below it.
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in zip("aabb", (7, 8, 78, 103))
    ]
    rows = with_edge_case_ids(
        generate_texts_with_duplicates(1) + chain + variants + boundary_texts
    )
    expected = brute_force.similarity_classes(deduplicate_by_doc_id(rows))
    assert [doc_id - component for doc_id, _, component in expected[-5:-1]] == [
        0,
        1,
        0,
        0,
    ]
    assert (
        collect_sorted_tuples(find_similarity_components(documents(cluster, rows)))
        == expected
    )


def test_later_pivots_find_edges_missed_by_initial_pivots(cluster, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PIVOT_GROWTH", 8)
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(6, 9)))
        for doc_id in range(150)
    }
    expected = brute_force.similarity_classes(texts, size=1, percent=60)
    assert 20 < len({component for *_, component in expected}) < 130
    assert (
        collect_sorted_tuples(
            find_similarity_components(
                documents(cluster, list(texts.items())), Similarity(1, 60)
            )
        )
        == expected
    )


@pytest.mark.parametrize("orders", [1, 4])
def test_finds_all_similar_pairs_of_distinct_sets_for_any_order_count(cluster, orders):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 14))))
        for doc_id in range(150)
    ]
    shingle_sets = {doc_id: brute_force.shingles(text, 2) for doc_id, text in rows}
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    expected_pairs = brute_force.jaccard_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 75
    )

    members_df, pairs_df = find_similar_pairs(
        documents(cluster, rows), Similarity(words=2, orders=orders)
    )
    assert collect_sorted_tuples(members_df) == [
        (doc_id, len(shingles), canonical_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert expected_pairs and collect_sorted_tuples(pairs_df) == [
        (*pair, jaccard) for pair, jaccard in expected_pairs.items()
    ]


def test_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rng = random.Random(4)
    base_text = generate_prose(rng, 200)
    rows = [
        (doc_id, apply_random_edits(rng, base_text, doc_id % 3))
        for doc_id in range(900)
    ]
    assert set(
        collect_sorted_tuples(
            find_similarity_components(documents(spark, rows)), "component_id"
        )
    ) == {(0,)}
    assert sum(candidate_counts) < 5 * len(rows)


def test_empty_input_returns_no_components(spark):
    assert find_similarity_components(documents(spark, [])).isEmpty()


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        Similarity(percent=0)


def test_query_matches_reference_on_full_table(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(small_dir, "documents")
    }
    assert collect_sorted_tuples(
        queries.near_duplicate_classes(spark, small_dir)
    ) == brute_force.similarity_classes(texts)
