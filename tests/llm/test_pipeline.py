"""Stage-by-stage tests of the corpus pipeline with injected test cases. All spam is synthetic."""

import math
import random
from collections import Counter

import numpy as np

import corpus_pipeline
from spokehouse.llm.corpus import store
from spokehouse.llm.queries import PACKING_TOKENIZER
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    deduplicate_by_doc_id,
    generate_prose,
    with_edge_case_ids,
)
from tests.llm.test_tokens import load_reference_tokenizer
from tests.support import collect_sorted_tuples


def test_each_stage_handles_injected_cases_and_preserves_other_rows(spark):
    rng = random.Random(1)
    clean_texts = {
        doc_id: generate_prose(rng, 30 * rng.randint(3, 9)) for doc_id in range(30)
    } | {30: generate_prose(rng, 30_000)}
    unique_text = generate_prose(rng, 90)
    injected_texts = {
        40: "too short.",
        41: " ".join(f"{word}!!" for word in generate_prose(rng, 90).split()),
        42: clean_texts[1],
        43: apply_random_edits(rng, clean_texts[2], 1),
        44: "Home | News | Shop\n" + clean_texts[3],
        45: f"{unique_text}\n" + "\n".join(clean_texts[4].split("\n")[:2]),
        46: "\n".join(clean_texts[30].split("\n")[5:8]),
    }
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 3}", len(text))
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    results = [documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], "")))
    _, cleaned_df, doc_deduped_df, span_deduped_df, mixed_df, packed_df = results

    assert all(
        df.dtypes == make_df(spark, [], DOCUMENT_SCHEMA).dtypes for df in results[1:-1]
    )
    assert dict(collect_sorted_tuples(cleaned_df, "doc_id", "text")) == clean_texts | {
        n: injected_texts[n] for n in range(42, 47)
    } | {44: clean_texts[3]}
    assert dict(
        collect_sorted_tuples(doc_deduped_df, "doc_id", "text")
    ) == clean_texts | {45: injected_texts[45], 46: injected_texts[46]}
    expected_texts = clean_texts | {45: f"{unique_text}\n"}
    assert collect_sorted_tuples(span_deduped_df) == [
        (n, text, "xx", f"s{n % 3}", len(text)) for n, text in expected_texts.items()
    ]

    sample_counts = Counter(collect_sorted_tuples(mixed_df))
    assert sample_counts.keys() <= set(collect_sorted_tuples(span_deduped_df))
    sizes = Counter(
        f"s{n % 3}" for n, text in expected_texts.items() for _ in text.split()
    )
    targets = brute_force.capped_targets(
        sizes, {"s0": 5, "s1": 2, "s2": 1}, sizes.total(), 3
    )
    for row in collect_sorted_tuples(span_deduped_df):
        epochs = targets[row[3]] / sizes[row[3]]
        assert math.floor(epochs) <= sample_counts[row] <= math.ceil(epochs)
    assert max(sample_counts.values()) == 3

    encode = load_reference_tokenizer(PACKING_TOKENIZER)
    expected_tokens = Counter(
        (doc_id, token)
        for doc_id, text, *_ in sample_counts.elements()
        for token in (*encode(text), 2)
    )
    chunks = collect_sorted_tuples(packed_df, "doc_id", "ids")
    assert (
        Counter(
            (doc_id, token)
            for doc_id, ids in chunks
            for token in np.frombuffer(ids, "<u4").tolist()
        )
        == expected_tokens
    )


def test_packing_preserves_write_order(spark, as_on_a_cluster):
    rows = [(doc_id, "word " * 2_000) for doc_id in range(60)]
    written_df = store(
        make_df(spark, rows, DOCUMENT_SCHEMA).orderBy("doc_id", ascending=False)
    )
    packed_rows = collect_sorted_tuples(
        corpus_pipeline.pack_sequences(spark, written_df, ""),
        "sequence_id",
        "offset",
        "doc_id",
    )
    assert [doc_id for *_, doc_id in packed_rows] == list(reversed(range(60)))


def test_each_stage_handles_edge_case_rows(spark):
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, generate_prose(random.Random(2), 60)])
    texts = deduplicate_by_doc_id(rows)
    results = [
        collect_sorted_tuples(stage(spark, documents(spark, rows), ""))
        for _, stage in corpus_pipeline.STAGES
    ]
    cleaned_ids, doc_deduped_ids, span_deduped_ids, mixed_ids = (
        [row[0] for row in result] for result in results[:-1]
    )
    assert cleaned_ids == [len(EDGE_CASE_TEXTS) - 3]
    assert doc_deduped_ids == [
        doc_id
        for doc_id, _, component in brute_force.similarity_classes(texts)
        if doc_id == component
    ]
    assert span_deduped_ids == list(texts)
    assert mixed_ids == [
        doc_id for doc_id, text in texts.items() if brute_force.words(text)
    ]
    assert Counter(
        doc_id for doc_id, start, *_ in results[-1] if start == 0
    ) == Counter(doc_id for doc_id, _ in rows)


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []
