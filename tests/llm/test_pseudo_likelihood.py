"""Tests of the masked language model's gradient, probabilities and ranking of held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from spokehouse.llm import queries
from spokehouse.llm.batches import hash_words
from spokehouse.llm.pseudo_likelihood import score_documents, train_masked_model
from spokehouse.llm.window_network import NO_LABEL, WindowNetwork
from tests.builders import read_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_batch,
    documents,
    generate_words,
    with_edge_case_ids,
)
from tests.support import collect_sorted_tuples

SMALL_NETWORK = WindowNetwork(reach=2, embeddings=9, width=3, hidden=5, classes=4)


def generate_predictable_text(rng: random.Random, n_words: int) -> str:
    """Generate text by advancing one or two steps at a time through a 30-word cycle, substituting about 2% rare words."""
    word_ids = np.cumsum([rng.randrange(30), *rng.choices([1, 2], k=n_words - 1)]) % 30
    return " ".join(
        f"w{word_id}" if rng.random() > 0.02 else generate_words(rng, 1)[0]
        for word_id in word_ids
    )


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    rng = random.Random(0)
    return [generate_predictable_text(rng, 500) for _ in range(1_500)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_masked_model(
        documents(spark, [*enumerate(corpus), (None, None)]), common_one_in=1_000
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=len(SMALL_NETWORK.initial_weights(np.ones(4), 0)))
    batch = rng.integers(0, 9, 11), np.array([0, 3, NO_LABEL, 1, 2, 2, 3])

    def compute_loss(perturbation: np.ndarray) -> float:
        return -SMALL_NETWORK.log_probabilities(weights + perturbation, *batch).sum()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert SMALL_NETWORK.gradient(weights, *batch) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_prediction_masks_target_word_and_uses_bidirectional_context():
    weights = np.random.default_rng(2).normal(
        size=len(SMALL_NETWORK.initial_weights(np.ones(4), 0))
    )
    window, label = np.arange(5), np.array([1])
    perturbed_log_probs = [
        SMALL_NETWORK.log_probabilities(
            weights, np.where(window == i, 8, window), label
        )[0]
        for i in range(5)
    ]
    assert (
        perturbed_log_probs != SMALL_NETWORK.log_probabilities(weights, window, label)
    ).tolist() == [True, True, False, True, True]


def test_scores_sum_word_log_probabilities_on_edge_cases(cluster, corpus, model):
    word_counts = Counter(word for text in corpus for word in text.split())
    vocabulary = model.vocabulary
    word_classes = dict(
        zip(
            word_counts,
            vocabulary.labels[
                vocabulary.entries(hash_words(as_batch(list(word_counts))))
            ],
        )
    )
    rare_class = model.network.classes - 1
    class_counts = Counter({rare_class: 1})
    for word, count in word_counts.items():
        class_counts[word_classes[word]] += count
    assert any(
        count > 1 and word_classes[word] == rare_class
        for word, count in word_counts.items()
    )

    def compute_log_likelihood(text: str) -> float:
        words = brute_force.words(text.encode().lower().decode())
        inputs = np.pad(
            vocabulary.inputs[vocabulary.entries(hash_words(as_batch(words)))], 2
        )
        labels = [word_classes.get(word, rare_class) for word in words]
        return sum(
            float(
                model.network.log_probabilities(
                    model.weights, inputs[position : position + 5], np.array([label])
                )[0]
            )
            + math.log(word_counts.get(word, 1) / class_counts[label])
            for position, (word, label) in enumerate(zip(words, labels))
        )

    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, " ".join(corpus[:12]), corpus[0].upper()]
    )
    actual = sorted(
        collect_sorted_tuples(score_documents(documents(cluster, rows), model)),
        key=lambda row: (str(row[0]), row[2]),
    )
    expected = sorted(
        (str(doc_id), compute_log_likelihood(text or ""), len(brute_force.words(text)))
        for doc_id, text in rows
    )
    for row, (doc_id, log_likelihood, count) in zip(actual, expected, strict=True):
        assert str(row[0]) == doc_id and row[1:3] == pytest.approx(
            (count, log_likelihood), rel=1e-4
        )
        assert row[3] == (
            pytest.approx(math.exp(-log_likelihood / count), rel=1e-4)
            if count
            else None
        )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    rng = random.Random(3)
    held_out = [generate_predictable_text(rng, 60) for _ in range(50)]
    shuffled = [" ".join(rng.sample(text.split(), 60)) for text in held_out]
    perplexities = [
        row[-1]
        for row in collect_sorted_tuples(
            score_documents(
                documents(spark, list(enumerate(held_out + shuffled))), model
            )
        )
    ]
    assert np.median(perplexities[:50]) < 5 and max(perplexities[:50]) < 30 < min(
        perplexities[50:]
    )


def test_handles_empty_corpus(spark):
    empty_df = documents(spark, [])
    untrained_model = train_masked_model(empty_df)
    assert score_documents(empty_df, untrained_model).collect() == []
    assert collect_sorted_tuples(
        score_documents(documents(spark, [(1, "new")]), untrained_model),
        "doc_id",
        "n_tokens",
    ) == [(1, 1)]


def test_query_scores_every_word_in_full_table(spark, small_dir):
    actual = collect_sorted_tuples(queries.pseudo_likelihood_scores(spark, small_dir))
    expected_counts = sorted(
        (row["doc_id"], len(brute_force.words(row["text"])))
        for row in read_rows(small_dir, "documents")
    )
    assert [row[:2] for row in actual] == expected_counts
    assert all(-math.inf < log_likelihood < 0 for _, _, log_likelihood, _ in actual)
