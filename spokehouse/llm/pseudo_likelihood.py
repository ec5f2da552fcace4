"""Score documents by masked pseudo-likelihood: how well each word is predicted from its left and right context.

See Salazar, Liang, Nguyen and Kirchhoff, "Masked language model scoring", ACL 2020. A softmax over the
full vocabulary would be too slow, so the prediction is factored by word class::

    P(word | context) = P(class | context) * P(word | class)

A window network predicts the first factor, and the second comes from exact corpus word counts. Common words
are binned into classes by frequency, and all rare words share the last class. Words are ASCII-lowercased first.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    Ragged,
    flatten_binary,
    ascii_lowercase,
    split_batches,
    hash_words,
)
from spokehouse.llm.corpus import store, select_texts
from spokehouse.llm.window_network import NO_LABEL, WindowNetwork

_WORDS_PER_STEP = 2048


@dataclass(frozen=True)
class _Vocabulary:
    """Common-word vocabulary. Each array has one entry per word, then one shared by all rare words and one for padding."""

    words: pd.Index
    inputs: np.ndarray
    labels: np.ndarray
    log_share_of_class: np.ndarray

    def entries(self, words: Ragged) -> np.ndarray:
        word_ids = self.words.get_indexer(words.values.view(np.int64))
        word_ids[word_ids < 0] = len(self.words)
        return word_ids


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its common-word vocabulary, and a DataFrame of rare-word counts."""

    network: WindowNetwork
    weights: np.ndarray
    vocabulary: _Vocabulary
    rare_words: DataFrame


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    common_one_in: int = 1_000_000,
    n_rounds: int = 3,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> MaskedModel:
    """Count the words in the corpus and train the network for one epoch.

    A word is common if its relative frequency is at least 1 / ``common_one_in``. This limits the vocabulary
    collected and sent to tasks to ``common_one_in`` words. Documents are hashed into ``n_rounds`` shards.
    For each shard, every task trains its own replica of the network, and Spark averages the replicas,
    weighted by the number of words seen. The weights therefore depend on the input partitioning.
    Null text is treated as empty, duplicate rows each count, and a corpus with no words leaves the network untrained.
    """
    texts = select_texts(docs)
    batch_counts = texts.mapInArrow(_count_words, "word long, count long")
    counts = store(batch_counts.groupBy("word").agg(F.sum("count").alias("count")))
    total_words = counts.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") >= max(total_words / common_one_in, 2)
    vocabulary, class_priors = _build_frequency_classes(
        counts.where(is_common).toArrow(), total_words, network
    )

    weights = network.initial_weights(class_priors, seed)
    for round_index in range(n_rounds):
        shard = texts.where(
            F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_rounds)) == round_index
        )
        weights = _train_and_average(
            shard,
            network,
            vocabulary,
            weights,
            learning_rate * (1 - round_index / n_rounds),
        )
    return MaskedModel(network, weights, vocabulary, counts.where(~is_common))


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute each row's ``n_tokens``, ``pseudo_log_likelihood`` in nats, and per-token ``pseudo_perplexity``.

    The log-likelihood sums the conditional log-probabilities of all words, without truncation. Unseen
    words are given a count of 1. Null text or text with no words has 0 tokens, a log-likelihood of 0
    and a null perplexity. Every row is scored independently, including duplicates and rows with a
    null ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    network = model.network
    weights = model.weights
    vocabulary = model.vocabulary

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _hash_batch_words(batch)
            word_ids = vocabulary.entries(words)
            padded = _pad_texts(Ragged(word_ids, words.offsets), network.reach)
            minibatches = _iter_minibatches(padded.values, vocabulary, network.reach)
            class_log_probs = np.concatenate(
                [
                    network.log_probabilities(weights, *minibatch)
                    for minibatch in minibatches
                ]
            )
            log_likelihoods = Ragged(
                class_log_probs + vocabulary.log_share_of_class[padded.values],
                padded.offsets,
            ).sums()
            columns = [
                batch["doc_id"],
                words.lengths(),
                log_likelihoods,
                words.where(word_ids == len(vocabulary.words)).as_lists(),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "so_far", "rare"])

    scored = select_texts(docs).mapInArrow(
        score_batches, "doc_id long, n_tokens long, so_far double, rare array<long>"
    )
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()))
    # Correct the scores above, which assume a count of 1 per rare word. Rare words are by definition not hot join keys.
    rare_occurrences = scored.select("row", F.explode("rare").alias("word")).join(
        model.rare_words.where("count > 1"), "word"
    )
    corrections = rare_occurrences.groupBy("row").agg(
        F.sum(F.log("count")).alias("correction")
    )
    log_likelihood = F.col("so_far") + F.coalesce("correction", F.lit(0.0))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, F.col("n_tokens"))).alias(
            "pseudo_perplexity"
        ),
    )


def _hash_batch_words(batch: pa.RecordBatch) -> Ragged:
    hashes, offsets = hash_words(ascii_lowercase(flatten_binary(batch["text"])))
    return Ragged(hashes.view(np.int64), offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for large_batch in split_batches(batches, 24 << 20):
        words = np.concatenate(
            [_hash_batch_words(batch).values for batch in split_batches([large_batch])]
        )
        yield pa.record_batch(
            list(np.unique(words, return_counts=True)), ["word", "count"]
        )


def _build_frequency_classes(
    common_words: pa.Table, total_words: int, network: WindowNetwork
) -> tuple[_Vocabulary, np.ndarray]:
    """Bin common words, most frequent first, into classes of similar total count. Return the vocabulary and class priors."""
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = common_words["count"].to_numpy()
    rare_class = network.classes - 1
    labels = np.zeros(len(counts), np.int64)
    cumulative = np.cumsum(counts)
    start = 0
    for label in range(rare_class):
        if start < len(counts):
            labels[start:], assigned_count = label, cumulative[start] - counts[start]
            start = (
                np.searchsorted(
                    cumulative,
                    assigned_count
                    + (cumulative[-1] - assigned_count) / (rare_class - label),
                )
                + 1
            )
    class_counts = np.bincount(labels, counts, network.classes)
    # Reserve one pseudocount for unseen words.
    class_counts[rare_class] = total_words - counts.sum() + 1

    # Embedding row 0 is padding. The class rows follow, and serve as fallbacks for words without their own embedding.
    embedding_rows = 1 + network.classes + np.arange(len(counts))
    vocabulary = _Vocabulary(
        words=pd.Index(common_words["word"].to_numpy()),
        inputs=np.append(
            np.where(embedding_rows < network.embeddings, embedding_rows, 1 + labels),
            [1 + rare_class, 0],
        ),
        labels=np.append(labels, [rare_class, NO_LABEL]),
        log_share_of_class=np.log(
            np.append(counts / class_counts[labels], [1 / class_counts[rare_class], 1])
        ),
    )
    return vocabulary, class_counts / class_counts.sum()


def _pad_texts(word_ids: Ragged, context_radius: int) -> Ragged:
    """Append padding (the last vocabulary entry) to each text so context windows never span two documents."""
    padded = np.insert(
        word_ids.values, np.repeat(word_ids.offsets[1:], context_radius), -1
    )
    return Ragged(
        padded, word_ids.offsets + context_radius * np.arange(len(word_ids.offsets))
    )


def _iter_minibatches(
    word_ids: np.ndarray, vocabulary: _Vocabulary, context_radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    inputs = np.pad(vocabulary.inputs[word_ids], context_radius)
    labels = vocabulary.labels[word_ids]
    for start in range(0, len(word_ids), _WORDS_PER_STEP):
        yield inputs[start : start + _WORDS_PER_STEP + 2 * context_radius], labels[
            start : start + _WORDS_PER_STEP
        ]


def _train_and_average(
    texts: DataFrame,
    network: WindowNetwork,
    vocabulary: _Vocabulary,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    def iter_examples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words in map(_hash_batch_words, split_batches(batches)):
            padded = _pad_texts(
                Ragged(vocabulary.entries(words), words.offsets), network.reach
            )
            yield from _iter_minibatches(padded.values, vocabulary, network.reach)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights, n_words = network.train(
            weights, iter_examples(batches), learning_rate
        )
        if n_words:
            columns = [
                np.arange(len(local_weights)),
                local_weights,
                np.full(len(local_weights), float(n_words)),
            ]
            yield pa.record_batch(columns, ["index", "weight", "seen"])

    replica_weights = texts.mapInArrow(
        train_partition, "index long, weight float, seen double"
    )
    weighted_mean = F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")
    averaged = (
        replica_weights.groupBy("index")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
        .sort_by("index")
    )
    return averaged["weight"].to_numpy() if len(averaged) else weights
