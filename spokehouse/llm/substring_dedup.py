"""Deduplicate word sequences by compacting the corpus's de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1. A repeated passage is
a path of repeated edges. Each nonbranching path is compacted into a unitig, identified by its
source: the document and word offset of its first occurrence. Every later occurrence is
verified against the source text before it is removed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    Ragged,
    range_coverage_mask,
    flatten_binary,
    hash_ngrams,
    concat_ranges,
    split_batches,
    find_word_bounds,
    hash_words,
)
from spokehouse.llm.corpus import deduplicate_by_id, store, select_texts
from spokehouse.llm.fingerprints import (
    Fingerprints,
    group_windows_by_minimizer,
    find_duplicate_fingerprints,
    store_duplicate_candidates,
)
from spokehouse.operators.joins import lookup
from spokehouse.storage.scratch import release

_BYTES_PER_WORD = 6
_OUTPUT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def remove_repeated_words(
    docs: DataFrame, window: int = 20, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset, and the first is kept. Windows are
    matched against the original input and may overlap. Words are compared exactly, ignoring the
    whitespace between them. Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``;
    words are removed along with their trailing whitespace. Edges are 64-bit hashes, but spans are
    verified against their source, so an edge collision cannot remove words that are not repeated.

    Null text is treated as empty. Texts shorter than a window are unchanged, and long texts are not truncated.
    Rows with a null ``doc_id`` are dropped; the rest are deduplicated by ``doc_id``, keeping the maximum text.
    Columns in ``carry`` are passed through unless they conflict with an output column, which avoids
    reshuffling the texts to join them back. Other columns are ignored, and empty input returns no rows.
    Edges are pre-aggregated before the shuffle, and occurrences of a hot passage are never collected in one place.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_texts(docs)
    occurrences = _edge_occurrences(texts, window)
    edges = store(_find_repeated_edges(occurrences))
    paths = store(_build_unitigs(edges, window))
    release(edges)
    unitigs = store(_with_source_digests(paths, texts))

    is_duplicate = (F.col("doc_id") != F.col("source_id")) | (
        F.col("start") != F.col("source_start")
    )
    duplicates = lookup(
        occurrences.select("edge", "doc_id", "start"),
        unitigs,
        ["edge"],
        "inner",
        is_duplicate,
    )
    spans = store(
        duplicates.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "words", "digest")).alias("spans")
        )
    )
    release(occurrences, paths, unitigs)

    passthrough = {
        f"carried_{index}": name
        for index, name in enumerate(carry)
        if name not in _OUTPUT_COLUMNS
    }
    unique_docs = deduplicate_by_id(
        select_texts(
            docs, *(F.col(name).alias(alias) for alias, name in passthrough.items())
        )
    )
    schema = unique_docs.selectExpr(
        "doc_id", "0L n_words", "0L n_removed", "'' text", *passthrough
    ).schema
    deduplicated = unique_docs.join(spans, "doc_id", "left").mapInArrow(
        _remove_verified_spans, schema
    )
    return deduplicated.toDF(*_OUTPUT_COLUMNS, *passthrough.values())


def _edge_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Materialize the candidate duplicate windows.

    Each row has the ``edge`` hash, ``doc_id``, ``start``, the edge's ``first_start`` in that document, and a
    ``next_word`` hash, which is null at the end of the text.
    """
    minimizer_length = max(1, 2 * window // 5)

    def compute_fingerprints(text: Ragged) -> Fingerprints:
        words = hash_words(text)
        return group_windows_by_minimizer(words, window, minimizer_length).fingerprints(
            words
        )

    def extract_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_words(flatten_binary(batch["text"]))
        runs = group_windows_by_minimizer(words, window, minimizer_length).marked(
            words, batch["marks"]
        )
        rows = np.repeat(runs.rows, runs.windows)
        positions = concat_ranges(runs.starts, runs.windows)
        edges = hash_ngrams(words.values, window)[positions].view(np.int64)
        starts = (positions - words.offsets[rows]).astype(np.int32)
        _, first_indices, inverse = np.unique(
            edges + rows, return_index=True, return_inverse=True
        )
        at_end = positions + window == words.offsets[rows + 1]
        next_words = pa.array(
            words.values[positions + window - at_end].astype(np.int32), mask=at_end
        )
        columns = [
            edges,
            batch["doc_id"].take(rows),
            starts,
            starts[first_indices[inverse]],
            next_words,
        ]
        return pa.record_batch(
            columns, ["edge", "doc_id", "start", "first_start", "next_word"]
        )

    duplicate_marks = find_duplicate_fingerprints(
        texts,
        compute_fingerprints,
        _BYTES_PER_WORD * (window - minimizer_length + 2) / 2,
    )
    return store_duplicate_candidates(
        texts,
        duplicate_marks,
        extract_edges,
        "edge long, doc_id long, start int, first_start int, next_word int",
    )


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each repeated edge's source, count (``times``), and whether the same word always follows it (``one_way``)."""
    # This end-of-text sentinel cannot collide with a 32-bit hash.
    end_of_text = 1 << 32
    next_word = F.coalesce(F.col("next_word").cast("long"), F.lit(end_of_text))
    edge_stats = occurrences.groupBy("edge").agg(
        F.count("*").alias("times"),
        F.min("doc_id").alias("source_id"),
        F.min_by("first_start", "doc_id").alias("source_start"),
        (
            (F.min(next_word) == F.max(next_word)) & (F.min(next_word) != end_of_text)
        ).alias("one_way"),
    )
    return edge_stats.where(F.col("times") > 1)


def _build_unitigs(edges: DataFrame, window: int) -> DataFrame:
    """Return each maximal nonbranching path's first ``edge``, source position and length in ``words``.

    A node is nonbranching if its incoming edge is always followed by the same outgoing edge and both
    have the same count. The two edges then have adjacent source positions, so source position can
    identify nodes, and a single join of incoming to outgoing edges eliminates all interior nodes.
    Unmatched rows are path start and end nodes, which alternate within a source document.
    """
    join_keys = ["source_id", "source_start", "times", "one_way"]
    incoming = edges.withColumn("source_start", F.col("source_start") + 1).select(
        *join_keys, F.lit(True).alias("entered")
    )
    outgoing = edges.withColumn("one_way", F.lit(True))
    endpoints = outgoing.join(incoming, join_keys, "full").where(
        F.col("edge").isNull() | F.col("entered").isNull()
    )
    source_window = Window.partitionBy("source_id").orderBy(
        "source_start", F.asc_nulls_first("edge")
    )
    n_words = (
        F.lead("source_start").over(source_window) - F.col("source_start") + window - 1
    )
    return endpoints.select(
        "edge", "source_id", "source_start", n_words.alias("words")
    ).where(F.col("edge").isNotNull())


def _with_source_digests(unitigs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``digest`` of the words in each unitig's source span."""

    def hash_source_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            spans = _Spans(batch)
            edges, starts, word_counts = (
                spans.fields.field(name) for name in ("edge", "start", "words")
            )
            columns = [
                edges,
                batch["doc_id"].take(spans.rows),
                starts,
                word_counts,
                spans.digests(),
            ]
            yield pa.record_batch(
                columns, ["edge", "source_id", "source_start", "words", "digest"]
            )

    span = F.struct(F.col("source_start").alias("start"), "words", "edge")
    spans_by_source = unitigs.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_list(span).alias("spans")
    )
    schema = "edge long, source_id long, source_start int, words int, digest long"
    return (
        deduplicate_by_id(texts)
        .join(spans_by_source, "doc_id")
        .mapInArrow(hash_source_spans, schema)
    )


def _remove_verified_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        spans = _Spans(batch)
        text, word_starts = spans.text, spans.word_starts
        verified = spans.digests() == spans.fields.field("digest").to_numpy()
        span_starts = spans.firsts[verified]
        span_ends = spans.afters[verified]
        removed_mask = Ragged(
            range_coverage_mask(len(word_starts.values), span_starts, span_ends),
            word_starts.offsets,
        )
        byte_ends = np.minimum(
            np.append(word_starts.values, len(text.values))[span_ends],
            text.offsets[spans.rows[verified] + 1],
        )
        remaining_text = text.where(
            ~range_coverage_mask(
                len(text.values), word_starts.values[span_starts], byte_ends
            )
        )
        columns = [
            batch["doc_id"],
            word_starts.lengths(),
            removed_mask.sums(),
            remaining_text.as_binary().view(pa.string()),
        ]
        passthrough = batch.drop_columns(["doc_id", "text", "spans"])
        yield pa.record_batch(
            [*columns, *passthrough.columns],
            [*_OUTPUT_COLUMNS, *passthrough.column_names],
        )


class _Spans:
    """A flattened view of a batch's ``spans``, each with a ``start`` offset and a length in ``words``."""

    def __init__(self, batch: pa.RecordBatch):
        self.text = flatten_binary(batch["text"])
        self.word_starts, self._word_ends = find_word_bounds(self.text)
        self.fields = batch["spans"].flatten()
        self.rows = np.repeat(
            np.arange(len(batch)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        span_starts = (
            self.word_starts.offsets[self.rows] + self.fields.field("start").to_numpy()
        )
        span_ends = span_starts + self.fields.field("words").to_numpy()
        self.firsts, self.afters = span_starts, np.minimum(
            span_ends, self.word_starts.offsets[self.rows + 1]
        )

    def digests(self) -> np.ndarray:
        """Hash each span's whitespace-normalized text, independently of the edge hashes."""
        data = self.text.values.tobytes()
        bounds = zip(
            self.word_starts.values[self.firsts].tolist(),
            self._word_ends[self.afters - 1].tolist(),
        )
        hashes = (
            xxhash.xxh3_64_intdigest(b" ".join(data[start:end].split()))
            for start, end in bounds
        )
        return np.fromiter(hashes, np.uint64).view(np.int64)
