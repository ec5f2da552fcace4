"""Fingerprint prefilters that find candidate duplicates in a corpus, so expensive steps can skip the rest.

Most text is unique, and short fingerprints are enough to prove it. The filters allow false positives
but no false negatives, so they cannot change an operator's result.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    Ragged,
    flatten_binary,
    hash_ngrams,
    mix64,
    duplicate_masks,
    split_batches,
)
from spokehouse.llm.corpus import deduplicate_by_id, store

# Known duplicates are flagged in the shuffle by bitwise-inverting their mark, which makes it negative.
_ENTRY_DTYPE = np.dtype([("check", "<u4"), ("mark", "<i4"), ("doc_id", "<i8")])
_PACKED_ENTRIES_SCHEMA = "bucket long, entries binary"
_ENTRIES_PER_BUCKET = 1_000_000
_WINDOWS_AT_ONCE = 1 << 15
_HIGH_32_SHIFT = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Fingerprints(NamedTuple):
    """A batch's fingerprints as parallel arrays: row index, 64-bit key, and mark (the integer reported for a duplicate)."""

    rows: np.ndarray
    keys: np.ndarray
    marks: np.ndarray


class Runs(NamedTuple):
    """Runs of consecutive windows that share a minimizer (anchor). Offsets are relative to the start of the batch."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray

    def fingerprints(self, symbols: Ragged) -> Fingerprints:
        return Fingerprints(
            self.rows, self.keys, self.starts - symbols.offsets[self.rows]
        )

    def marked(self, symbols: Ragged, marks: pa.ListArray) -> "Runs":
        """Return the runs whose start offset within their text appears in that text's ``marks``."""
        starts = (
            np.repeat(symbols.offsets[:-1], marks.value_lengths().to_numpy())
            + marks.flatten().to_numpy()
        )
        is_marked = np.isin(self.starts, starts, kind="table")
        return Runs(*(column[is_marked] for column in self))


def group_windows_by_minimizer(symbols: Ragged, window: int, ngram_size: int) -> Runs:
    """Group each text's sliding windows by minimizer: the n-gram in the window with the smallest hash.

    Identical windows have the same minimizer at the same offset, so a window can only repeat if its
    minimizer does. See Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003.
    """
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    ngrams_per_window = window - ngram_size + 1
    last_anchor = -1
    for chunk_start in range(0, len(symbols.values) - window + 1, _WINDOWS_AT_ONCE):
        hashes = hash_ngrams(
            symbols.values[chunk_start : chunk_start + _WINDOWS_AT_ONCE + window - 1],
            ngram_size,
        )
        minima = (hashes << _HIGH_32_SHIFT) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchors = (minima & _LOW_32_MASK).view(np.int64)
        run_starts = np.flatnonzero(
            anchors != np.append(last_anchor - chunk_start, anchors[:-1])
        )
        chunk_results.append(
            (
                chunk_start + run_starts,
                chunk_start + anchors[run_starts],
                mix64(hashes[anchors[run_starts]]),
            )
        )
        last_anchor = chunk_start + anchors[-1]
    run_starts, anchors, keys = map(np.concatenate, zip(*chunk_results))

    # Runs were computed over the concatenated texts. Split them at text boundaries and drop windows that cross one.
    start_limits = np.maximum(symbols.offsets[1:] - window + 1, symbols.offsets[:-1])
    bounds = np.sort(np.concatenate([run_starts, symbols.offsets, start_limits]))
    starts = bounds[:-1][np.diff(bounds) > 0]
    window_counts = np.diff(bounds)[np.diff(bounds) > 0]
    rows = np.searchsorted(symbols.offsets, starts, "right") - 1
    in_bounds = starts < start_limits[rows]
    run_indices = np.searchsorted(run_starts, starts[in_bounds], "right") - 1
    return Runs(
        rows[in_bounds],
        starts[in_bounds],
        window_counts[in_bounds],
        anchors[run_indices],
        keys[run_indices],
    )


def find_duplicate_fingerprints(
    texts: DataFrame,
    fingerprint_fn: Callable[[Ragged], Fingerprints],
    bytes_per_fingerprint: float,
) -> DataFrame:
    """Return ``doc_id, marks`` per document, for the fingerprints whose key occurs more than once in the corpus.

    Fingerprints are packed into binary blobs and shuffled into buckets by key; duplicates are then
    shuffled again by document. The high 32 bits of a key select its bucket, and the low 32 bits are
    compared within it. The bucket count scales with corpus size, estimated via ``bytes_per_fingerprint``,
    so bucket size and false positive rate stay bounded. A key that repeats within a batch is flagged
    map-side and sends only one representative to its bucket, which prevents skew from hot keys.
    """
    texts = texts.where(F.col("doc_id").isNotNull())
    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    min_buckets = math.ceil(corpus_bytes / bytes_per_fingerprint / _ENTRIES_PER_BUCKET)
    bucket_count = max(min_buckets, texts.sparkSession.sparkContext.defaultParallelism)

    def pack_by_bucket(
        entries: np.ndarray, partition_hashes: np.ndarray
    ) -> pa.RecordBatch:
        buckets = (
            (partition_hashes >> _HIGH_32_SHIFT) * np.uint64(bucket_count)
            >> _HIGH_32_SHIFT
        ).astype(np.min_scalar_type(bucket_count))
        order = np.argsort(buckets, kind="stable")
        bucket_ids, grouped_entries = _group_by_sorted_key(
            buckets[order].astype(np.int64), entries.take(order)
        )
        return pa.record_batch(
            {"bucket": bucket_ids, "entries": grouped_entries.as_binary()}
        )

    def partition_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, keys, marks = fingerprint_fn(flatten_binary(batch["text"]))
            doc_ids = batch["doc_id"].to_numpy()
            is_duplicate, is_redundant = duplicate_masks(keys)
            entries = np.empty(len(keys), _ENTRY_DTYPE)
            entries["check"], entries["mark"], entries["doc_id"] = (
                keys,
                np.where(is_duplicate, ~marks, marks),
                doc_ids[rows],
            )
            yield pack_by_bucket(
                entries,
                np.where(is_redundant, mix64(doc_ids.view(np.uint64))[rows], keys),
            )

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        entries = flatten_binary(bucket["entries"]).values.view(_ENTRY_DTYPE)
        duplicates = entries.compress(
            duplicate_masks(entries["check"].copy())[0] | (entries["mark"] < 0)
        )
        return pa.table(
            pack_by_bucket(duplicates, mix64(duplicates["doc_id"].view(np.uint64)))
        )

    def group_marks_by_document(bucket: pa.Table) -> pa.Table:
        entries = flatten_binary(bucket["entries"]).values.view(_ENTRY_DTYPE)
        entries = entries.take(np.argsort(entries["doc_id"], kind="stable"))
        doc_ids, marks = _group_by_sorted_key(
            entries["doc_id"], np.maximum(entries["mark"], ~entries["mark"])
        )
        return pa.table({"doc_id": doc_ids, "marks": marks.as_lists()})

    # Sort so that a retried task forms the same batches and therefore picks the same representatives.
    by_key = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partition_fingerprints, _PACKED_ENTRIES_SCHEMA
    )
    by_document = by_key.groupBy("bucket").applyInArrow(
        select_duplicates, _PACKED_ENTRIES_SCHEMA
    )
    return by_document.groupBy("bucket").applyInArrow(
        group_marks_by_document, "doc_id long, marks array<int>"
    )


def store_duplicate_candidates(
    texts: DataFrame,
    marks: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``extract_fn`` to ``doc_id, text, marks`` batches of the documents with marks, and materialize the result."""
    candidates = deduplicate_by_id(texts).join(marks, "doc_id")
    return store(
        candidates.mapInArrow(
            lambda batches: map(extract_fn, split_batches(batches)), schema
        )
    )


def _group_by_sorted_key(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, Ragged]:
    group_starts = np.flatnonzero(
        np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(values)]
    )
    return sorted_keys[group_starts], Ragged(
        values, np.append(group_starts, len(values))
    )
