"""Exact substring deduplication: remove all copies of long repeated byte strings using suffix arrays.

A single suffix array over the whole corpus would run as one task. Spark therefore splits the texts into
overlapping segments and buckets them so that identical windows always land in the same bucket. Each
bucket's suffixes are then sorted column by column, and long common prefixes identify the duplicates.

Identical windows also have their anchor at the same offset. Segments are therefore encoded as 8-byte
symbols aligned to the anchor, which reduces both the suffix count and the column count by a factor of eight.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    Ragged,
    range_coverage_mask,
    flatten_binary,
    lengths_to_offsets,
    split_batches,
)
from spokehouse.llm.collection_bwt import sort_suffixes
from spokehouse.llm.corpus import deduplicate_by_id, store, select_texts
from spokehouse.llm.fingerprints import (
    Fingerprints,
    group_windows_by_minimizer,
    find_duplicate_fingerprints,
    store_duplicate_candidates,
)
from spokehouse.operators.joins import lookup, union_all
from spokehouse.storage.paths import SharedPath
from spokehouse.storage.scratch import release, scratch_location

_SYMBOL_BYTES = 8

# ``starts`` lists the offsets of ``content`` in its document; ``lead`` is the anchor's byte offset in ``content``.
_SEGMENT_SCHEMA = (
    "key long, digest long, lead int, content binary, doc_id long, starts array<int>"
)
_SEGMENT_ARROW_TYPES = {
    "key": pa.int64(),
    "digest": pa.int64(),
    "lead": pa.int32(),
    "content": pa.binary(),
    "doc_id": pa.int64(),
    "starts": pa.list_(pa.int32()),
}


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    segments_per_bucket: int = 8192,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte UTF-8 substring that occurs more than once in the corpus.

    All copies are removed, including overlapping ones within a document. Windows are matched against the
    original input and never cross documents. Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start``, ``end``) and the ``kept`` bytes, which are binary because a span may end mid-character.

    Null text is treated as empty. Texts shorter than a window are unchanged, and long texts are not truncated.
    Rows with a null ``doc_id`` are dropped; duplicate ids are deduplicated by keeping the greatest text.
    Other columns are ignored, and empty input produces empty output.

    ``segments_per_bucket`` controls per-task memory and does not affect the result. Temporary sort files are
    written to ``work_dir``, which must be accessible to PyArrow and defaults to the cluster's shared directory.
    """
    if window < _SYMBOL_BYTES or segments_per_bucket < 1:
        raise ValueError(
            f"A window needs at least {_SYMBOL_BYTES} bytes, and a bucket one segment"
        )
    spark = docs.sparkSession
    texts = select_texts(docs)
    work_dir = SharedPath(spark, work_dir or scratch_location(spark)).uri()
    segments, distinct_count, temp_tables = _split_skewed_segments(
        _store_candidate_segments(texts, window), window, segments_per_bucket
    )
    min_buckets = math.ceil(distinct_count / segments_per_bucket)
    bucket = F.pmod(
        "key", F.lit(max(min_buckets, spark.sparkContext.defaultParallelism))
    )

    def find_bucket_spans(bucket_segments: pa.Table) -> pa.Table:
        return _find_repeated_spans(bucket_segments, window, work_dir)

    distinct_segments = segments.groupBy("key", "digest", "lead", "content").agg(
        F.sum(F.size("starts")).alias("copies")
    )
    buckets = distinct_segments.withColumn("bucket", bucket).groupBy("bucket")
    segment_spans = buckets.applyInArrow(
        find_bucket_spans, "key long, digest long, start long, end long"
    )
    occurrences = lookup(
        segments.select("key", "digest", "doc_id", "starts"),
        segment_spans,
        ["key", "digest"],
        "inner",
    )
    absolute_spans = F.expr(
        "transform(starts, at -> named_struct('start', at + start, 'end', at + end))"
    )
    spans = store(
        occurrences.groupBy("doc_id").agg(
            F.flatten(F.collect_list(absolute_spans)).alias("spans")
        )
    )
    release(*temp_tables)
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return (
        deduplicate_by_id(texts)
        .join(spans, "doc_id", "left")
        .mapInArrow(_remove_spans, schema)
    )


def _store_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Materialize a segment for each run of windows with a duplicated anchor, using the anchor hash as ``key``."""
    anchor_length = window // 4

    def compute_fingerprints(text: Ragged) -> Fingerprints:
        return group_windows_by_minimizer(text, window, anchor_length).fingerprints(
            text
        )

    def extract_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = flatten_binary(batch["text"])
        runs = group_windows_by_minimizer(text, window, anchor_length).marked(
            text, batch["marks"]
        )
        data = text.values.tobytes()
        starts_by_segment = defaultdict(list)
        columns = (
            runs.keys.view(np.int64),
            runs.anchors - runs.starts,
            runs.starts,
            runs.starts + runs.windows + window - 1,
            batch["doc_id"].to_numpy()[runs.rows],
            runs.fingerprints(text).marks,
        )
        for key, lead, start, end, doc_id, doc_offset in zip(*map(memoryview, columns)):
            starts_by_segment[key, lead, data[start:end], doc_id].append(doc_offset)
        return _build_segment_batch(
            [(*segment, starts) for segment, starts in starts_by_segment.items()]
        )

    return store_duplicate_candidates(
        texts,
        find_duplicate_fingerprints(
            texts, compute_fingerprints, (window - anchor_length + 2) / 2
        ),
        extract_segments,
        _SEGMENT_SCHEMA,
    )


def _build_segment_batch(
    segments: list[tuple[int, int, bytes, int, list[int]]],
) -> pa.RecordBatch:
    rows = [
        (key, _hash(content, lead), lead, content, *location)
        for key, lead, content, *location in segments
    ]
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_SEGMENT_ARROW_TYPES))
    )


def _hash(content: bytes, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(content, seed) - (1 << 63)


def _split_skewed_segments(
    segments: DataFrame, window: int, max_per_key: int
) -> tuple[DataFrame, int, list[DataFrame]]:
    """Split segments until no key has more than ``max_per_key`` distinct segments.

    A phrase shared by many documents creates a hot key. Its windows are re-keyed by anchor offset, in
    progressively narrower ranges, and by the bytes common to all windows in a range. At a range width
    of one, the entire window becomes the key, which guarantees termination.

    Returns the segments, their distinct count, and the temporary tables to release.
    """
    balanced_dfs = []
    temp_tables = []
    distinct_count = 0
    range_width = window
    while True:
        key_counts = store(
            segments.groupBy("key").agg(F.count_distinct("digest").alias("size"))
        )
        temp_tables += [segments, key_counts]
        is_hot_key = (F.col("size") > max_per_key) & F.lit(range_width > 1)
        hot_key_count, balanced_count = key_counts.agg(
            F.count_if(is_hot_key), F.sum(F.when(~is_hot_key, F.col("size")))
        ).first()
        distinct_count += balanced_count or 0
        if not hot_key_count:
            return union_all([*balanced_dfs, segments]), distinct_count, temp_tables
        hot_keys = store(key_counts.where(is_hot_key).select("key").hint("rebalance"))
        range_width = math.ceil(range_width / 8)
        balanced_dfs.append(segments.join(hot_keys, "key", "left_anti"))
        split = functools.partial(_split, window=window, places=range_width)
        segments = store(
            segments.join(hot_keys, "key", "left_semi").mapInArrow(
                split, _SEGMENT_SCHEMA
            )
        )


def _split(
    batches: Iterator[pa.RecordBatch], window: int, places: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        subsegments = []
        for segment in batch.to_pylist():
            lead = segment["lead"]
            content = segment["content"]
            last_window = len(content) - window
            for min_lead in range(
                (lead - last_window) // places * places, lead + 1, places
            ):
                min_start = lead - min_lead - places + 1
                max_start = lead - min_lead
                key = _hash(content[max_start : min_start + window], min_lead)
                first, last = max(min_start, 0), min(max_start, last_window)
                starts = [start + first for start in segment["starts"]]
                subsegments.append(
                    (
                        key,
                        lead - first,
                        content[first : last + window],
                        segment["doc_id"],
                        starts,
                    )
                )
        yield _build_segment_batch(subsegments)


def _find_repeated_spans(segments: pa.Table, window: int, work_dir: str) -> pa.Table:
    """Return the byte spans covered by repeated windows in a bucket's segments."""
    content = flatten_binary(segments["content"])
    # Pack the segments into a buffer, with anchors aligned to symbol boundaries and a separator around each segment.
    padding = -segments["lead"].to_numpy() % _SYMBOL_BYTES
    separators = lengths_to_offsets(
        1 + -(-(padding + content.lengths()) // _SYMBOL_BYTES)
    )
    segment_starts = _SYMBOL_BYTES * (separators[:-1] + 1) + padding
    segment_ends = segment_starts + content.lengths()
    buffer = np.zeros(_SYMBOL_BYTES * (separators[-1] + 1), np.uint8)
    buffer[range_coverage_mask(len(buffer), segment_starts, segment_ends)] = (
        content.values
    )
    values = buffer.view(">u8").astype(np.uint64)
    symbols = np.unique(values, return_inverse=True)[1].astype(np.int32) + 1
    symbols[separators] = 0

    is_window_start = range_coverage_mask(
        len(buffer), segment_starts, segment_ends - window + 1
    )
    has_copies = np.repeat(segments["copies"].to_numpy() > 1, np.diff(separators))
    is_repeated = _mark_repeated_windows(
        sort_suffixes(symbols, work_dir), values, is_window_start, has_copies, window
    )
    run_starts, run_ends = np.flatnonzero(np.diff(is_repeated)).reshape(-1, 2).T + 1
    segment_idx = np.searchsorted(segment_starts, run_starts, "right") - 1
    key_columns = {name: segments[name].take(segment_idx) for name in ("key", "digest")}
    return pa.table(
        key_columns
        | {
            "start": run_starts - segment_starts[segment_idx],
            "end": run_ends + window - 1 - segment_starts[segment_idx],
        }
    )


def _mark_repeated_windows(
    sorted_suffixes: np.ndarray,
    values: np.ndarray,
    is_window_start: np.ndarray,
    has_copies: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the byte offsets where a repeated window starts, given the sorted suffixes.

    A window consists of zero or more trailing bytes of a symbol followed by a prefix of a suffix. It is
    repeated if, among the suffixes sharing that prefix, those bytes occur at least twice in the
    Burrows-Wheeler transform. A suffix of a segment with multiple copies counts as two occurrences.
    """
    suffixes = sorted_suffixes["suffix"].astype(np.int64)
    lcp = sorted_suffixes["common"]
    difference = values[suffixes + lcp] ^ values[np.roll(suffixes, 1) + lcp]
    differing_bytes = np.searchsorted(
        np.uint64(256) ** np.arange(_SYMBOL_BYTES, dtype=np.uint64), difference, "right"
    )
    lcp_bytes = _SYMBOL_BYTES * (lcp + 1) - differing_bytes

    is_repeated = np.zeros(len(is_window_start), bool)
    for shift in range(_SYMBOL_BYTES):
        valid_idx = np.flatnonzero(is_window_start[_SYMBOL_BYTES * suffixes - shift])
        run_ids = np.cumsum(lcp_bytes < window - shift, dtype=np.int32)[valid_idx]
        preceding_bytes = values[suffixes[valid_idx] - 1] & np.uint64(256**shift - 1)
        order = np.lexsort((preceding_bytes, run_ids))
        run_ids = run_ids[order]
        preceding_bytes = preceding_bytes[order]
        ordered_suffixes = suffixes[valid_idx[order]]
        duplicate_idx = np.flatnonzero(
            (run_ids[1:] == run_ids[:-1])
            & (preceding_bytes[1:] == preceding_bytes[:-1])
        )
        is_duplicate = has_copies[ordered_suffixes]
        is_duplicate[duplicate_idx] = is_duplicate[duplicate_idx + 1] = True
        is_repeated[_SYMBOL_BYTES * ordered_suffixes[is_duplicate] - shift] = True
    return is_repeated


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        text, raw_spans = flatten_binary(batch["text"]), batch["spans"].flatten()
        row_idx = np.repeat(
            np.arange(len(batch)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        # A one-byte gap before each text prevents spans of adjacent texts from merging.
        padded_offsets = text.offsets + np.arange(1, len(batch) + 2)
        is_removed = range_coverage_mask(
            padded_offsets[-1],
            *(
                padded_offsets[row_idx] + raw_spans.field(name).to_numpy()
                for name in ("start", "end")
            ),
        )
        starts, ends = np.flatnonzero(np.diff(is_removed)).reshape(-1, 2).T + 1
        row_idx = np.searchsorted(padded_offsets, starts, "right") - 1
        starts = starts - padded_offsets[row_idx]
        ends = ends - padded_offsets[row_idx]
        spans = pa.ListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(len(batch) + 1)).astype(np.int32),
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        )
        deduplicated_text = text.where(
            ~range_coverage_mask(
                len(text.values),
                text.offsets[row_idx] + starts,
                text.offsets[row_idx] + ends,
            )
        )
        columns = [
            batch["doc_id"],
            text.lengths(),
            spans,
            deduplicated_text.as_binary(),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
