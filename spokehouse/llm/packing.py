"""Pack documents into training sequences using shortest-pack-first histogram packing.

See Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without cross-contamination", 2021.
"""

import heapq
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    release_unused_memory,
)
from spokehouse.llm.corpus import store, text_bytes
from spokehouse.llm.tokenizing import Encoder, Tokenizer
from spokehouse.operators.ranking import with_rank

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_SLOTS_PER_ROW = 10_000
_SLOTS_PER_TASK = 1_000_000


class Placement(NamedTuple):
    """An assignment of equal-length pieces, starting at ``first_rank``, to consecutive sequences at the same offset."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    offset: int


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    position: Column | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id, start, length, doc_tokens``, the token ``ids`` as little-endian uint32 values, and
    the document's ``position`` in the training order, which defaults to ``doc_id``. Other columns are
    ignored. Null or empty text produces one piece containing only ``end_id``. Every row is treated as a
    document, including duplicates and rows with a null ``doc_id``, so repeats in a data mix are preserved.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for tokens in encoder.value.ids(batch["text"]):
                doc_lengths = tokens.lengths() + 1
                piece_counts = -(-doc_lengths // capacity)
                rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                starts = capacity * concat_ranges(0, piece_counts)
                lengths = np.minimum(doc_lengths[rows] - starts, capacity)
                ids = Ragged(
                    np.insert(tokens.values, tokens.offsets[1:], end_id).astype("<u4"),
                    lengths_to_offsets(lengths),
                )
                doc_columns = (
                    batch.select(["doc_id", "position"]).take(row_offset + rows).columns
                )
                yield pa.record_batch(
                    [*doc_columns, starts, lengths, doc_lengths[rows], ids.as_binary()],
                    schema.names,
                )
                row_offset += len(doc_lengths)
        release_unused_memory()

    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(
        doc_id,
        (doc_id if position is None else position).alias("position"),
        text_bytes(),
    )
    schema = texts.selectExpr(
        "doc_id", "position", "0L start", "0L length", "0L doc_tokens", "text ids"
    ).schema
    return texts.mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, filling sequences without gaps.

    Pieces must have a ``position``, a ``start`` and a ``length`` from 1 to ``capacity``. Only the length
    histogram is collected to the driver, so planning cost is independent of corpus size. For each length,
    pieces are ranked by position (nulls first) and start, planned slots are ranked by sequence, and the
    two are joined on rank. Ranks are computed in slices because a length may be a hot key. Sequences
    approximate the training order, more closely as the number of pieces per length grows.

    Duplicate and tied rows each get their own slot, and empty input returns no rows. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved.
    """
    # Use ``sequence_id`` as a temporary row ID until the real value is known, so tokens are shuffled only once.
    pieces = store(
        pieces.drop("offset").withColumn("sequence_id", F.monotonically_increasing_id())
    )
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    def rank_within_length(df: DataFrame, *order_by: str) -> DataFrame:
        return with_rank(
            df.select("length", *order_by),
            ["length"],
            list(map(F.col, order_by)),
            "rank",
        )

    slots = rank_within_length(
        _expand_plan_to_slots(pieces.sparkSession, plan_packs(histogram, capacity)),
        "slot",
    )
    assignments = rank_within_length(pieces, "position", "start", "sequence_id").join(
        slots, ["length", "rank"]
    )
    joined = pieces.join(
        assignments.select("sequence_id", F.col("slot").alias("offset")), "sequence_id"
    )
    return joined.withColumns(
        {name: F.col("offset")[name] for name in ("sequence_id", "offset")}
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign pieces, longest first, to the shortest packs with enough remaining capacity.

    A pattern is a range of sequences containing the same piece lengths, stored as (tokens used, first
    sequence, count). Each step adds a length to an entire pattern, splitting it if too few pieces remain.
    If no pattern has room, the minimum number of empty packs needed for that length is opened, rather
    than one per piece. Each length therefore adds at most two patterns.
    """
    patterns, placements, n_sequences = [], [], 0
    for length, total in sorted(histogram.items(), reverse=True):
        placed = 0
        while remaining := total - placed:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_sequence, count = heapq.heappop(patterns)
            else:
                used_tokens = 0
                first_sequence = n_sequences
                count = -(-remaining // (capacity // length))
                n_sequences += count
            if count > remaining:
                heapq.heappush(
                    patterns,
                    (used_tokens, first_sequence + remaining, count - remaining),
                )
                count = remaining
            heapq.heappush(patterns, (used_tokens + length, first_sequence, count))
            placements.append(
                Placement(length, placed + 1, count, first_sequence, used_tokens)
            )
            placed += count
    return placements


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _expand_plan_to_slots(spark: SparkSession, plan: Sequence[Placement]) -> DataFrame:
    """Return one row per planned piece with its ``length`` and ``slot`` (sequence ID and offset).

    The plan numbers sequences consecutively within each pattern. Permuting the IDs with a golden-ratio
    stride distributes each pattern evenly across the training run.
    """
    n_sequences = max(
        (placement.first_sequence + placement.pieces for placement in plan), default=1
    )
    stride = next(
        stride
        for stride in itertools.count(int(n_sequences * _INVERSE_GOLDEN_RATIO))
        if math.gcd(stride, n_sequences) == 1
    )
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    n_partitions = (
        spark.sparkContext.defaultParallelism
        + sum(placement.pieces for placement in plan) // _SLOTS_PER_TASK
    )

    last_sequence = F.col("first_sequence") + F.col("pieces") - 1
    permuted_id = (F.col("planned").cast("decimal(19, 0)") * stride % n_sequences).cast(
        "long"
    )
    return (
        spark.createDataFrame(pa.table(list(columns), Placement._fields))
        .withColumn(
            "first",
            F.explode(
                F.sequence("first_sequence", last_sequence, F.lit(_SLOTS_PER_ROW))
            ),
        )
        .repartition(n_partitions)
        .withColumn(
            "planned",
            F.explode(
                F.sequence(
                    "first",
                    F.least(F.col("first") + (_SLOTS_PER_ROW - 1), last_sequence),
                )
            ),
        )
        .select(
            "length", F.struct(permuted_id.alias("sequence_id"), "offset").alias("slot")
        )
    )
