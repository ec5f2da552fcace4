"""Exact top-k inner product search, using branch-and-bound over vectors stored in a columnar layout.

See de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on vertically decomposed data", SIGMOD 2002.
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import concat_ranges
from spokehouse.llm.corpus import store
from spokehouse.operators.evaluation import add_pushdown_barrier
from spokehouse.operators.ranking import first_per_group, top_per_group

_DIMENSIONS_PER_STEP = 8
_QUERY_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 2048
# While more than this fraction of pairs is unpruned, a dense matrix product is cheaper than gathering them.
_COMPACTION_THRESHOLD = 1 / 16
# Squared-norm limits below which scores are exact in float64 and int64, respectively.
_FLOAT_MASS, _INTEGER_MASS = 2.0**52, 2.0**62


class _VectorBlock(NamedTuple):
    """A block of vectors sorted by id. Row ``d`` of ``columns`` holds dimension ``d`` of every vector."""

    ids: np.ndarray
    columns: np.ndarray


def quantize(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` element-wise. Return null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_same_id: bool = True,
    queries_per_block: int = 2048,
    candidates_per_block: int = 32768,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id, rank, vec_id, score``. Ties go to the smaller id.

    Both tables need a ``vec_id`` and an integer ``vector``; other columns are ignored. Each is hash-partitioned
    into blocks by id, and tasks search pairs of query and candidate blocks. Nothing is broadcast, and each
    block pair emits at most ``k`` rows per query, regardless of how many vectors are identical.

    Rows are excluded if the id, the vector or any component is null, or if the norm is large enough
    (2**31) that a score could overflow 64 bits. Duplicate ids are deduplicated by keeping the greatest vector.
    Vectors with fewer dimensions are zero-padded. A query with fewer than ``k`` candidates
    returns all of them, and empty input produces empty output.
    """
    query_blocks, num_query_blocks = _pack_vector_blocks(
        queries, queries_per_block, "query"
    )
    candidate_blocks, num_candidate_blocks = _pack_vector_blocks(
        candidates, candidates_per_block, "candidate"
    )
    spark = queries.sparkSession
    join_keys = ["query_block", "candidate_block"]
    # Block pairs are small but compute-heavy, so Spark must not coalesce their partitions by size.
    num_partitions = min(
        4 * num_query_blocks * num_candidate_blocks,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def replicate_blocks(
        blocks: DataFrame, other_block_col: str, count: int
    ) -> DataFrame:
        block_ids = F.sequence(F.lit(0).cast("long"), F.lit(count - 1))
        return blocks.withColumn(other_block_col, F.explode(block_ids)).repartition(
            num_partitions, *join_keys
        )

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocks in zip(batch["query_vectors"], batch["candidate_vectors"]):
                yield from _search_top_k(
                    *(
                        _VectorBlock(**np.load(io.BytesIO(block.as_py())))
                        for block in blocks
                    ),
                    k,
                    skip_same_id,
                )

    block_pairs = replicate_blocks(
        query_blocks, "candidate_block", num_candidate_blocks
    ).join(
        replicate_blocks(candidate_blocks, "query_block", num_query_blocks), join_keys
    )
    local_top_k = block_pairs.mapInArrow(
        search_block_pairs, "query_id long, vec_id long, score long"
    )
    global_top_k = top_per_group(
        local_top_k, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return global_top_k.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _pack_vector_blocks(
    vectors: DataFrame, block_size: int, prefix: str
) -> tuple[DataFrame, int]:
    """Pack vectors into a materialized table with one row per block. Return the table and the block count."""
    num_blocks = max(1, math.ceil(vectors.count() / block_size))
    vectors = add_pushdown_barrier(
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        ),
        "vector",
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull() & (squared_norm < _INTEGER_MASS)
    )

    def pack_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        lists = rows["vector"].combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        values = lists.flatten().to_numpy()
        columns = np.zeros(
            (lengths.max(), len(lengths)),
            np.min_scalar_type(-1 - np.abs(values).max(initial=0)),
        )
        columns[
            concat_ranges(0, lengths), np.repeat(np.arange(len(lengths)), lengths)
        ] = values
        np.savez(buffer := io.BytesIO(), ids=rows["vec_id"].to_numpy(), columns=columns)
        return pa.table(
            {
                f"{prefix}_block": [key[0].as_py()],
                f"{prefix}_vectors": [buffer.getvalue()],
            }
        )

    deduplicated = first_per_group(valid_vectors, ["vec_id"], [F.desc("vector")])
    blocks = deduplicated.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    ).groupBy("block")
    return (
        store(
            blocks.applyInArrow(
                pack_block, f"{prefix}_block long, {prefix}_vectors binary"
            )
        ),
        num_blocks,
    )


def _search_top_k(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, skip_same_id: bool
) -> Iterator[pa.RecordBatch]:
    """Scan candidates in growing batches, using each query's current k-th best score as its pruning threshold."""
    num_dims = min(len(queries.columns), len(candidates.columns))
    squares = [
        np.square(block.columns[:num_dims], dtype=np.float64)
        for block in (queries, candidates)
    ]
    score_dtype = (
        np.float64
        if max(square.sum(0).max() for square in squares) < _FLOAT_MASS
        else np.int64
    )
    # Process the highest-magnitude dimensions first so that the upper bounds tighten fastest.
    dim_order = np.argsort(-squares[0].sum(1) * squares[1].sum(1))
    query_steps, candidate_steps = (
        _compute_residual_norms(block.columns[dim_order].astype(score_dtype))
        for block in (queries, candidates)
    )

    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        query_slice = slice(start, start + _QUERY_BATCH_SIZE)
        query_ids = queries.ids[query_slice]
        query_batch = query_steps.of(query_slice)
        thresholds = np.full(len(query_ids), -1.5 * _INTEGER_MASS).astype(score_dtype)
        top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_dtype))
        offset = 0
        while offset < len(candidates.ids):
            candidate_slice = slice(
                offset, offset + min(max(offset, k + 1), _CANDIDATE_BATCH_SIZE)
            )
            query_idx, candidate_idx, scores = _score_and_prune(
                query_batch, candidate_steps.of(candidate_slice), thresholds
            )
            query_idx, candidate_idx, scores = map(
                np.concatenate, zip(top_k, (query_idx, offset + candidate_idx, scores))
            )
            order = np.lexsort((candidate_idx, -scores, query_idx))
            if skip_same_id:
                order = order[
                    query_ids[query_idx[order]] != candidates.ids[candidate_idx[order]]
                ]
            rank = concat_ranges(1, np.bincount(query_idx[order]))
            thresholds[query_idx[order[rank == k]]] = scores[order[rank == k]]
            top_k = tuple(
                column[order[rank <= k]]
                for column in (query_idx, candidate_idx, scores)
            )
            offset = candidate_slice.stop
        query_idx, candidate_idx, scores = top_k
        columns = [
            query_ids[query_idx],
            candidates.ids[candidate_idx],
            scores.astype(np.int64),
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


class _Steps(NamedTuple):
    """Vector dimensions grouped into steps, with each vector's residual norm over the dimensions after each step."""

    columns: np.ndarray
    remaining: np.ndarray

    def of(self, vector_slice: slice) -> "_Steps":
        return _Steps(self.columns[:, :, vector_slice], self.remaining[:, vector_slice])


def _compute_residual_norms(columns: np.ndarray) -> _Steps:
    num_steps = max(1, math.ceil(len(columns) / _DIMENSIONS_PER_STEP))
    columns = np.pad(
        columns, ((0, num_steps * _DIMENSIONS_PER_STEP - len(columns)), (0, 0))
    )
    columns = columns.reshape(num_steps, _DIMENSIONS_PER_STEP, -1)
    squared_norms = np.square(columns, dtype=np.float64).sum(1)
    squared_residual_norms = np.zeros_like(squared_norms)
    squared_residual_norms[:-1] = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
    # Inflate the norms slightly so that rounding errors cannot make a bound too tight.
    return _Steps(columns, np.sqrt(squared_residual_norms) * (1 + 1e-9))


def _score_and_prune(
    query_steps: _Steps, candidate_steps: _Steps, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair that exceeds its query's threshold.

    After each step, the remaining dimensions can add at most the product of the two residual norms.
    Pairs that can no longer exceed the threshold are pruned, and the rest are compacted.
    """
    steps = zip(*query_steps, *candidate_steps)
    score_dtype = thresholds.dtype
    scores = np.zeros(
        (query_steps.columns.shape[2], candidate_steps.columns.shape[2]), score_dtype
    )
    for queries, query_residuals, candidates, candidate_residuals in steps:
        scores += queries.T @ candidates
        upper_bounds = np.outer(query_residuals, candidate_residuals).astype(
            score_dtype, copy=False
        )
        upper_bounds += scores
        is_active = upper_bounds > thresholds[:, None]
        if np.count_nonzero(is_active) <= _COMPACTION_THRESHOLD * is_active.size:
            break
    query_idx, candidate_idx = np.divmod(np.flatnonzero(is_active), is_active.shape[1])
    scores = scores[query_idx, candidate_idx]
    for queries, query_residuals, candidates, candidate_residuals in steps:
        scores += np.einsum(
            "dp,dp->p", queries[:, query_idx], candidates[:, candidate_idx]
        )
        is_active = (
            scores
            + (query_residuals[query_idx] * candidate_residuals[candidate_idx]).astype(
                score_dtype
            )
            > thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx, scores
