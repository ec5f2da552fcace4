"""Test top-k vector search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import queries, vector_search
from spokehouse.llm.vector_search import quantize, find_top_k_inner_products
from tests.builders import read_rows
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_tuples


def make_vectors_df(spark, rows: list[tuple], element_type: pa.DataType = pa.int64()):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(element_type)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table)).withColumn(
        "score", F.lit("clash")
    )


@pytest.mark.parametrize(
    ("largest", "k", "skip_same_id"),
    [(2, 7, True), (3 * 10**8, 3, False), (100, 500, True)],
)
def test_search_is_exact_across_blocks_with_ties_and_edge_cases(
    cluster, largest, k, skip_same_id
):
    rng = random.Random(k)
    valid_vectors = {
        n: [rng.randint(-largest, largest) for _ in range(rng.choice([21, 21, 9]))]
        for n in range(-9, 250)
    }
    valid_vectors |= dict.fromkeys(range(250, 350), valid_vectors[0]) | {
        350: [],
        360: [0] * 21,
        370: [1] * 900,
    }
    ignored_rows = [
        (None, valid_vectors[1]),
        (380, None),
        (390, [1, None]),
        (400, [2**31]),
        (370, [0]),
        (10, valid_vectors[10]),
    ]
    vectors_df = make_vectors_df(cluster, [*valid_vectors.items(), *ignored_rows])
    result_df = find_top_k_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, k, skip_same_id, 16, 150
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in valid_vectors.items() if vec_id % 10 == 0
    }
    assert collect_sorted_tuples(result_df) == brute_force.top_inner_products(
        query_vectors, valid_vectors, k, skip_same_id
    )


def test_bounds_prune_most_pairs_when_few_dimensions_dominate(monkeypatch):
    columns = (
        np.random.default_rng(0).normal(size=(64, 2_000))
        * 1000
        * 0.85 ** np.arange(64)[:, None]
    ).round()
    exact_scores = columns[:, :10].T @ columns
    unpruned_counts = []
    einsum = np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, *operands: unpruned_counts.append(operands[0].shape[1])
        or einsum(subscripts, *operands),
    )
    vectors_with_norms = vector_search._compute_residual_norms(columns)
    thresholds = np.sort(exact_scores)[:, -21]
    query_indices, candidate_indices, scores = vector_search._score_and_prune(
        vectors_with_norms.of(slice(10)), vectors_with_norms, thresholds
    )
    assert (
        len(scores) == 200
        and (scores == exact_scores[query_indices, candidate_indices]).all()
    )
    assert len(unpruned_counts) >= 6 and max(unpruned_counts) < exact_scores.size / 10


def test_quantize_rounds_down_and_requires_finite_components(spark):
    rows = [[0.5, -0.001, 0.03], [1.0, math.nan], [-math.inf], [None, 1.0], None]
    quantized_df = make_vectors_df(spark, list(enumerate(rows)), pa.float32()).select(
        "vec_id", quantize(F.col("vector"), 64)
    )
    assert [vector for _, vector in collect_sorted_tuples(quantized_df)] == [
        [32, -1, 1],
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_queries_or_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert [
        find_top_k_inner_products(*dfs, k=3).count()
        for dfs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]


def test_nearest_embeddings_query_matches_brute_force(spark, small_dir):
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]]
        for row in read_rows(small_dir, "embeddings")
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }
    result_df = queries.nearest_embeddings(spark, small_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(result_df) == brute_force.top_inner_products(
        query_vectors, vectors, 20
    )
