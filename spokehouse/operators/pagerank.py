"""Weighted PageRank that converges to a tolerance instead of running a fixed number of iterations."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.graph_blocks import BLOCK_SIZE, BlockGraph
from spokehouse.operators.joins import lookup
from spokehouse.session import run_concurrently
from spokehouse.storage.scratch import materialize, release


def with_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add each ``(node, locality)`` row's PageRank over ``(src, dst, weight)`` edges as ``rank``. Ranks sum to 1.

    Every node starts with one unit of mass and propagates the ``damping`` fraction of all mass it
    receives. Its rank is its accumulated mass normalized by the total. This is equivalent to PageRank
    with dangling nodes redistributing their rank uniformly, but needs no global sum per iteration.
    Residuals below ``tolerance`` are not propagated, adding at most that relative error to each rank
    per iteration.
    """

    def propagate_in_block(
        incoming: pd.DataFrame, internal_edges: pd.DataFrame
    ) -> pd.DataFrame:
        indices, ids = pd.factorize(
            np.concatenate(
                [internal_edges["src"], internal_edges["dst"], incoming["id"]]
            )
        )
        src, dst, incoming_indices = np.split(
            indices, [len(internal_edges), 2 * len(internal_edges)]
        )
        transition_weight = internal_edges["share"].to_numpy()
        residual = np.bincount(incoming_indices, incoming["amount"], len(ids))
        accumulated = residual
        while residual.max() > tolerance:
            residual = np.bincount(dst, residual[src] * transition_weight, len(ids))
            accumulated = accumulated + residual
        return pd.DataFrame({"id": ids, "amount": accumulated})

    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transition_weight = (damping * F.col("weight") / F.col("outflow")).alias("share")
    graph = BlockGraph.cut(
        nodes,
        lookup(edges, out_weights, ["src"]).select("src", "dst", transition_weight),
        block_size,
    )

    totals = graph.nodes.select("id", F.lit(0.0).alias("amount"))
    residuals = graph.nodes.select("id", F.lit(1.0).alias("amount"))
    while not residuals.isEmpty():
        deltas = materialize(
            graph.in_blocks(residuals, propagate_in_block, "id long, amount double")
        )
        messages = lookup(
            graph.crossing_edges,
            deltas.withColumnRenamed("id", "src"),
            ["src"],
            "inner",
        )
        next_residuals = _sum_amounts_by_id(
            messages.selectExpr("dst as id", "amount * share as amount")
        )
        previous_state = [totals, residuals, deltas]
        next_state = [
            _sum_amounts_by_id(totals.union(deltas)),
            next_residuals.where(F.col("amount") > tolerance),
        ]
        totals, residuals = run_concurrently(
            nodes.sparkSession, materialize, next_state
        )
        release(*previous_state)
        graph = graph.shifted()

    total_mass = totals.agg(F.sum("amount")).scalar()
    return graph.with_values(
        totals.select("id", (F.col("amount") / total_mass).alias("rank"))
    )


def _sum_amounts_by_id(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("id").agg(F.sum("amount").alias("amount"))
