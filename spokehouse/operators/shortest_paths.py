"""Multi-source shortest paths on a weighted graph."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.graph_blocks import BLOCK_SIZE, BlockGraph
from spokehouse.operators.joins import lookup
from spokehouse.storage.scratch import materialize, release

_UNREACHED = np.iinfo(np.int64).max


def with_nearest_source(
    nodes: DataFrame, edges: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add the nearest ``source`` and its shortest-path ``cost`` to each ``(node, locality, is_source)`` row.

    Nodes are strings, and the edges ``(src, dst, weight)`` have positive integer weights. Ties go to
    the smallest source; both columns are null for unreachable nodes. Path length is unbounded:
    iteration continues until no cross-block edge improves a known path.
    """
    graph = BlockGraph.cut(nodes, edges, block_size)
    path = F.struct("cost", "source")
    best_paths = candidates = graph.nodes.where("is_source").selectExpr(
        "id", "0L as cost", "node as source"
    )
    while not candidates.isEmpty():
        relaxed_paths = graph.in_blocks(
            candidates, _relax_block_edges, "id long, cost long, source string"
        )
        stale_dfs = [best_paths, candidates]
        best_paths = materialize(
            _select_min_cost_paths(best_paths.unionByName(relaxed_paths))
        )
        release(*stale_dfs)
        cross_block_paths = lookup(
            graph.crossing_edges,
            best_paths.withColumnRenamed("id", "src"),
            ["src"],
            "inner",
        )
        candidates = materialize(
            _select_min_cost_paths(
                cross_block_paths.selectExpr(
                    "dst as id", "cost + weight as cost", "source"
                )
            )
            .join(best_paths.select("id", path.alias("known")), "id", "left")
            .where(F.col("known").isNull() | (path < F.col("known")))
            .drop("known")
        )
        graph = graph.shifted()
    return graph.with_values(best_paths)


def _select_min_cost_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("id")
        .agg(F.min(F.struct("cost", "source")).alias("path"))
        .select("id", "path.*")
    )


def _relax_block_edges(offers: pd.DataFrame, inner: pd.DataFrame) -> pd.DataFrame:
    """Relax one block's edges from the candidate paths in ``offers``, one frontier of improved nodes at a time.

    Each path's label encodes its cost and source as one integer that sorts by cost, then by source.
    """
    node_indices, ids = pd.factorize(
        np.concatenate([inner["src"], inner["dst"], offers["id"]])
    )
    src, dst, frontier = np.split(node_indices, [len(inner), 2 * len(inner)])
    ranks, sources = pd.factorize(offers["source"], sort=True)
    scaled_weights = inner["weight"].to_numpy() * len(sources)
    by_src = np.argsort(src)
    offsets = np.searchsorted(src[by_src], np.arange(len(ids) + 1))
    labels = np.full(len(ids), _UNREACHED)
    labels[frontier] = offers["cost"].to_numpy() * len(sources) + ranks
    while len(frontier):
        degrees = offsets[frontier + 1] - offsets[frontier]
        out_edges = by_src[
            np.repeat(offsets[frontier + 1] - np.cumsum(degrees), degrees)
            + np.arange(degrees.sum())
        ]
        candidate_labels = labels[src[out_edges]] + scaled_weights[out_edges]
        frontier = np.unique(dst[out_edges][candidate_labels < labels[dst[out_edges]]])
        np.minimum.at(labels, dst[out_edges], candidate_labels)
    reached = labels != _UNREACHED
    costs, ranks = np.divmod(labels[reached], len(sources))
    return pd.DataFrame({"id": ids[reached], "cost": costs, "source": sources[ranks]})
