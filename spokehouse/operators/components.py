"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import remap_values
from spokehouse.storage.scratch import materialize, release


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying each node's connected component, treating edges as undirected.

    Nodes have a string or integer ``node``; edges have ``src`` and ``dst``. Each iteration maps every
    node to the node with the smallest hash among itself and its neighbours, then remaps the edges.
    The graph shrinks by a constant factor each time, so even a long path takes only a logarithmic
    number of iterations, and adjacency lists are never collected.
    """
    batch_size = max(
        1,
        int(
            edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        ),
    )
    mappings = []
    star_edges = _contract_to_stars(_deduplicate_edges(edges), seed=0)
    while edge_count := star_edges.count():
        mappings.append(
            materialize(
                star_edges.groupBy("src").agg(
                    F.min_by("dst", "dst_hash").alias("target")
                )
            )
        )
        edges = _deduplicate_edges(
            remap_values(
                remap_values(star_edges, "src", mappings[-1]), "dst", mappings[-1]
            )
        )
        # Edges are contracted per Arrow batch, so partitions smaller than a batch would only add iterations.
        previous_edges = star_edges
        star_edges = _contract_to_stars(
            edges.coalesce(math.ceil(edge_count / batch_size)), seed=len(mappings)
        )
        release(previous_edges)

    # Compose the mappings in reverse order, since later ones are smaller.
    while len(mappings) > 1:
        later_mapping = mappings.pop()
        mappings[-1] = remap_values(mappings[-1], "target", later_mapping)
    nodes = nodes.withColumn("component", F.col("node"))
    return remap_values(nodes, "component", mappings[0]) if mappings else nodes


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").where("src != dst").distinct()


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Rewrite each batch of edges so that every node points to the lowest-hash node reachable within the batch.

    This preserves connectivity and saves the iterations needed to traverse those edges one hop at a time.
    """

    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = np.concatenate([batch["src"], batch["dst"]])
            hashes = np.concatenate([batch["src_hash"], batch["dst_hash"]])
            nodes_by_hash = pd.Series(endpoints, hashes).drop_duplicates().sort_index()
            src, dst = np.split(pd.Index(nodes_by_hash).get_indexer(endpoints), 2)
            roots = nodes_by_hash.iloc[
                _find_component_roots(src, dst, len(nodes_by_hash))
            ]
            yield pd.DataFrame(
                {
                    "src": nodes_by_hash.to_numpy(),
                    "dst": roots.to_numpy(),
                    "dst_hash": roots.index,
                }
            )

    sorted_edges = edges.sortWithinPartitions("src")
    hashed = sorted_edges.withColumns(
        {
            f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    return materialize(
        hashed.mapInPandas(contract_batches, hashed.drop("src_hash").schema)
    )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
