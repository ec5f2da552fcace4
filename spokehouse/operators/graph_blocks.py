"""Graph partitioning into bounded-size blocks, for algorithms that would otherwise shuffle once per hop.

Nearby nodes are assigned to the same block. A task can traverse any number of hops within its block,
and Spark joins propagate the results along cross-block edges. See Tian et al.,
"From 'think like a vertex' to 'think like a graph'", VLDB 2013.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.components import with_components
from spokehouse.operators.joins import lookup, with_group_aggregates
from spokehouse.operators.ranking import with_running_total
from spokehouse.storage.scratch import materialize, release

BLOCK_SIZE = 250_000


@dataclass(frozen=True)
class BlockGraph:
    """A partitioned graph: ``nodes`` with an added integer ``id``, and directed ``edges`` from ``src`` to ``dst`` id.

    Both have a ``blocks`` array with their block in each of two layouts. An entry is null for a cross-block edge.
    """

    nodes: DataFrame
    edges: DataFrame
    block_count: int
    layout: int = 0

    @classmethod
    def cut(
        cls, nodes: DataFrame, edges: DataFrame, block_size: int = BLOCK_SIZE
    ) -> BlockGraph:
        """Partition ``(node, locality)`` nodes and distinct ``(src, dst)`` edges. ``edges`` is read several times.

        Connected components are kept intact and distributed over enough blocks to use all cores. A component
        is split only if it has more than ``block_size`` nodes and edges. Splits follow ``locality`` order,
        which only affects the number of cross-block edges. A block holds at most ``2 * block_size`` nodes
        and ``4 * block_size`` internal edges, even if one node is connected to all others.
        """
        degrees = edges.groupBy(F.col("src").alias("node")).agg(
            F.count("*").alias("_degree")
        )
        nodes_with_degree = materialize(
            with_components(nodes, edges).join(degrees, "node", "left")
        )
        node_size = F.coalesce("_degree", F.lit(0)) + 1
        order_by = list(map(F.col, ("component", "locality", "node")))
        indexed = materialize(
            with_running_total(nodes_with_degree, [], order_by, node_size, "id")
        )
        total_size = indexed.agg(F.max("id")).first()[0] or 1
        stride = min(
            block_size,
            math.ceil(total_size / nodes.sparkSession.sparkContext.defaultParallelism),
        )

        def block_id(shift: int) -> Column:
            """Return the index of the ``stride``-wide id range in which the node's component chunk starts."""
            offset = F.when(F.col("_size") > block_size, shift).otherwise(0)
            chunk = F.floor((F.col("id") - 1 - F.col("_first") + offset) / block_size)
            return F.floor(
                (F.col("_first") + F.greatest(chunk * block_size - offset, F.lit(0)))
                / stride
            )

        component_aggs = F.min(F.col("id") - node_size).alias("_first"), F.sum(
            node_size
        ).alias("_size")
        blocks = F.array(block_id(0), block_id(block_size // 2)).alias("blocks")
        assigned_nodes = materialize(
            with_group_aggregates(indexed, ["component"], *component_aggs).select(
                *nodes.columns, "id", blocks
            )
        )
        release(nodes_with_degree, indexed)
        for endpoint in ("src", "dst"):
            ids = assigned_nodes.select(
                F.col("node").alias(endpoint),
                "id",
                F.col("blocks").alias(f"_{endpoint}_blocks"),
            )
            edges = (
                lookup(edges, ids, [endpoint], "inner")
                .withColumn(endpoint, F.col("id"))
                .drop("id")
            )
        edge_blocks = F.zip_with(
            "_src_blocks", "_dst_blocks", lambda src, dst: F.when(src == dst, src)
        )
        edges = materialize(
            edges.withColumn("blocks", edge_blocks).drop("_src_blocks", "_dst_blocks")
        )
        return cls(assigned_nodes, edges, math.ceil(total_size / stride))

    def shifted(self) -> BlockGraph:
        """Return the graph in its other layout, offset by half a block to co-locate nodes split by a boundary."""
        return replace(self, layout=1 - self.layout)

    @property
    def crossing_edges(self) -> DataFrame:
        """The edges whose endpoints are in different blocks."""
        return self._placed(self.edges).where("block is null").drop("block")

    def in_blocks(
        self,
        values: DataFrame,
        func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(values, internal_edges)`` to each block with rows in ``values``, which is keyed by ``id``."""
        values = values.join(self._placed(self.nodes).select("id", "block"), "id")
        internal_edges = self._placed(self.edges).join(
            values.select("block").distinct(), "block", "left_semi"
        )
        # Blocks are small but compute-heavy, so set the partition count to stop AQE from coalescing them.
        values, internal_edges = (
            df.repartition(self.block_count, "block").groupBy("block")
            for df in (values, internal_edges)
        )
        return values.cogroup(internal_edges).applyInPandas(func, schema)

    def with_values(self, values: DataFrame) -> DataFrame:
        """Left join ``values`` to the nodes on ``id`` and drop the internal columns."""
        return self.nodes.join(values, "id", "left").drop("id", "blocks")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("block", F.col("blocks")[self.layout]).drop("blocks")
