"""Louvain community detection (Blondel et al., 2008), implemented with joins and aggregations."""

import itertools
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.components import with_components
from spokehouse.operators.joins import lookup, remap_values, with_group_aggregates
from spokehouse.storage.scratch import materialize, release

# Minimum gain for a move, in edge weight, so that rounding can neither create nor mask a change in the total.
_MIN_MODULARITY_GAIN = 0.001


class _CommunityAssignment(NamedTuple):
    """Materialized ``nodes`` with their current ``community`` and best candidate community (``wish``).

    ``merit`` is the modularity up to a constant. ``promise`` is the total gain of the candidate moves,
    each evaluated independently.
    """

    nodes: DataFrame
    merit: Decimal
    promise: Decimal


def with_communities(
    nodes: DataFrame, edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.01
) -> DataFrame:
    """Assign each ``node`` a ``community`` by optimizing modularity over integer-weighted ``(src, dst, weight)`` edges.

    Edges are treated as undirected, and a higher ``resolution`` produces smaller communities. Modularity
    is computed per connected component. If it were computed globally, communities would grow with the
    number of unrelated components until each covered an entire component.

    At each level, nodes evaluate all their edges and move to the community with the highest gain, until
    the remaining gain is below ``tolerance`` times the total weight. Communities are then aggregated into
    the nodes of the next level. Once no merge improves modularity, a refinement pass over the original
    nodes corrects early misassignments. Moves are selected by hash and all sums are exact, so the result
    does not depend on partitioning.
    """
    symmetric_edges = _sum_edge_weights(
        edges.select("src", "dst", "weight").union(edges.select("dst", "src", "weight"))
    )
    strengths = symmetric_edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    components = materialize(with_components(strengths, edges))
    base_nodes = materialize(
        with_group_aggregates(
            components, ["component"], (resolution / F.sum("strength")).alias("pull")
        )
    )
    gain_threshold = tolerance * (base_nodes.agg(F.sum("strength")).first()[0] or 0)

    base_edges = symmetric_edges.where("src != dst")
    seeds = itertools.count()
    memberships = base_nodes.withColumn("community", F.col("node"))
    level_nodes, level_edges = memberships, base_edges
    while (initial_assignment := _evaluate_moves(level_nodes, level_edges)).promise:
        optimized = _optimize_modularity(
            initial_assignment, level_edges, gain_threshold, seeds
        )
        mapping = optimized.select("node", "community")
        memberships = remap_values(memberships, "community", mapping)
        previous_edges = level_edges
        level_edges = _sum_edge_weights(
            remap_values(
                remap_values(level_edges, "src", mapping), "dst", mapping
            ).where("src != dst")
        )
        merged = optimized.groupBy("community", "pull").agg(
            F.sum("strength").alias("strength")
        )
        level_nodes = materialize(merged.withColumn("node", F.col("community")))
        release(previous_edges)
    if (
        merged_assignment := _evaluate_moves(materialize(memberships), base_edges)
    ).promise:
        memberships = _optimize_modularity(
            merged_assignment, base_edges, gain_threshold, seeds
        )
    return remap_values(
        nodes.withColumn("community", F.col("node")),
        "community",
        memberships.select("node", "community"),
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _optimize_modularity(
    best: _CommunityAssignment,
    edges: DataFrame,
    gain_threshold: float,
    seeds: Iterator[int],
) -> DataFrame:
    """Move nodes until modularity has improved and the remaining gain is at most ``gain_threshold``.

    Neighbours that move simultaneously could swap communities, so each iteration orders the communities
    randomly and only allows moves to a lower one. If moves still conflict, e.g. when two high-strength
    nodes join the same low-strength node, retry with only moves to higher-strength communities, and then
    with progressively smaller samples of nodes.
    """
    retries = 0
    while True:
        seed = F.lit(next(seeds))
        has_lower_hash = F.xxhash64(seed, "wish") < F.xxhash64(seed, "community")
        should_move = (
            F.col("is_lighter")
            if retries == 1
            else has_lower_hash & (F.xxhash64("node", seed) % 2**retries == 0)
        )
        community = F.when(should_move, F.col("wish")).otherwise(F.col("community"))
        candidate = _evaluate_moves(
            best.nodes.withColumn("community", community), edges
        )
        if candidate.merit > best.merit:
            release(best.nodes)
            best, retries = candidate, 0
            if best.promise <= gain_threshold:
                return best.nodes
        else:
            release(candidate.nodes)
            retries = retries + 1 if candidate.merit < best.merit or not retries else 0


def _evaluate_moves(nodes: DataFrame, edges: DataFrame) -> _CommunityAssignment:
    """Find the community with the highest modularity gain for each node.

    The gain is the node's edge weight to the community minus the weight expected under the null model:
    its ``pull`` (resolution / component strength) times the node strength times the community strength.
    """
    nodes = nodes.select("node", "strength", "pull", "community")
    candidate = F.col("community").alias("option")
    strength = F.col("strength")
    neighbours = lookup(
        edges, nodes.select(F.col("node").alias("dst"), candidate), ["dst"], "inner"
    )
    # Add a zero-weight edge so that each node's current community is always a candidate.
    candidates = neighbours.select("src", "option", "weight").union(
        nodes.select("node", candidate, F.lit(0))
    )
    candidates = candidates.groupBy(F.col("src").alias("node"), "option").agg(
        F.sum("weight").alias("weight")
    )
    community_strengths = nodes.groupBy(candidate).agg(F.sum(strength).alias("total"))
    candidates = lookup(
        lookup(candidates, community_strengths, ["option"], "inner"),
        nodes,
        ["node"],
        "inner",
    )

    is_current = F.col("option") == F.col("community")
    gain = F.col("weight") - F.col("pull") * strength * (
        F.col("total") - F.when(is_current, strength).otherwise(0)
    )
    gain = (gain + F.when(is_current, _MIN_MODULARITY_GAIN).otherwise(0)).cast(
        "decimal(26, 6)"
    )
    best = F.max(F.struct(gain.alias("gain"), is_current, "option", "total"))
    scored = materialize(
        candidates.groupBy(*nodes.columns).agg(
            best["option"].alias("wish"),
            (strength < best["total"]).alias("is_lighter"),
            best["gain"].alias("best"),
            F.max(F.when(is_current, gain)).alias("now"),
        )
    )
    return _CommunityAssignment(
        scored, *scored.agg(F.sum("now"), F.sum(F.col("best") - F.col("now"))).first()
    )
