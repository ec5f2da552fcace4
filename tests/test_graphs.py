"""Tests for the graph operators, using small blocks to force cross-block edges, and the network queries built on them."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spokehouse.network import queries
from spokehouse.operators.communities import with_communities
from spokehouse.operators.components import with_components
from spokehouse.operators.graph_blocks import BlockGraph
from spokehouse.operators.pagerank import with_pagerank
from spokehouse.operators.shortest_paths import with_nearest_source
from tests import brute_force
from tests.builders import make_df
from tests.support import get_spec_rows, collect_sorted_tuples

NODES = [f"n{number:03}" for number in range(120)]


def build_graph(spark, weights: dict[tuple[str, str], int]):
    nodes_df = make_df(
        spark,
        [(node, index) for index, node in enumerate(NODES)],
        "node string, locality bigint",
    )
    edges = [(*edge, weight) for edge, weight in weights.items()]
    return nodes_df, make_df(spark, edges, "src string, dst string, weight bigint")


def groups(df, label_col: str) -> set[frozenset]:
    return {
        frozenset(members)
        for _, members in df.groupBy(label_col).agg(F.collect_list("node")).collect()
    }


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_connected_components_of_chain_star_and_isolated_nodes(
    spark, configure, batch_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    chain = random.Random(1).sample(NODES[:80], 80)
    star = NODES[80:115]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        (NODES[115], NODES[115]),
    ]
    result_df = with_components(*build_graph(spark, dict.fromkeys(edges, 1)))
    assert groups(result_df, "component") == {
        frozenset(chain),
        frozenset(star),
        *(frozenset([n]) for n in NODES[115:]),
    }


def test_block_size_is_bounded_with_high_degree_node(spark):
    hub = NODES[60]
    weights = {edge: 1 for node in NODES for edge in ((hub, node), (node, hub))}
    graph = BlockGraph.cut(*build_graph(spark, weights), block_size=20)
    assert graph.edges.count() == len(weights)

    def count_nodes_and_edges(nodes, inner_edges):
        return nodes.head(1).assign(nodes=len(nodes), edges=len(inner_edges))[
            ["nodes", "edges"]
        ]

    node_counts, edge_counts = zip(
        *collect_sorted_tuples(
            graph.in_blocks(
                graph.nodes, count_nodes_and_edges, "nodes long, edges long"
            )
        )
    )
    assert (
        sum(node_counts) == len(NODES)
        and max(node_counts) <= 20
        and max(edge_counts) <= 40
    )


def test_small_components_are_not_split_and_run_in_parallel(spark):
    ring_weights = {
        (node, NODES[(index + 12) % len(NODES)]): 1 for index, node in enumerate(NODES)
    }
    graph = BlockGraph.cut(*build_graph(spark, ring_weights))
    assert graph.crossing_edges.isEmpty() and graph.shifted().crossing_edges.isEmpty()
    result_df = graph.in_blocks(graph.nodes, lambda nodes, _: nodes[["id"]], "id long")
    assert (
        len(set(collect_sorted_tuples(result_df.select(F.spark_partition_id())))) > 1
        or spark.sparkContext.defaultParallelism == 1
    )


def test_pagerank_across_blocks_with_loops_and_dangling_nodes(spark):
    rng = random.Random(2)
    weights = {
        (node, rng.choice(half)): rng.randint(500, 900)
        for half in (NODES[:60], NODES[60:])
        for node in half[3:]
        for _ in range(3)
    }
    weights |= {(NODES[10], NODES[100]): 1, (NODES[100], NODES[10]): 2}
    first_block_size = 60 + sum(src < NODES[60] for src, _ in weights)
    ranked_df = with_pagerank(*build_graph(spark, weights), block_size=first_block_size)
    assert dict(collect_sorted_tuples(ranked_df, "node", "rank")) == pytest.approx(
        brute_force.pagerank(NODES, weights), rel=1e-9
    )


def test_multi_hop_shortest_paths_cross_blocks_in_both_directions(spark):
    weights = {
        edge: 1
        for pair in zip(NODES[:110], NODES[1:111])
        for edge in (pair, pair[::-1])
    }
    weights |= {(NODES[0], NODES[50]): 500, (NODES[115], NODES[0]): 1}
    sources = [NODES[0], NODES[110]]
    nodes_df, edges_df = build_graph(spark, weights)
    result_df = with_nearest_source(
        nodes_df.withColumn("is_source", F.col("node").isin(sources)),
        edges_df,
        block_size=70,
    )
    expected = brute_force.shortest_paths(sources, weights)
    assert expected[NODES[55]] == (55, NODES[0])
    assert collect_sorted_tuples(result_df, "node", "cost", "source") == [
        (node, *expected.get(node, (None, None))) for node in NODES
    ]


def test_detects_planted_communities(spark):
    communities = [NODES[start : start + 17] for start in range(0, 119, 17)]
    weights = {
        (src, dst): 3
        for members in communities
        for src in members
        for dst in members
        if src < dst
    }
    weights |= {
        (left[0], right[1]): 1 for left, right in zip(communities, communities[1:])
    }
    result_df = with_communities(*build_graph(spark, weights))
    assert groups(result_df, "community") == {
        *map(frozenset, communities),
        frozenset(NODES[119:]),
    }


@pytest.fixture(scope="module")
def trips(odd_dir) -> list[tuple[str, str, int | None]]:
    rows = get_spec_rows("fct_trips", odd_dir)
    return [
        (
            row["start_station_key"],
            row["end_station_key"],
            row["valid_duration_seconds"],
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def routes(trips) -> Counter:
    return Counter((src, dst) for src, dst, _ in trips if "unknown" not in (src, dst))


def test_flow_rank_matches_reference_pagerank(spark, odd_dir, routes):
    departures, arrivals = (Counter(endpoints) for endpoints in zip(*routes.elements()))
    ranks = brute_force.pagerank(sorted(departures | arrivals), routes)
    expected = [
        (key, departures[key], arrivals[key], pytest.approx(rank, rel=1e-9))
        for key, rank in ranks.items()
    ]
    assert collect_sorted_tuples(queries.station_flow_rank(spark, odd_dir)) == expected


def test_catchments_match_reference_shortest_paths(spark, odd_dir, trips):
    stations = sorted(
        {key for src, dst, _ in trips for key in (src, dst)} - {"unknown"}
    )
    departures = Counter(src for src, _, _ in trips)
    hubs = sorted(stations, key=lambda key: -departures[key])[
        : math.ceil(len(stations) / 50)
    ]
    durations = defaultdict(list)
    for src, dst, seconds in trips:
        if seconds and "unknown" not in (src, dst):
            durations[src, dst].append(seconds)
    weights = {
        route: statistics.median_low(seconds)
        for route, seconds in durations.items()
        if len(seconds) >= 3
    }
    expected = brute_force.shortest_paths(hubs, weights)
    actual = collect_sorted_tuples(
        queries.station_catchments(spark, odd_dir),
        "station_key",
        "ride_seconds",
        "hub_key",
    )
    assert actual == [(key, *expected.get(key, (None, None))) for key in stations]


def test_zones_contain_most_trips_and_are_independent_of_partitioning(
    spark, odd_dir, trips, routes, configure
):
    rows = queries.station_communities(spark, odd_dir).collect()
    zones = {row.station_key: row.zone_id for row in rows}
    assert sorted(row.station_key for row in rows) == sorted(
        {key for trip in trips for key in trip[:2]} - {"unknown"}
    )
    intra_zone_counts = Counter(
        src for src, dst in routes.elements() if zones[src] == zones[dst]
    )
    for row in rows:
        members = [key for key, zone in zones.items() if zone == row.zone_id]
        assert (row.zone_id, row.zone_size) == (min(members), len(members))
        assert row.trips_within_zone == intra_zone_counts[row.station_key]
    assert intra_zone_counts.total() > 0.5 * routes.total()
    assert brute_force.modularity(zones, routes) > 0.3
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_sorted_tuples(queries.station_communities(spark, odd_dir)) == sorted(
        rows
    )
