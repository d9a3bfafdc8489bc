"""Tests comparing graph algorithms with a reference breadth-first search from every node."""

import re
from collections import defaultdict
from pathlib import Path
from random import Random

from crivo.operators import graphs
from crivo.operators.graphs import component_stars, connected_components, reachability
from crivo.runtime.frames import local_frame
from crivo.runtime.scratch import materialize, get_scratch_root
from crivo.runtime.tuning import BROADCAST_BYTES, session_settings
from tests.helpers import get_executed_plan, collect_tuples

EDGE_SCHEMA = "graph string, source int, target int"


def compute_shortest_distances(edges, start):
    """Return the shortest path length (at least one hop) to every node reachable from ``start``."""
    successors = defaultdict(set)
    for graph, source, target in edges:
        successors[graph, source].add((graph, target))
    distances, frontier, depth = {}, {start}, 0
    while frontier := {
        node for origin in frontier for node in successors[origin]
    } - set(distances):
        depth += 1
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def generate_test_edges(chain_length):
    rng = Random(5)
    return [
        *(("random", rng.randrange(150), rng.randrange(150)) for _ in range(120)),
        *(("chain", n, n + 1) for n in range(chain_length)),
        *(("hub", *pair) for n in range(70) for pair in ((n, 500), (500, 100 + n))),
        *[
            ("ring", 1, 2),
            ("ring", 2, 3),
            ("ring", 3, 1),
            ("ring", 3, 1),
            ("ring", 0, 1),
        ],
    ]


def test_connected_components(spark, either_route):
    edges = generate_test_edges(chain_length=20)
    undirected_edges = [
        (graph, *pair) for graph, a, b in edges if a != b for pair in ((a, b), (b, a))
    ]
    components = {
        edge[:2]: compute_shortest_distances(undirected_edges, edge[:2])
        for edge in undirected_edges
    }
    expected = [
        (*node, min(component)[1], len(component))
        for node, component in components.items()
    ]
    actual_df = connected_components(
        local_frame(spark, edges, EDGE_SCHEMA), within=["graph"]
    )
    assert collect_tuples(
        actual_df, "graph", "node", "component", "component_size"
    ) == sorted(expected, key=repr)


def test_reachability(spark, either_route):
    edges = generate_test_edges(chain_length=10)
    nodes = {(graph, node) for graph, *endpoints in edges for node in endpoints}
    distances = {node: compute_shortest_distances(edges, node) for node in nodes}
    descendants = {
        node: {
            target: hops for target, hops in distances[node].items() if target != node
        }
        for node in nodes
    }
    expected = [
        (
            *node,
            len(reachable),
            sum(node in d for d in descendants.values()),
            max(reachable.values(), default=0),
            node in distances[node],
        )
        for node, reachable in descendants.items()
    ]
    actual_df = reachability(local_frame(spark, edges, EDGE_SCHEMA), within=["graph"])
    assert collect_tuples(
        actual_df, "graph", "node", "reaches", "reached_by", "depth", "in_cycle"
    ) == sorted(expected, key=repr)


def test_empty_graph_returns_no_rows(spark):
    edges_df = local_frame(spark, [], EDGE_SCHEMA)
    assert connected_components(edges_df).count() == reachability(edges_df).count() == 0


def test_iterations_over_long_chain_leave_one_scratch_table(spark):
    scratch_root = Path(get_scratch_root(spark))
    tables_before = set(scratch_root.glob("crivo-*"))
    stars_df, _ = component_stars(
        spark.range(40).selectExpr("id AS source", "id + 1 AS target")
    )
    assert len(set(scratch_root.glob("crivo-*")) - tables_before) == 1
    assert sorted(collect_tuples(stars_df)) == [(node, 0) for node in range(1, 41)]


def test_deep_traversal_respects_cumulative_broadcast_limit(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    chain_df = local_frame(spark, [("chain", n, n + 1) for n in range(6)], EDGE_SCHEMA)
    # The limit allows this graph's 13 adjacency entries to be broadcast once, but not twice.
    with session_settings(spark, {BROADCAST_BYTES.key: 2000}):
        actual = collect_tuples(
            reachability(chain_df, within=["graph"]),
            "node",
            "reaches",
            "reached_by",
            "depth",
        )
    assert actual == [(n, 6 - n, n, 6 - n) for n in range(7)]
    assert (
        sum(bool(re.search(r"BroadcastHashJoin \[[^]]*node#", plan)) for plan in plans)
        == 1
    )
