"""Compare graph algorithms against brute force on topologies that are rare in the feeds."""

import random
from collections import defaultdict
from unittest import mock

import pytest

from feedtally.operators import graphs
from tests import brute_force
from tests.support import assert_same_rows, rows


def generate_random_edges(num_nodes, max_edges):
    rng = random.Random(num_nodes)
    return sorted(
        {(rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(max_edges)}
    )


def path(length, start=1000):
    return [(node, node + 1) for node in range(start, start + length)]


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return dict(adjacency)


@pytest.fixture
def iterations():
    with mock.patch.object(
        graphs, "materialize_measuring", wraps=graphs.materialize_measuring
    ) as spy:
        yield spy


def test_connected_components_on_path_star_and_random_graphs(spark, iterations):
    edges = (
        path(600)
        + [(-1, node) for node in range(-300, -1)]
        + generate_random_edges(300, 170)
    )
    components = defaultdict(set)
    for node, component in rows(
        graphs.connected_components(spark.createDataFrame(edges, "src int, dst int"))
    ):
        components[component].add(node)
    adjacency = build_adjacency_list(edges + [edge[::-1] for edge in edges])
    assert sum(map(len, components.values())) == len(adjacency)
    assert all(
        nodes == set(brute_force.compute_hop_counts(root, adjacency))
        for root, nodes in components.items()
    )
    assert iterations.call_count < 20


def test_shortest_paths_to_terminals_on_long_chains_cycles_and_branches(
    spark, iterations
):
    cycle = [*path(6, start=5000), (5006, 5000)]
    edges = path(600) + cycle + generate_random_edges(40, 70)
    adjacency = build_adjacency_list(edges)
    edge_rows = [(source, target, target not in adjacency) for source, target in edges]
    expected = [
        (source, terminal, hops)
        for source in adjacency
        for terminal, hops in brute_force.compute_hop_counts(source, adjacency).items()
        if terminal not in adjacency
    ]
    paths_df = graphs.shortest_paths_to_terminals(
        spark.createDataFrame(edge_rows, "src int, dst int, is_end boolean")
    )
    assert_same_rows(paths_df, expected)
    assert iterations.call_count < 15


@pytest.mark.parametrize(
    "edges",
    [path(3), path(30) + generate_random_edges(30, 60)],
    ids=["short", "cyclic"],
)
def test_page_rank_matches_twenty_reference_iterations(spark, edges):
    scores_df = graphs.page_rank(spark.createDataFrame(edges, "src int, dst int")).drop(
        "in_degree"
    )
    assert_same_rows(scores_df, brute_force.page_rank(edges).items())
