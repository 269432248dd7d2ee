"""Compare the iterative graph algorithms with pure Python references on chains, cycles, hubs and random graphs."""

import random

import pytest

from docfacts.operators import graph
from tests.support import bag, make_df


@pytest.fixture(params=["small", "at_scale"], autouse=True)
def both_paths(request):
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


def shortest_distances(start_nodes, get_neighbours):
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        for neighbour in get_neighbours(node):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def test_connected_components(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]

    def get_neighbours(node):
        return [neighbour for edge in edges if node in edge for neighbour in edge]

    roots = {
        node: min(shortest_distances([node], get_neighbours))
        for edge in edges
        for node in edge
    }
    components_df = graph.connected_components(
        make_df(spark, "a INT, b INT", edges * 2)
    )
    assert bag(components_df) == bag(
        [(node, root) for node, root in roots.items() if node != root]
    )


def test_breadth_first_search(spark):
    rng = random.Random(1)
    adjacency = {node: rng.sample(range(60), 2) for node in range(50)}
    adjacency |= {node: [node + 1, node, 100] for node in range(100, 112)} | {
        7: None,
        8: [],
    }
    start_nodes = [0, 1, 100]
    distances_df = graph.breadth_first(
        make_df(spark, "node INT", [(node,) for node in start_nodes * 2]),
        make_df(spark, "node INT, targets ARRAY<INT>", adjacency.items()),
    )
    assert bag(distances_df) == bag(
        list(
            shortest_distances(
                start_nodes, lambda node: adjacency.get(node) or []
            ).items()
        )
    )


def test_resolve_chains(spark):
    rng = random.Random(2)
    pointers = {node: node + 1 for node in range(70)} | {
        100: 100,
        101: 102,
        102: 101,
        103: 101,
    }
    pointers |= {node: rng.randrange(200, 310) for node in range(200, 300)}
    pointers |= dict.fromkeys(range(400, 500), 60)

    def resolve_chain(node):
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    resolved_df = graph.resolve_chains(
        make_df(spark, "node INT, target INT", pointers.items())
    )
    assert bag(resolved_df) == bag([(node, *resolve_chain(node)) for node in pointers])
