"""Test hierarchy traversal and connected components against plain Python implementations."""

import random
from collections import Counter

import pytest

from tallyfold.operators.components import connected_components
from tallyfold.operators.forest import resolve_ancestors
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def parents():
    """Build a child-to-parent mapping that covers the hierarchy edge cases.

    Includes a 130-node chain, a chain with a missing parent, cycles of length 1, 16 and 37
    with long descendant chains, and many randomly attached nodes.
    """
    rng = random.Random(3)
    ids = iter(rng.sample(range(10_000), 600))
    parent_by_node = {}

    def add_chain(parent, length):
        nodes = [next(ids) for _ in range(length)]
        parent_by_node.update(zip(nodes, [parent, *nodes]))
        return nodes

    add_chain(None, 130)
    add_chain(None, 1)
    add_chain(-1, 20)
    for length in (1, 16, 37):
        cycle = add_chain(None, length)
        parent_by_node[cycle[0]] = cycle[-1]
        add_chain(cycle[0], 45)
    for node in ids:
        parent_by_node[node] = rng.choice(list(parent_by_node))
    return parent_by_node


@pytest.fixture(scope="module")
def forest(spark, parents):
    return resolve_ancestors(
        make_df(spark, "id bigint, parent_id bigint", parents.items())
    )


def traverse_ancestors(parents, node):
    """Return the path upwards from ``node`` and the null, missing or repeated id that ends it."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


def get_paths_to_root(parents):
    return [
        path
        for path, end_id in (traverse_ancestors(parents, node) for node in parents)
        if end_id is None
    ]


def unreachable(parents):
    for node in parents:
        path, end_id = traverse_ancestors(parents, node)
        if end_id in path:
            cycle = path[path.index(end_id) :]
            yield node, "on_loop" if node in cycle else "under_loop", min(cycle)
        elif end_id is not None:
            yield node, "missing_parent", end_id


def test_levels_take_logarithmically_many_passes(forest, parents):
    assert to_multiset(forest.levels()) == to_multiset(
        (path[0], len(path) - 1) for path in get_paths_to_root(parents)
    )
    assert len(forest.passes) <= 9


def test_ancestors(forest, parents):
    expected = [
        (path[0], node, distance)
        for path in get_paths_to_root(parents)
        for distance, node in enumerate(path)
    ]
    assert to_multiset(
        forest.ancestors().select("id", "ancestor", "distance")
    ) == to_multiset(expected)


def test_subtree_sums(spark, forest, parents):
    expected = Counter()
    for path in get_paths_to_root(parents):
        expected.update(dict.fromkeys(path, path[0]))
    values_df = make_df(
        spark, "id bigint, value bigint", [(n, n) for n in [*parents, None, -1]]
    )
    assert to_multiset(forest.subtree_sums(values_df)) == to_multiset(expected.items())


def test_unreachable(forest, parents):
    assert to_multiset(forest.unreachable()) == to_multiset(unreachable(parents))


def test_detects_cycles_longer_than_max_tree_depth(spark, parents):
    cyclic_parents = {
        node: parents[node]
        for node, reason, _ in unreachable(parents)
        if "loop" in reason
    }
    hierarchy = resolve_ancestors(
        make_df(spark, "id bigint, parent_id bigint", cyclic_parents.items())
    )
    assert hierarchy.levels().isEmpty()
    assert to_multiset(hierarchy.unreachable()) == to_multiset(
        unreachable(cyclic_parents)
    )


@pytest.mark.parametrize("top", [None, -1], ids=["rooted", "broken"])
@pytest.mark.parametrize("length", [2, 4, 5])
def test_resolves_chains_with_length_near_power_of_two(spark, top, length):
    edges = list(zip(range(length), [top, *range(length)]))
    tops_df = resolve_ancestors(
        make_df(spark, "id bigint, parent_id bigint", edges)
    ).tops()
    assert to_multiset(tops_df) == to_multiset(
        (node, top or 0) for node in range(length)
    )


def test_connected_components(spark):
    rng = random.Random(4)
    path = rng.sample(range(150), 150)
    star_edges = [(500, leaf) for leaf in range(400, 500)]
    sparse_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ]
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        *star_edges,
        *sparse_edges,
        (7, 7),
        (7, None),
    ]

    components = {node: {node} for edge in edges for node in edge if node is not None}
    for a, b in edges[:-1]:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == to_multiset(expected)
