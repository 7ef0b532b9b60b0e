"""Property-based tests for the executor-side kernels, run without Spark."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.brute_force import (
    SmallGraph,
    connected_components,
    group_by_key,
    peeling_levels,
)
from tests.support.compare import to_tuples
from wedgework.functions.clique_search import expand_branch
from wedgework.functions.kernels import (
    circle_sizes,
    label_components,
    label_patches,
    converge_levels,
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def hyperedge_sets(n_items, size):
    return st.sets(
        st.sampled_from(list(combinations(range(n_items), size))), min_size=1
    )


@deterministic_settings
@given(hyperedge_sets(30, 2))
def test_label_components_matches_brute_force(edges):
    table = pa.table(list(zip(*edges)), names=["a", "b"])
    expected = connected_components({node for edge in edges for node in edge}, edges)
    actual = group_by_key(
        (label, node) for node, label in to_tuples(label_components(table))
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(label in component for label, component in actual.items())


@deterministic_settings
@given(hyperedge_sets(9, 3))
def test_circle_sizes_are_computed_independently_per_node(triangles):
    expected = [
        (node, len(component))
        for node, edges in group_by_key(
            (node, edge) for node, *edge in triangles
        ).items()
        for component in connected_components(
            {endpoint for edge in edges for endpoint in edge}, edges
        )
    ]
    actual = circle_sizes(pa.table(list(zip(*triangles)), names=["node", "a", "b"]))
    assert sorted(to_tuples(actual)) == sorted(expected)


@deterministic_settings
@given(hyperedge_sets(12, 2) | hyperedge_sets(9, 3))
def test_single_block_converges_to_peeling_levels(hyperedges):
    initial_levels = Counter(item for edge in hyperedges for item in edge)
    rows = [
        {
            "item": item,
            "level": initial_levels[item],
            "cap": min(initial_levels[other] for other in edge),
            "weight": 1,
            **{f"partner{i}": other for i, other in enumerate(set(edge) - {item})},
        }
        for edge in hyperedges
        for item in edge
    ]
    updated_levels = converge_levels(pa.Table.from_pylist(rows)).select(
        ["item", "level"]
    )
    assert {**initial_levels, **dict(to_tuples(updated_levels))} == peeling_levels(
        hyperedges
    )


@deterministic_settings
@given(hyperedge_sets(9, 2), st.sampled_from([1, 3, 1000]))
def test_clique_search_in_dense_graphs_is_independent_of_step_limit(
    missing_edges, max_steps
):
    graph = SmallGraph(set(combinations(range(9), 2)) - missing_edges)
    branches = [([], list(graph.neighbors), [])]
    completed = []
    while branches:
        clique, candidates, excluded = branches.pop()
        nodes = {*candidates, *excluded}
        adjacency_rows = [
            (clique, v, v in excluded, graph.neighbors[v] & nodes) for v in nodes
        ]
        for branch in expand_branch(clique, adjacency_rows, 3, max_steps):
            (branches if branch[1] else completed).append(branch)
    assert sorted(tuple(sorted(row[0])) for row in completed) == sorted(
        graph.maximal_cliques(3)
    )


@deterministic_settings
@given(hyperedge_sets(30, 2), st.integers(3, 40))
def test_patches_are_connected_and_maximal_within_capacity(edges, capacity):
    rows = [(a, b, 1 + a % 3, 1 + b % 3) for a, b in edges]
    table = pa.table(list(zip(*rows)), names=["a", "b", "a_size", "b_size"])
    labels = dict(to_tuples(label_patches(table, capacity)))
    sizes = Counter(
        label for node, label in labels.items() for _ in range(1 + node % 3)
    )
    internal_edges = {(a, b) for a, b in edges if labels[a] == labels[b]}
    assert (
        len(connected_components(set(labels), internal_edges)) == len(sizes)
        and max(sizes.values()) <= capacity
    )
    assert all(
        sizes[labels[a]] + sizes[labels[b]] > capacity
        for a, b in edges - internal_edges
    )
