"""Tests for each stage of triangle counting, using graphs with known results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import wedgework as ww
from tests.support.brute_force import SmallGraph
from tests.support.compare import to_multiset, create_df
from wedgework.operators.triangles import (
    count_triangles_by_orientation,
    find_triangles_with_edge_values,
)

NEIGHBOR_LISTS_SCHEMA = "node bigint, neighbors array<bigint>"

# Input edges, then expected triangle counts per responsible node for orientations degree, id, both.
KNOWN_GRAPHS = {
    "empty": ([], {}, {}, {}),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], {}, {}, {}),
    "star": ([(1, 2), (1, 3), (1, 4), (1, 5)], {}, {}, {}),
    "dirty": (
        [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (1, 1), (2, None)],
        {1: 1},
        {1: 1},
        {1: 1, 2: 1, 3: 1},
    ),
    "digits": ([(9, 10), (10, 100), (100, 9)], {9: 1}, {9: 1}, {9: 1, 10: 1, 100: 1}),
    "diamond": (
        [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)],
        {1: 1, 4: 1},
        {1: 1, 2: 1},
        {1: 1, 2: 2, 3: 2, 4: 1},
    ),
    "bowtie": (
        [(1, 2), (1, 3), (2, 3), (1, 4), (1, 5), (4, 5)],
        {2: 1, 4: 1},
        {1: 2},
        {1: 2, 2: 1, 3: 1, 4: 1, 5: 1},
    ),
    "four_clique": (
        list(combinations([1, 2, 3, 4], 2)),
        {1: 3, 2: 1},
        {1: 3, 2: 1},
        {1: 3, 2: 3, 3: 3, 4: 3},
    ),
}


def list_triangles_stepwise(graph, by):
    pairs = ww.neighbor_pairs(ww.adjacency_lists(ww.orient_edges(graph, by)))
    closed_pairs = ww.filter_closed_pairs(
        ww.collect_responsible_nodes(pairs, graph.hubs), graph
    )
    return ww.responsible_node_edges(closed_pairs)


@pytest.mark.parametrize("name", KNOWN_GRAPHS)
def test_triangle_counts_on_known_graphs(spark, name):
    edges, *expected = KNOWN_GRAPHS[name]
    graph = ww.Graph.from_edges(create_df(spark, edges))
    per_orientation = zip(("degree", "id", "both"), expected)
    assert to_multiset(count_triangles_by_orientation(graph)) == to_multiset(
        (by, *count) for by, counts in per_orientation for count in counts.items()
    )
    listing = ww.triangle_listing(graph)
    assert to_multiset(ww.count_triangles_per_node(listing)) == to_multiset(
        expected[-1].items()
    )
    assert ww.triangle_count(listing).first().n_triangles == sum(expected[0].values())


@pytest.mark.parametrize("by", ["degree", "id", "both"])
def test_listing_matches_stepwise_pipeline(strained, scenarios, by):
    graph = ww.Graph.from_edges(
        create_df(strained, scenarios["odd"].rows("graph_edges"))
    )
    assert graph.hubs
    assert to_multiset(ww.triangle_listing(graph, by)) == to_multiset(
        list_triangles_stepwise(graph, by)
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(-3, 5), st.none() | st.integers(-3, 5)), min_size=25)
)
def test_listing_matches_brute_force_on_random_dirty_graphs(spark, edges):
    reference = SmallGraph(edges)
    listing = ww.triangle_listing(
        ww.Graph.from_edges(create_df(spark, edges))
    ).collect()
    assert Counter(tuple(sorted(row)) for row in listing) == Counter(
        reference.triangles
    )
    assert all(
        row.node == reference.responsible(row) and row.a < row.b for row in listing
    )


def test_string_ids_are_compared_numerically(spark):
    edges = create_df(
        spark, [("10", "9"), ("9", "010"), ("7", "07")], "src string, dst string"
    )
    assert to_multiset(ww.canonical_edges(edges)) == to_multiset([(9, 10)])


def test_edge_values_map_to_correct_triangle_edges(spark):
    graph = ww.Graph.from_edges(
        create_df(spark, [*combinations(range(5), 2), (0, 9), (2, 9)])
    )
    triangles = find_triangles_with_edge_values(graph, "10 * src + dst").collect()
    assert len(triangles) == 11
    assert all(
        tuple(t[3:]) == (10 * t.u + t.v, 10 * t.u + t.w, 10 * t.v + t.w)
        for t in triangles
    )


@pytest.mark.parametrize(
    ("n_nodes", "density"), [(3, 1.0), (32, 1.0), (34, 1.0), (60, 0.4)]
)
def test_edge_value_lookup_in_long_adjacency_lists(spark, n_nodes, density):
    rng = random.Random(n_nodes)
    nodes = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 1000), n_nodes - 2)]
    edges = [pair for pair in combinations(sorted(nodes), 2) if rng.random() < density]
    edge_set = set(edges)
    expected = [
        t
        for t in combinations(sorted(nodes), 3)
        if edge_set.issuperset(combinations(t, 2))
    ]
    graph = ww.Graph.from_edges(create_df(spark, edges))
    triangles = find_triangles_with_edge_values(graph, "struct(src, dst)").collect()
    assert sorted(tuple(sorted(t[:3])) for t in triangles) == expected
    assert all(t[3:] == ((t.u, t.v), (t.u, t.w), (t.v, t.w)) for t in triangles)


def test_hub_neighbor_pairs_are_not_enumerated(spark):
    n = 120_000
    fan_edges = [*((0, node) for node in range(1, n + 1)), *pairwise(range(1, n + 1))]
    graph = ww.Graph.from_edges(create_df(spark, fan_edges))
    assert graph.hubs
    assert (
        ww.neighbor_pairs(ww.adjacency_lists(ww.orient_edges(graph))).count() == n - 1
    )
    assert to_multiset(
        ww.responsible_node_counts(ww.triangle_listing(graph, "id"))
    ) == to_multiset([(0, n - 1)])


def test_unknown_orientation_raises(spark):
    with pytest.raises(ValueError, match="orientation"):
        ww.triangle_listing(
            ww.Graph.from_edges(create_df(spark, [(1, 2)])), by="weight"
        )


@pytest.mark.parametrize(
    ("neighbors", "pairs"),
    [
        ([2, 3, 4], [(2, 3), (2, 4), (3, 4)]),
        ([10, 9, -1], [(-1, 9), (-1, 10), (9, 10)]),
        ([2, 2, 3], [(2, 3), (2, 3)]),
        ([1, 2], [(1, 2)]),
        ([2, 2147483648], [(2, 2147483648)]),
        ([2], []),
        ([], []),
        (None, []),
    ],
)
def test_neighbor_pairs_for_single_list(spark, neighbors, pairs):
    actual = ww.neighbor_pairs(
        create_df(spark, [(1, neighbors)], NEIGHBOR_LISTS_SCHEMA)
    )
    assert to_multiset(actual) == to_multiset((a, b, 1) for a, b in pairs)


@pytest.mark.parametrize("tile_side", [1, 4, 5, 100])
def test_tiles_cover_every_pair_once(spark, tile_side):
    ids = [index % 17 for index in range(20)]
    actual = ww.neighbor_pairs(
        create_df(spark, [(1, ids)], NEIGHBOR_LISTS_SCHEMA), tile_side
    )
    assert to_multiset(actual) == to_multiset(
        (a, b, 1) for a in ids for b in ids if a < b
    )


def test_closed_pair_explodes_to_one_row_per_list_entry(spark):
    rows = [(8, 9, [1, 2, 3]), (8, 9, [1, 1]), (5, 6, [])]
    closed_pairs = create_df(spark, rows, "a bigint, b bigint, nodes array<bigint>")
    node_edges = ww.responsible_node_edges(closed_pairs)
    assert to_multiset(node_edges) == to_multiset(
        (node, 8, 9) for node in (1, 1, 1, 2, 3)
    )
    assert to_multiset(ww.responsible_node_counts(node_edges)) == to_multiset(
        [(1, 3), (2, 1), (3, 1)]
    )
