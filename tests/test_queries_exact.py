"""Tests for exact queries with no SQL definition, using brute force or reading back exports."""

from collections import Counter
from itertools import combinations

from tests.support.brute_force import connected_components, peeling_levels
from tests.support.compare import to_multiset, to_tuples
from tests.support.scenarios import SYNTHETIC_SCENARIOS, parametrize_queries


def ids(text):
    return [int(entry) for entry in text.split(";")]


def sides(triangle):
    return tuple(combinations(triangle, 2))


@parametrize_queries("core_numbers")
def test_core_numbers(scenario, result):
    assert to_multiset(result) == to_multiset(
        peeling_levels(scenario.graph.edges).items()
    )


@parametrize_queries("truss_numbers")
def test_truss_numbers(scenario, result):
    levels = peeling_levels(map(sides, scenario.graph.triangles))
    assert to_multiset(result) == to_multiset(
        (*edge, levels.get(edge, 0) + 2) for edge in scenario.graph.edges
    )


@parametrize_queries("component_triangles")
def test_component_triangles(scenario, result):
    graph = scenario.graph
    assert to_multiset(result) == to_multiset(
        (
            min(component),
            len(component),
            sum(edge[0] in component for edge in graph.edges),
            sum(triangle[0] in component for triangle in graph.triangles),
        )
        for component in connected_components(graph.neighbors, graph.edges)
    )


@parametrize_queries("triangle_communities", "truss_communities")
def test_triangle_and_truss_communities(query, scenario, result):
    triangle_edges = [sides(triangle) for triangle in scenario.graph.triangles]
    if query == "truss_communities":
        levels = peeling_levels(triangle_edges)
        triangle_edges = [
            edges
            for edges in triangle_edges
            if all(levels[edge] >= 3 for edge in edges)
        ]
    components = connected_components(
        {edge for edges in triangle_edges for edge in edges}, triangle_edges
    )
    communities = [(min(component), component) for component in components]
    assert to_multiset(result) == to_multiset(
        (*edge, *label, len(edges)) for label, edges in communities for edge in edges
    )


@parametrize_queries("structural_clusters")
def test_structural_clusters(scenario, result):
    graph = scenario.graph

    def is_similar(x, y):
        n_shared = len(graph.common(x, y)) + 2
        return 4 * n_shared**2 >= (graph.degree(x) + 1) * (graph.degree(y) + 1)

    similar_neighbors = {
        x: {y for y in neighbors if is_similar(x, y)}
        for x, neighbors in graph.neighbors.items()
    }
    cores = {
        node for node, neighbors in similar_neighbors.items() if len(neighbors) >= 3
    }
    components = connected_components(
        cores, [(x, y) for x in cores for y in similar_neighbors[x] & cores]
    )
    cluster_by_node = {
        node: min(component) for component in components for node in component
    }
    for node in similar_neighbors.keys() - cores:
        if similar_neighbors[node] & cores:
            cluster_by_node[node] = min(
                cluster_by_node[core] for core in similar_neighbors[node] & cores
            )

    def get_role(node):
        if node in cluster_by_node:
            return "core" if node in cores else "border"
        adjacent_clusters = {
            cluster_by_node[other]
            for other in graph.neighbors[node]
            if other in cluster_by_node
        }
        return "bridge" if len(adjacent_clusters) > 1 else "outlier"

    assert to_multiset(result) == to_multiset(
        (node, get_role(node), cluster_by_node.get(node)) for node in graph.neighbors
    )


@parametrize_queries("maximal_cliques", on=SYNTHETIC_SCENARIOS)
def test_maximal_cliques(scenario, result):
    cliques = scenario.graph.maximal_cliques(min_size=4)
    assert to_multiset(result) == to_multiset(
        (";".join(map(str, clique)), len(clique)) for clique in cliques
    )


@parametrize_queries("maximal_cliques", on=("sf0.001",))
def test_maximal_cliques_are_maximal_and_cover_all_four_cliques(scenario, result):
    cliques = [tuple(ids(members)) for members, _ in to_tuples(result)]
    assert len(set(cliques)) == len(cliques)
    assert not any(scenario.graph.common(*clique) for clique in cliques)
    covered = {
        four_clique for clique in cliques for four_clique in combinations(clique, 4)
    }
    assert covered == set(scenario.graph.cliques(4))


@parametrize_queries("four_node_motifs", on=SYNTHETIC_SCENARIOS)
def test_four_node_motifs(scenario, result):
    assert to_multiset(result) == to_multiset(scenario.graph.motifs().items())


@parametrize_queries("neighbor_lists_export")
def test_exported_neighbor_lists_contain_each_edge_in_both_directions(scenario, result):
    entries = [
        (int(node), neighbor)
        for node, text in to_tuples(result)
        for neighbor in ids(text)
    ]
    edges = scenario.graph.edges
    assert Counter(entries) == Counter([*edges, *(edge[::-1] for edge in edges)])


@parametrize_queries("pair_records_export")
def test_exported_pair_records_contain_each_triangle_once(scenario, result):
    graph = scenario.graph
    entries = [
        (node, *ids(key), marker)
        for key, text, marker in to_tuples(result)
        for node in ids(text)
    ]
    assignments = [
        (graph.responsible(triangle), triangle) for triangle in graph.triangles
    ]
    expected = [
        (node, *(x for x in triangle if x != node), "$")
        for node, triangle in assignments
    ]
    assert Counter(entries) == Counter(expected)
