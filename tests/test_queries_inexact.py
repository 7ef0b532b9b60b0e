"""Tests for estimates, samples, heuristics and models against ground truth and error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.support.brute_force import group_by_key, peeling_levels
from tests.support.compare import roc_auc, assert_same_table, to_multiset, to_tuples
from tests.support.scenarios import (
    ALL_SCENARIOS,
    SYNTHETIC_SCENARIOS,
    parametrize_queries,
)
from tests.support.tables import generate_edge_case_tables, write_tables
from wedgework.analytics.cliques import clique_totals
from wedgework.queries.catalog import QUERIES
from wedgework.queries.inputs import read_graph

EXTENDED_SCENARIOS = (*ALL_SCENARIOS, "sf0.01")


def sampling_error_bound(graph):
    """Return five standard deviations of the triangle count estimated from a 25% edge sample."""
    n_edge_sharing_pairs = sum(
        math.comb(len(graph.common(*edge)), 2) for edge in graph.edges
    )
    return 5 * math.sqrt(63 * len(graph.triangles) + 6 * n_edge_sharing_pairs)


def assert_exact_degrees(graph, result):
    degrees = to_multiset(result.select(["node", "degree"]))
    assert degrees == to_multiset(
        (node, graph.degree(node)) for node in graph.neighbors
    )


@parametrize_queries("triangle_count_estimate", on=EXTENDED_SCENARIOS)
def test_triangle_count_estimate(scenario, result):
    graph = scenario.graph
    [(n_sampled_edges, n_sampled_triangles, estimate)] = to_tuples(result)
    assert abs(n_sampled_edges - len(graph.edges) / 4) <= 3 * math.sqrt(
        len(graph.edges)
    )
    assert estimate == 64 * n_sampled_triangles
    assert abs(estimate - len(graph.triangles)) <= sampling_error_bound(graph)


@parametrize_queries("stream_triangle_estimate")
def test_final_streaming_estimate_matches_batch_estimate(scenario, result):
    batch_row = (
        QUERIES["triangle_count_estimate"].run(scenario.spark, scenario.folder).first()
    )
    assert to_tuples(result) == [
        (len(scenario.rows("graph_edges")), batch_row.n_kept, batch_row.estimate)
    ]


@parametrize_queries("wedge_closure_estimate", on=EXTENDED_SCENARIOS)
def test_wedge_closure_estimate(scenario, result):
    graph = scenario.graph
    centers = [node for node in graph.neighbors if graph.degree(node) > 1]
    bands = group_by_key(
        (2 ** (graph.degree(node).bit_length() - 1), node) for node in centers
    )
    assert sorted(result["band"].to_pylist()) == sorted(bands)
    for band, n_nodes, n_wedges, closure_rate in to_tuples(result):
        assert n_nodes == len(bands[band])
        assert n_wedges == sum(math.comb(graph.degree(node), 2) for node in bands[band])
        n_closed = sum(graph.node_triangles[node] for node in bands[band])
        assert closure_rate == pytest.approx(n_closed / n_wedges, abs=0.02)


@parametrize_queries("node_triangle_estimates", on=EXTENDED_SCENARIOS)
def test_node_triangle_estimates(scenario, result):
    assert_exact_degrees(scenario.graph, result)
    pairs = [
        (scenario.graph.node_triangles[node], estimate)
        for node, _, estimate in to_tuples(result)
    ]
    assert sum(abs(exact - estimate) for exact, estimate in pairs) <= 0.4 * sum(
        exact for exact, _ in pairs
    )
    assert all(estimate == 0 for exact, estimate in pairs if exact == 0)
    assert all(
        abs(exact - estimate) <= 0.3 * exact
        for exact, estimate in pairs
        if exact >= 1000
    )


@parametrize_queries("uniform_triangle_sample", on=EXTENDED_SCENARIOS)
def test_uniform_triangle_sample(scenario, result):
    graph, sample = scenario.graph, to_tuples(result)
    assert (
        len(sample)
        == len(set(sample) & set(graph.triangles))
        == min(1000, len(graph.triangles))
    )
    sample_counts = Counter(node for triangle in sample for node in triangle)
    for node, count in graph.node_triangles.items():
        assert sample_counts[node] / len(sample) == pytest.approx(
            count / len(graph.triangles), abs=0.08
        )


@parametrize_queries("two_step_reach_estimates", on=EXTENDED_SCENARIOS)
def test_two_step_reach_estimates(scenario, result):
    graph, n_within_tolerance = scenario.graph, 0
    assert_exact_degrees(graph, result)
    for node, degree, estimate in to_tuples(result):
        neighbors = graph.neighbors[node]
        reach = (
            len(neighbors.union(*(graph.neighbors[neighbor] for neighbor in neighbors)))
            - 1
        )
        assert degree <= estimate and abs(estimate - reach) <= 0.3 * reach
        n_within_tolerance += abs(estimate - reach) <= 0.1 * reach
    assert n_within_tolerance >= 0.95 * result.num_rows


@parametrize_queries("large_clique_estimates", on=SYNTHETIC_SCENARIOS)
def test_clique_estimates_are_exact_for_small_neighborhoods(scenario, result):
    assert to_multiset(result) == to_multiset(
        (k, len(scenario.graph.cliques(k))) for k in (6, 7, 8)
    )


@parametrize_queries("large_clique_estimates", on=("sf0.001", "sf0.01"))
def test_clique_estimates_are_within_tolerance(scenario, result):
    exact = clique_totals(
        read_graph(scenario.spark, scenario.folder), max_size=8
    ).filter("k >= 6")
    assert dict(to_tuples(result)) == pytest.approx(dict(exact.collect()), rel=0.1)


@parametrize_queries("triangle_densest_subgraph")
def test_densest_subgraph_meets_approximation_ratio(scenario, result):
    graph = scenario.graph
    selected_nodes = set(result["node"].to_pylist())
    internal_triangles = [
        triangle for triangle in graph.triangles if selected_nodes.issuperset(triangle)
    ]
    assert to_multiset(result) == to_multiset(
        Counter(node for triangle in internal_triangles for node in triangle).items()
    )
    assert bool(selected_nodes) == bool(graph.triangles)
    levels = peeling_levels(graph.triangles)
    for level in set(levels.values()):
        core_nodes = {node for node in levels if levels[node] >= level}
        core_density = sum(map(core_nodes.issuperset, graph.triangles)) / len(
            core_nodes
        )
        min_ratio = 1 if len(core_nodes) == len(levels) else 0.3
        assert len(internal_triangles) / len(selected_nodes) >= min_ratio * core_density


@parametrize_queries("cohesive_partition")
def test_partition_reports_exact_community_statistics(scenario, result):
    graph = scenario.graph
    community_by_node = {node: community for node, community, *_ in to_tuples(result)}
    communities = group_by_key(
        (community, node) for node, community in community_by_node.items()
    )
    internal_triangles = [
        triangle
        for triangle in graph.triangles
        if len({community_by_node[x] for x in triangle}) == 1
    ]
    internal_counts = Counter(
        node for triangle in internal_triangles for node in triangle
    )
    assert community_by_node.keys() == graph.neighbors.keys()
    assert to_multiset(result) == to_multiset(
        (
            node,
            min(members),
            len(members),
            graph.node_triangles[node],
            internal_counts[node],
        )
        for members in communities.values()
        for node in members
    )


@parametrize_queries("cohesive_partition", on=("sf0.001", "sf0.01"))
def test_partition_keeps_most_triangles_in_small_communities(result):
    assert sum(result["n_inside"].to_pylist()) > 0.5 * sum(
        result["n_triangles"].to_pylist()
    )
    assert max(result["n_members"].to_pylist()) < 100


@parametrize_queries("cohesive_partition", on=("sf0.001", "sf0.01"))
def test_most_nodes_have_mostly_intra_community_triangles(result):
    internal_ratios = [n_inside / n for *_, n, n_inside in to_tuples(result) if n]
    assert sum(ratio > 0.5 for ratio in internal_ratios) > 0.55 * len(internal_ratios)


@parametrize_queries("local_triangle_clusters")
def test_local_clusters_have_lower_conductance_than_any_shorter_prefix(
    scenario, result
):
    graph = scenario.graph

    def compute_cut_and_conductance(nodes):
        overlap_sizes = [
            len(nodes.intersection(triangle)) for triangle in graph.triangles
        ]
        cut = overlap_sizes.count(1) + overlap_sizes.count(2)
        volume = sum(overlap_sizes)
        return cut, cut and cut / min(volume, 3 * len(overlap_sizes) - volume)

    clusters = group_by_key((seed, rest) for seed, *rest in to_tuples(result))
    assert clusters.keys() == {
        node for node, _, is_spam in scenario.rows("graph_nodes") if is_spam
    }
    for seed, rows in clusters.items():
        ranked_nodes = [node for node, *_ in sorted(rows, key=lambda row: row[1])]
        n_cut, conductance = compute_cut_and_conductance(set(ranked_nodes))
        assert ranked_nodes[0] == seed
        assert all(
            row[2:] == [len(set(ranked_nodes)), n_cut, pytest.approx(conductance)]
            for row in rows
        )
        for size in range(1, len(ranked_nodes)):
            assert (
                conductance < compute_cut_and_conductance(set(ranked_nodes[:size]))[1]
            )


@parametrize_queries(
    "node_role_clusters", on=("odd", "odd_strained", "sf0.001", "sf0.01")
)
def test_roles_are_converged_k_means_clusters_ordered_by_degree(scenario, result):
    assert_exact_degrees(scenario.graph, result)
    nodes, degree, n_triangles, role = (column.to_numpy() for column in result.columns)
    assert n_triangles.tolist() == [
        scenario.graph.node_triangles[node] for node in nodes
    ]
    clustering = n_triangles / np.maximum(degree * (degree - 1) / 2, 1)
    points = np.column_stack([np.log1p(degree), np.log1p(n_triangles), clustering])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centers = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centers) ** 2).sum(axis=2)

    def compute_random_init_cost(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(40):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assert set(role) == set(range(5))
    mean_degrees = [degree[role == label].mean() for label in range(5)]
    assert mean_degrees == sorted(mean_degrees)
    assert (compute_squared_distances(role).argmin(axis=1) == role).mean() >= 0.95
    cost = compute_squared_distances(role)[np.arange(len(role)), role].sum()
    assert cost <= 1.1 * min(map(compute_random_init_cost, range(10)))


@parametrize_queries(
    "node_role_clusters", "spam_node_model", "link_acceptance_model", on=("empty",)
)
def test_models_return_no_rows_for_empty_input(result):
    assert result.num_rows == 0


def get_candidate_labels(query, scenario):
    if query == "spam_node_model":
        return {node: is_spam for node, _, is_spam in scenario.rows("graph_nodes")}
    candidates = scenario.rows("candidate_pairs")
    return {
        key: accepted
        for key, a, b, accepted in candidates
        if None not in (a, b) and a != b
    }


@parametrize_queries(
    "spam_node_model", "link_acceptance_model", on=("odd", "odd_strained")
)
def test_models_assign_split_and_score_to_every_row(query, scenario, result):
    assert to_multiset(result.select([0, 1])) == to_multiset(
        (key, "open" if label is None else "test" if key % 5 == 0 else "train")
        for key, label in get_candidate_labels(query, scenario).items()
    )
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())


@parametrize_queries("spam_node_model", "link_acceptance_model", on=("sf0.01", "sf0.1"))
def test_models_meet_minimum_auc_on_held_out_rows(query, case, scenario, result):
    min_auc = {
        "spam_node_model": {"sf0.01": 0.75, "sf0.1": 0.83},
        "link_acceptance_model": {"sf0.01": 0.7, "sf0.1": 0.78},
    }
    assert (
        roc_auc(to_tuples(result), get_candidate_labels(query, scenario))
        >= min_auc[query][case]
    )


@parametrize_queries("spam_node_model", "link_acceptance_model", on=("odd",))
def test_scores_ignore_held_out_labels_and_endpoint_order(
    query, spark, result, tmp_path
):
    def flip_if_held_out(key, label):
        return label if label is None or key % 5 else not label

    tables = generate_edge_case_tables()
    nodes = tables["graph_nodes"]
    candidates = tables["candidate_pairs"]
    tables["graph_nodes"] = [
        (key, community, flip_if_held_out(key, label))
        for key, community, label in nodes
    ]
    tables["candidate_pairs"] = [
        (key, b, a, flip_if_held_out(key, label)) for key, a, b, label in candidates
    ]
    assert_same_table(
        QUERIES[query].run(spark, write_tables(tmp_path, **tables)).toArrow(), result
    )


@parametrize_queries(
    "triangle_count_estimate",
    "wedge_closure_estimate",
    "node_triangle_estimates",
    "uniform_triangle_sample",
    "two_step_reach_estimates",
    "large_clique_estimates",
    "cohesive_partition",
    on=("sf0.001",),
)
def test_randomized_queries_are_deterministic_for_the_same_graph(
    query, scenario, result, tmp_path
):
    reversed_edges = [
        (dst, src) for src, dst, *_ in reversed(scenario.rows("graph_edges"))
    ]
    folder = write_tables(tmp_path, graph_edges=reversed_edges + reversed_edges[::3])
    session = scenario.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert to_multiset(QUERIES[query].run(session, folder)) == to_multiset(result)
