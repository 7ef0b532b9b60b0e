"""Tests for analytics on worst-case graph structures and with non-default parameters."""

import logging
import math
import random
import threading
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise, permutations, product

import pytest

from tests.support.brute_force import SmallGraph, group_by_key, peeling_levels
from tests.support.compare import to_multiset, create_df
from tests.support.tables import START, generate_edge_case_links, write_tables
from wedgework import Graph
from wedgework.analytics import clique_estimates, cliques, cohesion, estimates, motifs
from wedgework.analytics.cycles import timed_cycles
from wedgework.analytics.local_clusters import local_triangle_clusters
from wedgework.analytics.partition import cohesive_partition
from wedgework.analytics.weighted import heaviest_triangles
from wedgework.operators.components import connected_components
from wedgework.plans import settings
from wedgework.queries.catalog import QUERIES
from wedgework.sources.tables import SCHEMAS

BASKETS_SCHEMA = "basket bigint, item bigint"


@pytest.fixture(scope="module")
def small():
    return SmallGraph(generate_edge_case_links(random.Random(5)))


@pytest.fixture(scope="module")
def graph(spark, small):
    return Graph.from_edges(create_df(spark, small.edges))


@pytest.fixture(scope="module")
def ring_of_cliques(spark):
    """Build cliques on nodes 0-5, 10-15 and so on, each connected to the next by a triangle."""
    clique_edges = [
        pair for i in range(0, 50, 10) for pair in combinations(range(i, i + 6), 2)
    ]
    connecting_edges = [
        (i + offset, (i + 10) % 50) for i in range(0, 50, 10) for offset in (4, 5)
    ]
    return Graph.from_edges(create_df(spark, clique_edges + connecting_edges))


@pytest.fixture(params=[3_000_000, 3000], ids=["in_one_block", "over_blocks"])
def peeling(request, spark, caplog):
    """Return a session with the parametrized block size and log one record per peeling pass."""
    caplog.set_level(logging.INFO, "wedgework.operators.peeling")
    session = spark.newSession()
    session.conf.set(settings.TASK_ROWS_KEY, request.param)
    return session


def count_logged_passes(caplog):
    logger_and_thread = ("wedgework.operators.peeling", threading.get_ident())
    return sum(
        (record.name, record.thread) == logger_and_thread for record in caplog.records
    )


def multipartite_graph(spark, n_parts, part_size):
    """Build a complete multipartite graph with nodes randomly assigned to equal-sized parts."""
    part_by_node = random.Random(0).sample(
        [*range(n_parts)] * part_size, n_parts * part_size
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(part_by_node)), 2)
        if part_by_node[a] != part_by_node[b]
    ]
    return Graph.from_edges(create_df(spark, edges))


@pytest.mark.parametrize("span_hours", [1, 3])
def test_timed_cycles_with_dense_and_tied_timestamps(spark, span_hours):
    rng = random.Random(span_hours)
    span = timedelta(hours=span_hours)
    timestamps = [START + timedelta(minutes=20 * index) for index in range(24)]
    arcs = permutations(range(5), 2)
    times_by_arc = {arc: rng.sample(timestamps, rng.choice([1, 2, 9])) for arc in arcs}
    start_times = group_by_key(
        ((x, y, z), first)
        for x, y, z in permutations(range(5), 3)
        for first, second, third in product(
            times_by_arc[x, y], times_by_arc[y, z], times_by_arc[z, x]
        )
        if first < second < third <= first + span
    )
    rows = [(*arc, time) for arc, times in times_by_arc.items() for time in times]
    cycles = timed_cycles(create_df(spark, rows, SCHEMAS["graph_edges"]), span_hours)
    assert to_multiset(cycles) == to_multiset(
        (*cycle, len(times), min(times)) for cycle, times in start_times.items()
    )


@pytest.mark.parametrize("k", [3, 5, 12])
def test_k_truss_with_non_default_k(small, graph, k):
    levels = peeling_levels(
        tuple(combinations(triangle, 2)) for triangle in small.triangles
    )
    truss = SmallGraph(edge for edge, level in levels.items() if level >= k - 2)
    expected = [(*edge, len(truss.common(*edge))) for edge in truss.edges]
    assert to_multiset(cohesion.k_truss_edges(graph, k)) == to_multiset(expected)


def test_k_truss_peels_long_triangulated_cylinder_and_keeps_attached_clique(
    peeling, caplog
):
    ring_edges = [(node, node // 4 * 4 + (node + 1) % 4) for node in range(2000)]
    connecting_edges = [
        (node + 4, endpoint)
        for node, neighbor in ring_edges[:-4]
        for endpoint in (node, neighbor)
    ]
    clique_edges = list(combinations([0, -1, -2, -3], 2))
    graph = Graph.from_edges(
        create_df(peeling, ring_edges + connecting_edges + clique_edges)
    )
    assert to_multiset(cohesion.k_truss_edges(graph)) == to_multiset(
        (b, a, 2) for a, b in clique_edges
    )
    assert 0 < count_logged_passes(caplog) <= 12


def test_large_clique_is_counted_without_enumerating_subsets(spark):
    graph = Graph.from_edges(create_df(spark, combinations(range(60), 2)))
    totals = cliques.clique_totals(graph, max_size=7)
    assert to_multiset(totals) == to_multiset(
        (k, math.comb(60, k)) for k in range(3, 8)
    )
    estimated_counts = clique_estimates.large_clique_estimates(graph)
    assert to_multiset(estimated_counts) == to_multiset(
        (k, math.comb(60, k)) for k in (6, 7, 8)
    )
    assert to_multiset(cliques.maximal_cliques(graph)) == to_multiset(
        [(list(range(60)),)]
    )


@pytest.mark.parametrize(("n_parts", "part_size"), [(60, 2), (20, 5), (8, 12), (7, 9)])
def test_clique_estimates_are_within_tolerance_in_dense_graphs(
    spark, n_parts, part_size
):
    estimated_counts = clique_estimates.large_clique_estimates(
        multipartite_graph(spark, n_parts, part_size)
    )
    expected = {k: math.comb(n_parts, k) * part_size**k for k in (6, 7, 8)}
    assert dict(estimated_counts.collect()) == pytest.approx(expected, rel=0.1)


def test_search_is_split_for_neighborhood_with_many_maximal_cliques(spark):
    cliques_df = cliques.maximal_cliques(multipartite_graph(spark, 12, 3))
    totals = cliques_df.selectExpr(
        "count(*)", "count(DISTINCT members)", "min(size(members))"
    )
    assert totals.first() == (3**12, 3**12, 12)


def test_maximal_cliques_are_independent_of_task_step_limit(spark):
    rng = random.Random(0)
    dense_graph = SmallGraph(
        pair for pair in combinations(range(24), 2) if rng.random() < 0.6
    )
    cliques_df = cliques.maximal_cliques(
        Graph.from_edges(create_df(spark, dense_graph.edges)), task_steps=4
    )
    assert sorted(tuple(row.members) for row in cliques_df.collect()) == sorted(
        dense_graph.maximal_cliques(4)
    )


def test_star_count_exceeds_int64_without_overflow(spark):
    n = 3_900_000
    graph = Graph.from_canonical(
        spark.range(1, n + 1).selectExpr("id - id AS a", "id AS b")
    )
    counts = dict(motifs.four_node_motifs(graph).collect())
    assert counts.pop("star") == math.comb(n, 3) > 2**63
    assert set(counts.values()) == {0}


def test_long_chains_form_one_component_each(strained):
    ids = random.Random(0).sample(range(10**6), 1000)
    chains = create_df(
        strained, [*pairwise(ids[:600]), *pairwise(ids[600:])], "a bigint, b bigint"
    )
    components = group_by_key(
        (label, node) for node, label in connected_components(chains).collect()
    )
    assert sorted(map(sorted, components.values())) == sorted(
        [sorted(ids[:600]), sorted(ids[600:])]
    )


def test_core_numbers_peels_long_path_attached_to_cycle(peeling, caplog):
    edges = Graph.from_edges(create_df(peeling, [*pairwise(range(3000)), (0, 9)])).edges
    assert to_multiset(cohesion.core_numbers(edges)) == to_multiset(
        (node, 1 + (node < 10)) for node in range(3000)
    )
    assert 0 < count_logged_passes(caplog) <= 8


@pytest.mark.parametrize("heavy_edges_close", [True, False])
def test_heaviest_triangles_whether_or_not_heavy_edges_form_triangles(
    spark, heavy_edges_close
):
    def is_heavy(a, b):
        return b < 18 if heavy_edges_close else a < 8 <= b

    edges = combinations(range(30), 2)
    weights = {(a, b): (64 if is_heavy(a, b) else 2) + a * b % 5 for a, b in edges}

    def sort_key(triangle):
        edge_weights = [weights[edge] for edge in combinations(triangle, 2)]
        return -min(edge_weights), -sum(edge_weights), triangle

    edges_df = create_df(
        spark, [(*edge, None, w) for edge, w in weights.items()], SCHEMAS["graph_edges"]
    )
    expected = sorted(combinations(range(30), 3), key=sort_key)[:5]
    actual = heaviest_triangles(edges_df, n=5).select("rank", "a", "b", "c")
    assert to_multiset(actual) == to_multiset(
        (rank, *triangle) for rank, triangle in enumerate(expected, start=1)
    )


def test_node_estimates_are_exact_for_rare_triangles(spark):
    disjoint_triangle_edges = [
        pair for i in range(0, 600, 3) for pair in combinations(range(i, i + 3), 2)
    ]
    estimated_counts = estimates.node_triangle_estimates(
        Graph.from_edges(create_df(spark, disjoint_triangle_edges))
    )
    assert to_multiset(estimated_counts.select("estimate")) == Counter({(1.0,): 600})


def test_partition_recovers_planted_communities(ring_of_cliques):
    communities = cohesive_partition(ring_of_cliques).select("node", "community")
    assert to_multiset(communities) == to_multiset(
        (start + i, start) for start in range(0, 50, 10) for i in range(6)
    )


def test_local_clusters_recover_the_community_of_each_seed(spark, ring_of_cliques):
    seeds = create_df(spark, [(2,), (31,)], "node bigint")
    clusters = local_triangle_clusters(ring_of_cliques, seeds).select("seed", "node")
    assert to_multiset(clusters) == to_multiset(
        [*product([2], range(6)), *product([31], range(30, 36))]
    )


def test_local_clusters_recover_dense_community_and_ring_lattice(spark, tmp_path):
    rng = random.Random(0)

    def generate_dense_edges(nodes):
        return [pair for pair in combinations(nodes, 2) if rng.random() < 0.3]

    dense_nodes = range(80)
    lattice_nodes = range(100, 160)
    other_nodes = range(200, 320)
    lattice_edges = [
        (node, 100 + (node + step - 100) % 60)
        for node in lattice_nodes
        for step in (1, 2, 3)
    ]
    connecting_edges = [(0, 1), (0, 200), (1, 200), (130, 201), (131, 201)]
    folder = write_tables(
        tmp_path / "tables",
        graph_edges=generate_dense_edges(dense_nodes)
        + lattice_edges
        + generate_dense_edges(other_nodes)
        + connecting_edges,
        graph_nodes=[(40, None, True), (100, None, True)],
    )
    clusters = (
        QUERIES["local_triangle_clusters"].run(spark, folder).select("seed", "node")
    )
    assert to_multiset(clusters) == to_multiset(
        [*product([40], dense_nodes), *product([100], lattice_nodes)]
    )
