"""Check that jobs write and shuffle little more than the changed data, and results stay exact."""

import logging
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.brute_force import SmallGraph, peeling_levels
from tests.support.compare import to_multiset, create_df
from tests.support.tables import START, write_tables
from wedgework import Graph
from wedgework.analytics import cohesion, communities, motifs, partition, ranking
from wedgework.analytics.cycles import timed_cycles
from wedgework.analytics.local_clusters import local_triangle_clusters
from wedgework.operators import block_peeling
from wedgework.operators.changes import find_new_triangles
from wedgework.plans import settings
from wedgework.plans.scratch import materialize
from wedgework.queries.catalog import QUERIES
from wedgework.sources.store import StoredTable
from wedgework.sources.tables import SCHEMAS


@pytest.fixture
def large(spark):
    """Return a session in which about 50 rows already exceed the broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.BROADCAST_BYTES_KEY, "1000")
    return session


def test_local_cluster_excludes_neighbors_of_adjacent_hubs(spark):
    hub_edges = [(hub, neighbor) for hub in (-1, -2) for neighbor in range(100, 1600)]
    graph = Graph.from_edges(
        create_df(spark, [(-1, -2), *hub_edges, *combinations(range(25), 2)])
    )
    clusters = local_triangle_clusters(
        graph, create_df(spark, [(0,), (100,)], "node bigint")
    )
    expected = [(100, 100, 1), *((0, node, 0) for node in range(25))]
    assert to_multiset(clusters.select("seed", "node", "n_cut")) == to_multiset(
        expected
    )


@pytest.fixture
def writes(large, monkeypatch):
    """Record the row count and physical plan of each Parquet write in the `large` session."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path, **options):
        original_write(writer, path, **options)
        if writer._spark is large:
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            recorded_writes.append(
                (large.read.schema(writer._df.schema).parquet(path).count(), plan)
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return recorded_writes


def count_written_rows(writes):
    return sum(n_rows for n_rows, _ in writes)


def random_graph(n_nodes, edge_probability):
    rng = random.Random(0)
    nodes = [-(2**63), *range(n_nodes - 2), 2**63 - 1]
    return SmallGraph(
        pair for pair in combinations(nodes, 2) if rng.random() < edge_probability
    )


def test_truss_numbers_over_many_blocks_write_triangles_once(large, writes):
    large.conf.set(settings.TASK_ROWS_KEY, "600")
    reference = SmallGraph(
        [*combinations(range(100, 120), 2), *random_graph(16, 0.6).edges]
    )
    levels = peeling_levels(
        tuple(combinations(triangle, 2)) for triangle in reference.triangles
    )
    actual = cohesion.truss_numbers(Graph.from_edges(create_df(large, reference.edges)))
    assert to_multiset(actual) == to_multiset(
        (*edge, levels.get(edge, 0) + 2) for edge in reference.edges
    )
    assert sum(n_rows >= len(reference.triangles) for n_rows, _ in writes) == 1


def clique_and_band(width):
    """Return the edges of a 30-node clique (4,060 triangles) and a band too sparse for the truss."""
    band = [(a, b) for a, b in combinations(range(100, 112), 2) if b - a <= width]
    return [*combinations(range(30), 2), *band]


def test_pruning_low_support_edges_does_not_rewrite_unaffected_triangles(large, writes):
    truss = cohesion.k_truss_edges(
        Graph.from_edges(create_df(large, clique_and_band(2)))
    )
    assert to_multiset(truss) == to_multiset(
        (a, b, 28) for a, b in combinations(range(30), 2)
    )
    assert count_written_rows(writes) < 2 * 4060


def test_core_numbers_over_many_blocks_do_not_rewrite_edges(large, writes):
    large.conf.set(settings.TASK_ROWS_KEY, "600")
    reference = random_graph(70, 0.6)
    actual = cohesion.core_numbers(
        create_df(large, reference.edges, "a bigint, b bigint")
    )
    assert to_multiset(actual) == to_multiset(peeling_levels(reference.edges).items())
    assert count_written_rows(writes) < len(reference.edges)


def test_long_path_falls_back_from_block_peeling(large, caplog):
    caplog.set_level(logging.INFO, "wedgework.operators")
    large.conf.set(settings.TASK_ROWS_KEY, "2000")
    edges = [*combinations(range(100), 2), *pairwise(range(99, 300))]
    actual = cohesion.core_numbers(create_df(large, edges, "a bigint, b bigint"))
    assert to_multiset(actual) == to_multiset(
        (node, 99 if node < 100 else 1) for node in range(300)
    )
    passes = [
        record.module for record in caplog.records if record.threadName == "MainThread"
    ]
    assert len(passes) <= 8 and set(passes) == {"block_peeling", "peeling"}


def test_core_numbers_over_two_blocks_do_not_rewrite_edges(large, writes):
    large.conf.set(settings.TASK_ROWS_KEY, "2000")
    reference = random_graph(70, 0.6)
    actual = cohesion.core_numbers(
        create_df(large, reference.edges, "a bigint, b bigint")
    )
    assert to_multiset(actual) == to_multiset(peeling_levels(reference.edges).items())
    assert count_written_rows(writes) < len(reference.edges)


def test_later_passes_send_mostly_changed_levels(large, monkeypatch):
    large.conf.set(settings.TASK_ROWS_KEY, "20000")
    payload_sizes = []
    original_materialize = block_peeling.materialize_with_totals

    def materialize_and_record_size(df, **aggregates):
        table, totals = original_materialize(
            df, n_bytes="sum(length(numbers))", **aggregates
        )
        if df.sparkSession is large:
            payload_sizes.append(totals["n_bytes"])
        return table, totals

    monkeypatch.setattr(
        block_peeling, "materialize_with_totals", materialize_and_record_size
    )
    cliques = [range(20 * i, 20 * i + 2 + i % 9) for i in range(10, 2400)]
    band = [(a, b) for a, b in combinations(range(100, 160), 2) if b - a <= 5]
    edges = [
        *pairwise(range(14)),
        *band,
        *(e for c in cliques for e in combinations(c, 2)),
    ]
    actual = cohesion.core_numbers(
        create_df(large, edges, "a bigint, b bigint").coalesce(1)
    )
    expected = dict.fromkeys(range(14), 1) | dict.fromkeys(range(100, 160), 5)
    expected |= {node: len(clique) - 1 for clique in cliques for node in clique}
    assert to_multiset(actual) == to_multiset(expected.items())
    assert 3 * max(payload_sizes[4:]) < payload_sizes[0]


def separate_cliques(session):
    """Build a 60-node graph of disjoint cliques on nodes 0-4, 5-9 and so on."""
    edges = [
        pair
        for first in range(0, 60, 5)
        for pair in combinations(range(first, first + 5), 2)
    ]
    return Graph.from_edges(create_df(session, edges))


def test_partitioning_uses_bucketed_joins_for_edges_and_triangles(large, writes):
    actual = partition.cohesive_partition(separate_cliques(large))
    assert to_multiset(actual) == to_multiset(
        (node, node // 5 * 5, 5, 6, 6) for node in range(60)
    )
    assert sum("Bucketed: true" in plan for _, plan in writes) >= 4


def test_truss_communities_write_triangles_once(large, writes, tmp_path):
    folder = write_tables(tmp_path / "tables", graph_edges=clique_and_band(3))
    actual = QUERIES["truss_communities"].run(large, folder)
    assert to_multiset(actual) == to_multiset(
        (a, b, 0, 1, 435) for a, b in combinations(range(30), 2)
    )
    assert sum(n_rows >= 4060 for n_rows, _ in writes) == 1


def count_shuffled_rows(df):
    """Execute `df` and return the total rows written by the shuffles in its own plan."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children, n_records = node.children(), 0
        if node.nodeName() == "Exchange":
            n_records = node.metrics().apply("shuffleRecordsWritten").value()
        return n_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_rank_iterations_shuffle_only_scores(large):
    scores = ranking.triangle_weighted_rank(separate_cliques(large), steps=2)
    assert dict(scores.collect()) == pytest.approx(dict.fromkeys(range(60), 1 / 60))
    plan = (
        scores._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("Bucketed: true") == 2 and plan.count("- Exchange") == 3


def test_edge_rows_outside_timed_cycles_are_not_written(large, writes):
    cycle_rows = [(node, (node + 1) % 3, START.replace(hour=node)) for node in range(3)]
    path_rows = [
        (a, a + 1, START.replace(minute=m)) for a in range(10, 30) for m in range(50)
    ]
    cycles = timed_cycles(
        create_df(large, cycle_rows + path_rows, SCHEMAS["graph_edges"])
    )
    assert to_multiset(cycles.drop("first_start")) == to_multiset([(0, 1, 2, 1)])
    assert count_written_rows(writes) < 100


def test_cycles_are_found_across_time_bucket_boundaries(spark):
    hours_expr = "id div 3 * 84 - 3000 + id % 3 * 84"
    cycle_edges = spark.range(420).selectExpr(
        "id AS src",
        "id div 3 * 3 + (id + 1) % 3 AS dst",
        f"timestamp_seconds(3600 * ({hours_expr})) AS seen_at",
    )
    mirrored = cycle_edges.selectExpr("-1 - src", "-1 - dst", "seen_at")
    expected = [(x, 1) for first in range(0, 420, 3) for x in (first, -1 - first)]
    assert to_multiset(
        timed_cycles(cycle_edges.union(mirrored)).select("x", "n_loops")
    ) == to_multiset(expected)


def test_triangles_are_merged_into_partial_components_before_writing(large, writes):
    strip = [
        (a, a + step) for a in range(100, 160) for step in (1, 2) if a + step <= 160
    ]
    clique = list(combinations(range(30), 2))
    actual = communities.triangle_communities(
        Graph.from_edges(create_df(large, clique + strip))
    )
    expected = [(*edge, 0, 1, 435) for edge in clique] + [
        (*edge, 100, 101, 119) for edge in strip
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert count_written_rows(writes) < 4060


def test_communities_do_not_write_intermediate_rows_per_edge(large, writes):
    edges = [
        pair for first in (0, 29) for pair in combinations(range(first, first + 30), 2)
    ]
    graph = Graph.from_edges(create_df(large, edges))
    writes.clear()
    actual = communities.triangle_communities(graph)
    assert to_multiset(actual) == to_multiset(
        (a, b, *((0, 1) if a < 29 else (29, 30)), 435) for a, b in edges
    )
    assert count_written_rows(writes) < len(edges) / 2


def test_communities_are_independent_of_arrow_batch_boundaries(large):
    large.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    reference, groups = random_graph(50, 0.17), []
    for triangle in reference.triangles:
        triangle_edges = set(combinations(triangle, 2))
        merged = triangle_edges.union(
            *(group for group in groups if group & triangle_edges)
        )
        groups = [merged, *(group for group in groups if not group & triangle_edges)]
    actual = communities.triangle_communities(
        Graph.from_edges(create_df(large, reference.edges))
    )
    assert to_multiset(actual) == to_multiset(
        (*edge, *min(group), len(group)) for group in groups for edge in group
    )


def test_square_counts_do_not_materialize_diagonals(large, writes):
    graph = Graph.from_edges(create_df(large, combinations(range(12), 2)))
    writes.clear()
    assert to_multiset(motifs.node_square_counts(graph)) == to_multiset(
        (node, 495) for node in range(12)
    )
    assert count_written_rows(writes) == graph.n_edges


def test_lookup_too_large_to_broadcast_avoids_full_table_shuffle(large, tmp_path):
    table = StoredTable(large, str(tmp_path / "table"), "key bigint, value bigint")
    table.append(large.range(5000).selectExpr("id AS key", "-id AS value"))
    actual = table.look_up(
        large.range(4900, 5100).selectExpr("int(id) AS key"), ["key"]
    )
    assert count_shuffled_rows(actual) < 1500
    expected = [(key, -key if key < 5000 else None) for key in range(4900, 5100)]
    assert to_multiset(actual.select("key", "stored_value")) == to_multiset(expected)


def test_large_edge_batch_shuffles_existing_edges_about_once(large):
    existing_edges = materialize(
        create_df(large, pairwise(range(5000)), "a bigint, b bigint")
    )
    new_edges = [(node, node + 2) for node in range(0, 4000, 50)]
    new_triangles = find_new_triangles(
        existing_edges, create_df(large, new_edges, "a bigint, b bigint")
    )
    assert count_shuffled_rows(new_triangles) < 1.5 * 5000
    assert to_multiset(new_triangles) == to_multiset(
        (a, a + 1, b) for a, b in new_edges
    )
