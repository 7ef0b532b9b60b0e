"""Exact clique counting and maximal clique enumeration.

Each clique is assigned to its lowest-ranked member and lies within that node's oriented adjacency
list, which has at most `sqrt(2m)` nodes (Finocchi, Finocchi and Fusco, ACM JEA 2015). Small cliques
are built by extending triangles with further joins. Maximal cliques are found by a branching search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.clique_search import BRANCH_SCHEMA, search_branches
from wedgework.operators.graph import Graph
from wedgework.operators.pairs import build_ego_networks
from wedgework.operators.triangles import (
    extend_fans,
    node_triangles,
    build_adjacency_lists,
    find_triangle_fans,
)
from wedgework.plans.aggregates import sum_by_key, unpivot_totals, union_all
from wedgework.plans.joins import repartition_for_fanout
from wedgework.plans.scratch import materialize, materialize_with_totals


def node_four_clique_counts(graph: Graph) -> DataFrame:
    """Count 4-cliques per node, returning `(node, n_cliques, n_responsible)`.

    `n_responsible` counts only the cliques in which the node is the lowest-ranked member.
    """
    adjacency = build_adjacency_lists(graph)
    # Each node in `ws` forms one 4-clique with triangle (u, v, w), whose vertices are in all of them.
    contributions = (
        extend_fans(graph, find_triangle_fans(graph, adjacency), adjacency, "w")
        .selectExpr(
            "size(ws) AS n", "posexplode_outer(concat(array(u, v, w), ws)) AS (i, node)"
        )
        .selectExpr(
            "node", "if(i < 3, n, 1) AS n_cliques", "if(i = 0, n, 0) AS n_responsible"
        )
    )
    return sum_by_key(["node"], contributions.filter("n_cliques > 0"))


def four_cliques_in_listing(listing: DataFrame) -> DataFrame:
    """Compute `(node, n_triangles, n_cliques)` from a `(node, a, b)` triangle listing alone.

    When three of a node's `(a, b)` pairs form a triangle, they form a 4-clique with that node.
    Duplicate rows are counted once, and rows with a repeated id are dropped.
    """
    ego_edges, spokes = build_ego_networks(
        listing.filter("a <> b AND node NOT IN (a, b)")
        .selectExpr("node", "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    spoke_counts = node_triangles(Graph.from_canonical(ego_edges)).toDF(
        "spoke", "n_ends", "n_corners"
    )
    totals = sum_by_key(["node"], spoke_counts.join(spokes, "spoke").drop("spoke"))
    return totals.selectExpr(
        "node", "n_ends div 2 AS n_triangles", "n_corners div 3 AS n_cliques"
    )


def clique_totals(graph: Graph, max_size: int = 5) -> DataFrame:
    """Return exact clique counts as `(k, n_cliques)` for `k` from 3 to `max_size`.

    Cliques with the same candidate set have the same extensions and are aggregated into one row
    with a count, so the subsets of a large clique are never enumerated individually.
    """
    adjacency = materialize(build_adjacency_lists(graph))
    fans = find_triangle_fans(graph, adjacency).selectExpr("ws", "1L AS copies")
    totals = []
    for k in range(3, max_size + 1):
        # A fan with fewer than two candidates is counted but cannot be extended further.
        fans = fans.selectExpr(
            "if(size(ws) > 1, ws, NULL) AS ws", "copies", "copies * size(ws) n"
        )
        if k < max_size:
            fans = materialize(sum_by_key(["ws"], fans))
        totals.append(unpivot_totals(fans, {k: F.sum("n")}, "k", "n_cliques"))
        fans = extend_fans(graph, fans.select("ws", "copies"), adjacency, "member")
    return union_all(*totals)


def maximal_cliques(
    graph: Graph, min_size: int = 4, task_steps: int = 50_000
) -> DataFrame:
    """Return each maximal clique of at least `min_size` nodes as a sorted `members` array.

    The search starts with one branch per node. A task explores a branch for `task_steps` steps,
    emitting cliques as it goes. Unfinished branches are then redistributed across all tasks.

    This finds the cliques that cannot be extended by a node ranked above their first member. If a
    lower-ranked node can extend one, the highest such node finds exactly that clique among its own
    out-neighbors. An anti-join therefore removes the non-maximal cliques without ever collecting
    a hub's many lower-ranked neighbors.
    """
    if min_size < 3:
        raise ValueError("min_size must be at least 3")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search_branches(batches, min_size, task_steps)

    adjacency = build_adjacency_lists(graph)
    fans = _build_initial_fans(graph, adjacency, min_size)
    results = []
    while True:
        branches, totals = materialize_with_totals(
            fans.mapInArrow(search_partition, BRANCH_SCHEMA),
            n_open="count_if(size(candidates) > 0)",
        )
        results.append(branches.filter("size(candidates) = 0"))
        if not totals["n_open"]:
            break
        fans = _build_branch_fans(
            graph, adjacency, branches.filter("size(candidates) > 0")
        )

    candidate_cliques = union_all(*results)
    non_maximal = candidate_cliques.filter(F.size("clique") > min_size).selectExpr(
        "sort_array(slice(clique, 2, size(clique))) AS members"
    )
    cliques = candidate_cliques.selectExpr("sort_array(clique) AS members")
    return cliques.join(non_maximal.distinct(), "members", "left_anti")


def _build_initial_fans(graph: Graph, adjacency: DataFrame, min_size: int) -> DataFrame:
    """Return the edges among each node's out-neighbors, partitioned and sorted by node.

    Neighborhoods with too few edges for a clique of `min_size` are pruned.
    """
    fans = find_triangle_fans(graph, adjacency).selectExpr(
        "u", "v", "explode(if(size(ws) > 0, array(ws), NULL)) AS ws"
    )
    return (
        repartition_for_fanout(fans, "u", n_rows=graph.n_edges)
        .withColumn("n_edges", F.sum(F.size("ws")).over(Window.partitionBy("u")))
        .filter(F.col("n_edges") >= math.comb(min_size - 1, 2))
        .sortWithinPartitions("u")
        .selectExpr("array(u) AS clique", "v", "false AS is_tried", "ws")
    )


def _build_branch_fans(
    graph: Graph, adjacency: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return the edges among each unfinished branch's `candidates` and `tried` nodes.

    The result is partitioned and sorted by branch.
    """
    members = branches.withColumn("nodes", F.concat("candidates", "tried")).selectExpr(
        "clique",
        "nodes",
        "size(candidates) AS n_candidates",
        "posexplode(nodes) AS (i, v)",
    )
    fans = graph.hubs.join(
        members, adjacency.toDF("v", "heads"), "v", "left"
    ).selectExpr(
        "clique",
        "v",
        "i >= n_candidates AS is_tried",
        "coalesce(array_intersect(heads, nodes), array()) AS ws",
    )
    return repartition_for_fanout(fans, "clique").sortWithinPartitions("clique")
