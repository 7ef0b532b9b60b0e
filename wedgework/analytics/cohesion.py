"""Dense subgraph algorithms: k-cores, k-trusses and the triangle-densest subgraph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.operators.edges import CANONICAL_ENDPOINT_EXPRS
from wedgework.operators.graph import Graph
from wedgework.operators.peeling import peel_levels
from wedgework.operators.triangles import (
    compute_edge_support,
    find_ranked_triangles,
    find_triangles_with_edge_values,
)
from wedgework.plans import settings
from wedgework.plans.aggregates import sum_by_key, union_all
from wedgework.plans.scratch import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_totals,
)
from wedgework.plans.skew import KeyProfile, count_values, profile_keys

logger = logging.getLogger(__name__)

# The edges of a triangle (u, v, w), each named after its endpoints.
_SIDES = ("uv", "uw", "vw")
_ARC_KEY = ["src", "dst"]
# Peeling gets this many passes, plus as many again for each doubling of the input size beyond one
# task. Failing to converge by then indicates a long cascade of edge removals.
_MAX_PEELING_PASSES = 16
# A table with at most 1 / _SMALL_SHARE of all triangles is too small to store separately.
_SMALL_SHARE = 100


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute each node's core number, returning `(node, core)`.

    The core number is the largest `k` such that the node is in a subgraph of minimum degree `k`.
    `edges` must be a materialized table of canonical edges, such as `Graph.edges`.
    """
    return peel_levels(edges.select("a", "b")).selectExpr(
        "item AS node", "int(level) AS core"
    )


def truss_numbers(graph: Graph) -> DataFrame:
    """Compute each edge's truss number, returning `(a, b, truss)`.

    This is the largest `k` whose `k`-truss contains the edge, or 2 for an edge in no triangle.
    """
    graph = graph.with_edge_ids().coarsely_ranked()
    levels = peel_levels(
        materialize(find_triangles_with_edge_values(graph, "edge").select(*_SIDES))
    )
    return graph.edges.join(levels.toDF("edge", "level"), "edge", "left").selectExpr(
        "a", "b", "int(coalesce(level, 0) + 2) AS truss"
    )


def k_truss_edges(graph: Graph, k: int = 4) -> DataFrame:
    """Return the edges of the `k`-truss as `(a, b, support)`.

    The `k`-truss is the largest subgraph in which every edge is in at least `k - 2` triangles.

    Triangles and edge supports are materialized once and only scanned afterwards. Each pass removes
    the triangles with a low-support edge and decrements the support of their other edges, so only
    the changes are shuffled and written. If convergence is slow, this falls back to computing truss
    numbers for the remaining edges, which handles cascading removals within a task.
    """
    if k < 3:
        raise ValueError("k must be at least 3")
    triangles, n_triangles = materialize_with_count(
        find_ranked_triangles(graph.coarsely_ranked())
    )
    arc_profile = profile_keys(
        sum_by_key(_ARC_KEY, _explode_triangle_edges(triangles, "1 AS support")),
        _ARC_KEY,
        "support",
    )
    n_doublings = (arc_profile.n_rows // settings.task_rows(graph.spark)).bit_length()

    has_min_support = F.col("support") >= k - 2
    support_log = updated_support = arc_profile.table
    removed_batches, pending_batches = [], []
    for _ in range(_MAX_PEELING_PASSES * (1 + n_doublings)):
        pruned_edges, n_pruned = materialize_with_count(
            updated_support.filter(~has_min_support)
            .filter("support > 0")
            .select(_ARC_KEY)
        )
        logger.info("%d edges are too weak", n_pruned)
        if not n_pruned:
            return (
                sum_by_key(_ARC_KEY, support_log)
                .filter(has_min_support)
                .selectExpr(*CANONICAL_ENDPOINT_EXPRS, "support")
            )
        flagged_triangles = union_all(
            triangles.withColumn("is_new", F.lit(True)),
            *removed_batches,
            *pending_batches,
        )
        newly_removed = (
            arc_profile.hot.matching(
                _explode_triangle_edges(
                    flagged_triangles, "u", "v", "w", "side", "is_new"
                ),
                pruned_edges,
                n_pruned,
            )
            .groupBy("u", "v", "w")
            .agg(
                F.expr("bit_or(side) AS weak_sides"),
                F.expr("every(is_new <=> true) AS is_new"),
            )
            .filter("is_new")
        )
        latest_batch, totals = materialize_with_totals(
            union_all(newly_removed, *pending_batches),
            n_rows="count(*)",
            n_new="count(is_new)",
        )
        discard(pruned_edges)
        pending_batches = [latest_batch.drop("is_new")]
        if totals["n_rows"] * _SMALL_SHARE > n_triangles:
            removed_batches.append(pending_batches.pop())
        support_log = arc_profile.table.union(
            _support_decrements(union_all(*removed_batches, *pending_batches))
        )
        affected_edges = _support_decrements(latest_batch.filter("is_new")).select(
            _ARC_KEY
        )
        updated_support = sum_by_key(
            _ARC_KEY,
            arc_profile.hot.matching(support_log, affected_edges, 2 * totals["n_new"]),
        )

    remaining_graph = Graph.from_edges(
        sum_by_key(_ARC_KEY, support_log).filter(has_min_support)
    )
    truss_edges = truss_numbers(remaining_graph).filter(F.col("truss") >= k)
    return compute_edge_support(
        find_ranked_triangles(
            Graph.from_canonical(materialize(truss_edges.select("a", "b")))
        )
    )


def _explode_triangle_edges(triangles: DataFrame, *columns: str) -> DataFrame:
    """Explode each triangle into one `(src, dst, ...)` row per edge.

    `columns` may reference `side`, a bit flag identifying the edge within its triangle.
    """
    edges = triangles.selectExpr("*", "explode(array(1, 2, 4)) AS side")
    return edges.selectExpr(
        "if(side = 4, v, u) AS src", "if(side = 1, v, w) AS dst", *columns
    )


def _support_decrements(removed_triangles: DataFrame) -> DataFrame:
    """Return `(src, dst, support)` with a -1 for each surviving edge of `removed_triangles`.

    A pruned edge loses all its triangles at once, so it needs no decrement.
    """
    edges = _explode_triangle_edges(removed_triangles, "side & weak_sides AS is_weak")
    return edges.filter("is_weak = 0").selectExpr(*_ARC_KEY, "-1L AS support")


def triangle_densest_subgraph(graph: Graph, slack: float = 0.1) -> DataFrame:
    """Approximate the triangle-densest subgraph, returning `(node, n_triangles)`.

    The result has at least `1 / (3 + 3 * slack)` of the optimal density. Each pass removes every
    node whose triangle count is at most `1 + slack` times the best mean so far. This takes a
    logarithmic number of passes, and the densest set seen is returned (Tsourakakis, WWW 2015).
    """
    if slack <= 0:
        raise ValueError("slack must be positive")

    def profile_nodes(triangles: DataFrame) -> KeyProfile:
        return profile_keys(count_values(triangles, "u", "v", "w"), "key", "count")

    def mean_triangle_count(profile: KeyProfile) -> float:
        return profile.n_rows / max(profile.n_keys, 1)

    materialized_triangles = materialize(find_ranked_triangles(graph))
    best_profile = profile = profile_nodes(materialized_triangles)
    while profile.largest > (
        threshold := (1 + slack) * mean_triangle_count(best_profile)
    ):
        retained_nodes = profile.table.filter(F.col("count") > threshold).select("key")
        induced_triangles = materialized_triangles
        for vertex_col in "uvw":
            induced_triangles = profile.join(
                induced_triangles,
                retained_nodes.toDF(vertex_col),
                vertex_col,
                "left_semi",
            )
        # The node set only shrinks, so a table that is already small can be reused by later passes.
        if profile.n_rows > settings.task_rows(graph.spark):
            induced_triangles = materialize(induced_triangles)
            discard(materialized_triangles)
            materialized_triangles = induced_triangles
        profile = profile_nodes(induced_triangles)
        best_profile = max(best_profile, profile, key=mean_triangle_count)
    return best_profile.table.toDF("node", "n_triangles")
