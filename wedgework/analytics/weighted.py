"""Triangle analytics on weighted graphs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import safe_divide
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    sort_vertices_by_id,
    find_triangles_with_edge_values,
)
from wedgework.plans.aggregates import sum_by_key, top_n_rows
from wedgework.plans.scratch import materialize_with_count

# Minimum growth factor for the number of rows searched after an attempt finds too few triangles.
_WIDENING_FACTOR = 4


def weighted_graph(edges: DataFrame) -> Graph:
    """Build a graph from `(src, dst, weight)` rows, using each edge's max weight (at least 1)."""
    return Graph.from_edges(edges, weight="bigint(greatest(max(weight), 1))")


def weighted_clustering(graph: Graph) -> DataFrame:
    """Return `(node, strength, clustering)` as defined by Barrat et al. (PNAS, 2004)."""
    incident_edges = graph.half_edges.selectExpr(
        "node", "1 AS degree", "weight AS strength"
    )
    closed_wedge_weights = find_triangles_with_edge_values(
        graph, "double(weight)"
    ).selectExpr("stack(3, u, uv + uw, v, uv + vw, w, uw + vw) AS (node, closing)")
    clustering = safe_divide("closing", "double(strength) * (degree - 1)").alias(
        "clustering"
    )
    return sum_by_key(["node"], incident_edges, closed_wedge_weights).select(
        "node", "strength", clustering
    )


def heaviest_triangles(edges: DataFrame, n: int = 100) -> DataFrame:
    """Return `(rank, a, b, c, min_weight, total_weight)` for the top `n` triangles by `min_weight`.

    If the raw `(src, dst, weight)` rows at or above a weight threshold already form `n` triangles,
    no other triangle can outrank them. The highest-weight rows are therefore searched first, with a
    fallback to the full graph if they yield too few. The result is exact either way.
    """
    for threshold in _candidate_weight_thresholds(edges, n):
        top_triangles, n_found = materialize_with_count(
            _top_triangles_by_weight(edges.filter(F.col("weight") >= threshold), n)
        )
        if n_found == n:
            return top_triangles
    return _top_triangles_by_weight(edges, n)


def _top_triangles_by_weight(edges: DataFrame, n: int) -> DataFrame:
    triangles = sort_vertices_by_id(
        find_triangles_with_edge_values(weighted_graph(edges), "weight"),
        F.expr("least(uv, uw, vw) AS min_weight"),
        F.expr("uv + uw + vw AS total_weight"),
    )
    return top_n_rows(
        triangles, n, F.desc("min_weight"), F.desc("total_weight"), "a", "b", "c"
    )


def _candidate_weight_thresholds(edges: DataFrame, n: int) -> Iterator[int]:
    """Yield descending powers of two that keep at most half the rows, yet enough for `n` triangles."""
    exponent = F.expr("floor(log2(greatest(weight, 1)))")
    histogram = sorted(edges.groupBy(exponent).count().collect(), reverse=True)
    n_rows = sum(count for _, count in histogram)
    # A fraction p of the edges retains about p^3 of the triangles; assume one triangle per row.
    min_rows = n ** (1 / 3) * n_rows ** (2 / 3)
    n_selected = 0
    for power, count in histogram:
        n_selected += count
        if power > 0 and min_rows <= n_selected <= n_rows / 2:
            yield 2**power
            min_rows = _WIDENING_FACTOR * n_selected
