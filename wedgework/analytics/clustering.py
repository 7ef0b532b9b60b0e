"""Clustering metrics for nodes, edges and the whole graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import n_choose_2, safe_divide
from wedgework.operators.edges import half_edges
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    compute_edge_support,
    node_triangles,
    find_ranked_triangles,
    explode_triangle_vertices,
    explode_triangle_edges,
)
from wedgework.plans.aggregates import sum_by_key, top_n_per_key


def local_clustering(graph: Graph) -> DataFrame:
    """Compute local clustering coefficients, returning `(node, degree, n_triangles, clustering)`."""
    clustering = safe_divide("n_triangles", "double(degree) * (degree - 1) / 2")
    return node_triangles(graph).withColumn("clustering", clustering)


def closure_coefficients(graph: Graph) -> DataFrame:
    """Compute local closure coefficients, returning `(node, n_paths, n_triangles, closure)`.

    `closure` is the fraction of length-2 paths from a node that are closed. Clustering measures
    whether a node's neighbors are adjacent to each other; closure measures whether the node is
    adjacent to its neighbors' neighbors (Yin, Benson and Leskovec, WSDM 2019).
    """
    paths = graph.ranked_half_edges.selectExpr("node", "neighbor_degree - 1 AS n_paths")
    totals = sum_by_key(
        ["node"], paths, explode_triangle_vertices(find_ranked_triangles(graph))
    )
    return totals.withColumn("closure", safe_divide("2 * n_triangles", "n_paths"))


def graph_transitivity(graph: Graph) -> DataFrame:
    """Return one row with graph-wide counts, transitivity and the average clustering coefficient."""
    node_metrics = local_clustering(graph).select(
        F.lit(1).alias("n_nodes"),
        "degree",
        n_choose_2("degree").alias("n_wedges"),
        F.col("n_triangles").alias("n_closed"),
        "clustering",
    )
    return sum_by_key([], node_metrics).select(
        "n_nodes",
        F.expr("degree div 2 AS n_edges"),
        "n_wedges",
        F.expr("n_closed div 3 AS n_triangles"),
        safe_divide("n_closed", "n_wedges").alias("transitivity"),
        safe_divide("clustering", "n_nodes").alias("avg_clustering"),
    )


def clustering_by_degree(graph: Graph) -> DataFrame:
    """Return `(degree, n_nodes, n_corners, avg_clustering)` for each distinct degree."""
    avg_clustering = safe_divide(
        "n_corners", "double(n_nodes) * degree * (degree - 1) / 2"
    )
    return (
        node_triangles(graph)
        .groupBy("degree")
        .agg(F.count("*").alias("n_nodes"), F.sum("n_triangles").alias("n_corners"))
        .withColumn("avg_clustering", avg_clustering)
    )


def embedded_edges(graph: Graph) -> DataFrame:
    """Return `(a, b, a_degree, b_degree, support)` for all edges, including those in no triangle."""
    edges = graph.with_degrees(graph.edges.select("a", "b"), "a", "b")
    return sum_by_key(
        ["a", "b"], edges, explode_triangle_edges(find_ranked_triangles(graph))
    )


def edge_triangle_support(graph: Graph) -> DataFrame:
    """Return each edge's triangle count and neighborhood overlap as `(a, b, support, overlap)`."""
    overlap = safe_divide("support", "a_degree + b_degree - 2 - support")
    return embedded_edges(graph).select("a", "b", "support", overlap.alias("overlap"))


def triangle_backbone(graph: Graph, edges_per_node: int = 3) -> DataFrame:
    """Select each node's top edges by triangle support, returning `(a, b, support, mutual)`.

    Ties are broken by lowest neighbor id. `mutual` is true if both endpoints selected the edge.
    """
    candidate_edges = half_edges(compute_edge_support(find_ranked_triangles(graph)))
    return (
        top_n_per_key(
            candidate_edges, "node", edges_per_node, F.desc("support"), "neighbor"
        )
        .selectExpr(
            "least(node, neighbor) AS a", "greatest(node, neighbor) AS b", "support"
        )
        .groupBy("a", "b", "support")
        .agg((F.count("*") == 2).alias("mutual"))
    )
