"""Community detection using connected components of the graph, its triangles or its strong edges."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.analytics.clustering import embedded_edges
from wedgework.functions.kernels import merge_bundles, triangle_pieces
from wedgework.operators.components import connected_components, with_component_totals
from wedgework.operators.edges import CANONICAL_ENDPOINT_EXPRS, half_edges, node_degrees
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import node_triangles, find_ranked_triangles
from wedgework.plans.aggregates import union_all
from wedgework.plans.joins import repartition_for_fanout
from wedgework.plans.scratch import discard, materialize


def component_triangles(graph: Graph) -> DataFrame:
    """Count the nodes, edges and triangles in each connected component.

    Returns `(component, n_nodes, n_edges, n_triangles)`, where `component` is the minimum node id.
    """
    return (
        node_triangles(graph)
        .join(connected_components(graph.edges).toDF("node", "label"), "node")
        .groupBy("label")
        .agg(
            F.min("node").alias("component"),
            F.count("*").alias("n_nodes"),
            F.expr("sum(degree) div 2 AS n_edges"),
            F.expr("sum(n_triangles) div 3 AS n_triangles"),
        )
        .drop("label")
    )


def triangle_communities(graph: Graph) -> DataFrame:
    """Return `(a, b, community_a, community_b, n_edges)` for every edge in a triangle.

    Edges connected by a chain of edge-adjacent triangles form a community, identified by its
    minimum edge. Each batch of triangles is first reduced to local components (`pieces`), and only
    those are merged across tasks. Edges are grouped into arrays (bundles) by their lower-ranked
    endpoint, which keeps the arrays small, and are exploded only in the final result.
    """
    bundles = _build_edge_bundles(graph)
    components = connected_components(_link_bundle_representatives(bundles)).toDF(
        "leader", "component"
    )
    labeled = (
        bundles.selectExpr("src", "dsts", "pieces[0] AS leader")
        .join(components, "leader", "left")
        .selectExpr("src", "dsts", "coalesce(component, leader) AS component")
    )
    with_totals = with_component_totals(
        labeled,
        least_edge=F.expr(
            "min(struct(least(src, dsts[0]) AS a, greatest(src, dsts[0]) AS b))"
        ),
        n_edges=F.sum(F.size("dsts")),
    )
    return with_totals.withColumn("dst", F.explode("dsts")).selectExpr(
        *CANONICAL_ENDPOINT_EXPRS,
        "least_edge.a AS community_a",
        "least_edge.b AS community_b",
        "n_edges",
    )


def _build_edge_bundles(graph: Graph) -> DataFrame:
    """Materialize `(src, dsts, pieces)`: distinct triangle edges with their local component ids."""
    # Triangles are enumerated by middle vertex, so this sort order keeps each edge in few batches.
    # The ordering is total, so local component ids are deterministic across task retries.
    triangles = find_ranked_triangles(graph.coarsely_ranked()).sortWithinPartitions(
        "v", "u", "w"
    )
    local_bundles = triangles.withColumn(
        "id", F.monotonically_increasing_id()
    ).mapInArrow(
        lambda batches: map(triangle_pieces, batches),
        "src bigint, dsts array<bigint>, piece bigint",
    )
    return materialize(
        repartition_for_fanout(local_bundles, "src", n_rows=graph.n_edges)
        .sortWithinPartitions("src")
        .selectExpr("src", "dsts", "array(piece) AS pieces")
        .mapInArrow(
            merge_bundles, "src bigint, dsts array<bigint>, pieces array<bigint>"
        ),
        compression="zstd",
    )


def _link_bundle_representatives(bundles: DataFrame) -> DataFrame:
    """Materialize `(a, b)` edges between representatives of bundles that share a local component.

    A bundle's representative (`leader`) is its minimum local component id. Each local component
    comes from a single batch of triangles, which bounds the number of bundles it appears in.
    """
    return materialize(
        repartition_for_fanout(
            bundles.selectExpr("pieces[0] AS leader", "explode(pieces) AS piece"),
            "piece",
        )
        .groupBy("piece")
        .agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
        .selectExpr("leaders[0] AS a", "explode(leaders) AS b")
        .filter("a < b")
        .distinct()
    )


def structural_clusters(
    graph: Graph, min_similarity: float = 0.5, min_strong_edges: int = 3
) -> DataFrame:
    """Cluster nodes with SCAN (Xu et al., KDD 2007) and return `(node, role, cluster_id)`.

    An edge is strong if the cosine similarity of its endpoints' closed neighborhoods is at least
    `min_similarity`. A `core` node has at least `min_strong_edges` strong edges. Cores connected by
    strong edges form a cluster, identified by its minimum core id. A `border` node has a strong
    edge to a core. Any other node is a `bridge` if it has neighbors in multiple clusters and an
    `outlier` otherwise.
    """
    strong_edges = _find_strong_edges(graph, min_similarity)
    cores = _cluster_core_nodes(graph, strong_edges, min_strong_edges)
    core_neighbors = graph.nodes.join(half_edges(strong_edges), cores, "node")
    members = materialize(
        cores.selectExpr("node", "cluster_id", "true AS is_core")
        .union(core_neighbors.selectExpr("neighbor", "cluster_id", "false"))
        .groupBy("node")
        .agg(
            F.bool_or("is_core").alias("is_core"),
            F.min("cluster_id").alias("cluster_id"),
        )
    )
    neighbor_clusters = graph.nodes.attach(
        graph.half_edges, members.drop("is_core"), "neighbor"
    )
    role = (
        F.when(F.bool_or("is_core"), "core")
        .when(F.count("cluster_id") > 0, "border")
        .when(F.min("neighbor_cluster_id") < F.max("neighbor_cluster_id"), "bridge")
        .otherwise("outlier")
    )
    return (
        union_all(members, neighbor_clusters.select("node", "neighbor_cluster_id"))
        .groupBy("node")
        .agg(role.alias("role"), F.min("cluster_id").alias("cluster_id"))
    )


def _find_strong_edges(graph: Graph, min_similarity: float) -> DataFrame:
    # Compare squared values in integer arithmetic so a similarity exactly at the threshold passes.
    threshold_sq = Fraction(str(min_similarity)) ** 2
    overlap, a_size, b_size = (
        F.expr(size).cast("decimal(12, 0)")
        for size in ("support + 2", "a_degree + 1", "b_degree + 1")
    )
    is_strong = (
        overlap * overlap * threshold_sq.denominator
        >= a_size * b_size * threshold_sq.numerator
    )
    return materialize(embedded_edges(graph).filter(is_strong).select("a", "b"))


def _cluster_core_nodes(
    graph: Graph, strong_edges: DataFrame, min_strong_edges: int
) -> DataFrame:
    """Return `(node, cluster_id)` for each core node."""
    cores = (
        node_degrees(strong_edges)
        .filter(F.col("degree") >= min_strong_edges)
        .select("node")
    )
    core_edges = strong_edges
    for endpoint in ("a", "b"):
        core_edges = graph.nodes.join(
            core_edges, cores.toDF(endpoint), endpoint, "left_semi"
        )
    # Add self-loops so that isolated cores form singleton clusters.
    core_edges = materialize(
        core_edges.unionByName(cores.selectExpr("node AS a", "node AS b"))
    )
    clusters = with_component_totals(
        connected_components(core_edges), cluster_id=F.min("node")
    )
    return clusters.select("node", "cluster_id")
