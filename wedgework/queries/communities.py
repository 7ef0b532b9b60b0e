"""Queries for dense subgraph discovery and community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import cohesion, communities, local_clusters, partition
from wedgework.operators.edges import canonical_edges
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import materialize
from wedgework.queries.inputs import read_flagged_nodes, read_graph
from wedgework.queries.sql import GRAPH_CTES
from wedgework.sources.tables import read_table


def k_truss_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 4-truss, the largest subgraph in which every edge is in at least two triangles.

    Returns `(a, b, support)`, counting only the triangles within the truss.
    """
    return cohesion.k_truss_edges(read_graph(spark, sf_dir), k=4)


K_TRUSS_EDGES_SQL = f"""
    WITH RECURSIVE {GRAPH_CTES},
    passes AS (
        SELECT 0 AS pass, a, b, c, true AS shrank FROM triangles
        UNION ALL
        SELECT pass + 1, a, b, c, min(weakest) OVER () < 2
        FROM (
            SELECT pass, a, b, c, min(support) AS weakest
            FROM (
                SELECT *, count(*) OVER (PARTITION BY side) AS support
                FROM (SELECT *, unnest([[a, b], [a, c], [b, c]]) AS side FROM passes WHERE shrank)
            )
            GROUP BY ALL
        )
        QUALIFY weakest >= 2
    )
    SELECT side[1] AS a, side[2] AS b, count(*) AS support
    FROM (SELECT unnest([[a, b], [a, c], [b, c]]) AS side FROM passes WHERE NOT shrank)
    GROUP BY side"""


def truss_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each edge's truss number, the largest `k` for which it is in the k-truss.

    Returns `(a, b, truss)`. The value is 2 for an edge in no triangle and at least `n` for an edge
    in a clique of size `n`.
    """
    return cohesion.truss_numbers(read_graph(spark, sf_dir))


def core_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each node's core number, which bounds the size of any clique containing it.

    Returns `(node, core)`, where `core` is the largest `k` for which the node belongs to a subgraph
    with minimum degree `k`.
    """
    edges = canonical_edges(read_table(spark, sf_dir, "graph_edges"))
    return cohesion.core_numbers(materialize(edges))


def triangle_densest_subgraph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the triangle-densest subgraph.

    Its density (triangles per node) is at least 0.3 times the optimum. Returns
    `(node, n_triangles)`, counting only the triangles within the subgraph.
    """
    return cohesion.triangle_densest_subgraph(read_graph(spark, sf_dir))


def component_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the nodes, edges and triangles in each connected component.

    Returns `(component, n_nodes, n_edges, n_triangles)`; `component` is the minimum node id.
    """
    return communities.component_triangles(read_graph(spark, sf_dir))


def triangle_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find overlapping communities of triangles connected by shared edges.

    Returns `(a, b, community_a, community_b, n_edges)` for every edge in a triangle. A community is
    identified by its smallest edge, and a node may belong to several communities.
    """
    return communities.triangle_communities(read_graph(spark, sf_dir))


def truss_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find overlapping communities in the 5-truss, where every edge is in at least three triangles.

    On the full graph, incidental triangles merge most edges into a single community; the truss
    excludes them. Returns the same columns as `triangle_communities` for every edge in the truss.
    """
    truss = cohesion.k_truss_edges(read_graph(spark, sf_dir), k=5).select("a", "b")
    return communities.triangle_communities(Graph.from_canonical(materialize(truss)))


def structural_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster nodes by common neighbors and classify unclustered nodes as bridges or outliers.

    Returns `(node, role, cluster_id)`. `core` and `border` nodes have a cluster; `bridge` and
    `outlier` nodes do not.
    """
    return communities.structural_clusters(read_graph(spark, sf_dir))


def cohesive_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition all nodes into disjoint, cohesive communities that cut few triangles.

    Returns `(node, community, n_members, n_triangles, n_inside)`, which shows how well each node
    fits its community.
    """
    return partition.cohesive_partition(read_graph(spark, sf_dir))


def local_triangle_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find a small cluster with low triangle conductance around each node flagged as spam.

    Identifies the spam ring that the seed node belongs to. Returns
    `(seed, node, rank, n_members, n_cut, conductance)`.
    """
    seeds = read_flagged_nodes(spark, sf_dir)
    return local_clusters.local_triangle_clusters(read_graph(spark, sf_dir), seeds)
