"""Partition a graph into disjoint, dense communities that cut few triangles.

A single community would trivially contain every triangle, so communities must also be dense.
Weighted community clustering (Prat-Pérez et al., WWW 2014) measures both properties. This module
optimizes it heuristically on the edges with triangle support: nodes take the label of a highly
clustered neighbor and move to their best-fitting community, and community fragments are merged.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import Expression, as_column, deterministic_uniform
from wedgework.operators.components import connected_components, with_component_totals
from wedgework.operators.edges import half_edges
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import find_ranked_triangles, build_support_graph
from wedgework.plans.aggregates import sum_by_key
from wedgework.plans.joins import salted_join
from wedgework.plans.scratch import discard, materialize
from wedgework.plans.skew import KeyedRows, profile_keys

logger = logging.getLogger(__name__)


def cohesive_partition(graph: Graph, min_merge_affinity: float = 0.08) -> DataFrame:
    """Return `(node, community, n_members, n_triangles, n_inside)` for every node.

    `community` is the lowest node id in the community, and `n_inside` counts the node's triangles
    within it. A node in no triangle forms a singleton. A community merges into a larger one if
    they share at least roughly `min_merge_affinity` of their edge weight; lower values give larger
    communities. The merge and move steps repeat while they increase the number of nodes with most
    of their triangles inside their own community.
    """
    ranked_triangles = materialize(find_ranked_triangles(graph.coarsely_ranked()))
    affinity_graph = _with_affinity(build_support_graph(ranked_triangles))
    triangles = KeyedRows(ranked_triangles, "u", graph.nodes)
    adjacency = KeyedRows(affinity_graph.half_edges, "neighbor", affinity_graph.nodes)
    labels = _move_nodes(
        affinity_graph, adjacency, _initialize_labels(affinity_graph, adjacency)
    )
    n_well_assigned = _count_well_assigned_nodes(
        graph, affinity_graph, triangles, labels
    )
    while True:
        merged_labels = _merge_small_communities(
            affinity_graph, adjacency, labels, min_merge_affinity
        )
        new_labels = _move_nodes(affinity_graph, adjacency, merged_labels)
        new_n_well_assigned = _count_well_assigned_nodes(
            graph, affinity_graph, triangles, new_labels
        )
        logger.info(
            "%d nodes close most of their triangles inside, after %d",
            new_n_well_assigned,
            n_well_assigned,
        )
        if new_n_well_assigned <= n_well_assigned:
            discard(merged_labels, new_labels)
            return _summarize_communities(graph, affinity_graph, triangles, labels)
        discard(merged_labels, labels)
        labels = new_labels
        n_well_assigned = new_n_well_assigned


def _with_affinity(support_graph: Graph) -> Graph:
    """Normalize edge support by the strength of both endpoints so that hubs do not dominate."""
    # Integer weights make sums independent of row order, which keeps the result deterministic.
    affinity_expr = (
        "ceil(1e6 * support / sqrt(double(a_strength) * b_strength)) AS pull"
    )
    edges = support_graph.with_degrees(support_graph.edges, "a", "b").selectExpr(
        "a", "b", affinity_expr
    )
    return Graph(materialize(edges), support_graph.nodes)


def _argmax_label(label_col: str, score: Expression) -> Column:
    """Return the label with the highest `score`, breaking ties consistently across groups and runs."""
    return F.max_by(
        label_col, as_column(score) * (1 + 1e-6 * deterministic_uniform(0, label_col))
    )


def _initialize_labels(affinity_graph: Graph, adjacency: KeyedRows) -> DataFrame:
    """Return `(node, label)`, where the label is the most clustered of the node and its neighbors."""
    scores = affinity_graph.degrees.selectExpr(
        "node AS neighbor", "strength / pow(degree, 1.5) AS appeal"
    )
    candidates = adjacency.join(scores, affinity_graph.n_nodes).drop("pull")
    candidates = candidates.unionByName(scores.withColumn("node", F.col("neighbor")))
    return materialize(
        candidates.groupBy("node").agg(
            _argmax_label("neighbor", "appeal").alias("label")
        )
    )


def _move_nodes(
    affinity_graph: Graph, adjacency: KeyedRows, labels: DataFrame
) -> DataFrame:
    """Move each node to its best community by affinity, penalizing non-adjacent members."""
    sizes = labels.groupBy("label").agg(F.count("*").alias("n_members"))
    assignments = affinity_graph.nodes.join(labels, sizes, "label").select(
        "node", "label", "n_members"
    )
    neighbor_assignments = assignments.withColumnRenamed("node", "neighbor")
    labeled_edges = adjacency.join(neighbor_assignments, affinity_graph.n_nodes)
    candidates = sum_by_key(
        assignments.columns,
        labeled_edges.selectExpr(*assignments.columns, "pull", "1 AS n_known"),
        assignments.selectExpr("*", "1 AS n_known"),
    )
    # Affinity is cubed because the fraction of internal triangles falls faster than that of edges.
    score_expr = "pow(pull, 3) / (degree + n_members - n_known)"
    candidates = affinity_graph.nodes.join(candidates, affinity_graph.degrees, "node")
    return materialize(
        candidates.groupBy("node").agg(
            _argmax_label("label", score_expr).alias("label")
        )
    )


def _merge_small_communities(
    affinity_graph: Graph,
    adjacency: KeyedRows,
    labels: DataFrame,
    min_merge_affinity: float,
) -> DataFrame:
    """Merge each community into the larger one with the highest affinity, if it meets the threshold."""
    edges = adjacency.join(
        labels.toDF("neighbor", "b_label"), affinity_graph.n_nodes
    ).filter("node < neighbor")
    community_edges = affinity_graph.nodes.attach(
        edges.withColumnRenamed("node", "a"), labels, "a"
    ).selectExpr(
        "least(a_label, b_label) AS a", "greatest(a_label, b_label) AS b", "pull"
    )
    community_edges = materialize(sum_by_key(["a", "b"], community_edges))
    incident_weights = half_edges(community_edges).selectExpr(
        "node AS label", "pull AS volume", "1 AS n_bonds"
    )
    communities = profile_keys(
        sum_by_key(["label"], incident_weights), "label", "n_bonds"
    )
    merge_targets = (
        communities.attach(community_edges.filter("a < b"), communities.table, "a", "b")
        .selectExpr(
            "if(a_volume < b_volume, a, b) AS label",
            "if(a_volume < b_volume, b, a) AS larger",
            "pull / sqrt(double(a_volume) * b_volume) AS bond",
        )
        .filter(F.col("bond") >= min_merge_affinity)
        .groupBy("label")
        .agg(_argmax_label("larger", "bond").alias("larger"))
    )
    # Merges can chain to any depth, so resolve them with connected components.
    label_mapping = connected_components(
        materialize(merge_targets.toDF("a", "b"))
    ).toDF("label", "union")
    merged_labels = communities.join(labels, label_mapping, "label", "left")
    merged_labels = materialize(
        merged_labels.selectExpr("node", "coalesce(union, label) AS label")
    )
    discard(community_edges, communities.table)
    return merged_labels


def _community_triangle_counts(
    graph: Graph, affinity_graph: Graph, triangles: KeyedRows, labels: DataFrame
) -> list[DataFrame]:
    """Return `(node, n_triangles)`, and a `(node, n_inside)` row per vertex of each internal triangle."""
    internal_triangles = triangles.join(
        labels.toDF("u", "label"), affinity_graph.n_nodes
    )
    for vertex_col in "vw":
        members = labels.toDF(vertex_col, "label")
        internal_triangles = salted_join(
            internal_triangles,
            members,
            members.columns,
            "left_semi",
            n_shards=graph.hubs.n_shards(vertex_col),
            n_few=affinity_graph.n_nodes,
        )
    return [
        affinity_graph.degrees.selectExpr("node", "strength div 2 AS n_triangles"),
        internal_triangles.selectExpr(
            "explode(array(u, v, w)) AS node", "1 AS n_inside"
        ),
    ]


def _count_well_assigned_nodes(
    graph: Graph, affinity_graph: Graph, triangles: KeyedRows, labels: DataFrame
) -> int:
    """Count the nodes with more than half of their triangles inside their own community."""
    nodes = sum_by_key(
        ["node"], *_community_triangle_counts(graph, affinity_graph, triangles, labels)
    )
    return nodes.filter("2 * n_inside > n_triangles").count()


def _summarize_communities(
    graph: Graph, affinity_graph: Graph, triangles: KeyedRows, labels: DataFrame
) -> DataFrame:
    """Assign community ids and count each node's intra-community triangles."""
    members = with_component_totals(
        labels.toDF("node", "component"), community=F.min("node")
    )
    triangle_counts = _community_triangle_counts(
        graph, affinity_graph, triangles, labels
    )
    nodes = sum_by_key(
        ["node"],
        graph.degrees.select("node"),
        members.drop("component"),
        *triangle_counts,
    )
    return nodes.selectExpr(
        "node",
        "if(n_members = 0, node, community) AS community",
        "greatest(n_members, 1) AS n_members",
        "n_triangles",
        "n_inside",
    )
