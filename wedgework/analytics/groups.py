"""Triangle metrics within and across predefined groups of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import safe_divide
from wedgework.operators.graph import Graph
from wedgework.operators.overlap import NeighborSets
from wedgework.operators.triangles import node_triangles, find_ranked_triangles
from wedgework.plans.scratch import materialize
from wedgework.plans.skew import find_hot_keys, profile_keys


def district_triangle_mix(graph: Graph, nodes: DataFrame) -> DataFrame:
    """Count the triangles with one, two or three vertices in each district.

    Returns `(district, n_one, n_two, n_three)`. Nodes that have no district or are missing from
    `nodes` are grouped under the null district.
    """
    n_in_district = sum(
        F.expr(f"int({vertex}_district <=> district)") for vertex in "uvw"
    )
    return (
        graph.hubs.attach(
            find_ranked_triangles(graph), nodes.select("node_id", "district"), *"uvw"
        )
        .selectExpr(
            "*", "explode(array(u_district, v_district, w_district)) AS district"
        )
        .select("district", n_in_district.alias("n_alike"))
        .groupBy("district")
        .agg(
            F.expr("count_if(n_alike = 1) AS n_one"),
            F.expr("count_if(n_alike = 2) div 2 AS n_two"),
            F.expr("count_if(n_alike = 3) div 3 AS n_three"),
        )
    )


def group_cohesion(graph: Graph, members: DataFrame) -> DataFrame:
    """Return `(group_id, n_members, n_edges, n_triangles, participation)` for overlapping groups.

    Each membership gets a surrogate key (`seat`). An edge connects two memberships in every group
    that contains both endpoints. This yields the disjoint union of the groups' induced subgraphs,
    so all groups are counted at once. A group's members are never collected, and a node that
    belongs to very many groups never has them enumerated per edge.
    """
    memberships = materialize(
        members.select("group_id", "node_id")
        .distinct()
        .withColumn("seat", F.monotonically_increasing_id())
    )
    node_groups = memberships.filter("node_id IS NOT NULL").selectExpr(
        "node_id AS node", "group_id AS neighbor", "seat"
    )
    node_profile = profile_keys(
        node_groups.groupBy("node").agg(F.count("*").alias("degree")), "node", "degree"
    )
    group_sets = NeighborSets(
        node_groups,
        node_profile,
        popular=find_hot_keys(node_groups, node_profile.n_rows, "neighbor"),
    )
    intra_group_edges = group_sets.common(
        graph.edges.select("a", "b"), busy=graph.hubs
    ).selectExpr(
        "least(small_seat, big_seat) AS a", "greatest(small_seat, big_seat) AS b"
    )
    per_membership = node_triangles(
        Graph.from_canonical(materialize(intra_group_edges))
    )
    return (
        memberships.join(
            per_membership.withColumnRenamed("node", "seat"), "seat", "left"
        )
        .groupBy("group_id")
        .agg(
            F.count("node_id").alias("n_members"),
            F.expr("coalesce(sum(degree), 0) div 2 AS n_edges"),
            F.expr("coalesce(sum(n_triangles), 0) div 3 AS n_triangles"),
            safe_divide("count_if(n_triangles > 0)", "count(node_id)").alias(
                "participation"
            ),
        )
    )
