"""Four-node motif counts: the six connected motifs, squares, and butterflies in bipartite graphs.

A square (4-cycle) is a pair of two-edge paths with the same endpoints. Only paths that start at
their highest-ranked node are enumerated. This finds each square once, and the work per edge is the
degree of its lower-ranked endpoint, so hubs are cheap (Chiba and Nishizeki, 1985).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.formulas import Expression, as_column, n_choose_2
from wedgework.operators.edges import half_edges
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    compute_edge_support,
    extend_fans,
    build_adjacency_lists,
    find_triangle_fans,
    explode_fans,
)
from wedgework.plans import settings
from wedgework.plans.aggregates import sum_by_key, unpivot_totals
from wedgework.plans.joins import estimate_task_count, tiled_join
from wedgework.plans.scratch import materialize
from wedgework.plans.skew import profile_keys

# Formulas that convert non-induced subgraph counts to induced counts.
INDUCED_MOTIF_FORMULAS = {
    "path": "path - 4 * square - 2 * tailed_triangle + 6 * diamond - 12 * clique",
    "star": "star - tailed_triangle + 2 * diamond - 4 * clique",
    "square": "square - diamond + 3 * clique",
    "tailed_triangle": "tailed_triangle - 4 * diamond + 12 * clique",
    "diamond": "diamond - 6 * clique",
    "clique": "clique",
}

_NEIGHBOR_OUTRANKS = (
    "neighbor_degree > degree OR (neighbor_degree = degree AND neighbor > node)"
)


def four_node_motifs(graph: Graph) -> DataFrame:
    """Return `(motif, n_sets)` for the six connected four-node motifs.

    Counts are decimals because star counts can overflow 64 bits. Only squares and cliques are
    searched for. The other counts are derived from degrees and triangle counts (Pinar, Seshadhri
    and Vishal, WWW 2017).
    """
    graph = graph.with_stored_arcs()
    adjacency_lists = materialize(build_adjacency_lists(graph))
    fans = find_triangle_fans(graph, adjacency_lists)
    support = materialize(compute_edge_support(explode_fans(fans)))
    nodes = sum_by_key(
        ["node"], graph.degrees, half_edges(support).select("node", "support")
    )
    paths = _descending_paths(
        graph.ranked_half_edges, _NEIGHBOR_OUTRANKS, 2 * graph.n_edges
    )

    def sum_product(*factors: Expression) -> Column:
        product = as_column(factors[0]).cast("decimal(38, 0)")
        for factor in factors[1:]:
            product = product * as_column(factor)
        return F.sum(product)

    non_induced_counts = sum_by_key(
        [],
        graph.arcs.agg(sum_product("src_degree - 1", "dst_degree - 1").alias("path")),
        support.agg(
            (-F.sum("support")).alias("path"),
            sum_product(n_choose_2("support")).alias("diamond"),
        ),
        nodes.agg(
            (sum_product(n_choose_2("degree"), "degree - 2") / 3)
            .cast("decimal(38, 0)")
            .alias("star"),
            sum_product("support div 2", "degree - 2").alias("tailed_triangle"),
        ),
        _count_diagonals(paths).agg(sum_product(n_choose_2("count")).alias("square")),
        extend_fans(graph, fans.select("ws"), adjacency_lists, "w").selectExpr(
            "sum(size(ws)) AS clique"
        ),
    )
    induced_counts = {
        motif: F.sum(F.expr(formula))
        for motif, formula in INDUCED_MOTIF_FORMULAS.items()
    }
    return unpivot_totals(non_induced_counts, induced_counts, "motif", "n_sets")


def node_square_counts(graph: Graph) -> DataFrame:
    """Return `(node, n_squares)` for each node in at least one 4-cycle.

    Cycles count whether or not they have chords. Paths are shuffled once, by their lower-ranked
    endpoint. Only hub-to-hub paths, which may be too many for one task, are pre-aggregated.
    """
    graph = graph.with_stored_arcs()
    adjacency = graph.ranked_half_edges
    spark = graph.spark
    paths = _descending_paths(adjacency, _NEIGHBOR_OUTRANKS, 2 * graph.n_edges)
    hub_path_counts = []
    if graph.hubs:
        is_hub = graph.hubs.n_shards("node") > 1
        min_hub_degree = graph.degrees.filter(is_hub).agg(F.min("degree")).first()[0]
        edges_to_hubs = adjacency.filter(F.col("neighbor_degree") >= min_hub_degree)
        midpoint_counts, diagonals = _count_midpoint_squares(
            _descending_paths(edges_to_hubs, _NEIGHBOR_OUTRANKS, 2 * graph.n_edges)
        )
        hub_path_counts = [midpoint_counts, _count_endpoint_squares(diagonals)]
        paths = paths.filter(graph.hubs.n_shards("far") == 1)
    n_paths = graph.arcs.agg(F.sum("src_degree")).first()[0] or 0
    n_partitions = max(
        estimate_task_count(spark, n_paths), n_paths // settings.task_rows(spark)
    )
    # A square has two paths, so each path contributes half a square to its endpoints.
    doubled_counts = (
        paths.repartition(n_partitions, "far")
        .withColumn("others", F.count("*").over(Window.partitionBy("top", "far")) - 1)
        .filter("others > 0")
        .selectExpr(
            "stack(3, middle, 2 * others, top, others, far, others) AS (node, halves)"
        )
    )
    hub_path_counts = [
        counts.selectExpr("node", "2 * n_squares AS halves")
        for counts in hub_path_counts
    ]
    return sum_by_key(["node"], doubled_counts, *hub_path_counts).selectExpr(
        "node", "halves div 2 AS n_squares"
    )


def membership_butterflies(members: DataFrame) -> DataFrame:
    """Return `(group_id, n_members, n_butterflies)` for each group.

    A butterfly is a 4-cycle in the bipartite membership graph: two members who share two groups.
    Ranking by degree limits the work for both very large groups and members of many groups. When a
    group and a member have equal degrees, the group ranks higher.
    """
    memberships = materialize(members.select("group_id", "node_id").dropna().distinct())
    group_profile, member_profile = (
        profile_keys(
            memberships.groupBy(key_col).agg(F.count("*").alias("degree")),
            key_col,
            "degree",
        )
        for key_col in memberships.columns
    )
    memberships = member_profile.attach(
        group_profile.attach(memberships, group_profile.table, "group_id"),
        member_profile.table,
        "node_id",
    )
    memberships = materialize(memberships)

    def find_paths_through(
        midpoint_col: str, endpoint_col: str, rank_condition: str
    ) -> DataFrame:
        adjacency = memberships.select(
            midpoint_col,
            f"{midpoint_col}_degree",
            endpoint_col,
            f"{endpoint_col}_degree",
        )
        adjacency = adjacency.toDF("node", "degree", "neighbor", "neighbor_degree")
        return _descending_paths(adjacency, rank_condition, group_profile.n_rows)

    group_paths = find_paths_through("node_id", "group_id", "neighbor_degree >= degree")
    member_paths = find_paths_through("group_id", "node_id", "neighbor_degree > degree")
    midpoint_counts, _ = _count_midpoint_squares(member_paths)
    endpoint_counts = _count_endpoint_squares(_count_diagonals(group_paths))
    totals = sum_by_key(
        ["node"],
        group_profile.table.toDF("node", "n_members"),
        endpoint_counts,
        midpoint_counts,
    )
    return totals.toDF("group_id", "n_members", "n_butterflies")


def _descending_paths(
    adjacency: DataFrame, rank_condition: str, n_half_edges: int
) -> DataFrame:
    """Return the two-edge paths `(top, middle, far)` in which `top` ranks highest."""
    adjacency = adjacency.filter("degree > 1 AND neighbor_degree > 1")
    oriented_edges = adjacency.filter(rank_condition).selectExpr(
        "node", "degree", "neighbor AS top", "neighbor_degree AS top_degree"
    )
    return (
        tiled_join(adjacency, oriented_edges, "node", "degree", n_half_edges)
        .filter(
            "neighbor_degree < top_degree OR (neighbor_degree = top_degree AND neighbor < top)"
        )
        .selectExpr("top", "node AS middle", "neighbor AS far")
    )


def _count_diagonals(paths: DataFrame) -> DataFrame:
    """Return `(top, far, count)` for endpoint pairs shared by multiple paths."""
    return paths.groupBy("top", "far").count().filter("count > 1")


def _count_endpoint_squares(diagonals: DataFrame) -> DataFrame:
    endpoints = F.explode(F.array("top", "far"))
    return diagonals.select(
        endpoints.alias("node"), n_choose_2("count").alias("n_squares")
    )


def _count_midpoint_squares(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return `(node, n_squares)` for each path's midpoint, and the materialized diagonals."""
    diagonals = profile_keys(_count_diagonals(paths), ["top", "far"], "count")
    midpoints = diagonals.join(paths, diagonals.table, ["top", "far"])
    return (
        midpoints.selectExpr("middle AS node", "count - 1 AS n_squares"),
        diagonals.table,
    )
