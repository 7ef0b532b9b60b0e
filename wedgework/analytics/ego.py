"""Ego networks: a node, its neighbors and the edges among them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.kernels import circle_sizes
from wedgework.operators.components import connected_components
from wedgework.operators.graph import Graph
from wedgework.operators.overlap import NeighborSets
from wedgework.operators.pairs import build_ego_networks
from wedgework.operators.triangles import (
    node_triangles,
    find_ranked_triangles,
    explode_triangle_vertices,
    find_triangles_with_edge_values,
)
from wedgework.plans import settings
from wedgework.plans.aggregates import sum_by_key, union_all
from wedgework.plans.joins import repartition_for_fanout
from wedgework.plans.scratch import materialize, materialize_with_totals
from wedgework.plans.skew import count_values, profile_keys, hot_key_threshold


def ego_network_features(graph: Graph) -> DataFrame:
    """Return `(node, degree, n_inner, n_leaving, conductance)` for each node's ego network.

    All features are derived from degrees and triangle counts, without building the ego networks.
    """
    edge_contributions = graph.ranked_half_edges.selectExpr(
        "node", "1 AS degree", "neighbor_degree + 1 AS volume"
    )
    volume = F.col("volume")
    n_inner = F.expr("degree + n_triangles")
    cut_size = volume - 2 * n_inner
    return sum_by_key(
        ["node"],
        edge_contributions,
        explode_triangle_vertices(find_ranked_triangles(graph)),
    ).select(
        "node",
        "degree",
        n_inner.alias("n_inner"),
        cut_size.alias("n_leaving"),
        F.try_divide(cut_size, F.least(volume, 2 * graph.n_edges - volume)).alias(
            "conductance"
        ),
    )


def structural_holes(graph: Graph) -> DataFrame:
    """Compute Burt's brokerage measures as `(node, effective_size, network_constraint)`."""
    triangle_edges = find_triangles_with_edge_values(
        graph, "struct(src_degree, dst_degree)"
    ).selectExpr(
        "stack(3, u, v, 1 / uw.dst_degree, u, w, 1 / uv.dst_degree, v, w, 1 / uv.src_degree)"
        " AS (x, y, indirect)",
        "1 AS support",
    )
    # Each edge adds (1 + indirect)^2 to the constraint; the constant terms sum to the degree.
    endpoints = sum_by_key(["x", "y"], triangle_edges).selectExpr(
        "explode(array(x, y)) AS node", "support", "indirect * (2 + indirect) AS extra"
    )
    return sum_by_key(["node"], graph.degrees, endpoints).selectExpr(
        "node",
        "degree - support / degree AS effective_size",
        "(degree + extra) / degree / degree AS network_constraint",
    )


def ego_networks(graph: Graph, centers: DataFrame) -> DataFrame:
    """Return `(center, a, b)` for every edge in the ego network of each `node` in `centers`.

    The triangle search covers only edges incident to the centers, not the whole graph.
    """
    incident_edges = graph.hubs.join(
        graph.half_edges, centers.select("node"), "node", "left_semi"
    )
    center_edges = materialize(incident_edges.selectExpr("node AS a", "neighbor AS b"))
    neighbor_edges = (
        NeighborSets.of(graph)
        .common(center_edges, busy=graph.hubs)
        .filter("b < neighbor")
    )
    return (
        center_edges.selectExpr("a", "least(a, b)", "greatest(a, b)")
        .union(neighbor_edges.select("a", "b", "neighbor"))
        .toDF("center", "a", "b")
    )


def neighborhood_circles(graph: Graph) -> DataFrame:
    """Summarize the connected components (circles) among each node's neighbors.

    Returns `(node, n_circles, n_singles, largest_circle)`.
    """
    component_dfs = _neighborhood_components(materialize(find_ranked_triangles(graph)))
    n_singletons = F.expr("sum(degree) - coalesce(sum(size), 0)")
    return (
        union_all(graph.degrees, *component_dfs)
        .groupBy("node")
        .agg(
            (n_singletons + F.count("size")).alias("n_circles"),
            n_singletons.alias("n_singles"),
            F.coalesce(F.max("size"), F.lit(1)).alias("largest_circle"),
        )
    )


def _neighborhood_components(triangles: DataFrame) -> list[DataFrame]:
    """Return `(node, size)` DataFrames whose union has one row per non-singleton component.

    Each triangle connects two neighbors of each of its vertices. Non-hub neighborhoods are batched
    into blocks and processed locally. Hub neighborhoods are processed together in one distributed
    connected components run.
    """
    spark = triangles.sparkSession
    node_profile = profile_keys(count_values(triangles, "u", "v", "w"), "key", "count")
    corners = triangles.selectExpr(
        "stack(3, u, v, w, v, u, w, w, u, v) AS (node, a, b)"
    )
    block_rows = min(
        hot_key_threshold(spark, node_profile.n_rows), settings.task_rows(spark)
    )
    hub_threshold = max(block_rows, settings.min_block_rows(spark))

    component_dfs = []
    if node_profile.largest > hub_threshold:
        hubs = node_profile.table.filter(F.col("count") > hub_threshold).selectExpr(
            "key AS node"
        )
        max_hubs = node_profile.n_rows // hub_threshold
        component_dfs.append(
            _hub_neighborhood_components(
                node_profile.hot.join(corners, hubs, "node", "left_semi", max_hubs)
            )
        )
        corners = node_profile.hot.join(corners, hubs, "node", "left_anti", max_hubs)

    block = F.pmod(F.xxhash64("node"), 1 + node_profile.n_rows // block_rows)
    blocks = repartition_for_fanout(
        corners.withColumn("block", block), "block", n_rows=node_profile.n_rows
    )
    return [
        *component_dfs,
        blocks.groupBy("block").applyInArrow(circle_sizes, "node bigint, size bigint"),
    ]


def _hub_neighborhood_components(corners: DataFrame) -> DataFrame:
    ego_edges, ego_vertices = build_ego_networks(corners)
    sizes = (
        connected_components(ego_edges)
        .groupBy("component")
        .count()
        .toDF("spoke", "size")
    )
    return sizes.join(ego_vertices, "spoke").select("node", "size")


def ego_anomaly_scores(graph: Graph) -> DataFrame:
    """Return `(node, degree, n_inner, expected, score)` for nodes with at least two neighbors.

    Fits a power law of ego network edge count against degree. Stars fall far below the fit and
    near-cliques far above it (Akoglu, McGlohon and Faloutsos, PAKDD 2010).
    """
    nodes, fit = materialize_with_totals(
        node_triangles(graph)
        .filter("degree >= 2")
        .selectExpr("node", "degree", "degree + n_triangles AS n_inner"),
        mean_x="coalesce(avg(ln(degree)), 0D)",
        mean_y="coalesce(avg(ln(n_inner)), 0D)",
        slope="if(min(degree) < max(degree), regr_slope(ln(n_inner), ln(degree)), 0D)",
    )
    expected = F.exp(fit["mean_y"] + fit["slope"] * (F.ln("degree") - fit["mean_x"]))
    deviation = F.expr("abs(n_inner - expected)")
    ratio = F.expr("greatest(n_inner, expected) / least(n_inner, expected)")
    score = F.when(deviation < F.col("n_inner") * 1e-6, 0.0).otherwise(
        ratio * F.log1p(deviation)
    )
    return nodes.withColumn("expected", expected).withColumn("score", score)
