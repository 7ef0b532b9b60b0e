"""Triangle-based node rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import safe_divide
from wedgework.operators.edges import half_edges
from wedgework.operators.graph import Graph, neighbor_chunks
from wedgework.operators.triangles import (
    count_triangles_per_node,
    find_ranked_triangles,
    build_support_graph,
    triangle_listing,
    explode_triangle_edges,
)
from wedgework.plans.aggregates import sum_by_key, top_n_rows
from wedgework.plans.joins import hashed, sized
from wedgework.plans.scratch import discard, materialize, materialize_with_totals
from wedgework.plans.skew import KeyedRows

# Iterations in one query plan share a single shuffle of the links; longer plans are slower to optimize.
STEPS_PER_PLAN = 4


def top_triangle_nodes(graph: Graph, nodes: DataFrame, n: int = 100) -> DataFrame:
    """Return `(rank, node, n_triangles, share, district)` for the top `n` nodes by triangle count."""
    counts, totals = materialize_with_totals(
        count_triangles_per_node(triangle_listing(graph)),
        total="coalesce(sum(n_triangles), 0) div 3",
    )
    top_nodes = top_n_rows(counts, n, F.desc("n_triangles"), "node")
    districts = nodes.selectExpr("node_id AS node", "district")
    districts = districts.join(sized(top_nodes, n), "node", "left_semi")
    share = safe_divide("n_triangles", F.lit(totals["total"])).alias("share")
    return top_nodes.join(sized(districts, n), "node", "left").select(
        "rank", "node", "n_triangles", share, "district"
    )


def triangle_centrality(graph: Graph) -> DataFrame:
    """Return `(node, centrality)`, the share of all triangles incident to a node or its neighbors.

    Triangle counts of the node and of neighbors that share a triangle with it are weighted by 1/3,
    since they may overlap. Other neighbors have full weight, so a node in no triangle can still be
    central if its neighbors are in many (Burkhardt, ACM TKDD 2024).
    """
    edges, totals = materialize_with_totals(
        sum_by_key(
            ["a", "b"],
            graph.edges.select("a", "b"),
            explode_triangle_edges(find_ranked_triangles(graph)),
        ),
        n_corners="coalesce(sum(support), 0)",
    )
    adjacency = half_edges(edges)
    triangle_counts = materialize(
        adjacency.groupBy("node").agg(F.expr("sum(support) div 2 AS thirds"))
    )
    neighbor_contributions = graph.nodes.attach(
        adjacency, triangle_counts, "neighbor"
    ).selectExpr("node", "neighbor_thirds * if(support > 0, 1, 3) AS thirds")
    centrality = safe_divide("thirds", F.lit(totals["n_corners"]))
    return sum_by_key(["node"], triangle_counts, neighbor_contributions).select(
        "node", centrality.alias("centrality")
    )


def triangle_weighted_rank(
    graph: Graph, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `(node, score)` from PageRank with edges weighted by triangle support.

    Links are packed into bounded adjacency lists, so each iteration joins about one row per node
    and shuffles only partial sums. For large graphs, the lists are bucketed and never reshuffled.
    """
    support_graph = build_support_graph(find_ranked_triangles(graph.coarsely_ranked()))
    links = neighbor_chunks(
        support_graph, "struct(neighbor, support / strength AS share)"
    ).selectExpr("node", "entries.neighbor AS targets", "entries.share AS shares")
    links = KeyedRows(materialize(links), "node", support_graph.nodes)
    uniform_score = 1 / max(support_graph.n_nodes, 1)
    new_score = ((1 - damping) * uniform_score + damping * F.sum("flow")).alias("score")
    scores = checkpoint = support_graph.degrees.select(
        "node", F.lit(uniform_score).alias("score")
    )
    for step in range(1, steps + 1):
        if links.bucket_key:
            scored_links = links.join(scores, support_graph.n_nodes, "left")
        else:
            # Each iteration leaves scores partitioned by node, so a broadcast would only add a job.
            scored_links = support_graph.hubs.join(
                links.rows, hashed(scores, support_graph.n_nodes), "node", "left"
            )
        scores = (
            scored_links.selectExpr(
                "score", "shares", "posexplode_outer(targets) AS (i, target)"
            )
            .selectExpr("target AS node", "score * shares[i] AS flow")
            .groupBy("node")
            .agg(new_score)
        )
        if step % STEPS_PER_PLAN == 0 and step < steps:
            scores = materialize(scores)
            discard(checkpoint)
            checkpoint = scores
    return scores
