"""Local clustering around seed nodes by triangle conductance (Yin et al., KDD 2017).

Personalized PageRank runs for all seeds at once, with edges weighted by triangle support. A sweep
then adds the reached nodes in descending score order, up to the first confirmed local minimum of
the triangle conductance (Yang and Leskovec, ICDM 2012). PageRank decays within a few hops, so each
cluster is then expanded iteratively with every node that has at least half its edge weight in it.

The sweep also stops before any node with so many triangles that its score could not reach the
tolerance, even with the mass of all nodes above the tolerance. Including such a hub and its
dependent nodes would put much of the graph in the cluster of every adjacent seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.formulas import safe_divide
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import find_ranked_triangles, build_support_graph
from wedgework.plans.aggregates import sum_by_key, union_all
from wedgework.plans.joins import sized
from wedgework.plans.scratch import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_totals,
)
from wedgework.plans.skew import KeyedRows

# Fraction of its PageRank mass that a node retains instead of pushing to its neighbors.
RESTART_PROBABILITY = 0.2
# A local minimum is confirmed once the cut-to-volume ratio exceeds this multiple of it.
CONDUCTANCE_RISE_FACTOR = 1.2

_KEY_COLUMNS = ["seed", "node", "strength"]


def local_triangle_clusters(
    graph: Graph, seeds: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return `(seed, node, rank, n_members, n_cut, conductance)`, one cluster per distinct seed.

    Seeds come from the `node` column and have rank 1. `n_cut` counts the triangles with vertices
    both inside and outside the cluster. `conductance` divides it by the number of triangle vertices
    inside or outside, whichever is smaller. A seed in no triangle forms a singleton with no cut.
    PageRank runs until every node's residual per triangle is at most `tolerance` times the seed's
    initial value.
    """
    support_graph = build_support_graph(find_ranked_triangles(graph.coarsely_ranked()))
    edges, totals = materialize_with_totals(
        support_graph.with_degrees(support_graph.edges, "a", "b"),
        volume="2 * coalesce(sum(support), 0)",
    )
    support_graph = Graph(edges, support_graph.nodes)
    seeds = (
        seeds.select("node")
        .join(support_graph.degrees, "node", "left")
        .fillna(0, "strength")
    )
    adjacency = KeyedRows(_symmetrize_edges(support_graph), "node", support_graph.nodes)
    sweep_nodes = _rank_sweep_nodes(adjacency, seeds, tolerance)
    cores = _select_sweep_cuts(support_graph, sweep_nodes, totals["volume"]).select(
        *_KEY_COLUMNS, "rank"
    )
    clusters = materialize(_add_dependent_nodes(adjacency, cores))
    discard(sweep_nodes, adjacency.rows)
    return _select_sweep_cuts(support_graph, clusters, totals["volume"]).drop(
        "strength"
    )


def _symmetrize_edges(support_graph: Graph) -> DataFrame:
    return support_graph.edges.selectExpr(
        "stack(2, a, b, b_strength, b, a, a_strength) AS (node, neighbor, neighbor_strength)",
        "support",
    )


def _rank_sweep_nodes(
    adjacency: KeyedRows, seeds: DataFrame, tolerance: float
) -> DataFrame:
    """Materialize each seed's sweep candidates as `(seed, node, strength, rank)`."""
    # Cast to float so that rounding errors from summation order do not break ties.
    score = safe_divide("mass", "strength").cast("float")
    sweep_window = Window.partitionBy("seed").orderBy(
        F.expr("node <> seed"), score.desc(), "node"
    )
    seed_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_volume = F.sum(
        F.when(F.expr("node = seed") | (score > tolerance), F.col("strength"))
    )
    parts = _approximate_pagerank(adjacency, seeds, tolerance)
    sweep_nodes = materialize(
        union_all(*parts)
        .withColumns(
            {
                "rank": F.row_number().over(sweep_window),
                "filled": saturated_volume.over(seed_window),
            }
        )
        .withColumn(
            "heaviest",
            F.max("strength").over(Window.partitionBy("seed").orderBy("rank")),
        )
        .filter(
            F.col("heaviest") * (tolerance * RESTART_PROBABILITY) <= F.col("filled")
        )
        .select(*_KEY_COLUMNS, "rank")
    )
    discard(*parts)
    return sweep_nodes


def _approximate_pagerank(
    adjacency: KeyedRows, seeds: DataFrame, tolerance: float
) -> list[DataFrame]:
    """Approximate personalized PageRank as `(seed, node, strength, mass, fresh)` rows.

    `mass` is the total a node has received and `fresh` is the residual it has yet to push. The
    result spans several DataFrames because converged seeds are materialized separately.
    """
    state = next_state = seeds.selectExpr(
        "node AS seed",
        "node",
        "strength",
        "double(strength) AS mass",
        "double(strength) AS fresh",
    )
    is_active = F.col("fresh") > F.col("strength") * tolerance
    pushed_mass = F.expr("fresh * support / strength") * (1 - RESTART_PROBABILITY)
    converged_parts = []
    while True:
        previous_state = state
        state, totals = materialize_with_totals(
            next_state,
            n_ready=F.count_if(is_active),
            n_seeds="count_if(node = seed)",
            n_moving=F.approx_count_distinct(F.when(is_active, F.col("seed"))),
        )
        discard(previous_state)
        if not (n_active := totals["n_ready"]):
            return [*converged_parts, state]
        retained = state.withColumn("fresh", F.when(~is_active, F.col("fresh")))
        if 3 * totals["n_moving"] <= totals["n_seeds"]:
            active_seeds = sized(
                state.filter(is_active).select("seed").distinct(), totals["n_seeds"]
            )
            converged_parts.append(
                materialize(state.join(active_seeds, "seed", "left_anti"))
            )
            retained = retained.join(active_seeds, "seed", "left_semi")
        messages = adjacency.join(state.filter(is_active), n_active)
        next_state = sum_by_key(
            _KEY_COLUMNS,
            retained.union(
                messages.select(
                    "seed", "neighbor", "neighbor_strength", pushed_mass, pushed_mass
                )
            ),
        )


def _add_dependent_nodes(adjacency: KeyedRows, cores: DataFrame) -> DataFrame:
    """Iteratively add neighbors whose inclusion does not increase the number of cut triangles."""
    frontier, n_added = materialize_with_count(cores.withColumn("wave", F.lit(0)))
    frontiers = [frontier]
    boundary = frontier.select(*_KEY_COLUMNS).limit(0)
    while n_added:
        neighbors = adjacency.join(frontier, n_added).selectExpr(
            "seed",
            "neighbor AS node",
            "neighbor_strength AS strength",
            "support AS inner",
        )
        active_boundary = boundary.join(
            sized(frontier.select("seed"), n_added), "seed", "left_semi"
        )
        new_members = frontier.selectExpr(*_KEY_COLUMNS, "1 AS is_member")
        boundary, previous_boundary = (
            materialize(
                sum_by_key(_KEY_COLUMNS, active_boundary, neighbors, new_members)
            ),
            boundary,
        )
        discard(previous_boundary)
        eligible = boundary.filter("is_member = 0 AND 2 * inner >= strength")
        frontier, n_added = materialize_with_count(
            eligible.selectExpr(*_KEY_COLUMNS, f"{len(frontiers)} AS wave")
        )
        frontiers.append(frontier)
    discard(boundary)
    rank_window = Window.partitionBy("seed").orderBy("wave", "rank", "node")
    return union_all(*frontiers).select(
        *_KEY_COLUMNS, F.row_number().over(rank_window).alias("rank")
    )


def _select_sweep_cuts(
    support_graph: Graph, ranked: DataFrame, total_volume: int
) -> DataFrame:
    """Select each seed's shortest prefix with minimum conductance before a significant rise."""
    # Orient each edge from its lower-degree endpoint, so a ranked hub joins very few edges.
    oriented_edges = support_graph.edges.selectExpr(
        "if(a_degree <= b_degree, a, b) AS node",
        "if(a_degree <= b_degree, b, a) AS other",
        "support",
    )
    internal_support = (
        support_graph.hubs.join(ranked, oriented_edges, "node")
        .join(
            ranked.selectExpr("seed", "node AS other", "rank AS other_rank"),
            ["seed", "other"],
        )
        .groupBy("seed", F.expr("greatest(rank, other_rank) AS rank"))
        .agg(F.sum("support").alias("inner"))
    )
    sweep_window = Window.partitionBy("seed").orderBy("rank")
    best_cut_window = Window.partitionBy("seed").orderBy("is_past", "ratio", "rank")
    volume = F.sum("strength").over(sweep_window)
    # Each cut triangle has two edges that cross the cluster boundary.
    cut = F.sum(F.expr("strength - 2 * coalesce(inner, 0)")).over(sweep_window)
    cut_ratio = safe_divide("cut", "volume")
    return (
        ranked.join(internal_support, ["seed", "rank"], "left")
        .withColumns({"cut": cut, "volume": volume})
        .withColumn(
            "has_risen",
            cut_ratio > CONDUCTANCE_RISE_FACTOR * F.min(cut_ratio).over(sweep_window),
        )
        .withColumn("is_past", F.bool_or("has_risen").over(sweep_window))
        .withColumn(
            "ratio",
            safe_divide("cut", F.least("volume", total_volume - F.col("volume"))),
        )
        .select(
            *_KEY_COLUMNS,
            "rank",
            F.first("rank").over(best_cut_window).alias("n_members"),
            F.first(F.expr("cut div 2")).over(best_cut_window).alias("n_cut"),
            F.first("ratio").over(best_cut_window).alias("conductance"),
        )
        .filter("rank <= n_members")
    )
