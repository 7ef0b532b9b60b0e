"""Cost analysis for hubs: neighbor pairs to enumerate, and triangles lost by capping degree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.formulas import n_choose_2, floor_power_of_two, safe_divide
from wedgework.operators.graph import ORIENTATIONS, Graph
from wedgework.operators.triangles import find_triangles_with_edge_values
from wedgework.plans.aggregates import sum_by_key


def orientation_costs(graph: Graph) -> DataFrame:
    """Compute the cost of enumerating neighbor pairs under each edge orientation.

    Returns `(orientation, n_arcs, n_lists, longest_list, n_pairs)`. Uses only adjacency list
    lengths, so it is cheap even when enumerating the pairs would be expensive.
    """
    # One indicator column per orientation: 1 if the edge is in this endpoint's adjacency list.
    endpoints = graph.arcs.selectExpr(
        "stack(2, src, 1, int(src < dst), 1, dst, 0, int(dst < src), 1) AS (node, degree, id, both)"
    )

    def build_cost_struct(orientation: str) -> Column:
        totals = {
            "n_arcs": F.sum(orientation),
            "n_lists": F.count_if(F.col(orientation) > 0),
            "longest_list": F.max(orientation),
            "n_pairs": F.sum(n_choose_2(F.col(orientation))),
        }
        fields = (
            F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items()
        )
        return F.struct(F.lit(orientation).alias("orientation"), *fields)

    per_orientation = F.array(*map(build_cost_struct, ORIENTATIONS)).alias("costs")
    return (
        sum_by_key(["node"], endpoints).agg(per_orientation).selectExpr("inline(costs)")
    )


def degree_cap_coverage(graph: Graph) -> DataFrame:
    """Return `(max_degree, n_nodes, n_edges, n_triangles, triangle_share)` per power-of-two cap.

    The counts show what would remain after removing every node with degree above `max_degree`.
    Triangles are enumerated once and grouped by their maximum vertex degree, and the cumulative
    sums run over fewer than 64 rows.
    """

    def count_by_degree(df: DataFrame, degree_col: str, count_col: str) -> DataFrame:
        return df.groupBy(F.col(degree_col).alias("degree")).agg(
            F.count("*").alias(count_col)
        )

    per_degree = sum_by_key(
        ["degree"],
        count_by_degree(graph.degrees, "degree", "n_nodes"),
        count_by_degree(graph.arcs, "dst_degree", "n_edges"),
        count_by_degree(
            find_triangles_with_edge_values(graph, "dst_degree"), "uw", "n_triangles"
        ),
    )
    count_cols = per_degree.columns[1:]
    cap = floor_power_of_two("2 * degree - 1").alias("max_degree")
    cumulative_window = Window.orderBy("max_degree")
    share = safe_divide("n_triangles", F.max("n_triangles").over(Window.partitionBy()))
    return (
        sum_by_key(["max_degree"], per_degree.select(cap, *count_cols))
        .select(
            "max_degree",
            *(F.sum(name).over(cumulative_window).alias(name) for name in count_cols),
        )
        .withColumn("triangle_share", share)
    )
