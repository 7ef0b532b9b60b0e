"""Temporal triangle metrics: monthly growth, closure delays and edge removal by support."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.formulas import (
    MICROS_PER_DAY,
    floor_div,
    median_of_three,
    n_choose_2,
    floor_power_of_two,
    safe_divide,
    utc_month,
)
from wedgework.operators.changes import get_latest_edge_events
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    find_ranked_triangles,
    explode_triangle_edges,
    find_triangles_with_edge_values,
)
from wedgework.plans.aggregates import sum_by_key


def dated_graph(edges: DataFrame) -> Graph:
    """Build a graph from `(src, dst, seen_at)` rows, dropping those with a null timestamp.

    An edge's `birth` is its earliest `seen_at`.
    """
    return Graph.from_edges(edges.filter("seen_at IS NOT NULL"), birth="min(seen_at)")


def monthly_triangle_growth(graph: Graph) -> DataFrame:
    """Return new and cumulative edge and triangle counts, and transitivity, by UTC month.

    Only months with a new edge appear. Triangles are enumerated once and dated by their latest
    edge, so no monthly snapshots are built. Running totals are computed over one row per month.
    """
    month = utc_month("birth")
    triangles = find_triangles_with_edge_values(graph, month).selectExpr(
        "greatest(uv, uw, vw) AS month_start", "1 AS n_new_triangles"
    )
    degree = F.sum("n_new_ends").over(Window.partitionBy("node").orderBy("month_start"))
    new_wedges = n_choose_2("degree") - n_choose_2("degree - n_new_ends")
    node_growth = (
        graph.edges.select(month.alias("month_start"), "a", "b")
        .selectExpr("month_start", "explode(array(a, b)) AS node")
        .groupBy("node", "month_start")
        .agg(F.count("*").alias("n_new_ends"))
        .withColumn("degree", degree)
        .select("month_start", "n_new_ends", new_wedges.alias("n_new_wedges"))
    )
    n_edges, n_triangles, n_wedges = (
        F.sum(name).over(Window.orderBy("month_start"))
        for name in ("n_new_edges", "n_new_triangles", "n_new_wedges")
    )
    return (
        sum_by_key(["month_start"], node_growth, triangles)
        .withColumn("n_new_edges", F.expr("n_new_ends div 2"))
        .select(
            "month_start",
            "n_new_edges",
            "n_new_triangles",
            n_edges.alias("n_edges"),
            n_triangles.alias("n_triangles"),
            safe_divide(3 * n_triangles, n_wedges).alias("transitivity"),
        )
    )


def closure_delays(graph: Graph) -> DataFrame:
    """Return the closure delay distribution as `(delay_days, n_triangles, cumulative_share)`.

    The delay is the time between a triangle's second and third edges. The cumulative share is
    computed over at most one row per day of the graph's time span.
    """
    delay_micros = F.greatest("uv", "uw", "vw") - median_of_three("uv", "uw", "vw")
    cumulative_share = F.expr(
        "sum(n_triangles) OVER (ORDER BY delay_days) / sum(n_triangles) OVER ()"
    )
    return (
        find_triangles_with_edge_values(graph, "unix_micros(birth)")
        .groupBy(floor_div(delay_micros, MICROS_PER_DAY).alias("delay_days"))
        .agg(F.count("*").alias("n_triangles"))
        .withColumn("cumulative_share", cumulative_share)
    )


def edge_removal_by_support(graph: Graph, events: DataFrame) -> DataFrame:
    """Return edge removal rates as `(min_support, n_edges, n_removed, removed_share)`.

    Edges are binned by triangle support before `events` are applied: 0, 1, 2-3, 4-7 and so on.
    """
    edges = sum_by_key(
        ["a", "b"],
        graph.edges.selectExpr("a", "b", "1 AS n_edges"),
        explode_triangle_edges(find_ranked_triangles(graph)),
        get_latest_edge_events(events)
        .filter("NOT live")
        .selectExpr("a", "b", "1 AS n_removed"),
    )
    counts_by_support = sum_by_key(
        ["support"], edges.filter("n_edges = 1").drop("a", "b")
    )
    binned_counts = counts_by_support.withColumn(
        "min_support", floor_power_of_two("support")
    ).drop("support")
    bin_totals = sum_by_key(["min_support"], binned_counts)
    return bin_totals.withColumn("removed_share", safe_divide("n_removed", "n_edges"))
