"""Triangle analytics for directed graphs.

A directed graph is stored as an undirected graph with a direction bitmask, `ways`, on each edge.
Relative to an endpoint, `ways` is 1 for outgoing, 2 for incoming and 3 for reciprocal. This allows
the usual rank-based triangle enumeration regardless of a hub's out-degree.
"""

from __future__ import annotations

from collections import Counter
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import n_choose_2, safe_divide
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import find_triangles_with_edge_values
from wedgework.plans.aggregates import sum_by_key, unpivot_totals

OUT, IN, BOTH = 1, 2, 3

# Holland-Leinhardt triad codes. Open triads are keyed by edge directions from the center node.
OPEN_TRIADS = {
    (OUT, OUT): "021D",
    (OUT, IN): "021C",
    (OUT, BOTH): "111U",
    (IN, IN): "021U",
    (IN, BOTH): "111D",
    (BOTH, BOTH): "201",
}
CLOSED_TRIADS = ("030T", "030C", "120D", "120U", "120C", "210", "300")

_COUNT_COLUMN_BY_DIRECTION = {OUT: "n_only_out", IN: "n_only_in", BOTH: "n_mutual"}


def directed_graph(edges: DataFrame) -> Graph:
    """Build a graph from raw `(src, dst)` rows, with `ways` relative to endpoint `a`."""
    return Graph.from_edges(
        edges, ways=F.bit_or(F.when(F.expr("src < dst"), OUT).otherwise(IN))
    )


def closed_out_pairs(graph: Graph) -> DataFrame:
    """Return one `(node)` row for each adjacent pair of a node's out-neighbors."""
    return _explode_corners(graph).filter("to_x = 1 AND to_y = 1").select("node")


def own_direction_counts(graph: Graph) -> DataFrame:
    """Count total and closed out-neighbor pairs, returning `(node, n_pairs, n_closed)`."""
    closed_pairs = closed_out_pairs(graph).withColumn("n_closed", F.lit(1))
    return (
        sum_by_key(["node"], _explode_endpoints(graph), closed_pairs)
        .filter("n_closed > 0")
        .select(
            "node", n_choose_2("n_only_out + n_mutual").alias("n_pairs"), "n_closed"
        )
    )


def directed_clustering(graph: Graph) -> DataFrame:
    """Compute directed clustering coefficients (Fagiolo, Phys. Rev. E, 2007).

    Returns `(node, n_cycle, n_middle, n_in, n_out, clustering)`.
    """
    roles = _explode_corners(graph).selectExpr(
        "node",
        "to_x * x_to_y * from_y + to_y * y_to_x * from_x AS n_cycle",
        "from_x * to_y * x_to_y + from_y * to_x * y_to_x AS n_middle",
        "from_x * from_y * (x_to_y + y_to_x) AS n_in",
        "to_x * to_y * (x_to_y + y_to_x) AS n_out",
    )
    n_arcs = F.expr("double(n_only_out + n_only_in + 2 * n_mutual)")
    max_triangles = n_arcs * (n_arcs - 1) - 2 * F.col("n_mutual")
    clustering = safe_divide("n_cycle + n_middle + n_in + n_out", max_triangles).alias(
        "clustering"
    )
    return sum_by_key(["node"], _explode_endpoints(graph), roles).select(
        *roles.columns, clustering
    )


def directed_triad_census(graph: Graph) -> DataFrame:
    """Return `(triad, n_triads)` for the 13 connected triad types.

    Open triads are not enumerated. They are derived by counting each node's neighbor pairs by type
    and subtracting the pairs that close a triangle.
    """
    counts = {
        direction: F.col(name) for direction, name in _COUNT_COLUMN_BY_DIRECTION.items()
    }
    wedge_aggs = {
        triad: F.sum(
            n_choose_2(counts[first])
            if first == second
            else counts[first] * counts[second]
        )
        for (first, second), triad in OPEN_TRIADS.items()
    }
    wedge_counts = unpivot_totals(
        sum_by_key(["node"], _explode_endpoints(graph)),
        {**wedge_aggs, **dict.fromkeys(CLOSED_TRIADS, F.lit(0))},
        "triad",
        "n_triads",
    )
    deltas_sql = ", ".join(
        str((*directions, triad, delta))
        for directions in product(_COUNT_COLUMN_BY_DIRECTION, repeat=3)
        for triad, delta in _census_delta(*directions).items()
    )
    delta_lookup = graph.spark.sql(
        f"VALUES {deltas_sql} AS effects(uv, uw, vw, triad, change)"
    )
    corrections = (
        _directed_triangles(graph)
        .groupBy("uv", "uw", "vw")
        .count()
        .join(delta_lookup, ["uv", "uw", "vw"])
        .selectExpr("triad", "change * count AS n_triads")
    )
    return sum_by_key(["triad"], wedge_counts, corrections)


def _census_delta(uv: int, uw: int, vw: int) -> Counter[str]:
    """Return one triangle's census adjustment: add one closed triad, subtract three open triads."""
    reverse = {OUT: IN, IN: OUT, BOTH: BOTH}
    vertex_directions = [(uv, uw), (reverse[uv], vw), (reverse[uw], reverse[vw])]
    open_triads = [OPEN_TRIADS[min(pair), max(pair)] for pair in vertex_directions]
    closed_triad = [
        "030T" if "021D" in open_triads else "030C",
        (
            "120D"
            if "021D" in open_triads
            else "120U" if "021U" in open_triads else "120C"
        ),
        "210",
        "300",
    ][(uv, uw, vw).count(BOTH)]
    delta = Counter([closed_triad])
    delta.subtract(open_triads)
    return delta


def _reverse_direction(ways: str) -> Column:
    return F.expr(f"if({ways} = {BOTH}, {BOTH}, {BOTH} - {ways})")


def _directed_triangles(graph: Graph) -> DataFrame:
    """Return ranked triangles with directions `uv`, `uw` and `vw` relative to the first vertex."""
    direction = F.when(F.expr("src < dst"), F.col("ways")).otherwise(
        _reverse_direction("ways")
    )
    return find_triangles_with_edge_values(graph, direction)


def _explode_corners(graph: Graph) -> DataFrame:
    """Return one row per triangle vertex `node`, with a 0/1 indicator for each possible arc.

    In the column names, x and y are the triangle's other two vertices.
    """
    vu, wu, wv = map(_reverse_direction, ("uv", "uw", "vw"))
    corners = F.stack(
        F.lit(3), "u", "uv", "uw", "vw", "v", vu, "vw", "uw", "w", wu, wv, "uv"
    )
    return (
        _directed_triangles(graph)
        .select(corners.alias("node", "x", "y", "xy"))
        .selectExpr(
            "node",
            *("x & 1 AS to_x", "shiftright(x, 1) AS from_x"),
            *("y & 1 AS to_y", "shiftright(y, 1) AS from_y"),
            *("xy & 1 AS x_to_y", "shiftright(xy, 1) AS y_to_x"),
        )
    )


def _explode_endpoints(graph: Graph) -> DataFrame:
    """One-hot encode direction per edge endpoint as `(node, n_only_out, n_only_in, n_mutual)`."""
    endpoints = F.stack(F.lit(2), "a", "ways", "b", _reverse_direction("ways")).alias(
        "node", "ways"
    )
    indicators = (
        f"int(ways = {direction}) AS {name}"
        for direction, name in _COUNT_COLUMN_BY_DIRECTION.items()
    )
    return graph.edges.select(endpoints).selectExpr("node", *indicators)
