"""Triangle listing and counting.

Edges are oriented toward the higher-ranked endpoint, so a triangle `u < v < w` (by rank) is found
exactly once: `w` is in the adjacency lists of both `u` and `v`. Each list has at most `sqrt(2m)`
nodes, hubs have the shortest lists, and the total work is `O(m^1.5)` (Suri and Vassilvitskii,
WWW 2011). Intersecting lists shuffles one row per edge rather than one per pair of neighbors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import Expression, as_column, median_of_three
from wedgework.operators.edges import half_edges
from wedgework.operators.graph import ORIENTATIONS, Graph, validate_orientation
from wedgework.plans.aggregates import sum_by_key
from wedgework.plans.joins import repartition_for_fanout
from wedgework.plans.scratch import materialize
from wedgework.plans.skew import profile_keys

# The vertices that a triangle (u, v, w) is assigned to under each orientation.
_RESPONSIBLE_NODE_EXPRS = {
    "degree": ["u"],
    "id": ["least(u, v, w)"],
    "both": ["u", "v", "w"],
}


def build_adjacency_lists(
    graph: Graph, value: Expression | None = None, n_parts: int = 1, seed: int = 0
) -> DataFrame:
    """Return `(node, heads)` with each node's higher-ranked neighbors, sorted by rank.

    If `value`, an expression over `Graph.arcs`, is given, add a parallel array `head_values`.
    Set `n_parts` to split each list randomly across that many rows.
    """
    entry_cols = ["dst_degree", "dst"]
    array_exprs = ["entries.dst AS heads"]
    if value is not None:
        entry_cols.append(as_column(value).alias("value"))
        array_exprs.append("entries.value AS head_values")
    group_keys = ["src"]
    if n_parts > 1:
        group_keys.append(F.pmod(F.xxhash64(F.lit(seed), "src", "dst"), n_parts))
    # Filter nulls up front so the shuffle is reused. Otherwise a join on `node` would add this
    # filter to only one consumer, and the shuffle would run twice.
    arcs = graph.arcs.filter("src IS NOT NULL").select("src", *entry_cols)
    return (
        repartition_for_fanout(arcs, "src", n_rows=graph.n_edges)
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list(F.struct(*arcs.columns[1:]))).alias("entries"))
        .selectExpr("src AS node", *array_exprs)
    )


def find_triangle_fans(graph: Graph, adjacency: DataFrame) -> DataFrame:
    """Return `(u, v, ws)`, where `ws` are the higher-ranked nodes closing a triangle on `u -> v`.

    `adjacency` comes from `build_adjacency_lists`. `ws` is sorted by rank and may be empty.
    """
    return extend_fans(graph, adjacency.toDF("u", "ws"), adjacency, "v")


def extend_fans(
    graph: Graph, fans: DataFrame, adjacency: DataFrame, vertex_col: str
) -> DataFrame:
    """Explode `ws` into `vertex_col`, keeping in `ws` the later nodes adjacent to that vertex."""
    other_cols = [name for name in fans.columns if name != "ws"]
    candidates = (
        fans.selectExpr("*", f"posexplode_outer(ws) AS (i, {vertex_col})")
        .filter("i + 1 < size(ws)")
        .selectExpr(*other_cols, vertex_col, "slice(ws, i + 2, size(ws)) AS later")
    )
    return graph.hubs.join(
        candidates, adjacency.toDF(vertex_col, "heads"), vertex_col
    ).selectExpr(*other_cols, vertex_col, "array_intersect(heads, later) AS ws")


def find_ranked_triangles(graph: Graph) -> DataFrame:
    """Return one `(u, v, w)` row per triangle, with vertices in rank order."""
    return explode_fans(find_triangle_fans(graph, build_adjacency_lists(graph)))


def sample_triangles(graph: Graph, n_parts: int, seed: int = 0) -> DataFrame:
    """Sample `(u, v, w)` triangles pairwise independently, each with probability `1 / n_parts`.

    Each adjacency list is split into `n_parts` parts, and only pairs within a part are checked.
    """
    split_adjacency = build_adjacency_lists(graph, n_parts=n_parts, seed=seed).toDF(
        "u", "ws"
    )
    return explode_fans(
        extend_fans(graph, split_adjacency, build_adjacency_lists(graph), "v")
    )


def find_triangles_with_edge_values(graph: Graph, value: Expression) -> DataFrame:
    """Return one `(u, v, w, uv, uw, vw)` row per triangle, with the `value` of each edge.

    `value` is an expression over `Graph.arcs`. Storing it in the adjacency lists avoids three
    joins between triangles and edges. Each neighbor of `u` ranked above `v` is looked up in the
    list of `v` by binary search, so its value can be read by index from both lists.
    """
    adjacency = build_adjacency_lists(graph, value)
    candidates = (
        adjacency.selectExpr("*", "posexplode(heads) AS (i, v)")
        .filter("i + 1 < size(heads)")
        .selectExpr(
            "node AS u",
            "v",
            "head_values[i] AS uv",
            "slice(heads, i + 2, size(heads)) AS u_heads",
            "slice(head_values, i + 2, size(heads)) AS u_values",
        )
    )
    sorted_by_id = adjacency.selectExpr(
        "node", "sort_array(arrays_zip(heads, head_values)) AS entries"
    ).selectExpr(
        "node AS v", "entries.heads AS v_heads", "entries.head_values AS v_values"
    )
    wedges = graph.hubs.join(candidates, sorted_by_id, "v").selectExpr(
        "*", "posexplode_outer(u_heads) AS (i, w)"
    )
    closed_wedges = _filter_by_binary_search(
        wedges, "w", "v_heads", max_size=math.isqrt(2 * graph.n_edges)
    )
    return closed_wedges.selectExpr(
        "u", "v", "w", "uv", "u_values[i] AS uw", "v_values[place] AS vw"
    )


def _filter_by_binary_search(
    df: DataFrame, target_col: str, array_col: str, max_size: int
) -> DataFrame:
    """Keep rows where `array_col` contains `target_col`, adding the matching index as `place`.

    The array must be sorted in ascending order and have at most `max_size` elements.
    """
    df = df.withColumn("low", F.lit(0))
    for bit in reversed(range(max_size.bit_length())):
        probe = f"low + {1 << bit}"
        should_advance = f"get({array_col}, {probe}) <= {target_col}"
        df = df.withColumn("low", F.expr(f"if({should_advance}, {probe}, low)"))
    # Use explode instead of a filter: pushdown would triple the predicate's size at each step.
    match_expr = f"if(get({array_col}, low) = {target_col}, array(low), NULL)"
    return df.selectExpr("*", f"explode({match_expr}) AS place").drop("low")


def explode_fans(fans: DataFrame) -> DataFrame:
    """Explode each fan's `ws` array into one row per `w`."""
    # With a plain explode, the optimizer's emptiness check would compute the intersection twice.
    return (
        fans.selectExpr("*", "explode_outer(ws) AS w")
        .filter("w IS NOT NULL")
        .drop("ws")
    )


def sort_vertices_by_id(triangles: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Sort the vertices `(u, v, w)` into `a < b < c`, passing through `extra_cols`."""
    return triangles.select(
        F.expr("least(u, v, w) AS a"),
        median_of_three("u", "v", "w").alias("b"),
        F.expr("greatest(u, v, w) AS c"),
        *extra_cols,
    )


def explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    """Explode each `(u, v, w)` triangle into three `(a, b, support)` rows with a support of 1."""
    return sort_vertices_by_id(triangles).selectExpr(
        "stack(3, a, b, a, c, b, c) AS (a, b)", "1 AS support"
    )


def triangle_listing(graph: Graph, by: str = "degree") -> DataFrame:
    """List triangles as `(node, a, b)`: the responsible node and the other vertices, `a < b`.

    `by` assigns each triangle to its lowest-ranked vertex (`degree`), its lowest-id vertex (`id`)
    or all three (`both`). Triangles are always found by rank and then reassigned, which avoids
    enumerating a hub's neighbor pairs.
    """
    validate_orientation(by)
    triangles = find_ranked_triangles(graph)
    if by == "degree":
        return triangles.selectExpr(
            "u AS node", "least(v, w) AS a", "greatest(v, w) AS b"
        )
    sorted_by_id = sort_vertices_by_id(triangles)
    if by == "id":
        return sorted_by_id.toDF("node", "a", "b")
    return sorted_by_id.selectExpr(
        "stack(3, a, b, c, b, a, c, c, a, b) AS (node, a, b)"
    )


def responsible_node_counts(listing: DataFrame) -> DataFrame:
    """Count the rows of `listing` per responsible node, returning `(node, n_triangles)`."""
    return listing.groupBy("node").agg(F.count("*").alias("n_triangles"))


def count_triangles_by_orientation(graph: Graph) -> DataFrame:
    """Return `(orientation, node, n_triangles)` for all orientations in one pass over triangles."""
    assignments = [
        F.struct(F.lit(index).alias("choice"), F.expr(node_expr).alias("node"))
        for index, by in enumerate(ORIENTATIONS)
        for node_expr in _RESPONSIBLE_NODE_EXPRS[by]
    ]
    orientation = F.lit(list(ORIENTATIONS))[F.col("choice")]
    return (
        find_ranked_triangles(graph)
        .select(F.inline(F.array(*assignments)))
        .groupBy("choice", "node")
        .agg(F.count("*").alias("n_triangles"))
        .select(orientation.alias("orientation"), "node", "n_triangles")
    )


def count_triangles_per_node(listing: DataFrame) -> DataFrame:
    """Count the triangles containing each node, returning `(node, n_triangles)`.

    `listing` must contain each triangle exactly once.
    """
    return responsible_node_counts(
        listing.selectExpr("explode(array(node, a, b)) AS node")
    )


def triangle_count(listing: DataFrame) -> DataFrame:
    """Return a single `(n_triangles)` row. `listing` must contain each triangle exactly once."""
    return listing.agg(F.count("*").alias("n_triangles"))


def explode_triangle_vertices(triangles: DataFrame) -> DataFrame:
    """Explode each `(u, v, w)` triangle into three `(node, n_triangles)` rows with a count of 1."""
    return triangles.selectExpr("explode(array(u, v, w)) AS node", "1 AS n_triangles")


def node_triangles(graph: Graph) -> DataFrame:
    """Return `(node, degree, n_triangles)` for every node, including nodes with no triangles."""
    return sum_by_key(
        ["node"], graph.degrees, explode_triangle_vertices(find_ranked_triangles(graph))
    )


def compute_edge_support(triangles: DataFrame) -> DataFrame:
    """Count the `(u, v, w)` triangles containing each edge, returning `(a, b, support)`."""
    return sum_by_key(["a", "b"], explode_triangle_edges(triangles))


def build_support_graph(triangles: DataFrame) -> Graph:
    """Build a graph from the edges of `(u, v, w)` triangles, weighted by `support`.

    Each node has a degree and a `strength`: its total edge support, or twice its triangle count.
    """
    edges = materialize(compute_edge_support(triangles))
    nodes = (
        half_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.sum("support").alias("strength"))
    )
    return Graph(edges, profile_keys(nodes, "node", "degree"))
