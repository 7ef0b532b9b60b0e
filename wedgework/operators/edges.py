"""Build canonical edges, degrees and adjacency lists from raw edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import Expression, as_column

# The endpoints of a `(src, dst)` row, ordered by id.
CANONICAL_ENDPOINT_EXPRS = (
    "least(bigint(src), bigint(dst)) AS a",
    "greatest(bigint(src), bigint(dst)) AS b",
)


def filter_valid_edges(edges: DataFrame) -> DataFrame:
    """Drop `(src, dst, ...)` rows that are self-loops or have a null endpoint."""
    return edges.filter("bigint(src) <> bigint(dst)")


def canonical_edges(edges: DataFrame, **attributes: Expression) -> DataFrame:
    """Deduplicate `(src, dst)` rows into one row `(a, b)` with `a < b` per undirected edge.

    Self-loops and rows with a null endpoint are dropped. Each keyword adds a column that aggregates
    the edge's rows in both directions, such as `weight="max(weight)"`.
    """
    valid_edges = filter_valid_edges(edges)
    if not attributes:
        return valid_edges.selectExpr(*CANONICAL_ENDPOINT_EXPRS).distinct()
    return valid_edges.groupBy(*map(F.expr, CANONICAL_ENDPOINT_EXPRS)).agg(
        *(as_column(aggregate).alias(name) for name, aggregate in attributes.items())
    )


def get_attribute_columns(edges: DataFrame) -> list[str]:
    """Return all column names except the endpoints `a` and `b`."""
    return [name for name in edges.columns if name not in ("a", "b")]


def half_edges(edges: DataFrame) -> DataFrame:
    """Explode each `(a, b, ...)` row into one `(node, neighbor, ...)` row per direction."""
    return edges.selectExpr("*", "explode(array(true, false)) AS from_a").selectExpr(
        "if(from_a, a, b) AS node",
        "if(from_a, b, a) AS neighbor",
        *get_attribute_columns(edges),
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Return `(node, degree)` for every endpoint of the canonical `edges`."""
    endpoints = edges.selectExpr("explode(array(a, b)) AS node")
    return endpoints.groupBy("node").agg(F.count("*").alias("degree"))


def adjacency_lists(arcs: DataFrame) -> DataFrame:
    """Group `(src, dst)` arcs into `(node, neighbors)`, with neighbors in ascending order.

    For graphs with hubs, pass arcs oriented by degree. This limits each list to `sqrt(2m)` entries
    in a graph with `m` edges.
    """
    return arcs.groupBy(F.col("src").alias("node")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors")
    )
