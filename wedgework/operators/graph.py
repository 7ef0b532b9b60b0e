"""An undirected graph and the derived tables shared by most analyses."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.formulas import Expression
from wedgework.operators.edges import (
    canonical_edges,
    half_edges,
    node_degrees,
    get_attribute_columns,
)
from wedgework.plans.joins import can_broadcast
from wedgework.plans.scratch import materialize
from wedgework.plans.skew import HotKeys, KeyProfile, profile_keys

ORIENTATIONS = ("degree", "id", "both")
# Up to this multiple of the mean degree, ranking by id barely lengthens the adjacency lists.
_MAX_COARSE_DEGREE = 4


class Graph:
    """A simple undirected graph backed by two materialized tables.

    `edges` has distinct rows `(a, b, ...)` with `a < b`, and `nodes.table` has `(node, degree)` for
    every endpoint. A node's *rank* is its `(degree, id)`, and *hubs* are nodes with more edges than
    one task should handle. Joins on a node key go through `nodes` or `hubs`, which split hot keys.
    """

    def __init__(self, edges: DataFrame, nodes: KeyProfile):
        self.edges = edges
        self.nodes = nodes

    @classmethod
    def from_edges(cls, edges: DataFrame, **attributes: Expression) -> Graph:
        """Clean and materialize raw `(src, dst)` rows; see `canonical_edges` for `attributes`."""
        return cls.from_canonical(materialize(canonical_edges(edges, **attributes)))

    @classmethod
    def from_canonical(cls, edges: DataFrame) -> Graph:
        """Build a graph from edges that are already canonical and materialized."""
        return cls(edges, profile_keys(node_degrees(edges), "node", "degree"))

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    @property
    def degrees(self) -> DataFrame:
        return self.nodes.table

    @property
    def hubs(self) -> HotKeys:
        return self.nodes.hot

    @property
    def n_nodes(self) -> int:
        return self.nodes.n_keys

    @property
    def n_edges(self) -> int:
        return self.nodes.n_rows // 2

    @cached_property
    def half_edges(self) -> DataFrame:
        """Every edge in both directions, as `(node, neighbor, ...)`."""
        return half_edges(self.edges)

    @cached_property
    def arcs(self) -> DataFrame:
        """Edges directed from lower to higher rank, as `(src, dst, src_degree, dst_degree, ...)`."""
        return self._upwards(self.with_degrees(self.edges, "a", "b"))

    def _upwards(self, edges: DataFrame) -> DataFrame:
        return edges.selectExpr(
            "if(a_degree <= b_degree, a, b) AS src",
            "if(a_degree <= b_degree, b, a) AS dst",
            "least(a_degree, b_degree) AS src_degree",
            "greatest(a_degree, b_degree) AS dst_degree",
            *get_attribute_columns(self.edges),
        )

    @cached_property
    def ranked_half_edges(self) -> DataFrame:
        """Every edge in both directions, as `(node, degree, neighbor, neighbor_degree)`."""
        return self.arcs.selectExpr(
            "stack(2, src, src_degree, dst, dst_degree, dst, dst_degree, src, src_degree)"
            " AS (node, degree, neighbor, neighbor_degree)"
        )

    def with_degrees(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `<column>_degree` for each of the given node columns of `df`."""
        return self.nodes.attach(df, self.degrees, *columns)

    def with_stored_arcs(self) -> Graph:
        """Return a copy with `arcs` materialized, for analyses that read them several times."""
        graph = Graph(self.edges, self.nodes)
        graph.arcs = materialize(self.arcs)
        return graph

    def coarsely_ranked(self) -> Graph:
        """Return the graph optimized for listing triangles when vertex order does not matter.

        If the degree table is too large to broadcast, `arcs` treats all low degrees as equal and
        looks up only the high ones. This avoids two shuffles of the edges.
        """
        degrees = self.degrees.select("node", "degree")
        if can_broadcast(degrees, self.n_nodes):
            return self
        n_high_degree = self.n_nodes
        # A graph with `m` edges has at most `2 * sqrt(m)` distinct degrees.
        for threshold, n_nodes in sorted(degrees.groupBy("degree").count().collect()):
            n_high_degree -= n_nodes
            if can_broadcast(degrees, n_high_degree):
                break
        if threshold * self.n_nodes > _MAX_COARSE_DEGREE * 2 * self.n_edges:
            return self
        high_degree_nodes = degrees.filter(F.col("degree") > threshold)
        edges = self.hubs.attach(
            self.edges, high_degree_nodes, "a", "b", n_values=n_high_degree
        )
        graph = Graph(self.edges, self.nodes)
        graph.arcs = self._upwards(edges.fillna(threshold, ["a_degree", "b_degree"]))
        return graph

    def with_edge_ids(self) -> Graph:
        """Return a copy with a unique `bigint` id in `edge`, materialized to keep ids stable."""
        edges_with_ids = self.edges.withColumn("edge", F.monotonically_increasing_id())
        return Graph(materialize(edges_with_ids), self.nodes)


def validate_orientation(by: str) -> None:
    """Raise `ValueError` unless `by` is one of `ORIENTATIONS`."""
    if by not in ORIENTATIONS:
        raise ValueError(f"orientation must be one of {ORIENTATIONS}, not {by!r}")


def orient_edges(graph: Graph, by: str = "degree") -> DataFrame:
    """Return `(src, dst)` arcs to the higher rank (`degree`), the higher `id`, or `both` ways."""
    validate_orientation(by)
    if by == "degree":
        return graph.arcs.select("src", "dst")
    if by == "id":
        return graph.edges.selectExpr("a AS src", "b AS dst")
    return graph.half_edges.selectExpr("node AS src", "neighbor AS dst")


def neighbor_chunks(
    graph: Graph, entry_expr: str = "neighbor", chunk_size: int = 4096
) -> DataFrame:
    """Split each node's neighbors into `(node, entries)` rows of up to about `chunk_size` entries.

    `entry_expr` is a SQL expression over a half-edge and its node's columns.
    """
    chunk_id = F.pmod(F.xxhash64("neighbor"), F.ceil(F.col("degree") / chunk_size))
    return (
        graph.nodes.join(graph.half_edges, graph.degrees, "node", "left")
        .groupBy("node", chunk_id)
        .agg(F.collect_list(F.expr(entry_expr)).alias("entries"))
        .select("node", "entries")
    )
