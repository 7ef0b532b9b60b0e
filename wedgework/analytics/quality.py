"""Data quality checks: per-file edge contributions and inconsistencies in exchanged records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.analytics.directed import BOTH, OUT, directed_graph
from wedgework.operators.edges import CANONICAL_ENDPOINT_EXPRS, filter_valid_edges
from wedgework.operators.graph import Graph
from wedgework.operators.pairs import responsible_node_edges
from wedgework.operators.triangles import (
    sort_vertices_by_id,
    find_triangles_with_edge_values,
)
from wedgework.plans.aggregates import sum_by_key
from wedgework.plans.scratch import materialize
from wedgework.plans.skew import profile_keys
from wedgework.sources.edge_text import parse_lines
from wedgework.sources.records import ValidationResult


def edge_file_contributions(lines: DataFrame) -> DataFrame:
    """Return `(file_name, n_lines, n_edges, n_sole_edges, n_sole_triangles)` for each file.

    `lines` has `(file_name, line)` rows. `n_edges` counts the distinct edges in a file. The `n_sole_*`
    columns count the edges and triangles the graph would lose without that file. Triangles are
    enumerated once for all files.
    """
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    line_counts = line_counts.withColumn("file", F.monotonically_increasing_id())
    files = profile_keys(line_counts, "file_name", "n_lines")
    valid_edges = filter_valid_edges(parse_lines(lines, on_malformed="drop"))
    file_edges = files.join(
        valid_edges.selectExpr("file_name", *CANONICAL_ENDPOINT_EXPRS).distinct(),
        files.table,
        "file_name",
    )
    file_edges = materialize(file_edges.selectExpr("file", "a AS src", "b AS dst"))

    graph = Graph.from_edges(file_edges, sole_file="if(count(*) = 1, max(file), NULL)")
    triangles = find_triangles_with_edge_values(graph, "sole_file")
    totals = sum_by_key(
        ["file"],
        file_edges.selectExpr("file", "1 AS n_edges"),
        graph.edges.selectExpr("sole_file AS file", "1 AS n_sole_edges"),
        triangles.selectExpr(
            "explode(array_distinct(array(uv, uw, vw))) AS file",
            "1 AS n_sole_triangles",
        ),
    )
    return files.table.join(totals, "file", "left").drop("file").fillna(0)


def neighbor_list_gaps(adjacency_lists: DataFrame) -> DataFrame:
    """Return `(node, missing)` pairs where `missing` lists `node` as a neighbor but not vice versa.

    `adjacency_lists` has any number of `(node, neighbors)` rows per node. Nodes with no list are
    not reported, because exporters omit hubs on purpose.
    """
    graph = directed_graph(
        adjacency_lists.selectExpr("node AS src", "explode(neighbors) AS dst")
    )
    is_a_to_b = F.col("ways") == OUT
    unreciprocated_edges = graph.edges.filter(F.col("ways") != BOTH).select(
        F.when(is_a_to_b, F.col("b")).otherwise(F.col("a")).alias("node"),
        F.when(is_a_to_b, F.col("a")).otherwise(F.col("b")).alias("missing"),
    )
    return graph.hubs.join(
        unreciprocated_edges,
        adjacency_lists.select("node").distinct(),
        "node",
        "left_semi",
    )


def pair_records_audit(records: ValidationResult) -> DataFrame:
    """Return one row of `(n_records, n_rejected, n_entries, n_degenerate, n_triangles, n_repeats)`.

    Each entry of an accepted record describes a triangle. It is degenerate if two of its three ids
    are equal, and a repeat if it duplicates another entry's ids in any order. The last three counts
    sum to `n_entries`.
    """
    triples = responsible_node_edges(records.accepted).toDF("u", "v", "w")
    triple_counts = (
        sort_vertices_by_id(triples)
        .groupBy("a", "b", "c")
        .count()
        .selectExpr("count", "int(a < b AND b < c) AS proper")
    )
    return sum_by_key(
        [],
        records.accepted.selectExpr("1 AS n_records"),
        records.rejected.selectExpr("1 AS n_records", "1 AS n_rejected"),
        triple_counts.selectExpr(
            "count AS n_entries",
            "count * (1 - proper) AS n_degenerate",
            "proper AS n_triangles",
            "(count - 1) * proper AS n_repeats",
        ),
    )
