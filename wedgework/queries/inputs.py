"""Shared readers that load query inputs from a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators.graph import Graph
from wedgework.sources.tables import read_table


def read_graph(spark: SparkSession, sf_dir: str) -> Graph:
    """Read `graph_edges` as an undirected graph without duplicates, self-loops or null ids."""
    return Graph.from_edges(read_table(spark, sf_dir, "graph_edges"))


def read_flagged_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return `(node)` for the rows of `graph_nodes` that are flagged as spam."""
    return (
        read_table(spark, sf_dir, "graph_nodes")
        .filter("is_spam")
        .selectExpr("node_id AS node")
    )
