"""Streaming ingestion of edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators.edges import canonical_edges
from wedgework.sources.edge_text import edge_list_ingest, find_malformed_lines
from wedgework.sources.store import KeyedTable, StoredTable
from wedgework.streaming.base import StreamJob


class EdgeIngest(StreamJob):
    """Ingest `(file_name, line)` rows into undirected `edges` with a line count per edge.

    Malformed lines are written to `quarantine`; self-loops are dropped.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.edges = KeyedTable(
            spark,
            f"{output}/edges",
            "a bigint, b bigint, n_lines bigint",
            key=["a", "b"],
        )
        self.quarantine = StoredTable(
            spark,
            f"{output}/quarantine",
            "file_name string, line string, reason string",
        )
        super().__init__(output, self.edges)

    def process(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.append(find_malformed_lines(batch_df), version)
        raw_edges = edge_list_ingest(batch_df, on_malformed="drop")
        self.edges.add(canonical_edges(raw_edges, n_lines="count(*)"), version)
