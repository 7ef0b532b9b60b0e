"""Streaming jobs for triangle enumeration, per-node counts and approximate counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.analytics.estimates import sample_edges
from wedgework.jobs.maintenance import EdgeTable, NodeCounts
from wedgework.operators.changes import find_new_triangles
from wedgework.operators.edges import canonical_edges
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import sort_vertices_by_id, find_ranked_triangles
from wedgework.plans.aggregates import sum_by_key
from wedgework.sources.store import StoredTable
from wedgework.streaming.base import FIRST_VERSION, StreamJob


def _insert_edges(
    edge_table: StoredTable, raw_edges: DataFrame, version: int
) -> DataFrame:
    """Insert new edges from raw `(src, dst)` rows and return the triangles they complete."""
    edge_table.append(
        edge_table.unseen(canonical_edges(raw_edges), ["a", "b"], before=version),
        version,
    )
    new_edges = edge_table.read_delta(version)
    if version == FIRST_VERSION:
        # The first batch is often a large backlog, and all of its triangles are new.
        return sort_vertices_by_id(
            find_ranked_triangles(Graph.from_canonical(new_edges).coarsely_ranked())
        )
    return find_new_triangles(edge_table.read(before=version), new_edges)


class TriangleDiscovery(StreamJob):
    """Append each triangle `a < b < c` to `triangles` in the batch where its last edge arrives."""

    def __init__(self, spark: SparkSession, output: str):
        self.edges = StoredTable(spark, f"{output}/edges", "a bigint, b bigint")
        self.triangles = StoredTable(
            spark, f"{output}/triangles", "a bigint, b bigint, c bigint"
        )
        super().__init__(output, self.triangles)

    def process(self, batch_df: DataFrame, version: int) -> None:
        self.triangles.append(_insert_edges(self.edges, batch_df, version), version)


class LiveNodeCounts(StreamJob):
    """Maintain each node's degree and triangle count from a stream of add and remove events."""

    def __init__(self, spark: SparkSession, output: str):
        self.edges = EdgeTable(spark, f"{output}/edges")
        self.counts = NodeCounts(self.edges, f"{output}/counts", with_degrees=True)
        super().__init__(output, self.counts.table)

    def process(self, batch_df: DataFrame, version: int) -> None:
        self.edges.merge(batch_df, version)
        self.counts.refresh()


class RunningEstimate(StreamJob):
    """Estimate the total triangle count after each batch, sampling edges at rate `1 / one_in`.

    Sampling is hash-based, so duplicates do not increase an edge's chance of being sampled. Each
    batch appends one row to `estimates`. The result is the latest row, or zeros before any batch.
    """

    def __init__(self, spark: SparkSession, output: str, one_in: int = 4):
        self.one_in = one_in
        self.kept = StoredTable(spark, f"{output}/kept", "a bigint, b bigint")
        self.estimates = StoredTable(
            spark,
            f"{output}/estimates",
            "batch bigint, n_rows bigint, n_kept bigint, n_found bigint, estimate double",
        )
        super().__init__(output, self.estimates)

    def process(self, batch_df: DataFrame, version: int) -> None:
        new_triangles = _insert_edges(
            self.kept, sample_edges(batch_df, self.one_in), version
        )
        totals = sum_by_key(
            [],
            self.estimates.read_delta(version - 1).select(
                "n_rows", "n_kept", "n_found"
            ),
            batch_df.selectExpr("1 AS n_rows"),
            self.kept.read_delta(version).selectExpr("1 AS n_kept"),
            new_triangles.selectExpr("1 AS n_found"),
        )
        estimate = F.col("n_found") * float(self.one_in**3)
        estimate_df = totals.withColumns(
            {"batch": F.lit(version).cast("bigint"), "estimate": estimate}
        )
        self.estimates.append(estimate_df, version)

    def result(self) -> DataFrame:
        latest_estimate = self.estimates.read_delta(self.estimates.version)
        return sum_by_key([], latest_estimate.select("n_rows", "n_kept", "estimate"))
