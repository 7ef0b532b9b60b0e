"""Score incoming edges against a stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgework.analytics.links import with_pair_evidence
from wedgework.operators.edges import CANONICAL_ENDPOINT_EXPRS, filter_valid_edges
from wedgework.operators.graph import Graph
from wedgework.sources.store import StoredTable
from wedgework.streaming.base import StreamJob


class ClosureScores(StreamJob):
    """Score each `add` event once: count the triangles it closes in `graph`, flag existing edges."""

    def __init__(self, graph: Graph, output: str):
        self.graph = graph
        self.scores = StoredTable(
            graph.spark,
            f"{output}/scores",
            "event_id bigint, n_common bigint, linked boolean",
        )
        super().__init__(output, self.scores)

    def process(self, batch_df: DataFrame, version: int) -> None:
        add_events = (
            filter_valid_edges(batch_df.filter("op = 'add'"))
            .selectExpr("event_id", *CANONICAL_ENDPOINT_EXPRS)
            .distinct()
        )
        new_events = self.scores.unseen(add_events, ["event_id"], before=version)
        self.scores.append(
            with_pair_evidence(self.graph, new_events, weighted=False), version
        )
