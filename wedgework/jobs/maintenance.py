"""Incremental maintenance of an edge table and per-node counts from a feed of edge changes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators.changes import find_changed_triangles, get_latest_edge_events
from wedgework.operators.edges import canonical_edges
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    count_triangles_per_node,
    node_triangles,
    triangle_listing,
)
from wedgework.plans.aggregates import sum_by_key
from wedgework.plans.joins import split_by_candidate_keys
from wedgework.plans.scratch import scratch_scope
from wedgework.sources.store import KeyedTable

logger = logging.getLogger(__name__)

# Version 0 is reserved for the optional initial load; merge versions start at 1.
INITIAL_VERSION = 0


class EdgeTable:
    """A versioned table of undirected edges that stores the latest event for each edge.

    Removed edges are kept as tombstones (`live = false`), so that an older, late-arriving add
    cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "a bigint, b bigint, live boolean, changed_at timestamp, event_id bigint, change int"
        self.table = KeyedTable(spark, path, schema, key=["a", "b"])

    def load(self, edges: DataFrame) -> None:
        """Initialize the table from raw `(src, dst)` rows. No-op if it was already written."""
        initial_edges = canonical_edges(edges).selectExpr(
            "*",
            "true AS live",
            "timestamp_micros(NULL) AS changed_at",
            "bigint(NULL) AS event_id",
            "0 AS change",
        )
        self.table.replace(initial_edges, INITIAL_VERSION)

    @scratch_scope()
    def merge(self, events: DataFrame, version: int | None = None) -> None:
        """Upsert a batch of events, applying only those newer than the stored event for each edge.

        Merging is idempotent. A batch replayed with the same `version` is skipped entirely.
        """
        latest_version = self.table.version
        if version is None:
            version = max(latest_version, INITIAL_VERSION) + 1
        elif version <= latest_version:
            logger.info(
                "batch %d is already merged into %s", version, self.table.folder
            )
            return
        updates = (
            self.table.look_up(get_latest_edge_events(events), ["a", "b"])
            .filter(
                "stored_changed_at IS NULL OR changed_at > stored_changed_at"
                " OR (changed_at = stored_changed_at AND event_id > stored_event_id)"
            )
            .selectExpr("*", "int(live) - int(coalesce(stored_live, false)) AS change")
        )
        self.table.upsert(updates, version)

    def live_edges(self, before: int | None = None) -> DataFrame:
        """Return `(a, b, changed_at)` for the edges live now, or just before version `before`."""
        return self.table.read(before).filter("live").select("a", "b", "changed_at")

    def changes(self, version: int) -> DataFrame:
        """Return `(a, b, change)` for the edges added (+1) or removed (-1) in `version`."""
        return (
            self.table.read_delta(version)
            .filter("change <> 0")
            .select("a", "b", "change")
        )


class NodeCounts:
    """Per-node triangle counts and optional degrees, updated incrementally from an `EdgeTable`.

    The counts share the edge table's version numbers, so a refresh applies each pending merge
    exactly once, even after a failure between the two writes. It writes only the counts that
    change, and deletes those that drop to zero.
    """

    def __init__(self, edges: EdgeTable, path: str, with_degrees: bool = False):
        self.edges = edges
        self.with_degrees = with_degrees
        counters = (
            "degree bigint, n_triangles bigint"
            if with_degrees
            else "n_triangles bigint"
        )
        self.table = KeyedTable(
            edges.table.spark, path, f"node bigint, {counters}", ["node"]
        )

    def refresh(self) -> None:
        """Update the counts from the edges changed by each merge since the last refresh.

        A full recompute runs only on the first refresh, or if the counts are so stale that the
        edge table no longer retains their version.
        """
        applied_version = self.table.version
        versions = sorted({output.version for output in self.edges.table.outputs()})
        if applied_version in versions:
            for version in versions[versions.index(applied_version) + 1 :]:
                with scratch_scope():
                    self.table.add(self._increments(version), version)
        elif versions:
            logger.info("counting all triangles of %s", self.edges.table.folder)
            with scratch_scope():
                self.table.replace(self._full_counts(), versions[-1])

    def _full_counts(self) -> DataFrame:
        graph = Graph.from_canonical(
            self.edges.live_edges().select("a", "b")
        ).coarsely_ranked()
        if self.with_degrees:
            return node_triangles(graph)
        return count_triangles_per_node(triangle_listing(graph))

    def _increments(self, version: int) -> DataFrame:
        changes = self.edges.changes(version)
        removed = changes.filter("change < 0").select("a", "b")
        candidates, unmatched = split_by_candidate_keys(
            self.edges.live_edges(before=version), removed, removed.count()
        )
        unchanged = unmatched.unionByName(
            candidates.join(removed, ["a", "b"], "left_anti")
        )
        deltas = [
            find_changed_triangles(unchanged, changes).selectExpr(
                "explode(array(a, b, c)) AS node", "change AS n_triangles"
            )
        ]
        if self.with_degrees:
            deltas.append(
                changes.selectExpr("explode(array(a, b)) AS node", "change AS degree")
            )
        return sum_by_key(["node"], *deltas)
