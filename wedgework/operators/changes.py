"""Incremental edge and triangle changes from a batch of edge events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.operators.edges import canonical_edges, half_edges
from wedgework.operators.overlap import NeighborSets
from wedgework.operators.triangles import sort_vertices_by_id
from wedgework.plans.joins import can_broadcast
from wedgework.plans.scratch import materialize
from wedgework.plans.skew import profile_keys


def get_latest_edge_events(events: DataFrame) -> DataFrame:
    """Return the latest valid event per undirected edge as `(a, b, changed_at, event_id, live)`.

    Valid events are `add` or `remove` with a timestamp and two distinct endpoints. The event with
    the greatest `(event_at, event_id)` is kept, so redelivery and arrival order have no effect.
    """
    valid_events = events.filter("op IN ('add', 'remove') AND event_at IS NOT NULL")
    latest_expr = "max(struct(event_at AS changed_at, event_id, op = 'add' AS live))"
    return canonical_edges(valid_events, latest=latest_expr).select(
        "a", "b", "latest.*"
    )


def find_changed_triangles(unchanged_edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `(a, b, c, change)` for triangles formed (+1) or broken (-1) by edge changes.

    `changes` holds the added (+1) and removed (-1) edges as `(a, b, change)` and should be
    materialized; `unchanged_edges` holds the edges `(a, b)` that exist before and after. The search
    starts from the changed edges, so for a small batch the graph is scanned but not shuffled.
    """
    edges = unchanged_edges.selectExpr("a", "b", "0 AS change").unionByName(changes)
    neighbors = half_edges(edges)
    neighbors_to_count = neighbors
    endpoints = changes.selectExpr("explode(array(a, b)) AS node")
    if can_broadcast(endpoints, 2 * changes.count()):
        neighbors_to_count = neighbors.join(F.broadcast(endpoints), "node", "left_semi")
    degrees = neighbors_to_count.groupBy("node").agg(F.count("*").alias("degree"))
    node_profile = profile_keys(degrees, "node", "degree")
    triangles = (
        NeighborSets(neighbors, node_profile, popular=node_profile.hot, edges=edges)
        .common(changes, busy=node_profile.hot)
        # A triangle with both an added and a removed edge exists neither before nor after.
        .filter("small_change <> -change AND big_change <> -change")
        # Deduplicate: if several edges changed, keep the one opposite the lowest vertex.
        .filter(
            "(small_change = 0 OR neighbor < big) AND (big_change = 0 OR neighbor < small)"
        )
        .selectExpr("small AS u", "big AS v", "neighbor AS w", "change")
    )
    return sort_vertices_by_id(triangles, "change")


def find_new_triangles(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the triangles `(a, b, c)` formed by adding `new_edges`. Inputs must be disjoint."""
    return find_changed_triangles(
        old_edges, new_edges.withColumn("change", F.lit(1))
    ).drop("change")


def triangle_changes(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return `(a, b, c, change)` for triangles `formed` or `broken` by `events` on raw `edges`."""
    before = edges.selectExpr("src", "dst", "1 AS existed")
    after = get_latest_edge_events(events).selectExpr(
        "a AS src", "b AS dst", "int(live) AS lives"
    )
    edge_states = canonical_edges(
        before.unionByName(after, allowMissingColumns=True),
        existed="coalesce(max(existed), 0)",
        lives="coalesce(max(lives), 1)",
    )
    merged = materialize(
        edge_states.filter("existed + lives > 0").selectExpr(
            "a", "b", "lives - existed AS change"
        )
    )
    triangles = find_changed_triangles(
        merged.filter("change = 0"), merged.filter("change <> 0")
    )
    return triangles.selectExpr(
        "a", "b", "c", "if(change > 0, 'formed', 'broken') AS change"
    )
