"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step merges every node into the neighbor with the smallest hash. That shrinks any graph by a
constant factor, so the number of steps is logarithmic in its size, regardless of its diameter.
"""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.kernels import label_components, label_patches
from wedgework.operators.edges import half_edges
from wedgework.plans import settings
from wedgework.plans.aggregates import sum_by_key
from wedgework.plans.scratch import discard, materialize, materialize_with_count
from wedgework.plans.skew import NO_HOT_KEYS, KeyProfile, profile_keys

# A single task can label this many edges in less time than another step takes to start.
MAX_REMAINING_LINKS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for the endpoints of materialized `(a, b)` edges.

    Duplicates and self-loops are allowed. Each component is labeled with an arbitrary member node.
    Contraction repeats until the edge count is small enough to finish in a single task.
    """
    max_remaining_edges = min(
        MAX_REMAINING_LINKS, settings.task_rows(edges.sparkSession)
    )
    edges = edges.select("a", "b")
    steps: list[KeyProfile] = []
    while True:
        steps.append(_choose_parents(edges, seed=len(steps)))
        contracted, n_edges = materialize_with_count(_contract_links(edges, steps[-1]))
        discard(edges)
        edges = contracted
        if n_edges <= max_remaining_edges:
            break

    remaining_edges = edges.coalesce(1).groupBy()
    labels = remaining_edges.applyInArrow(
        label_components, "node bigint, component bigint"
    )
    for step in reversed(steps):
        # A node has no more children than neighbors, so the step's hot keys cover this join too.
        labels = step.attach(step.table, labels, "parent").selectExpr(
            "node", "coalesce(parent_component, parent) AS component"
        )
    return labels


def cluster_with_capacity(
    edges: DataFrame, sizes: DataFrame, capacity: int
) -> DataFrame:
    """Group connected nodes into clusters whose total size is at most `capacity`.

    `sizes` is a materialized `(node, size)` table. Uses the same contraction as
    `connected_components`, except that nodes whose merge would exceed the capacity stay separate
    and are excluded from later steps. Returns a materialized `(node, patch)` table, where `patch`
    is the cluster id. Unclustered nodes are omitted.
    """
    max_remaining_edges = min(
        MAX_REMAINING_LINKS, settings.task_rows(edges.sparkSession)
    )
    edges, n_edges = materialize_with_count(edges.select("a", "b"))
    steps, temp_tables = [], []
    while n_edges > max_remaining_edges:
        parents = _choose_parents(edges, seed=len(steps))
        cluster_id = F.xxhash64(F.lit(len(steps)), "parent")
        cluster_sizes = sum_by_key(
            ["parent"], parents.table.join(sizes, "node").select("parent", "size")
        )
        cluster_sizes = materialize(cluster_sizes.filter(F.col("size") <= capacity))
        nodes_to_merge = parents.join(
            parents.table, cluster_sizes, "parent", "left_semi"
        )
        steps.append(
            materialize(nodes_to_merge.select("node", cluster_id.alias("parent")))
        )
        merged_parents = replace(parents, table=steps[-1])
        contracted, n_edges = materialize_with_count(
            _contract_links(edges, merged_parents)
        )
        discard(edges, parents.table, *temp_tables)
        temp_tables = [cluster_sizes]
        edges = contracted
        sizes = cluster_sizes.select(cluster_id.alias("node"), "size")

    def label_clusters(remaining_edges: pa.Table) -> pa.Table:
        return label_patches(remaining_edges, capacity)

    remaining_edges = NO_HOT_KEYS.attach(edges, sizes, "a", "b").groupBy()
    labels = remaining_edges.applyInArrow(label_clusters, "node bigint, patch bigint")
    for step in reversed(steps):
        labels = NO_HOT_KEYS.attach(step, labels, "parent").selectExpr(
            "node", "coalesce(parent_patch, parent) AS patch"
        )
    labels = materialize(labels)
    discard(edges, *steps, *temp_tables)
    return labels


def _choose_parents(edges: DataFrame, seed: int) -> KeyProfile:
    """Profile `(node, degree, parent)`; the parent is the node or neighbor with the lowest hash."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    candidates = (
        half_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.min_by("neighbor", hash_node("neighbor")).alias("best"),
        )
    )
    parent = F.when(hash_node("best") < hash_node("node"), F.col("best")).otherwise(
        F.col("node")
    )
    return profile_keys(
        candidates.select("node", "degree", parent.alias("parent")), "node", "degree"
    )


def _contract_links(edges: DataFrame, parents: KeyProfile) -> DataFrame:
    """Replace endpoints with their parents, dropping self-loops and duplicate edges."""
    return (
        parents.attach(edges, parents.table.select("node", "parent"), "a", "b")
        .filter("a_parent <> b_parent")
        .selectExpr(
            "least(a_parent, b_parent) AS a", "greatest(a_parent, b_parent) AS b"
        )
        .distinct()
    )


def with_component_totals(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Add `n_members` and the given per-`component` aggregates to every row.

    A window function would give the same result, but would put a giant component into one task.
    """
    members = materialize(members)
    totals = members.groupBy("component").agg(
        F.count("*").alias("n_members"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    component_profile = profile_keys(totals, "component", "n_members")
    return component_profile.join(members, component_profile.table, "component")
