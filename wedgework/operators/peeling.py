"""Iterative peeling shared by the k-core and k-truss decompositions.

Items are connected by *hyperedges*: nodes by edges, edges by triangles. An item's level is the
greatest `k` such that it has `k` hyperedges whose other items all have level `k` or more. Levels
start at the hyperedge count and decrease monotonically, in any order, until convergence (Sariyüce,
Seshadhri and Pinar, VLDB 2018). All levels converge concurrently, so the number of passes does not
grow with the number of levels.

The state is the table of hyperedges with the current levels of their items. A hyperedge's minimum
level is its `worth`. An item is *dirty* (the `shaken` column) when the minimum level of one of its
hyperedges has just dropped below its own. Each pass lowers the dirty items and writes the new
levels to the state. No later update can start above the highest level that decreased, or end below
the lowest level reached. Hyperedges outside that range have converged and are pruned, so a pass
only processes rows that can still change.

Long update cascades occur within a level, and a task runs them to convergence within its *block*.
A level too large for one block is initially hash-partitioned across several. If it keeps changing,
its items are grouped into connected clusters (the `patch` column), so that updates propagate across
a whole cluster in each pass.

Each such pass shuffles the hyperedges. A table spanning several blocks therefore goes through the
much cheaper passes of `operators.block_peeling` first, and only the unconverged part is run here.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.kernels import converge_levels
from wedgework.operators.block_peeling import LevelProfile, peel_in_blocks
from wedgework.operators.components import cluster_with_capacity
from wedgework.plans import settings
from wedgework.plans.aggregates import union_all
from wedgework.plans.joins import split_by_candidate_keys
from wedgework.plans.scratch import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_totals,
)
from wedgework.plans.skew import KeyProfile, count_values, profile_keys

logger = logging.getLogger(__name__)

# Work is planned for bands of levels: one per level up to 32, then one per power of two.
_N_SINGLE_LEVEL_BANDS = 32
_N_BANDS = _N_SINGLE_LEVEL_BANDS + 64
# Levels change too much in the first passes for stable clusters. Later, recluster periodically.
_HASHED_PASSES, _PASSES_PER_PATCHING = 2, 8
# A cluster larger than the block capacity divided by this value gets a dedicated block.
_LARGE_SHARE = 16


class _ItemClusters(NamedTuple):
    """Materialized cluster assignments `(item, patch, is_large)` and their row count."""

    table: DataFrame
    n_items: int


def peel_levels(hyperedges: DataFrame) -> DataFrame:
    """Return `(item, level)` for materialized hyperedge rows with one `bigint` column per item."""
    item_columns = hyperedges.columns
    n_hyperedges = hyperedges.count()
    if n_hyperedges * len(item_columns) > settings.task_rows(hyperedges.sparkSession):
        items, floor, ceiling = level_profile = peel_in_blocks(hyperedges, n_hyperedges)
        if ceiling <= floor:
            return items.table.select("item", "level")
        hyperedges = _filter_active_hyperedges(hyperedges, level_profile)
    else:
        items = profile_keys(
            count_values(hyperedges, *item_columns).toDF("item", "level"),
            "item",
            "level",
        )
        floor, ceiling = 1, items.largest
    history = [items.table.select("item", "level")]
    clusters = None
    state = materialize(
        items.attach(hyperedges, history[0], *item_columns).withColumn(
            "last_worth", F.lit(ceiling)
        )
    )
    for n_passes in itertools.count():
        item_rows = _explode_by_item(state, item_columns).filter(
            F.col("level").between(floor + 1, ceiling)
        )
        # A hyperedge at the floor adds no support. It is only sent to trigger a dirty item's update.
        item_rows = item_rows.filter((F.col("worth") > floor) | F.col("shaken"))
        plan = _plan_blocks(item_rows)
        if not plan.n_blocks:
            break
        if plan.shared() and n_passes % _PASSES_PER_PATCHING == _HASHED_PASSES:
            if clusters:
                discard(clusters.table)
            clusters = _cluster_items(item_rows, plan)
        updates, totals = _converge_blocks(item_rows, plan, items, clusters, floor)
        logger.info("%d of %d items fell to a lower level", totals["n"], items.n_keys)
        if not totals["n"]:
            break
        floor = totals["floor"]
        ceiling = totals["ceiling"]
        history.append(updates.select("item", "level"))
        new_levels = history[-1].toDF("item", "lower")
        next_state = _apply_level_updates(
            items.hot.attach(state, new_levels, *item_columns, n_values=totals["n"]),
            item_columns,
        )
        is_active = (F.col("last_worth") > floor) & (F.col("last_worth") <= ceiling)
        previous = state
        state = materialize(next_state.filter(is_active))
        discard(previous)
    discard(state)
    return union_all(*history).groupBy("item").agg(F.min("level").alias("level"))


def _filter_active_hyperedges(
    hyperedges: DataFrame, level_profile: LevelProfile
) -> DataFrame:
    """Keep hyperedges with an item whose level can still decrease. May include false positives."""
    is_active = F.col("level").between(level_profile.floor + 1, level_profile.ceiling)
    active_items, n_items = materialize_with_count(
        level_profile.items.table.filter(is_active).select("item")
    )
    parts = []
    for name in hyperedges.columns:
        matched, hyperedges = split_by_candidate_keys(
            hyperedges, active_items.toDF(name), n_items
        )
        parts.append(matched)
    return union_all(*parts)


def _explode_by_item(state: DataFrame, item_columns: Sequence[str]) -> DataFrame:
    """Explode each hyperedge into one row per item.

    The columns are `item`, `level`, `worth` (the minimum level in the hyperedge), `shaken` (the
    dirty flag), and `partner<i>` and `level<i>` for each of the other items.
    """
    output_columns = ["item", "level"]
    for i in range(1, len(item_columns)):
        output_columns += [f"partner{i}", f"level{i}"]
    rotations = [
        name
        for i in range(len(item_columns))
        for name in [*item_columns[i:], *item_columns[:i]]
    ]
    values = [value for name in rotations for value in (name, f"{name}_level")]
    return state.select(
        F.stack(F.lit(len(item_columns)), *values).alias(*output_columns),
        F.least(*(f"{name}_level" for name in item_columns)).alias("worth"),
        "last_worth",
    ).withColumn("shaken", F.expr("worth < level AND level <= last_worth"))


def _apply_level_updates(
    joined_state: DataFrame, item_columns: Sequence[str]
) -> DataFrame:
    """Return the next state by applying the updated levels in the `<name>_lower` columns."""
    return joined_state.select(
        *item_columns,
        *(
            F.coalesce(f"{name}_lower", f"{name}_level").alias(f"{name}_level")
            for name in item_columns
        ),
        F.least(*(f"{name}_level" for name in item_columns)).alias("last_worth"),
    )


def _band_sql(level_column: str) -> str:
    """Return a SQL expression that maps `level_column` to its band."""
    log_offset = f"ceil(log2({level_column} / {_N_SINGLE_LEVEL_BANDS}))"
    return f"int(if({level_column} <= {_N_SINGLE_LEVEL_BANDS}, {level_column}, {_N_SINGLE_LEVEL_BANDS} + {log_offset}))"


class _BlockPlan:
    """The assignment of level bands to blocks for one pass. Unassigned bands are skipped."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_blocks = 0
        self.by_band: dict[int, range] = {}
        self._room = 0

    def add(self, band: int, n_rows: int) -> None:
        """Assign a band to the last block if it fits, otherwise to as many new blocks as needed."""
        if n_rows <= self._room:
            first_block = self.n_blocks - 1
        else:
            first_block, self._room = self.n_blocks, self.capacity
            self.n_blocks += math.ceil(n_rows / self.capacity)
        self._room -= n_rows
        self.by_band[band] = range(first_block, self.n_blocks)

    def first(self, level_column: str) -> Column:
        """Return the first block of the band for `level_column`, or -1 if the band is skipped."""
        return self._by_level(
            level_column, [block_range.start for block_range in self._spans()]
        )

    def of(self, key_column: str, level_column: str) -> Column:
        """Return the block that `key_column` hashes to within its level's band."""
        block_counts = self._by_level(
            level_column, [len(block_range) for block_range in self._spans()]
        )
        return self.first(level_column) + F.pmod(F.hash(key_column), block_counts)

    def shared(self) -> list[int]:
        """Return the bands that span multiple blocks."""
        return [band for band, blocks in self.by_band.items() if len(blocks) > 1]

    def is_shared(self, level_column: str) -> Column:
        return (
            F.expr(_band_sql(level_column)).isin(self.shared())
            if self.shared()
            else F.lit(False)
        )

    def _spans(self) -> list[range]:
        return [self.by_band.get(band, range(-1, 0)) for band in range(_N_BANDS)]

    def _by_level(self, level_column: str, values: Sequence[int]) -> Column:
        return F.expr(
            f"array({', '.join(map(str, values))})[{_band_sql(level_column)}]"
        )


def _plan_blocks(item_rows: DataFrame) -> _BlockPlan:
    """Pack the bands that contain a dirty item, in order, into blocks that each fit in one task."""
    spark = item_rows.sparkSession
    band_sizes = (
        item_rows.groupBy(F.expr(_band_sql("level")).alias("band"))
        .agg(F.count("*").alias("n_rows"), F.bool_or("shaken").alias("shaken"))
        .filter("shaken")
        .select("band", "n_rows")
        .collect()
    )
    # The largest band determines a pass's runtime, so small bands may fill blocks up to that size.
    max_band_rows = max((row.n_rows for row in band_sizes), default=1)
    plan = _BlockPlan(capacity=min(max_band_rows, settings.task_rows(spark)))
    for band, n_rows in sorted(band_sizes):
        plan.add(band, n_rows)
    return plan


def _get_partner_columns(item_rows: DataFrame) -> list[tuple[str, str]]:
    """Return the `(partner<i>, level<i>)` column names for the other items in a hyperedge."""
    names = [name for name in item_rows.columns if name.startswith("partner")]
    return [(name, name.replace("partner", "level")) for name in names]


def _cluster_items(item_rows: DataFrame, plan: _BlockPlan) -> _ItemClusters:
    """Cluster the items of multi-block bands along the hyperedges supporting their common level."""
    item_rows = item_rows.filter(plan.is_shared("level"))
    sizes = materialize(
        item_rows.groupBy(F.col("item").alias("node")).agg(F.count("*").alias("size"))
    )
    peers = [
        F.expr(f"if({level_column} = level, {name}, NULL)")
        for name, level_column in _get_partner_columns(item_rows)
    ]
    edges = (
        item_rows.filter("worth = level")
        .select("item", F.explode(F.array(*peers)))
        .toDF("a", "b")
    )
    assignments = cluster_with_capacity(edges.filter("a < b"), sizes, plan.capacity)
    is_large = (
        F.sum("size").over(Window.partitionBy("patch")) * _LARGE_SHARE > plan.capacity
    )
    clustered_items = assignments.join(sizes, "node").select("node", "patch", is_large)
    clusters = _ItemClusters(
        *materialize_with_count(clustered_items.toDF("item", "patch", "is_large"))
    )
    discard(assignments, sizes)
    return clusters


def _converge_blocks(
    item_rows: DataFrame,
    plan: _BlockPlan,
    items: KeyProfile,
    clusters: _ItemClusters | None,
    floor: int,
) -> tuple[DataFrame, dict[str, int]]:
    """Run each block to convergence while holding the levels in all other blocks fixed.

    Returns materialized `(item, level, start)` rows for the updated items, and their totals: the
    row count `n`, the lowest new level `floor` and the highest starting level `ceiling`.
    """
    item_rows, is_multi_block = item_rows.filter(
        plan.first("level") >= 0
    ), plan.is_shared("level")
    rows = dirty_clusters = item_rows.withColumns(
        {"patch": F.col("item"), "is_large": F.lit(False)}
    )
    if plan.shared():
        if clusters:
            rows = items.hot.join(
                item_rows, clusters.table, "item", "left", n_few=clusters.n_items
            )
            rows = rows.withColumn("patch", F.coalesce("patch", "item"))
        # In a multi-block band, only process clusters that contain a dirty item.
        dirty_clusters, n_dirty_clusters = materialize_with_count(
            rows.filter(F.col("shaken") & is_multi_block)
            .selectExpr("patch", "true AS chosen")
            .distinct()
        )
        rows = items.hot.join(
            rows, dirty_clusters, "patch", "left", n_few=n_dirty_clusters
        )
        rows = rows.filter(F.col("chosen") | ~is_multi_block)
    dedicated_block = plan.n_blocks + F.pmod(F.hash("patch"), F.lit(1 << 30))
    block = F.when(is_multi_block & F.col("is_large"), dedicated_block).otherwise(
        plan.of("patch", "level")
    )

    # A partner outside the block only caps the hyperedge's minimum level, so its id is not needed.
    # A hub in a multi-block band omits all partner ids. Most of its rows are then identical and
    # are pre-aggregated into counts.
    is_hot = items.hot.n_shards("item") > 1 if items.hot else F.lit(False)
    partners = [
        F.when(
            (plan.first(level_column) == plan.first("level"))
            & ~(is_hot & is_multi_block),
            F.col(name),
        )
        .otherwise(F.col("item"))
        .alias(name)
        for name, level_column in _get_partner_columns(item_rows)
    ]
    hyperedges = rows.select(
        block.alias("block"), "item", "level", F.expr("worth AS cap"), *partners
    )
    weighted = hyperedges.filter(~is_hot).selectExpr("*", "1L AS weight")
    weighted = weighted.union(
        hyperedges.filter(is_hot).groupBy(hyperedges.columns).count()
    )

    def converge_block(block: pa.Table) -> pa.Table:
        return converge_levels(block, floor)

    n_tasks = min(plan.n_blocks, settings.max_shards(item_rows.sparkSession))
    updates_with_totals = materialize_with_totals(
        weighted.repartitionById(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(converge_block, "item bigint, level bigint, start bigint"),
        n="count(*)",
        floor="min(level)",
        ceiling="max(start)",
    )
    discard(dirty_clusters)
    return updates_with_totals
