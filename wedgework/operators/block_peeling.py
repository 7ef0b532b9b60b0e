"""Block-partitioned peeling for hyperedge tables too large to shuffle on every pass.

See `operators.peeling` for the algorithm. Hyperedges (`ties`) are split into blocks, and items are
hash-partitioned into home partitions. Both are materialized once as bucketed tables. In each pass,
the home partitions send item levels to the blocks, which return each hyperedge's minimum level.
Only these small messages are shuffled, and all items are updated synchronously.

Both sides periodically checkpoint their values and afterwards receive only the decreases. The many
late passes, which update few items, therefore shuffle very little data.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from wedgework.functions import level_blocks
from wedgework.plans import settings
from wedgework.plans.scratch import (
    discard,
    materialize,
    materialize_bucketed,
    materialize_with_totals,
)
from wedgework.plans.skew import KeyProfile, profile_keys

logger = logging.getLogger(__name__)

_ROUTE = "block bigint, home bigint"
_SENT = f"{_ROUTE}, numbers binary"
_STATE = f"{_SENT}, n bigint, floor bigint, ceiling bigint, n_open bigint"
# Full passes are no longer worthwhile once fewer than one in this many hyperedges can change.
_OPEN_SHARE = 16
# An update count that does not halve within this many passes (fewer for a small table) indicates
# long update cascades.
_MAX_PATIENCE = 48
# Checkpoint in this pass, and again each time the pass count doubles.
_FIRST_STORED_PASS = 4


class LevelProfile(NamedTuple):
    """A key profile of `(item, level, ...)`. Only levels in `(floor, ceiling]` can decrease."""

    items: KeyProfile
    floor: int
    ceiling: int


class _RoutingState:
    """Routes bucketed by `key`, and checkpointed values, for the blocks or the home partitions."""

    def __init__(self, routes: DataFrame, n_buckets: int, key: str, sender: str):
        self.routes = routes
        self.n_buckets = n_buckets
        self.key = key
        self.sender = sender
        self.known: DataFrame | None = None

    def meet(
        self, messages: DataFrame, routes: DataFrame | None = None
    ) -> PandasCogroupedOps:
        """Cogroup `routes` (all routes by default) with their incoming `messages`."""
        routes = self.routes.drop("items") if routes is None else routes
        if self.known is not None:
            routes = routes.join(self.known.hint("shuffle_hash"), self.key)
            routes = routes.withColumn("known", F.col("known")[F.col(self.sender)])
        messages = messages.select("block", "home", "numbers").repartition(
            self.n_buckets, self.key
        )
        return routes.groupBy(self.key).cogroup(messages.groupBy(self.key))

    def remember(self, messages: DataFrame) -> None:
        """Checkpoint the current values with the same bucketing as the routes."""
        key = self.key
        sender = self.sender
        previous = self.known
        checkpoint = self.meet(
            messages, self.routes.select("block", "home")
        ).applyInArrow(
            lambda routes, received: level_blocks.remember(
                routes, received, key, sender
            ),
            f"{key} bigint, known map<bigint, binary>",
        )
        self.known = materialize_bucketed(
            checkpoint, self.n_buckets, key, is_dealt=True
        )
        if previous is not None:
            discard(previous)

    def discard(self) -> None:
        discard(*(table for table in (self.routes, self.known) if table is not None))


def peel_in_blocks(ties: DataFrame, n_ties: int) -> LevelProfile:
    """Lower item levels across `n_ties` hyperedges until they converge or progress slows."""
    spark = ties.sparkSession
    arity = len(ties.columns)
    block_size = max(settings.task_rows(spark) // arity, 1)
    n_workers = min(
        spark.sparkContext.defaultParallelism,
        n_ties * arity // settings.min_block_rows(spark),
    )
    n_homes = max(math.ceil(n_ties / block_size), n_workers)
    n_buckets = min(n_homes, settings.shuffle_partitions(spark))
    item_columns = (F.col(name).cast("bigint") for name in ties.columns)
    routes = materialize(
        ties.select(
            F.monotonically_increasing_id().alias("_tie"), *item_columns
        ).mapInArrow(
            lambda batches: level_blocks.split_into_blocks(
                batches, block_size, n_homes
            ),
            f"{_ROUTE}, items array<bigint>, counts binary, ties binary",
        ),
        compression="zstd",
    )
    blocks = materialize_bucketed(routes.drop("items"), n_buckets, "block")
    homes = routes.drop("ties").repartition(n_buckets, "home").groupBy("home")
    homes = homes.applyInArrow(
        level_blocks.number_items,
        f"{_ROUTE}, counts binary, slots binary, items array<bigint>",
    )
    homes = materialize_bucketed(homes, n_buckets, "home", is_dealt=True)
    discard(routes)
    blocks = _RoutingState(blocks, n_buckets, "block", sender="home")
    homes = _RoutingState(homes, n_buckets, "home", sender="block")

    def update_state(
        received: DataFrame, floor: int, ceiling: int
    ) -> tuple[DataFrame, dict[str, int]]:
        def update_partition(routes: pa.Table, received: pa.Table) -> pa.Table:
            return level_blocks.lower_levels(routes, received, floor, ceiling)

        return materialize_with_totals(
            homes.meet(received).applyInArrow(update_partition, _STATE),
            n="sum(n)",
            floor="min(floor)",
            ceiling="max(ceiling)",
            n_open="sum(n_open)",
        )

    is_home_state = F.col("block") == level_blocks.OWN_BLOCK
    empty_messages = spark.createDataFrame([], _SENT).limit(0)
    lookback = min(
        max(2 * n_homes, n_ties // settings.min_shard_rows(spark)), _MAX_PATIENCE
    )
    floor, ceiling, update_counts, checkpoint_pass = 1, n_ties, [], _FIRST_STORED_PASS
    state, _ = update_state(empty_messages, floor, ceiling)
    while True:
        messages = state.where(~is_home_state)
        min_levels = blocks.meet(messages).applyInArrow(level_blocks.weigh_ties, _SENT)
        previous, received = state, min_levels.union(
            state.where(is_home_state).select(min_levels.columns)
        )
        if len(update_counts) + 1 == checkpoint_pass:
            homes.remember(received)
            blocks.remember(messages)
            received, checkpoint_pass = empty_messages, 2 * checkpoint_pass
        state, totals = update_state(received, floor, ceiling)
        discard(previous)
        floor, ceiling = totals["floor"], totals["ceiling"]
        update_counts.append(totals["n"])
        logger.info("%d items fell to a lower level", update_counts[-1])
        is_stalled = (
            len(update_counts) > lookback
            and 2 * update_counts[-1] > update_counts[-1 - lookback]
        )
        if (
            not update_counts[-1]
            or is_stalled
            or totals["n_open"] * _OPEN_SHARE < n_ties * arity
        ):
            break
    levels = homes.meet(
        state.where(is_home_state), homes.routes.where(is_home_state)
    ).applyInArrow(level_blocks.list_levels, "item bigint, level bigint, n_ties bigint")
    item_profile = profile_keys(levels, "item", "n_ties")
    blocks.discard()
    homes.discard()
    discard(state)
    return LevelProfile(item_profile, floor, ceiling)
