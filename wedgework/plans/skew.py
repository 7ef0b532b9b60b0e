"""Hot key detection for skewed data.

A key is *hot* when it has more rows than a quarter of an average shuffle partition. The number of
hot keys is bounded regardless of table size, so they are embedded in the plan as literals. This
avoids a join and preserves the optimizer's size estimates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wedgework.plans import settings
from wedgework.plans.joins import (
    salted_join,
    can_broadcast,
    hashed,
    split_by_candidate_keys,
    add_salt_columns,
)
from wedgework.plans.scratch import materialize_bucketed, materialize_with_totals

# Create extra, smaller shards because several may hash to the same partition.
_OVERSPLIT_FACTOR = 4


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, stored as key column types and key hashes grouped by shard count."""

    types: Sequence[DataType] = ()
    hashes: Mapping[int, Sequence[int]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def n_shards(self, *key: str) -> Column | None:
        """Return the shard count expression for the `key` columns, or `None` if no key is hot."""
        if not self:
            return None
        # Cast first: hashes depend on the data type, and both sides of a join must agree.
        key_hash = F.xxhash64(
            *(F.col(name).cast(dtype) for name, dtype in zip(key, self.types))
        )
        n_shards = F.lit(1)
        for shard_count, hashes in self.hashes.items():
            n_shards = F.when(key_hash.isin(hashes), shard_count).otherwise(n_shards)
        return n_shards

    def n_pair_shards(self, first_col: str, second_col: str) -> Column | None:
        """Return the shard count expression for a composite key made of two of these keys."""
        return min_shard_count(self.n_shards(first_col), self.n_shards(second_col))

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        n_few: int | None = None,
    ) -> DataFrame:
        """Run `salted_join`, salting these hot keys in the `on` columns."""
        on = [on] if isinstance(on, str) else on
        return salted_join(
            skewed_df, lookup_df, on, how, n_shards=self.n_shards(*on), n_few=n_few
        )

    def matching(self, df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
        """Semi-join `df` with `keys`, prefiltering so that few unmatched rows are shuffled.

        `keys` must be materialized and have at most `n_keys` rows.
        """
        if not can_broadcast(keys, n_keys):
            df, _ = split_by_candidate_keys(df, keys, n_keys)
        return self.join(df, keys, keys.columns, "left_semi", n_keys)

    def attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        *columns: str,
        n_values: int | None = None,
    ) -> DataFrame:
        """Left-join `lookup_df`, whose first column is a unique key, on each of `columns`.

        Lookup column `x` joined on column `a` is added as `a_x`, with null for unmatched keys.
        """
        for column in columns:
            renamed = lookup_df.toDF(
                column, *(f"{column}_{name}" for name in lookup_df.columns[1:])
            )
            df = self.join(df, renamed, column, "left", n_few=n_values)
        return df


NO_HOT_KEYS = HotKeys()


def min_shard_count(*n_shards: Column | None) -> Column | None:
    """Return the shard count for a composite key, which has no more rows than any component."""
    return None if any(count is None for count in n_shards) else F.least(*n_shards)


@dataclass(frozen=True)
class KeyProfile:
    """A materialized `table` of per-key row counts for a larger table, with summary statistics.

    `n_rows` is the sum of the counts and `largest` is their maximum.
    """

    table: DataFrame
    n_keys: int
    n_rows: int
    largest: int
    hot: HotKeys

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Call `HotKeys.join` with a `lookup_df` that has at most one narrow row per key."""
        return self.hot.join(df, lookup_df, on, how, n_few=self.n_keys)

    def attach(self, df: DataFrame, lookup_df: DataFrame, *columns: str) -> DataFrame:
        """Call `HotKeys.attach` with a `lookup_df` that has at most one narrow row per key."""
        return self.hot.attach(df, lookup_df, *columns, n_values=self.n_keys)


class KeyedRows:
    """A DataFrame prepared for repeated joins on `key`, whose values are described by `profile`.

    If there are too many keys to broadcast, the data is shuffled once into a bucketed table, with
    hot keys salted across shards.
    """

    def __init__(self, df: DataFrame, key: str, profile: KeyProfile):
        self.rows = df
        self.key = key
        self.hot = profile.hot
        self.bucket_key = []
        if not can_broadcast(profile.table, profile.n_keys):
            self.bucket_key = [key, "_shard"] if self.hot else [key]
            if self.hot:
                df, _ = add_salt_columns(df, df, self.hot.n_shards(key), "_shard")
            n_buckets = settings.shuffle_partitions(df.sparkSession)
            self.rows = materialize_bucketed(df, n_buckets, *self.bucket_key)

    def join(self, lookup_df: DataFrame, n_few: int, how: str = "inner") -> DataFrame:
        """Join with a narrow `lookup_df` of at most `n_few` rows, as in `HotKeys.join`."""
        if not self.bucket_key or can_broadcast(lookup_df, n_few):
            return self.hot.join(
                self.rows.drop("_shard"), lookup_df, self.key, how, n_few
            )
        if self.hot:
            _, lookup_df = add_salt_columns(
                lookup_df, lookup_df, self.hot.n_shards(self.key), "_shard"
            )
        return self.rows.join(hashed(lookup_df, n_few), self.bucket_key, how).drop(
            "_shard"
        )


def profile_keys(
    counts: DataFrame, key: str | Sequence[str], count_col: str
) -> KeyProfile:
    """Materialize `counts`, which holds each `key`'s row count in `count_col`, and find hot keys."""
    table, totals = materialize_with_totals(
        counts,
        n_keys="count(*)",
        n_rows=f"coalesce(sum({count_col}), 0)",
        largest=f"coalesce(max({count_col}), 0)",
    )
    threshold = hot_key_threshold(counts.sparkSession, totals["n_rows"])
    hot_keys = NO_HOT_KEYS
    if totals["largest"] > threshold:
        hot_keys = _collect_hot_keys(
            table, [key] if isinstance(key, str) else key, count_col, threshold
        )
    return KeyProfile(table, hot=hot_keys, **totals)


def count_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return `(key, count)` with the frequency of each value across all `columns`."""
    return df.select(F.explode(F.array(*columns)).alias("key")).groupBy("key").count()


def find_hot_keys(df: DataFrame, n_rows: int, *columns: str) -> HotKeys:
    """Find hot keys across the combined `columns` of `df`, which has at most `n_rows` rows."""
    threshold = hot_key_threshold(df.sparkSession, n_rows)
    if n_rows <= threshold:
        return NO_HOT_KEYS
    return _collect_hot_keys(count_values(df, *columns), ["key"], "count", threshold)


def hot_key_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the row count above which a key is hot in a table of `n_rows` rows."""
    return max(settings.min_shard_rows(spark), n_rows // settings.max_shards(spark))


def _collect_hot_keys(
    counts: DataFrame, key: Sequence[str], count_col: str, threshold: int
) -> HotKeys:
    """Collect keys with over `threshold` rows (fewer than `max_shards` per counted column)."""
    hot_key_counts = counts.filter(F.col(count_col) > threshold).select(
        F.xxhash64(*key), count_col
    )
    hashes = defaultdict(list)
    for key_hash, n_rows in sorted(hot_key_counts.collect()):
        hashes[
            2 ** math.ceil(math.log2(_OVERSPLIT_FACTOR * n_rows / threshold))
        ].append(key_hash)
    return HotKeys([counts.schema[name].dataType for name in key], dict(hashes))
