"""Skew-aware joins for data where one key holds a large share of the rows.

A hot key's rows are salted across several *shards*, and the matching rows on the other side are
replicated to each shard. Adaptive query execution (AQE) alone is not enough: it measures a join's
input, not its fan-out, and does not split a join whose other side comes directly from an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from wedgework.plans import settings

# Join types that never return unmatched rows from the right side.
_LEFT_DRIVEN_JOINS = ("inner", "left", "left_semi", "left_anti")
# Left-side rows per key that one `tiled_join` task joins with all matching right-side rows.
TILE_ROWS = 1024
# Bytes per Bloom filter row, and the target number of keys per 64-bit word if space allows.
_WORD_BYTES, _KEYS_PER_WORD = 24, 4


def can_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether `n_rows` rows of `df` fit within the broadcast threshold."""
    return n_rows * _width(df.schema) <= settings.broadcast_bytes(df.sparkSession)


def _width(data_type: DataType) -> int:
    """Estimate the size of a value in bytes, assuming short strings and arrays."""
    if isinstance(data_type, StructType):
        return 8 + sum(_width(field.dataType) for field in data_type)
    return 64 if isinstance(data_type, ArrayType | StringType) else 8


def sized(df: DataFrame, n_rows: int) -> DataFrame:
    """Choose a join hint for a narrow DataFrame with at most `n_rows` rows.

    Broadcast it if it is small enough; otherwise fall back to `hashed`.
    """
    return F.broadcast(df) if can_broadcast(df, n_rows) else hashed(df, n_rows)


def hashed(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a shuffle hash join hint to a narrow DataFrame with at most `n_rows` rows.

    Skip the hint if a partition would not fit in memory, so that Spark can sort and spill.
    """
    spark = df.sparkSession
    fits_in_memory = n_rows <= settings.task_rows(spark) * settings.shuffle_partitions(
        spark
    )
    return df.hint("shuffle_hash") if fits_in_memory else df


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches for `keys` and definite non-matches, without shuffling it.

    `keys` has at most `n_keys` rows. If it is too large to broadcast, a single-hash Bloom filter is
    broadcast instead. This allows false positives, so an exact join must follow.
    """
    n_words = min(
        n_keys // _KEYS_PER_WORD + 1,
        settings.broadcast_bytes(df.sparkSession) // _WORD_BYTES,
    )
    if can_broadcast(keys, n_keys):
        key_filter, on = keys, keys.columns
    elif n_keys > 64 * n_words:
        return df, df.limit(0)
    else:
        key_hash = F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in keys.schema)
        )
        word_index = F.pmod(F.shiftright(key_hash, 6), n_words)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64)
        )
        key_filter = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        on = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    key_filter = F.broadcast(key_filter)
    return df.join(key_filter, on, "left_semi"), df.join(key_filter, on, "left_anti")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    n_shards: Column | None,
    n_few: int | None = None,
) -> DataFrame:
    """Equi-join `skewed_df`, which may have hot keys, with `lookup_df`, which has few rows per key.

    `n_shards` is the shard count per key, or `None` if there are no hot keys. `n_few` is an upper
    bound on the row count of `lookup_df`, used to choose a join hint as in `sized`. Omit it if the
    rows are wide or the count is unknown.
    """
    if how not in _LEFT_DRIVEN_JOINS:
        raise ValueError(f"a {how} join would return the copies made for each shard")
    if n_few is not None:
        if can_broadcast(lookup_df, n_few):
            return skewed_df.join(F.broadcast(lookup_df), list(on), how)
        lookup_df = hashed(lookup_df, n_few)
    if n_shards is None:
        return skewed_df.join(lookup_df, list(on), how)
    skewed_df, lookup_df = add_salt_columns(skewed_df, lookup_df, n_shards, "_shard")
    return skewed_df.join(lookup_df, [*on, "_shard"], how).drop("_shard")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, count_col: str, n_rows: int
) -> DataFrame:
    """Run a many-to-many inner join, splitting each key's Cartesian product into tiles.

    On both sides, `count_col` holds an upper bound on the key's row count in `left`. `n_rows` is
    the approximate total row count of `left`.
    """
    n_tiles = F.least(
        F.ceil(F.col(count_col) / TILE_ROWS),
        F.lit(settings.max_shards(left.sparkSession)),
    )
    left, right = add_salt_columns(left, right, n_tiles.cast("int"), "_strip")
    left, right = (
        repartition_for_fanout(df.drop(count_col), key, "_strip", n_rows=n_rows)
        for df in (left, right)
    )
    # Force a sort-merge join: a broadcast would limit the fan-out to the other side's scan tasks.
    return left.join(right.hint("merge"), [key, "_strip"]).drop("_strip")


def add_salt_columns(
    skewed_df: DataFrame, lookup_df: DataFrame, n_shards: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col` to both sides of a join, replicating `lookup_df` for each salt value.

    The salt in `skewed_df` is a hash of the row, so it is deterministic across task retries.
    Column values must not depend on input row order, so sort any collected arrays first.
    """
    return (
        skewed_df.withColumn(
            salt_col, F.pmod(F.xxhash64(*skewed_df.columns), n_shards).cast("int")
        ),
        lookup_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_shards - 1))),
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count for an expensive stage over `n_rows` rows.

    Start at the default parallelism and scale with the input, up to the shuffle partition count.
    """
    target_tasks = max(
        spark.sparkContext.defaultParallelism, n_rows // settings.min_shard_rows(spark)
    )
    return min(target_tasks, settings.shuffle_partitions(spark))


def repartition_for_fanout(
    df: DataFrame, *columns: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition `df` into a fixed number of partitions before a step with high fan-out.

    Without an explicit count, AQE would coalesce the partitions because their input is small.
    """
    spark = df.sparkSession
    n_partitions = (
        settings.shuffle_partitions(spark)
        if n_rows is None
        else estimate_task_count(spark, n_rows)
    )
    return df.repartition(n_partitions, *columns)
