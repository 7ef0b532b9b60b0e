"""Helpers to materialize document annotations and join them back, preserving existing columns."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wedgework.plans import settings
from wedgework.plans.scratch import materialize_with_totals

_HASH_TABLE_BYTES = 64 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_key() -> Column:
    """Hash id and text into a key that distinguishes documents even with null or duplicate ids."""
    return F.xxhash64("doc_id", "text").alias("doc_key")


@dataclass(frozen=True)
class ScratchTable:
    """A materialized scratch table with its size statistics."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def sized(self) -> DataFrame:
        """Return the rows with a broadcast hint if small enough, else fall back to `hashed`."""
        can_broadcast = self.n_bytes <= settings.broadcast_bytes(self.rows.sparkSession)
        return F.broadcast(self.rows) if can_broadcast else self.hashed()

    def hashed(self) -> DataFrame:
        """Hint a shuffle hash join if the partitions fit in memory, else a sort-merge join.

        A hash join avoids sorting the other side, which usually holds the document texts.
        """
        n_partitions = settings.shuffle_partitions(self.rows.sparkSession)
        fits_in_memory = self.n_bytes <= _HASH_TABLE_BYTES * n_partitions
        return self.rows.hint("shuffle_hash" if fits_in_memory else "merge")


def write_scratch_table(df: DataFrame) -> ScratchTable:
    """Write `df` to a scratch table and estimate its size, including strings and arrays."""
    row_bytes = sum(
        (_n_bytes(F.col(field.name), field.dataType) for field in df.schema), 8
    )
    table, totals = materialize_with_totals(
        df, n_rows="count(*)", n_bytes=F.sum(row_bytes)
    )
    return ScratchTable(table, totals["n_rows"], totals["n_bytes"] or 0)


def _n_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_n_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(16),
        )
    if isinstance(data_type, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    if not isinstance(data_type, ArrayType):
        return F.lit(8).cast("bigint")
    zero = F.lit(0).cast("bigint")
    data_bytes = F.aggregate(
        value, zero, lambda acc, x: acc + _n_bytes(x, data_type.elementType)
    )
    return 24 + F.coalesce(data_bytes, zero)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"_{prefix}_{n}") not in existing
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, key: Column | None = None
) -> tuple[DataFrame, str]:
    """Left join annotations to `docs` as a struct column; return the result and the column name.

    `annotations_df` must have at most one row per `(doc_key, doc_id)`. If given, `key` replaces
    `doc_key()` as the join key.
    """
    key_col = unique_column_name(docs, "key")
    annotation_col = unique_column_name(docs, "note")
    condition = (F.col(key_col) == F.col(annotation_col).doc_key) & F.col(
        "doc_id"
    ).eqNullSafe(F.col(annotation_col).doc_id)
    keyed_docs = docs.withColumn(key_col, doc_key() if key is None else key)
    struct_df = annotations_df.select(
        F.struct(*annotations_df.columns).alias(annotation_col)
    )
    return keyed_docs.join(struct_df, condition, "left").drop(key_col), annotation_col


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten `struct` into top-level columns, overwriting existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in this context as soon as the write finishes.

    Later steps read the written table, but Spark would otherwise keep the shuffle files until
    garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
