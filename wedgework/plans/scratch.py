"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table survives the loss of any executor, ends the lineage of an iterative job and gives
the optimizer a true size to choose joins by. Totals are gathered during the write, so a job learns
how large a table is without reading it again.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from wedgework.functions.formulas import Expression, as_column
from wedgework.sources.files import resolve_hadoop_path

# Scratch tables hold high-cardinality ids and are read only by the job that writes them, so
# dictionary encoding and _SUCCESS markers are unnecessary.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_RUN_FOLDER = f"wedgework-{uuid.uuid4().hex}"
_table_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_current_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's directory, which is deleted when the application exits."""
    run_dir = f"{_get_checkpoint_root(spark).rstrip('/')}/{_RUN_FOLDER}"
    file_system, path = resolve_hadoop_path(spark, run_dir)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    table_dir = new_scratch_path(spark, "table")
    rows.write.options(**_WRITE_OPTIONS).parquet(table_dir, compression=compression)
    return _register_scratch_table(
        spark.read.schema(rows.schema).parquet(table_dir), table_dir
    )


def materialize_bucketed(
    rows: DataFrame, n_buckets: int, *bucket_cols: str, is_dealt: bool = False
) -> DataFrame:
    """Materialize `rows` in buckets, so joining or grouping by `bucket_cols` needs no shuffle.

    Set `is_dealt` if `rows` is already partitioned by `bucket_cols` into `n_buckets` partitions.
    """
    spark = rows.sparkSession
    table_dir = new_scratch_path(spark, "table")
    table_name = f"wedgework_{uuid.uuid4().hex}"
    partitioned_df = rows if is_dealt else rows.repartition(n_buckets, *bucket_cols)
    writer = partitioned_df.write.options(
        **_WRITE_OPTIONS, path=table_dir, compression="zstd"
    )
    writer.bucketBy(n_buckets, *bucket_cols).saveAsTable(table_name, format="parquet")
    table = spark.table(table_name)
    # The DataFrame has resolved its location and bucketing, and an external table's files are
    # kept when its catalog entry is dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return _register_scratch_table(table, table_dir)


def _register_scratch_table(table: DataFrame, table_dir: str) -> DataFrame:
    _table_folders[table] = table_dir
    if (scope := _current_scope.get()) is not None:
        scope.append(table)
    return table


def materialize_with_totals(
    rows: DataFrame, **totals: Expression
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate aggregates over them during the same write."""
    observation = Observation()
    aggregates = [as_column(total).alias(name) for name, total in totals.items()]
    table = materialize(rows.observe(observation, *aggregates))
    return table, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the table with its row count."""
    table, totals = materialize_with_totals(rows, n_rows="count(*)")
    return table, totals["n_rows"]


def discard(*tables: DataFrame) -> None:
    """Delete the given scratch tables, ignoring any DataFrame not materialized in this run."""
    for table in tables:
        if table_dir := _table_folders.pop(table, None):
            file_system, path = resolve_hadoop_path(table.sparkSession, table_dir)
            file_system.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables materialized inside the block when it exits.

    Long-running applications should wrap each unit of work, including its final output write.
    """
    tables: list[DataFrame] = []
    token = _current_scope.set(tables)
    try:
        yield
    finally:
        _current_scope.reset(token)
        discard(*tables)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(f"file:{tempfile.mkdtemp(prefix='wedgework-')}")
    return sc.getCheckpointDir()
