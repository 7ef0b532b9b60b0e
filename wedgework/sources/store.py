"""Versioned result tables that let a failed job retry without losing or duplicating rows.

A table is a directory of standard Spark outputs, one per numbered version:

    <table>/<version>-<kind>-<attempt>/part-*, _SUCCESS

Writes are atomic and idempotent: only outputs with Spark's `_SUCCESS` marker are visible, and
writing an existing version is a no-op. Files are never overwritten or deleted, so the previous
version stays readable while the next is written. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wedgework.plans import settings
from wedgework.plans.joins import can_broadcast, hashed, split_by_candidate_keys
from wedgework.plans.scratch import materialize_with_count
from wedgework.sources.files import exists, resolve_hadoop_path, list_names

logger = logging.getLogger(__name__)

# A delta applies on top of earlier versions; a snapshot supersedes them and any same-version delta.
DELTA, SNAPSHOT = "delta", "snapshot"
MAX_DELTAS = 32

_OUTPUT_NAME = re.compile(rf"([0-9]+)-({DELTA}|{SNAPSHOT})-[0-9a-f]+")
# Approximate ratio of in-memory size to on-disk size for rows of IDs.
_COMPRESSION = 3


class TableCommit(NamedTuple):
    """A successfully committed write to a table."""

    version: int
    kind: str
    folder: str


class StoredTable:
    """A versioned table that supports full replacement and appends."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.file_format = file_format
        self.columns = StructType.fromDDL(schema).names
        self._complete: set[str] = set()

    def outputs(self) -> list[TableCommit]:
        """Return all commits, oldest first."""
        commits = []
        for match in filter(
            None, map(_OUTPUT_NAME.fullmatch, list_names(self.spark, self.folder))
        ):
            commit_dir = f"{self.folder}/{match[0]}"
            if commit_dir in self._complete or exists(
                self.spark, f"{commit_dir}/_SUCCESS"
            ):
                self._complete.add(commit_dir)
                commits.append(TableCommit(int(match[1]), match[2], commit_dir))
        return sorted(commits)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table has no commits."""
        return max((commit.version for commit in self.outputs()), default=-1)

    def folders(self) -> list[str]:
        """Return the directories backing the current version, for tools that read files directly."""
        return [commit.folder for commit in self._current()]

    def superseded(self) -> list[str]:
        """Return directories not needed for reads or replay, for a retention job to delete."""
        latest_version = self.version
        retained_dirs = {
            commit.folder
            for commit in self._current() + self._current(before=latest_version)
        }
        matches = map(
            _OUTPUT_NAME.fullmatch, sorted(list_names(self.spark, self.folder))
        )
        candidate_dirs = [
            f"{self.folder}/{match[0]}"
            for match in matches
            if match and int(match[1]) <= latest_version
        ]
        return [path for path in candidate_dirs if path not in retained_dirs]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before` if given."""
        return self._content(self._current(before))

    def read_delta(self, version: int) -> DataFrame:
        """Read the rows appended in `version`."""
        deltas = [commit for commit in self.outputs() if commit[:2] == (version, DELTA)]
        return self._scan(deltas, self.schema)

    def look_up(
        self,
        df: DataFrame,
        key: Sequence[str],
        before: int | None = None,
        scan_filter: str = "true",
    ) -> DataFrame:
        """Left-join `df` to the table, adding `is_stored` and each non-key column `x` as `stored_x`.

        `key` must be unique in the table. When the batch is small and the table is large, the batch
        keys are broadcast so the table is scanned without a shuffle. `scan_filter` is a SQL
        predicate used for file skipping and must be true for every key in `df`.
        """
        commits = self._current(before)
        if (
            self._n_bytes(commits)
            > settings.broadcast_bytes(self.spark) // _COMPRESSION
        ):
            df, n_rows = materialize_with_count(df)
            if can_broadcast(keys_df := df.select(*key), n_rows):
                stored_df = self._content(commits, F.broadcast(keys_df))
            else:
                stored_df, _ = split_by_candidate_keys(
                    self._content(commits), keys_df, n_rows
                )
            df = hashed(df, n_rows)
        else:
            stored_df = self._content(commits)
        value_exprs = [
            f"{name} AS stored_{name}" for name in self.columns if name not in key
        ]
        stored_df = stored_df.filter(scan_filter).selectExpr(
            *key, *value_exprs, "true AS is_stored"
        )
        return df.join(stored_df, list(key), "left").fillna(False, "is_stored")

    def unseen(
        self,
        df: DataFrame,
        key: Sequence[str],
        before: int | None = None,
        scan_filter: str = "true",
    ) -> DataFrame:
        """Return the rows of `df` whose key is not in the table (an anti-join)."""
        return (
            self.look_up(df, key, before, scan_filter)
            .filter("NOT is_stored")
            .select(df.columns)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table with `df` and read it back. `version` defaults to the next version."""
        self._write_once(df.select(self.columns), version, SNAPSHOT)
        return self.read()

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append `df` to the table. `version` defaults to the next version."""
        self._write_once(df.select(self.columns), version, DELTA)

    def compact(self) -> None:
        """Compact the current version into a single snapshot so that readers open fewer files."""
        commits = self._current()
        if len(commits) > 1:
            self._write(self._content(commits), commits[-1].version, SNAPSHOT)

    def _current(self, before: int | None = None) -> list[TableCommit]:
        """Return the latest snapshot, if any, and all subsequent deltas."""
        commits = [
            commit
            for commit in self.outputs()
            if before is None or commit.version < before
        ]
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.kind == SNAPSHOT
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _content(
        self, commits: Sequence[TableCommit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Reconstruct the table from `commits`, optionally filtered to the keys in `keys_df`."""
        return self._scan(commits, self.schema, keys_df)

    def _scan(
        self,
        commits: Sequence[TableCommit],
        schema: str,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        if not commits:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.load(
            [commit.folder for commit in commits], self.file_format, schema
        )
        return df if keys_df is None else df.join(keys_df, keys_df.columns, "left_semi")

    def _n_bytes(self, commits: Sequence[TableCommit]) -> int:
        resolved_paths = (
            resolve_hadoop_path(self.spark, commit.folder) for commit in commits
        )
        return sum(
            fs.getContentSummary(path).getLength() for fs, path in resolved_paths
        )

    def _write_once(self, df: DataFrame, version: int | None, kind: str) -> None:
        commits = self._current()
        latest_version = commits[-1].version if commits else -1
        if version is not None and version <= latest_version:
            return
        if kind == DELTA and len(commits) > MAX_DELTAS:
            self.compact()
        self._write(df, latest_version + 1 if version is None else version, kind)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        commit_dir = f"{self.folder}/{version:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(commit_dir, self.file_format)
        logger.info("wrote %s", commit_dir)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Upserts write only the changed rows."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        super().__init__(spark, folder, schema)
        self.key = list(key)
        self.values = [name for name in self.columns if name not in self.key]

    def append(self, df: DataFrame, version: int | None = None) -> None:
        self.upsert(df, version)

    def upsert(
        self, df: DataFrame, version: int | None = None, delete: str = "false"
    ) -> None:
        """Upsert `df`, which must have unique keys. Rows matching `delete` become tombstones."""
        version = self.version + 1 if version is None else version
        changes = df.selectExpr(
            *self.columns, f"{version}L AS _version", f"{delete} AS _deleted"
        )
        self._write_once(changes, version, DELTA)

    def add(self, increments: DataFrame, version: int) -> None:
        """Add `increments` (one row per key) to stored values, deleting rows that become all zero."""
        all_zero = " AND ".join(f"{name} = 0" for name in self.values)
        changes = self.look_up(
            increments.filter(f"NOT ({all_zero})"), self.key, before=version
        )
        sum_exprs = (
            f"{name} + coalesce(stored_{name}, 0) AS {name}" for name in self.values
        )
        self.upsert(changes.selectExpr(*self.key, *sum_exprs), version, delete=all_zero)

    def _content(
        self, commits: Sequence[TableCommit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        snapshots = [commit for commit in commits if commit.kind == SNAPSHOT]
        deltas = commits[len(snapshots) :]
        snapshot_df = self._scan(snapshots, self.schema, keys_df)
        if not deltas:
            return snapshot_df
        changes = self._scan(
            deltas, f"{self.schema}, _version bigint, _deleted boolean", keys_df
        )
        latest_changes = changes
        if len(deltas) > 1:
            latest_changes = changes.groupBy(self.key).agg(
                *(
                    F.max_by(name, "_version").alias(name)
                    for name in [*self.values, "_deleted"]
                )
            )
        unchanged_df = snapshot_df.join(changes, self.key, "left_anti").select(
            self.columns
        )
        return unchanged_df.union(
            latest_changes.filter("NOT _deleted").select(self.columns)
        )
