"""Atomic, idempotent loading of edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.plans.skew import profile_keys
from wedgework.sources.edge_text import edge_list_ingest, parse_lines
from wedgework.sources.store import StoredTable


class StrictLoad:
    """An edge loader that ingests each file at most once and rejects files with malformed lines.

    Files are identified by name. All files accepted by one call are committed atomically.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = "file_name string, src bigint, dst bigint"
        self.edges = StoredTable(spark, f"{output}/edges", schema)

    def load(self, lines: DataFrame) -> DataFrame:
        """Validate `(file_name, line_no, line)` rows and append the valid files not yet loaded.

        Returns `(file_name, n_lines, n_malformed, first_bad_line, status, n_stored)` per file.
        """
        is_malformed = F.isnull("src")
        file_stats = (
            parse_lines(lines, on_malformed="drop")
            .groupBy("file_name")
            .agg(
                F.count("*").alias("n_lines"),
                F.count_if(is_malformed).alias("n_malformed"),
                F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
            )
        )
        profile = profile_keys(file_stats, "file_name", "n_lines")
        valid_files = profile.table.filter("n_malformed = 0").select("file_name")
        new_files = valid_files.join(self._stored_files(), "file_name", "left_anti")
        if not new_files.isEmpty():
            accepted_lines = profile.join(lines, new_files, "file_name", "left_semi")
            self.edges.append(parse_lines(accepted_lines, on_malformed="fail"))
        return profile.table.join(self._stored_files(), "file_name", "left").selectExpr(
            *file_stats.columns,
            "if(n_malformed = 0, 'loaded', 'refused') AS status",
            "coalesce(n_stored, 0) AS n_stored",
        )

    def _stored_files(self) -> DataFrame:
        return (
            self.edges.read().groupBy("file_name").agg(F.count("*").alias("n_stored"))
        )


def read_file_strictly(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse one file into `(src, dst)` rows; a malformed line raises an error that quotes it."""
    return edge_list_ingest(
        lines.filter(F.col("file_name") == file_name), on_malformed="fail"
    )
