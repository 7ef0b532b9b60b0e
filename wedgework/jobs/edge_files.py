"""Jobs that read a folder of tab-separated edge files.

Each job publishes its result as a plain folder under `output`, overwriting any previous result, and
returns the rows as written.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wedgework.operators.edges import CANONICAL_ENDPOINT_EXPRS
from wedgework.operators.graph import Graph, validate_orientation
from wedgework.operators.triangles import (
    responsible_node_counts,
    triangle_count,
    triangle_listing,
)
from wedgework.plans.scratch import materialize_with_totals, scratch_scope
from wedgework.sources.edge_text import find_malformed_lines, parse_lines, read_lines
from wedgework.sources.records import format_listing, parse_listing
from wedgework.sources.results import publish

logger = logging.getLogger(__name__)


class LineStats(NamedTuple):
    """Input line counts by category. The last four fields sum to `n_lines`."""

    n_lines: int
    n_malformed: int
    n_self_loops: int
    n_edges: int
    n_repeats: int


class JobResult(NamedTuple):
    """The rows a job wrote and the number of malformed lines it skipped."""

    rows: DataFrame
    n_malformed: int


def load_graph(
    spark: SparkSession, folder: str, on_malformed: str = "fail"
) -> tuple[Graph, LineStats]:
    """Read edge files into an undirected graph and compute line statistics in the same pass.

    Lines are counted by endpoint pair, with malformed lines grouped under null keys. Statistics are
    aggregated from the materialized counts, so they stay exact when tasks are re-executed.
    """
    lines = parse_lines(read_lines(spark, folder), on_malformed)
    pair_counts, totals = materialize_with_totals(
        lines.selectExpr(*CANONICAL_ENDPOINT_EXPRS).groupBy("a", "b").count(),
        n_lines="coalesce(sum(count), 0)",
        n_malformed="coalesce(sum(if(a IS NULL, count, 0)), 0)",
        n_self_loops="coalesce(sum(if(a = b, count, 0)), 0)",
        n_edges="count_if(a < b)",
        n_repeats="coalesce(sum(if(a < b, count - 1, 0)), 0)",
    )
    stats = LineStats(**totals)
    logger.info("read %s: %s", folder, stats)
    return Graph.from_canonical(pair_counts.filter("a < b").select("a", "b")), stats


def ingest_edges(
    spark: SparkSession, folder: str, output: str, on_malformed: str = "fail"
) -> JobResult:
    """Write the well-formed input lines to the typed `edges` table, without a shuffle."""
    observation = Observation()
    lines = parse_lines(read_lines(spark, folder), on_malformed).select("src", "dst")
    observed_lines = lines.observe(
        observation, F.count_if(F.isnull("src")).alias("n_malformed")
    )
    edges = publish(observed_lines.filter("src IS NOT NULL"), output, "edges")
    result = JobResult(edges, **observation.get)
    logger.info("read %s: skipped %d malformed lines", folder, result.n_malformed)
    return result


@scratch_scope()
def count_triangles(
    spark: SparkSession,
    folder: str,
    output: str,
    orientation: str = "degree",
    on_malformed: str = "fail",
) -> JobResult:
    """Write the triangle count per responsible node to the `counts` table."""
    validate_orientation(orientation)
    graph, stats = load_graph(spark, folder, on_malformed)
    counts = responsible_node_counts(triangle_listing(graph, orientation))
    return JobResult(publish(counts, output, "counts"), stats.n_malformed)


@scratch_scope()
def list_triangles(
    spark: SparkSession,
    folder: str,
    output: str,
    orientation: str = "degree",
    on_malformed: str = "fail",
) -> JobResult:
    """Write triangles to the `listing` text table, one `node<TAB>a;b` line per responsible node."""
    validate_orientation(orientation)
    graph, stats = load_graph(spark, folder, on_malformed)
    lines = format_listing(triangle_listing(graph, orientation))
    return JobResult(
        parse_listing(publish(lines, output, "listing", "text")), stats.n_malformed
    )


@scratch_scope()
def summarize(
    spark: SparkSession, folder: str, output: str, on_malformed: str = "drop"
) -> JobResult:
    """Write line statistics and node and triangle totals to the single-row `summary` table."""
    graph, stats = load_graph(spark, folder, on_malformed)
    metrics = {**stats._asdict(), "n_nodes": graph.n_nodes}
    summary = triangle_count(triangle_listing(graph)).select(
        *(F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()),
        "n_triangles",
    )
    return JobResult(publish(summary, output, "summary"), stats.n_malformed)


def quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write malformed `(file_name, line_no, line)` rows and rejection reasons to `quarantine`."""
    return publish(find_malformed_lines(lines), output, "quarantine")
