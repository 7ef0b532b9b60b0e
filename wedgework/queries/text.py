"""Queries on tab-separated edge files, whose lines are stored in the `edge_lines` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import quality
from wedgework.jobs import edge_files
from wedgework.jobs.strict_load import StrictLoad
from wedgework.plans.scratch import new_scratch_path
from wedgework.queries.sql import LINE_CTES, graph_ctes
from wedgework.sources.edge_text import write_lines
from wedgework.sources.tables import read_table

_LINE_GRAPH = f"{LINE_CTES}, {graph_ctes('lines')}"


def _write_edge_files(spark: SparkSession, sf_dir: str) -> str:
    """Write the `edge_lines` table as text files for the jobs to read and return the directory."""
    edge_dir = new_scratch_path(spark, "edge-files")
    write_lines(read_table(spark, sf_dir, "edge_lines"), edge_dir)
    return edge_dir


def text_to_responsible_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count triangles per responsible node from edge files and write the result.

    Returns `(node, n_triangles)`. Each triangle is assigned to its lowest-degree node, with ties
    broken by lowest id, so the counts sum to the total triangle count. Malformed lines are skipped.
    """
    input_dir = _write_edge_files(spark, sf_dir)
    output_dir = new_scratch_path(spark, "output")
    return edge_files.count_triangles(
        spark, input_dir, output_dir, "degree", "drop"
    ).rows


TEXT_TO_RESPONSIBLE_COUNTS_SQL = f"""
    WITH {_LINE_GRAPH} SELECT node, count(*) AS n_triangles FROM listing GROUP BY node"""


def text_to_triangle_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enumerate the triangles in edge files and write them as text, one line per triangle.

    Returns the written lines as `(node, pair_key)`: the responsible node, and the other two nodes
    as `a;b` with `a < b`. Malformed lines are skipped.
    """
    input_dir = _write_edge_files(spark, sf_dir)
    output_dir = new_scratch_path(spark, "output")
    return edge_files.list_triangles(
        spark, input_dir, output_dir, "degree", "drop"
    ).rows


TEXT_TO_TRIANGLE_LISTING_SQL = f"""
    WITH {_LINE_GRAPH} SELECT node, concat(a, ';', b) AS pair_key FROM listing"""


def text_to_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize edge files with the total triangle count and a breakdown of the input lines.

    Returns one row in which `n_lines` is the sum of `n_malformed`, `n_self_loops`, `n_edges` and
    `n_repeats`, so the load can be reconciled against its source. The row also includes `n_nodes`
    and `n_triangles`.
    """
    input_dir = _write_edge_files(spark, sf_dir)
    output_dir = new_scratch_path(spark, "output")
    return edge_files.summarize(spark, input_dir, output_dir).rows


TEXT_TO_RUN_SUMMARY_SQL = f"""
    WITH {_LINE_GRAPH}
    SELECT count(*) AS n_lines,
           count(*) FILTER (malformed) AS n_malformed,
           count(*) FILTER (src = dst) AS n_self_loops,
           (SELECT count(*) FROM edges) AS n_edges,
           count(*) FILTER (src <> dst) - (SELECT count(*) FROM edges) AS n_repeats,
           (SELECT count(*) FROM degrees) AS n_nodes,
           (SELECT count(*) FROM listing) AS n_triangles
    FROM lines"""


def edge_list_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest edge files into a typed edge table, dropping malformed lines.

    Returns `(src, dst)` for every valid line. Direction, duplicates and self-loops are preserved.
    """
    input_dir = _write_edge_files(spark, sf_dir)
    output_dir = new_scratch_path(spark, "output")
    return edge_files.ingest_edges(spark, input_dir, output_dir, "drop").rows


EDGE_LIST_INGEST_SQL = (
    f"WITH {LINE_CTES} SELECT src, dst FROM lines WHERE NOT malformed"
)


def edge_list_strict_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an all-or-nothing load twice and report each file's status and stored row count.

    A file with any malformed line is `refused`, and `first_bad_line` locates the first error; other
    files are `loaded`. The load is idempotent: the second run adds no rows, so `n_stored` is either
    `n_lines` or 0.
    """
    lines = read_table(spark, sf_dir, "edge_lines")
    loader = StrictLoad(spark, new_scratch_path(spark, "output"))
    loader.load(lines)
    return loader.load(lines)


EDGE_LIST_STRICT_LOAD_SQL = f"""
    WITH {LINE_CTES}
    SELECT file_name,
           count(*) AS n_lines,
           count(*) FILTER (malformed) AS n_malformed,
           min(line_no) FILTER (malformed) AS first_bad_line,
           if(n_malformed = 0, 'loaded', 'refused') AS status,
           if(n_malformed = 0, n_lines, 0) AS n_stored
    FROM lines GROUP BY file_name"""


def edge_list_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every malformed edge line with its place and the reason, stored for the sender to repair.

    Returns `(file_name, line_no, line, reason)`. The reason is the first that applies of `blank`,
    `comment`, `missing_field`, `not_integer` and `out_of_range`.
    """
    lines = read_table(spark, sf_dir, "edge_lines")
    return edge_files.quarantine_lines(lines, new_scratch_path(spark, "output"))


EDGE_LIST_QUARANTINE_SQL = f"""
    WITH {LINE_CTES}
    SELECT file_name, line_no, line,
           CASE WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
                WHEN line LIKE '#%' THEN 'comment'
                WHEN first = '' OR second = '' THEN 'missing_field'
                WHEN regexp_full_match(first, '[+-]?[0-9]+')
                 AND regexp_full_match(second, '[+-]?[0-9]+') THEN 'out_of_range'
                ELSE 'not_integer' END AS reason
    FROM lines WHERE malformed"""


def edge_file_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, for each edge file, the edges and triangles the graph would lose without it.

    Use this to check whether a file is redundant before rejecting or removing it.
    Returns `(file_name, n_lines, n_edges, n_sole_edges, n_sole_triangles)`.
    """
    return quality.edge_file_contributions(read_table(spark, sf_dir, "edge_lines"))


EDGE_FILE_CONTRIBUTIONS_SQL = f"""
    WITH {_LINE_GRAPH},
    named AS (
        SELECT file_name, least(src, dst) AS x, greatest(src, dst) AS y
        FROM lines WHERE src <> dst GROUP BY ALL
    ),
    sole AS (FROM named QUALIFY count(*) OVER (PARTITION BY x, y) = 1),
    lost AS (SELECT DISTINCT file_name, list_sort([node, x, y]) FROM sole JOIN corners USING (x, y))
    SELECT file_name, n_lines,
           (SELECT count(*) FROM named WHERE named.file_name = f.file_name) AS n_edges,
           (SELECT count(*) FROM sole WHERE sole.file_name = f.file_name) AS n_sole_edges,
           (SELECT count(*) FROM lost WHERE lost.file_name = f.file_name) AS n_sole_triangles
    FROM (SELECT file_name, count(*) AS n_lines FROM lines GROUP BY file_name) f"""
