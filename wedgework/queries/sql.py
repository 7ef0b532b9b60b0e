"""Shared CTEs and expressions for the reference SQL queries.

Each query that can be expressed in SQL has a matching `*_SQL` constant in the DuckDB dialect. The
SQL favors clarity over scalability, and the tests use it to compute the expected result.
"""

from __future__ import annotations


def graph_ctes(source: str = "graph_edges") -> str:
    """Build the CTEs for the undirected graph of a relation with `src` and `dst` columns."""
    return f"""
    edges AS (
        SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
        FROM {source} WHERE src <> dst
    ),
    ties AS (SELECT a AS node, b AS neighbor FROM edges UNION ALL SELECT b, a FROM edges),
    degrees AS (SELECT node, count(*) AS degree FROM ties GROUP BY node),
    arcs AS (
        SELECT t.node AS src, t.neighbor AS dst
        FROM ties t JOIN degrees x ON x.node = t.node JOIN degrees y ON y.node = t.neighbor
        WHERE (x.degree, x.node) < (y.degree, y.node)
    ),
    pairs AS (
        SELECT x.src AS node, x.dst AS a, y.dst AS b
        FROM arcs x JOIN arcs y ON x.src = y.src AND x.dst < y.dst
    ),
    listing AS (SELECT node, a, b FROM pairs JOIN edges USING (a, b)),
    triangles AS (
        SELECT ids[1] AS a, ids[2] AS b, ids[3] AS c
        FROM (SELECT list_sort([node, a, b]) AS ids FROM listing)
    ),
    corners AS (
        SELECT a AS node, b AS x, c AS y FROM triangles
        UNION ALL SELECT b, a, c FROM triangles
        UNION ALL SELECT c, a, b FROM triangles
    ),
    nodes AS (
        SELECT node, degree, count(x) AS n_triangles
        FROM degrees LEFT JOIN corners USING (node) GROUP BY node, degree
    ),
    supports AS (
        SELECT a, b, count(node) AS support
        FROM edges LEFT JOIN corners ON x = a AND y = b GROUP BY a, b
    )"""


def parse_id_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a BIGINT id, or null if it is invalid."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS BIGINT), NULL)"


def parse_id_list_sql(expr: str) -> str:
    """Build SQL that parses a `;`-delimited string into ids, with null for each invalid entry."""
    trimmed = f"rtrim(coalesce({expr}, ''), ';')"
    return f"if({trimmed} = '', [], [{parse_id_sql('entry')} FOR entry IN string_split({trimmed}, ';')])"


GRAPH_CTES = graph_ctes()

LINE_CTES = f"""
    fields AS (
        SELECT *, split_part(line, chr(9), 1) AS first, split_part(line, chr(9), 2) AS second
        FROM edge_lines
    ),
    parsed AS (SELECT *, {parse_id_sql("first")} AS src, {parse_id_sql("second")} AS dst FROM fields),
    lines AS (SELECT *, src IS NULL OR dst IS NULL AS malformed FROM parsed)"""

LATEST_EVENT_CTES = """
    decisions AS (
        SELECT least(src, dst) AS a, greatest(src, dst) AS b, op, event_at
        FROM edge_events
        WHERE op IN ('add', 'remove') AND event_at IS NOT NULL AND src <> dst
        QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY event_at DESC, event_id DESC) = 1
    )"""
