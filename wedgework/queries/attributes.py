"""Queries that use edge direction, weight or timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import cycles, directed, temporal, weighted
from wedgework.queries.sql import GRAPH_CTES
from wedgework.sources.tables import read_table

_DIRECTED = f"""{GRAPH_CTES},
    links AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src <> dst),
    ways AS (
        SELECT node, neighbor, o.src IS NOT NULL AS goes, i.src IS NOT NULL AS comes
        FROM ties LEFT JOIN links o ON o.src = node AND o.dst = neighbor
                  LEFT JOIN links i ON i.dst = node AND i.src = neighbor
    ),
    views AS (
        SELECT c.node, vx.goes AS vx, vx.comes AS xv, vy.goes AS vy, vy.comes AS yv,
               xy.goes AS xy, xy.comes AS yx
        FROM (FROM corners UNION ALL SELECT node, y, x FROM corners) c
        JOIN ways vx ON vx.node = c.node AND vx.neighbor = x
        JOIN ways vy ON vy.node = c.node AND vy.neighbor = y
        JOIN ways xy ON xy.node = x AND xy.neighbor = y
    )"""


def _edge_value_ctes(agg_expr: str) -> str:
    """Build CTEs that compute `agg_expr` per edge and join the three values to each triangle."""
    return f"""{GRAPH_CTES},
    valued AS (
        SELECT least(src, dst) AS a, greatest(src, dst) AS b, {agg_expr} AS value
        FROM graph_edges WHERE src <> dst GROUP BY a, b HAVING value IS NOT NULL
    ),
    sides AS (
        SELECT t.*, x.value AS ab, y.value AS ac, z.value AS bc
        FROM triangles t JOIN valued x ON x.a = t.a AND x.b = t.b
                         JOIN valued y ON y.a = t.a AND y.b = t.c
                         JOIN valued z ON z.a = t.b AND z.b = t.c
    )"""


_WEIGHTS = _edge_value_ctes("greatest(coalesce(max(weight), 1), 1)::BIGINT")


def own_direction_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count closed pairs of out-neighbors per node, using the original edge directions.

    Returns `(node, n_pairs, n_closed)` for nodes with at least one closed pair. An arc in either
    direction closes a pair.
    """
    graph = directed.directed_graph(read_table(spark, sf_dir, "graph_edges"))
    return directed.own_direction_counts(graph)


OWN_DIRECTION_COUNTS_SQL = f"""
    WITH {_DIRECTED},
    lists AS (SELECT src AS node, count(*) AS d FROM links GROUP BY src)
    SELECT node, d * (d - 1) // 2 AS n_pairs, count(*) // 2 AS n_closed
    FROM views JOIN lists USING (node) WHERE vx AND vy GROUP BY node, d"""


def directed_triad_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each of the 13 connected triad types in the directed graph.

    Returns `(triad, n_triads)` using the standard codes from `021D` to `300`, including types with
    a count of 0.
    """
    graph = directed.directed_graph(read_table(spark, sf_dir, "graph_edges"))
    return directed.directed_triad_census(graph)


DIRECTED_TRIAD_CENSUS_SQL = f"""
    WITH {_DIRECTED},
    signs AS (SELECT node, neighbor, if(goes, if(comes, '=', '>'), '<') AS sign FROM ways),
    patterns(triad, x_y_z_x) AS (
        VALUES ('021D', '<>.'), ('021U', '><.'), ('021C', '>>.'), ('111D', '=<.'), ('111U', '=>.'),
               ('201', '==.'), ('030T', '>><'), ('030C', '>>>'), ('120D', '<>='), ('120U', '><='),
               ('120C', '>>='), ('210', '==<'), ('300', '===')
    ),
    walks AS (
        SELECT list_sort([xy.node, yz.node, yz.neighbor]) AS members,
               xy.sign || yz.sign || coalesce(zx.sign, '.') AS x_y_z_x
        FROM signs xy JOIN signs yz ON yz.node = xy.neighbor AND yz.neighbor <> xy.node
        LEFT JOIN signs zx ON zx.node = yz.neighbor AND zx.neighbor = xy.node
    )
    SELECT triad, count(DISTINCT members) AS n_triads
    FROM patterns LEFT JOIN walks USING (x_y_z_x) GROUP BY triad"""


def directed_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each node's triangle counts by role and its directed clustering coefficient.

    Returns `(node, n_cycle, n_middle, n_in, n_out, clustering)`. The roles are cycle member,
    middleman, target of both other nodes and source of both.
    """
    graph = directed.directed_graph(read_table(spark, sf_dir, "graph_edges"))
    return directed.directed_clustering(graph)


DIRECTED_CLUSTERING_SQL = f"""
    WITH {_DIRECTED},
    totals AS (
        SELECT node, sum(goes::INT + comes::INT) AS d, count(*) FILTER (goes AND comes) AS r
        FROM ways GROUP BY node
    )
    SELECT node,
           count(*) FILTER (vx AND xy AND yv) AS n_cycle,
           count(*) FILTER (xv AND vy AND xy) AS n_middle,
           count(*) FILTER (xv AND yv AND xy) AS n_in,
           count(*) FILTER (vx AND vy AND xy) AS n_out,
           coalesce((n_cycle + n_middle + n_in + n_out) / nullif(d * (d - 1) - 2 * r, 0), 0)
               AS clustering
    FROM totals LEFT JOIN views USING (node) GROUP BY node, d, r"""


def timed_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find temporal cycles of three edges that complete within a week.

    Returns `(x, y, z, n_loops, first_start)` for cycles starting at `x`. `n_loops` counts the
    triples of edge observations with strictly increasing timestamps.
    """
    return cycles.timed_cycles(read_table(spark, sf_dir, "graph_edges"))


TIMED_CYCLES_SQL = """
    WITH seen AS (
        SELECT DISTINCT src, dst, epoch_us(seen_at) AS t FROM graph_edges WHERE src <> dst
    )
    SELECT p.src AS x, q.src AS y, r.src AS z, count(*) AS n_loops,
           make_timestamp(min(p.t)) AS first_start
    FROM seen p JOIN seen q ON q.src = p.dst AND q.t > p.t
                JOIN seen r ON r.src = q.dst AND r.dst = p.src AND r.t > q.t
    WHERE r.t - p.t <= 168 * 3600e6 GROUP BY ALL"""


def weighted_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each node's weighted clustering coefficient.

    An edge's weight is the maximum over its rows, with a floor of 1. Returns
    `(node, strength, clustering)`.
    """
    graph = weighted.weighted_graph(read_table(spark, sf_dir, "graph_edges"))
    return weighted.weighted_clustering(graph)


WEIGHTED_CLUSTERING_SQL = f"""
    WITH {_WEIGHTS},
    strengths AS (
        SELECT node, count(*) AS d, sum(value)::BIGINT AS strength
        FROM (SELECT unnest([a, b]) AS node, value FROM valued) GROUP BY node
    ),
    closing AS (
        SELECT unnest([a, b, c]) AS node, unnest([ab + ac, ab + bc, ac + bc]) AS w FROM sides
    )
    SELECT node, strength, coalesce(sum(w) / strength / (d - 1), 0) AS clustering
    FROM strengths LEFT JOIN closing USING (node) GROUP BY node, strength, d"""


def heaviest_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 100 triangles by minimum edge weight.

    Returns `(rank, a, b, c, min_weight, total_weight)`. Ties are broken by total weight, then by
    node ids.
    """
    return weighted.heaviest_triangles(read_table(spark, sf_dir, "graph_edges"))


HEAVIEST_TRIANGLES_SQL = f"""
    WITH {_WEIGHTS}
    SELECT row_number() OVER (ORDER BY min_weight DESC, total_weight DESC, a, b, c)::INT AS rank, *
    FROM (SELECT a, b, c, least(ab, ac, bc) AS min_weight, ab + ac + bc AS total_weight FROM sides)
    QUALIFY rank <= 100"""


def monthly_triangle_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute edge counts, triangle counts and transitivity by month.

    An edge is dated by its first observation and a triangle by its latest edge. Returns new and
    cumulative counts for each UTC month with a new edge.
    """
    graph = temporal.dated_graph(read_table(spark, sf_dir, "graph_edges"))
    return temporal.monthly_triangle_growth(graph)


MONTHLY_TRIANGLE_GROWTH_SQL = f"""
    WITH {_edge_value_ctes("date_trunc('month', make_timestamp(min(epoch_us(seen_at))))::DATE")},
    reached AS (
        SELECT month_start, node, count(*) AS d, count(*) FILTER (value = month_start) AS gain
        FROM (SELECT DISTINCT value AS month_start FROM valued)
        JOIN (SELECT unnest([a, b]) AS node, value FROM valued) ON value <= month_start
        GROUP BY ALL
    ),
    months AS (
        SELECT month_start, (sum(gain) // 2)::BIGINT AS n_new_edges,
               (sum(d) // 2)::BIGINT AS n_edges, sum(d * (d - 1) // 2) AS n_wedges
        FROM reached GROUP BY month_start
    )
    SELECT month_start, n_new_edges, count(*) FILTER (born = month_start) AS n_new_triangles,
           n_edges, count(born) AS n_triangles,
           if(n_wedges > 0, 3 * n_triangles / n_wedges, 0) AS transitivity
    FROM months LEFT JOIN (SELECT greatest(ab, ac, bc) AS born FROM sides) ON born <= month_start
    GROUP BY month_start, n_new_edges, n_edges, n_wedges"""


def closure_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of triadic closure delays in days.

    The delay is the time between a triangle's second and third edges. Returns
    `(delay_days, n_triangles, cumulative_share)`.
    """
    return temporal.closure_delays(
        temporal.dated_graph(read_table(spark, sf_dir, "graph_edges"))
    )


CLOSURE_DELAYS_SQL = f"""
    WITH {_edge_value_ctes("min(epoch_us(seen_at))")},
    delays AS (
        SELECT (births[3] - births[2]) // 86400000000 AS delay_days, count(*) AS n_triangles
        FROM (SELECT list_sort([ab, ac, bc]) AS births FROM sides) GROUP BY ALL
    )
    SELECT *, sum(n_triangles) OVER (ORDER BY delay_days) / sum(n_triangles) OVER ()
              AS cumulative_share
    FROM delays"""
