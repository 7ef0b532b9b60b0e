"""Queries that apply the `edge_events` change feed to the graph in `graph_edges`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import temporal
from wedgework.jobs.maintenance import EdgeTable, NodeCounts
from wedgework.operators import changes
from wedgework.plans.scratch import new_scratch_path
from wedgework.queries.inputs import read_graph
from wedgework.queries.sql import LATEST_EVENT_CTES, GRAPH_CTES, graph_ctes
from wedgework.sources.replay import split_into_batches
from wedgework.sources.tables import read_table

_BOTH_GRAPHS = f"""{LATEST_EVENT_CTES},
    merged AS (
        SELECT a AS src, b AS dst, event_at AS changed_at
        FROM (WITH {GRAPH_CTES} FROM edges) FULL JOIN decisions USING (a, b)
        WHERE op IS DISTINCT FROM 'remove'
    ),
    old_triangles AS (WITH {GRAPH_CTES} FROM triangles),
    new_triangles AS (WITH {graph_ctes("merged")} FROM triangles)"""


def _load_edge_table(spark: SparkSession, sf_dir: str) -> EdgeTable:
    edge_table = EdgeTable(spark, new_scratch_path(spark, "edges"))
    edge_table.load(read_table(spark, sf_dir, "graph_edges"))
    return edge_table


def edge_table_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change feed into a stored edge table in batches and return the live edges.

    The latest event per edge by `(event_at, event_id)` takes precedence, even with late or
    duplicate events, and replaying a batch is idempotent. Returns `(a, b, changed_at)`, where
    `changed_at` is null for edges with no events.
    """
    edge_table = _load_edge_table(spark, sf_dir)
    batches = split_into_batches(
        read_table(spark, sf_dir, "edge_events"), "unix_micros(logged_at)"
    )
    for version, batch in enumerate(batches, start=1):
        edge_table.merge(batch, version)
    return edge_table.live_edges()


EDGE_TABLE_MERGE_SQL = (
    f"WITH {_BOTH_GRAPHS} SELECT src AS a, dst AS b, changed_at FROM merged"
)


def triangle_counts_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare stored per-node triangle counts before and after applying the change feed.

    The refresh is incremental: it searches only for triangles on changed edges and writes only
    changed counts. Returns `(node, n_before, n_after)` for nodes in a triangle in either snapshot.
    """
    edge_table = _load_edge_table(spark, sf_dir)
    counts = NodeCounts(edge_table, new_scratch_path(spark, "counts"))
    counts.refresh()
    before_df = counts.table.read().toDF("node", "n_before")
    edge_table.merge(read_table(spark, sf_dir, "edge_events"), version=1)
    counts.refresh()
    return before_df.join(
        counts.table.read().toDF("node", "n_after"), "node", "full"
    ).fillna(0)


TRIANGLE_COUNTS_REFRESH_SQL = f"""
    WITH {_BOTH_GRAPHS}
    SELECT node, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_after
    FROM (
        SELECT unnest([a, b, c]) AS node, true AS is_old FROM old_triangles
        UNION ALL SELECT unnest([a, b, c]), false FROM new_triangles
    )
    GROUP BY node"""


def triangle_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the triangles formed or broken by the change feed.

    Returns `(a, b, c, change)` with `a < b < c`. Only the snapshots before and after the entire
    feed are compared.
    """
    edges, events = (
        read_table(spark, sf_dir, name) for name in ("graph_edges", "edge_events")
    )
    return changes.triangle_changes(edges, events)


TRIANGLE_CHANGES_SQL = f"""
    WITH {_BOTH_GRAPHS}
    SELECT *, 'formed' AS change FROM (FROM new_triangles EXCEPT FROM old_triangles)
    UNION ALL SELECT *, 'broken' FROM (FROM old_triangles EXCEPT FROM new_triangles)"""


def edge_removal_by_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the change feed's edge removal rate by support (triangles per edge).

    Tests whether embedded edges last longer. Returns
    `(min_support, n_edges, n_removed, removed_share)` for bins starting at 0 and at powers of
    two.
    """
    events = read_table(spark, sf_dir, "edge_events")
    return temporal.edge_removal_by_support(read_graph(spark, sf_dir), events)


EDGE_REMOVAL_BY_SUPPORT_SQL = f"""
    WITH {GRAPH_CTES}, {LATEST_EVENT_CTES}
    SELECT if(support = 0, 0, 1::BIGINT << (length(bin(support)) - 1)) AS min_support,
           count(*) AS n_edges, count(*) FILTER (op = 'remove') AS n_removed,
           n_removed / n_edges AS removed_share
    FROM supports LEFT JOIN decisions USING (a, b) GROUP BY min_support"""
