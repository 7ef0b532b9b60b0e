"""Queries that backfill a streaming job from a historical table and return its persisted result.

Rows are written unchanged, in three batches, to the job's input directory. The job stops after each
batch and resumes from its checkpoint. Results do not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.plans.scratch import new_scratch_path
from wedgework.queries.inputs import read_graph
from wedgework.queries.sql import LATEST_EVENT_CTES, GRAPH_CTES, LINE_CTES, graph_ctes
from wedgework.sources.edge_text import stream_lines, write_lines
from wedgework.sources.replay import split_into_batches
from wedgework.sources.tables import read_table, stream_table
from wedgework.streaming.base import StreamJob
from wedgework.streaming.ingest import EdgeIngest
from wedgework.streaming.scoring import ClosureScores
from wedgework.streaming.triangles import (
    LiveNodeCounts,
    RunningEstimate,
    TriangleDiscovery,
)
from wedgework.streaming.windows import WindowTriangles

_ARRIVAL = {
    "graph_edges": "unix_micros(seen_at)",
    "edge_events": "unix_micros(logged_at)",
}


def _backfill(
    job: StreamJob, spark: SparkSession, sf_dir: str, table: str
) -> DataFrame:
    """Replay a table in arrival order, resuming the job from its checkpoint for each batch."""
    input_dir = new_scratch_path(spark, "inbox")
    for batch in split_into_batches(read_table(spark, sf_dir, table), _ARRIVAL[table]):
        batch.write.mode("append").parquet(input_dir)
        job.drain(stream_table(spark, input_dir, table))
    return job.result()


def stream_edge_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a stream of text files as undirected edges, with a line count per edge.

    Returns `(a, b, n_lines)`. Each line is counted exactly once; malformed lines are quarantined.
    """
    job = EdgeIngest(spark, new_scratch_path(spark, "output"))
    input_dir = new_scratch_path(spark, "inbox")
    for batch in split_into_batches(read_table(spark, sf_dir, "edge_lines"), "line_no"):
        write_lines(batch, input_dir)
        job.drain(stream_lines(spark, input_dir))
    return job.result()


STREAM_EDGE_INGEST_SQL = f"""
    WITH {LINE_CTES}
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS n_lines
    FROM lines WHERE src <> dst GROUP BY ALL"""


def stream_triangle_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each triangle once, when its last edge arrives.

    Streams `graph_edges` into an empty graph and returns all emitted triangles as `(a, b, c)`.
    """
    job = TriangleDiscovery(spark, new_scratch_path(spark, "output"))
    return _backfill(job, spark, sf_dir, "graph_edges")


STREAM_TRIANGLE_DISCOVERY_SQL = f"WITH {GRAPH_CTES} SELECT a, b, c FROM triangles"


def stream_node_triangle_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain node degrees and triangle counts over a stream of edge additions and removals.

    Streams `edge_events` into an empty graph and returns `(node, degree, n_triangles)` for nodes
    with at least one edge.
    """
    job = LiveNodeCounts(spark, new_scratch_path(spark, "output"))
    return _backfill(job, spark, sf_dir, "edge_events")


STREAM_NODE_TRIANGLE_COUNTS_SQL = f"""
    WITH {LATEST_EVENT_CTES},
    live AS (SELECT a AS src, b AS dst FROM decisions WHERE op = 'add'), {graph_ctes("live")}
    SELECT node, degree, n_triangles FROM nodes"""


def stream_window_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count edges, triangles and late events in 24-hour windows that slide by 12 hours.

    Shows bursts of triangle formation among `add` events. Returns
    `(window_start, n_edges, n_triangles, n_late)`. An event logged more than 24 hours after its
    event time counts only toward `n_late`.
    """
    job = WindowTriangles(spark, new_scratch_path(spark, "output"))
    return _backfill(job, spark, sf_dir, "edge_events")


STREAM_WINDOW_TRIANGLES_SQL = """
    WITH adds AS (
        SELECT event_id, least(src, dst) AS a, greatest(src, dst) AS b,
               epoch_us(logged_at) - epoch_us(event_at) > 24 * 3600e6 AS late,
               floor(epoch_us(event_at) / (12 * 3600e6)) - unnest([0, 1]) AS slot
        FROM edge_events WHERE op = 'add' AND event_at IS NOT NULL AND src <> dst
    ),
    edges AS (SELECT DISTINCT slot, a, b FROM adds WHERE NOT late),
    closed AS (
        SELECT x.slot, count(*) AS n
        FROM edges x JOIN edges y ON y.slot = x.slot AND y.a = x.b
                     JOIN edges z ON z.slot = x.slot AND z.a = x.a AND z.b = y.b
        GROUP BY x.slot
    )
    SELECT make_timestamp(slot::BIGINT * 12 * 3600 * 1000000) AS window_start,
           count(DISTINCT (a, b)) FILTER (NOT late) AS n_edges,
           coalesce(max(n), 0) AS n_triangles,
           count(DISTINCT event_id) FILTER (late) AS n_late
    FROM adds LEFT JOIN closed USING (slot) GROUP BY slot"""


def stream_closure_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each incoming edge by the number of triangles it closes in the static graph.

    A score of 0 means the endpoints have no common neighbors. Returns
    `(event_id, n_common, linked)` once per `add` event, even if the event is redelivered. The graph
    is not updated.
    """
    job = ClosureScores(read_graph(spark, sf_dir), new_scratch_path(spark, "output"))
    return _backfill(job, spark, sf_dir, "edge_events")


STREAM_CLOSURE_SCORES_SQL = f"""
    WITH {GRAPH_CTES},
    adds AS (SELECT DISTINCT event_id, src, dst FROM edge_events WHERE op = 'add' AND src <> dst),
    common AS (
        SELECT event_id, count(*) AS n
        FROM adds JOIN ties x ON x.node = src
                  JOIN ties y ON y.node = dst AND y.neighbor = x.neighbor
        GROUP BY event_id
    )
    SELECT event_id, coalesce(n, 0) AS n_common, node IS NOT NULL AS linked
    FROM adds LEFT JOIN common USING (event_id) LEFT JOIN ties ON node = src AND neighbor = dst"""


def stream_triangle_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final running estimate of the triangle count, based on a 25% edge sample.

    Streams `graph_edges` and returns one row `(n_rows, n_kept, estimate)`: the input row count, the
    sampled edge count, and 64 times the number of triangles in the sample.
    """
    job = RunningEstimate(spark, new_scratch_path(spark, "output"))
    return _backfill(job, spark, sf_dir, "graph_edges")
