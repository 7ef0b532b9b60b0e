"""Streaming jobs neither lose nor duplicate records when interrupted mid-batch."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_table, to_multiset, create_df
from tests.support.scenarios import parametrize_queries
from tests.support.tables import FEED_START
from wedgework.queries.inputs import read_graph
from wedgework.sources.edge_text import stream_lines, write_lines
from wedgework.sources.replay import split_into_batches
from wedgework.sources.tables import SCHEMAS, stream_table
from wedgework.streaming.ingest import EdgeIngest
from wedgework.streaming.scoring import ClosureScores
from wedgework.streaming.triangles import (
    LiveNodeCounts,
    RunningEstimate,
    TriangleDiscovery,
)
from wedgework.streaming.windows import WindowTriangles

# Maps each query name to its job class and source table.
JOBS = {
    "stream_edge_ingest": (EdgeIngest, "edge_lines"),
    "stream_triangle_discovery": (TriangleDiscovery, "graph_edges"),
    "stream_triangle_estimate": (RunningEstimate, "graph_edges"),
    "stream_node_triangle_counts": (LiveNodeCounts, "edge_events"),
    "stream_window_triangles": (WindowTriangles, "edge_events"),
    "stream_closure_scores": (ClosureScores, "edge_events"),
}


def inject_write_failure(table, fail_after_write):
    """Patch the table so its next write raises, either before or after writing the data."""
    original_write = table._write

    def failing_write(*args):
        if fail_after_write:
            original_write(*args)
        raise OSError("stopped for the test")

    table._write = failing_write


@parametrize_queries(*JOBS, on=("odd",))
def test_result_is_unaffected_by_restarts_and_arrival_order(
    query, scenario, result, tmp_path
):
    spark = scenario.spark
    input_dir = str(tmp_path / "inbox")
    job_class, table = JOBS[query]
    context = (
        read_graph(spark, scenario.folder) if job_class is ClosureScores else spark
    )

    def create_job():
        return job_class(context, str(tmp_path / "out"))

    def append_to_stream(rows):
        batch = create_df(spark, rows, SCHEMAS[table])
        if table == "edge_lines":
            write_lines(batch, input_dir)
            return stream_lines(spark, input_dir)
        batch.write.mode("append").parquet(input_dir)
        return stream_table(spark, input_dir, table)

    rows = scenario.rows(table)
    random.Random(1).shuffle(rows)
    for batch_rows, fail_after_write in ((rows[::2], True), (rows[1::2], False)):
        stream = append_to_stream(batch_rows)
        failing_job = create_job()
        inject_write_failure(failing_job.result_table, fail_after_write)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            failing_job.drain(stream)
        create_job().drain(stream)
    assert_same_table(create_job().result().toArrow(), result)


def test_triangle_is_emitted_by_the_batch_that_completes_it(spark, tmp_path):
    job = TriangleDiscovery(spark, str(tmp_path))
    batches = [[(1, 2), (2, 3)], [(3, 1), (2, 1)], [(1, 3), (4, 1), (4, 2), (4, 3)]]
    for version, edges in enumerate(batches, start=1):
        job.process(create_df(spark, edges), version)
    assert [
        sorted(to_multiset(job.triangles.read_delta(version))) for version in (1, 2, 3)
    ] == [
        [],
        [(1, 2, 3)],
        [(1, 2, 4), (1, 3, 4), (2, 3, 4)],
    ]


def test_resuming_without_checkpoint_raises(spark, tmp_path):
    job = TriangleDiscovery(spark, str(tmp_path / "out"))
    job.process(create_df(spark, [(1, 2)]), version=1)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.drain(stream_table(spark, str(tmp_path), "graph_edges"))


def test_malformed_lines_are_quarantined_with_source_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "first.txt").write_text("1\t2\n# header\n")
    (input_dir / "second.txt").write_text("2\t1\n3\t3\n")
    job = EdgeIngest(spark, str(tmp_path / "out"))
    job.drain(stream_lines(spark, str(input_dir), maxFilesPerTrigger="1"))
    assert job.edges.version == 2
    assert to_multiset(job.result()) == to_multiset([(1, 2, 2)])
    assert to_multiset(job.quarantine.read()) == to_multiset(
        [("first.txt", "# header", "comment")]
    )


def test_replay_batches_are_ordered_and_contain_all_rows(spark):
    df = spark.range(90).selectExpr("id", "if(id % 30 = 0, NULL, id) AS position")
    batch_dfs = split_into_batches(df, "position")
    batches = [
        [row.position or 0 for row in batch_df.collect()] for batch_df in batch_dfs
    ]
    assert sum(map(len, batches)) == 90 and min(map(len, batches)) > 20
    assert max(batches[0]) < min(batches[1]) and max(batches[1]) < min(batches[2])


def test_batch_reads_only_affected_windows(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    job = WindowTriangles(spark, str(tmp_path), slide_hours=24)
    plans = []

    def create_events(*adds):
        rows = [
            (
                event_id,
                "add",
                a,
                b,
                FEED_START + timedelta(day),
                FEED_START + timedelta(logged_day),
            )
            for event_id, a, b, day, logged_day in adds
        ]
        return create_df(spark, rows, SCHEMAS["edge_events"])

    def capture_plans(append):
        def wrapper(rows, version):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            append(rows, version)

        return wrapper

    first_batch = [(1, 1, 2, 0, 0), (2, 2, 3, 0, 0), (3, 1, 2, 9, 9), (4, 5, 6, 3, 9)]
    job.process(create_events(*first_batch), 0)
    job.edges.append, job.late.append = capture_plans(job.edges.append), capture_plans(
        job.late.append
    )
    job.process(create_events(first_batch[0], first_batch[3], (5, 1, 3, 0, 0)), 1)
    for predicate in ("GreaterThanOrEqual", "LessThanOrEqual"):
        assert [f"{predicate}(window_start," in plan for plan in plans] == [True, True]
    assert to_multiset(job.windows.read().drop("window_start")) == to_multiset(
        [(3, 1, 0), (0, 0, 1), (1, 0, 0)]
    )
