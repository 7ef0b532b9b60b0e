"""Tests for batch jobs with stored results: reruns, resumed runs and incremental batches."""

from datetime import timedelta
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import wedgework as ww
from tests.support.brute_force import SmallGraph
from tests.support.compare import to_multiset, create_df
from tests.support.tables import FEED_START
from wedgework.jobs import edge_files, exchange
from wedgework.jobs.maintenance import EdgeTable, NodeCounts
from wedgework.jobs.staged import STAGES, StagedRun
from wedgework.jobs.strict_load import StrictLoad, read_file_strictly
from wedgework.sources.tables import SCHEMAS

BOWTIE = [(1, 2), (1, 3), (2, 3), (1, 4), (1, 5), (4, 5)]


def write_edge_folder(folder, edges, extra_lines=()):
    folder.mkdir()
    (folder / "edges.txt").write_text(
        "\n".join([*(f"{a}\t{b}" for a, b in edges), *extra_lines])
    )
    return str(folder)


def create_events_df(spark, *changes):
    """Create edge events from `(op, src, dst, minute)` tuples, using `minute` as the event ID."""
    times = [FEED_START + timedelta(minutes=change[-1]) for change in changes]
    rows = [
        (minute, op, a, b, time, time)
        for (op, a, b, minute), time in zip(changes, times)
    ]
    return create_df(spark, rows, SCHEMAS["edge_events"])


def test_count_overwrites_previous_output_only_on_success(spark, tmp_path):
    output = str(tmp_path / "out")
    clean_folder = write_edge_folder(tmp_path / "clean", BOWTIE)
    dirty_folder = write_edge_folder(tmp_path / "dirty", BOWTIE[:3], ["# note", "1 2"])
    assert to_multiset(
        edge_files.count_triangles(spark, clean_folder, output).rows
    ) == to_multiset([(2, 1), (4, 1)])
    with pytest.raises(PySparkException, match="malformed edge line"):
        edge_files.count_triangles(spark, dirty_folder, output)
    assert to_multiset(spark.read.parquet(f"{output}/counts")) == to_multiset(
        [(2, 1), (4, 1)]
    )
    rerun = edge_files.count_triangles(spark, dirty_folder, output, "both", "drop")
    assert (to_multiset(rerun.rows), rerun.n_malformed) == (
        to_multiset([(1, 1), (2, 1), (3, 1)]),
        2,
    )
    assert to_multiset(spark.read.parquet(f"{output}/counts")) == to_multiset(
        [(1, 1), (2, 1), (3, 1)]
    )
    [replaced_folder] = tmp_path.glob("out/_replaced/*")
    assert to_multiset(spark.read.parquet(str(replaced_folder))) == to_multiset(
        [(2, 1), (4, 1)]
    )


def test_listing_is_plain_text_in_numeric_order(spark, tmp_path):
    folder = write_edge_folder(tmp_path / "in", [("-01", "+10"), (10, "009"), (9, -1)])
    edge_files.list_triangles(spark, folder, str(tmp_path / "out"))
    output_text = "".join(
        file.read_text() for file in tmp_path.glob("out/listing/part-*")
    )
    assert output_text == "-1\t9;10\n"


def test_ingest_counts_dropped_lines(spark, tmp_path):
    folder = write_edge_folder(tmp_path / "in", [(2, 1), (2, 1), (3, 3)], ["", "x\ty"])
    edges_df, n_malformed = edge_files.ingest_edges(
        spark, folder, str(tmp_path / "out"), "drop"
    )
    assert (to_multiset(edges_df), n_malformed) == (
        to_multiset([(2, 1), (2, 1), (3, 3)]),
        2,
    )


def test_empty_folder_is_read_as_empty_graph(spark, tmp_path):
    (tmp_path / "in").mkdir()
    folder = str(tmp_path / "in")
    output = str(tmp_path / "out")
    assert to_multiset(edge_files.summarize(spark, folder, output).rows) == to_multiset(
        [(0,) * 7]
    )
    assert edge_files.ingest_edges(spark, folder, output).n_malformed == 0


def test_rejected_file_is_not_loaded_until_fixed(spark, tmp_path):
    def create_lines_df(second_line):
        rows = [("good", 1, "1\t2"), ("late", 1, "3\t4"), ("late", 2, second_line)]
        return create_df(spark, rows, SCHEMAS["edge_lines"])

    loader = StrictLoad(spark, str(tmp_path))
    assert to_multiset(loader.load(create_lines_df("5,6"))) == to_multiset(
        [("good", 1, 0, None, "loaded", 1), ("late", 2, 1, 2, "refused", 0)]
    )
    with pytest.raises(PySparkException, match="'5,6'"):
        read_file_strictly(create_lines_df("5,6"), "late").collect()
    assert read_file_strictly(create_lines_df("5,6"), "good").count() == 1
    loader.load(create_lines_df("5\t6"))
    assert to_multiset(loader.edges.read()) == to_multiset(
        [("good", 1, 2), ("late", 3, 4), ("late", 5, 6)]
    )


def test_staged_run_reuses_completed_stages_and_reruns_incomplete_ones(spark, tmp_path):
    partial_run = StagedRun(create_df(spark, BOWTIE), str(tmp_path))
    assert partial_run.run(stop_after="pairs") == [
        "canonical",
        "arcs",
        "adjacency",
        "pairs",
    ]
    (tmp_path / "pairs" / "_SUCCESS").unlink()
    canonical_files = partial_run.read("canonical").inputFiles()

    with pytest.raises(ValueError, match="another input"):
        StagedRun(create_df(spark, [*BOWTIE[1:], (2, 4)]), str(tmp_path)).run()
    resumed_run = StagedRun(create_df(spark, BOWTIE[::-1]), str(tmp_path))
    assert resumed_run.run() == ["pairs", "groups", "closed", "triangles", "counts"]
    assert resumed_run.run() == []
    assert resumed_run.read("canonical").inputFiles() == canonical_files
    assert to_multiset(resumed_run.sizes()) == to_multiset(
        zip(STAGES, [6, 6, 4, 2, 2, 2, 2, 2])
    )
    assert to_multiset(resumed_run.read("triangles")) == to_multiset(
        [(2, 1, 3), (4, 1, 5)]
    )


def test_late_or_replayed_events_do_not_restore_removed_edges(spark, tmp_path):
    edges = EdgeTable(spark, str(tmp_path))
    edges.load(create_df(spark, [(1, 2), (2, 3)]))
    first_batch = create_events_df(
        spark, ("remove", 2, 1, 9), ("add", 4, 3, 5), ("remove", 8, 9, 6)
    )
    edges.merge(first_batch, version=1)
    edges.merge(
        create_events_df(
            spark, ("add", 1, 2, 8), ("remove", 3, 4, 7), ("add", 8, 9, 4)
        ),
        version=2,
    )
    edges.merge(first_batch, version=1)
    assert edges.table.version == 2
    edges.merge(first_batch)
    assert edges.table.read_delta(3).isEmpty()
    assert to_multiset(edges.live_edges()) == to_multiset([(2, 3, None)])


def test_refresh_applies_each_pending_merge_exactly_once(spark, tmp_path):
    edges = EdgeTable(spark, str(tmp_path / "edges"))
    unchanged_edges = list(combinations([20, 21, 22], 2))
    edges.load(create_df(spark, BOWTIE + unchanged_edges))
    counts = NodeCounts(edges, str(tmp_path / "counts"))
    counts.refresh()
    add_events = [
        ("add", *pair, 1 + index)
        for index, pair in enumerate(combinations([3, 6, 7], 2))
    ]
    edges.merge(
        create_events_df(spark, *add_events, ("remove", 1, 4, 5), ("remove", 1, 5, 6))
    )
    edges.merge(
        create_events_df(spark, ("add", 2, 6, 7), ("remove", 2, 3, 8), ("add", 1, 6, 9))
    )

    counts.refresh()
    counts.refresh()
    expected = SmallGraph(edges.live_edges().collect()).node_triangles
    assert to_multiset(counts.table.read()) == to_multiset(expected.items())
    assert {row.node for row in counts.table.read_delta(1).collect()} == {
        1,
        3,
        4,
        5,
        6,
        7,
    }


def test_refresh_recomputes_counts_when_pending_deltas_are_missing(spark, tmp_path):
    edges = EdgeTable(spark, str(tmp_path / "edges"))
    edges.load(create_df(spark, BOWTIE))
    NodeCounts(edges, str(tmp_path / "counts")).refresh()
    edges.merge(create_events_df(spark, ("remove", 4, 5, 1)))
    edges.table.compact()
    edges.merge(create_events_df(spark, ("add", 2, 4, 2)))
    for folder in edges.table.superseded():
        Path(folder, "_SUCCESS").unlink()

    counts = NodeCounts(
        EdgeTable(spark, str(tmp_path / "edges")), str(tmp_path / "counts")
    )
    counts.refresh()
    assert to_multiset(counts.table.read()) == to_multiset(
        [(1, 2), (2, 2), (3, 1), (4, 1)]
    )


def test_exports_split_hubs_into_short_records_and_preserve_counts(
    spark, scenarios, tmp_path
):
    reference_graph = scenarios["odd"].graph
    graph = ww.Graph.from_edges(create_df(spark, reference_graph.edges))
    neighbor_lists = exchange.export_neighbor_lists(
        graph, str(tmp_path), ids_per_record=5
    )
    pair_records = exchange.export_pair_records(graph, str(tmp_path), ids_per_record=5)
    assert (
        max(
            row[1].count(";")
            for row in neighbor_lists.collect() + pair_records.collect()
        )
        < 15
    )
    counts_from_lists = exchange.count_from_neighbor_lists(
        neighbor_lists, str(tmp_path / "lists")
    )
    counts_from_pairs = exchange.count_from_pair_records(
        pair_records, str(tmp_path / "pairs")
    )
    assert to_multiset(counts_from_lists) == to_multiset(
        reference_graph.node_triangles.items()
    )
    assert to_multiset(counts_from_pairs) == to_multiset(
        ww.responsible_node_counts(ww.triangle_listing(graph))
    )


@pytest.mark.parametrize(
    ("job", "table", "record", "reason"),
    [
        (
            exchange.count_from_neighbor_lists,
            "neighbor_lists",
            ("1", "2,3"),
            "bad_entry",
        ),
        (exchange.count_from_pair_records, "pair_records", ("8", "1", "$"), "bad_key"),
    ],
)
def test_rejected_records_are_quarantined_unchanged(
    spark, tmp_path, job, table, record, reason
):
    assert job(create_df(spark, [record], SCHEMAS[table]), str(tmp_path)).isEmpty()
    assert to_multiset(spark.read.parquet(f"{tmp_path}/quarantine/*")) == to_multiset(
        [(*record, reason)]
    )
