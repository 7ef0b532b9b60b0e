"""End-to-end CLI tests, from input files to output tables."""

import pytest

from tests.support.compare import to_multiset
from tests.support.tables import FEED_START, write_tables
from wedgework.cli import main
from wedgework.jobs.maintenance import EdgeTable, NodeCounts
from wedgework.queries.catalog import QUERIES

DIAMOND = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]
DIAMOND_COUNTS = [(1, 1), (2, 2), (3, 2), (4, 1)]

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "clean.txt").write_text("".join(f"{a}\t{b}\n" for a, b in DIAMOND))
    (input_dir / "cut.txt").write_text("4\t5\n6\n")
    return str(input_dir)


@pytest.fixture
def tables(tmp_path):
    events = [(1, "add", 4, 1, FEED_START, FEED_START)]
    return write_tables(tmp_path / "tables", graph_edges=DIAMOND, edge_events=events)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output, capsys):
    """Return a reader that loads `output` tables via the `folders` command, as external tools do."""

    def read_table(table):
        capsys.readouterr()
        main(["folders", f"{output}/{table}"])
        return spark.read.parquet(*capsys.readouterr().out.splitlines())

    return read_table


@pytest.mark.parametrize(
    ("command", "table", "expected"),
    [
        ("count --on-malformed drop", "counts", [(1, 1), (2, 1)]),
        ("count --on-malformed drop --orientation both", "counts", DIAMOND_COUNTS),
        ("ingest --on-malformed drop", "edges", [*DIAMOND, (4, 5)]),
        ("summary", "summary", [(7, 1, 0, 6, 0, 5, 2)]),
        ("quarantine", "quarantine", [("cut.txt", 2, "6", "missing_field")]),
        (
            "stream --job edges --batch-bytes 1",
            "quarantine",
            [("cut.txt", "6", "missing_field")],
        ),
    ],
)
def test_edge_file_commands_write_expected_tables(
    files, output, stored, command, table, expected
):
    assert main([*command.split(), files, output]) == 0
    assert to_multiset(stored(table)) == to_multiset(expected)


def test_strict_load_reports_rejected_files_and_exits_nonzero(
    files, output, stored, capsys
):
    assert main(["strict-load", files, output]) == 1
    assert "cut.txt" in capsys.readouterr().out
    assert to_multiset(stored("edges")) == to_multiset(
        ("clean.txt", *edge) for edge in DIAMOND
    )


def test_staged_run_stops_and_resumes(tables, output, stored):
    main(["staged", f"{tables}/graph_edges.parquet", output, "--stop-after", "arcs"])
    main(["staged", f"{tables}/graph_edges.parquet", output])
    assert to_multiset(stored("counts")) == to_multiset([(1, 1), (4, 1)])


def test_exported_records_can_be_counted(tables, output, stored):
    main(
        ["export", f"{tables}/graph_edges.parquet", output, "--format", "pair-records"]
    )
    main(
        ["count-records", f"{output}/pair_records", output, "--format", "pair-records"]
    )
    assert to_multiset(stored("pair_records")) == to_multiset([("2;3", "1;4", "$")])
    assert to_multiset(stored("counts")) == to_multiset([(1, 1), (4, 1)])


def test_merge_keeps_edges_and_counts_consistent(spark, tables, output):
    graph_path = f"{tables}/graph_edges.parquet"
    main(["merge", f"{tables}/edge_events.parquet", output, "--graph", graph_path])
    counts = NodeCounts(EdgeTable(spark, f"{output}/edges"), f"{output}/counts")
    assert to_multiset(counts.table.read()) == to_multiset(
        (node, 3) for node in range(1, 5)
    )


def test_event_stream_is_scored_against_graph(spark, tables, output, stored, tmp_path):
    input_dir = str(tmp_path / "inbox")
    graph_path = f"{tables}/graph_edges.parquet"
    spark.read.parquet(f"{tables}/edge_events.parquet").write.parquet(input_dir)
    main(["stream", input_dir, output, "--job", "scores", "--graph", graph_path])
    assert to_multiset(stored("scores")) == to_multiset([(1, 2, False)])


def test_every_query_is_listed_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_stream_scoring_requires_graph_option(files, output, capsys):
    with pytest.raises(SystemExit):
        main(["stream", files, output, "--job", "scores"])
    assert "--graph" in capsys.readouterr().err
