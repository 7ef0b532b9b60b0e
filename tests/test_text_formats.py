"""Tests for reading and writing edge lines, neighbor lists and pair records."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import to_multiset, create_df
from tests.support.tables import MALFORMED_LINES, MALFORMED_LISTS, MAX_ID, MIN_ID
from wedgework.sources import edge_text, records
from wedgework.sources.tables import SCHEMAS

WELL_FORMED_LINES = {
    "1\t2": (1, 2),
    "2\t1": (2, 1),
    "5\t5": (5, 5),
    "1\t2\t9": (1, 2),
    '1\t2\t"open quote': (1, 2),
    "007\t-3": (7, -3),
    "+7\t-0": (7, 0),
    f"{'0' * 40}1\t2147483648": (1, 2147483648),
    f"{MIN_ID}\t{MAX_ID}": (MIN_ID, MAX_ID),
}


def create_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "line string")


@pytest.mark.parametrize("mode", edge_text.MALFORMED_MODES)
def test_ingest_preserves_direction_duplicates_and_self_loops(spark, mode):
    edges = edge_text.edge_list_ingest(create_lines_df(spark, WELL_FORMED_LINES), mode)
    assert to_multiset(edges) == to_multiset(WELL_FORMED_LINES.values())


def test_each_line_is_parsed_or_rejected_with_reason(spark):
    lines = create_lines_df(spark, [*WELL_FORMED_LINES, *MALFORMED_LINES])
    assert to_multiset(edge_text.edge_list_ingest(lines, "drop")) == to_multiset(
        WELL_FORMED_LINES.values()
    )
    assert to_multiset(edge_text.find_malformed_lines(lines)) == to_multiset(
        MALFORMED_LINES.items()
    )


@pytest.mark.parametrize("bad", ["", "1 2", "1\t7.0", f"1\t{MAX_ID + 1}"])
def test_fail_mode_reports_malformed_line_despite_column_pruning(spark, bad):
    edges = edge_text.edge_list_ingest(create_lines_df(spark, ["1\t2", bad]))
    with pytest.raises(PySparkException, match=f"malformed edge line: '{bad}'"):
        edges.filter("dst > 5").count()


def test_unknown_mode_raises(spark):
    with pytest.raises(ValueError, match="on_malformed"):
        edge_text.parse_lines(create_lines_df(spark, []), "ignore")


def test_lines_round_trip_unchanged(spark, tmp_path):
    lines = create_lines_df(
        spark, sorted([*WELL_FORMED_LINES, *MALFORMED_LINES], reverse=True)
    )
    edge_text.write_lines(lines, str(tmp_path))
    assert to_multiset(edge_text.read_lines(spark, str(tmp_path))) == to_multiset(lines)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [f"{index}\t{index + 1}" if index % 7 else "" for index in range(400)]
    content = "".join(f"{line}\n" for line in lines).encode()
    (tmp_path / "a b+c%.txt").write_bytes(content)
    (tmp_path / "windows.txt").write_bytes(content.replace(b"\n", b"\r\n"))
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(content))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "0")
    assert to_multiset(
        edge_text.read_numbered_lines(small_split_session, str(tmp_path))
    ) == to_multiset(
        (file.name, *line)
        for file in tmp_path.iterdir()
        for line in enumerate(lines, start=1)
    )


def test_neighbor_list_is_accepted_or_rejected_in_full(spark):
    valid = [("1", "3;+2;002;;"), ("-01", None), ("2", ""), ("3", ";")]
    invalid = [("1", text, "bad_entry") for text in MALFORMED_LISTS]
    invalid += [(node, "1;2", "bad_node") for node in (None, "", "1 ", "1\n", "one")]
    parsed = records.parse_neighbor_lists(
        create_df(spark, valid + invalid, SCHEMAS["neighbor_lists"])
    )
    assert to_multiset(parsed.accepted) == to_multiset(
        [(1, [3, 2, 2]), (-1, []), (2, []), (3, [])]
    )
    assert to_multiset(parsed.rejected) == to_multiset(invalid)


def test_pair_record_requires_two_ids_and_marker_is_optional(spark):
    valid = [("9;8", "1;1", None), ("8;8;", None, "$$")]
    invalid = [
        (key, "1", "$", "bad_key") for key in (None, "", "8", "8;9;10", ";8;9", "8,9")
    ]
    invalid += [("8;9", "1;x", "$", "bad_entry")]
    parsed = records.parse_pair_records(
        create_df(spark, valid + invalid, SCHEMAS["pair_records"])
    )
    assert to_multiset(parsed.accepted) == to_multiset([(9, 8, [1, 1]), (8, 8, [])])
    assert to_multiset(parsed.rejected) == to_multiset(invalid)
