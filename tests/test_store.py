"""Tests for stored tables: atomic writes, idempotent writes, upserts and compaction."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import to_multiset, create_df
from wedgework.plans import settings
from wedgework.sources import store
from wedgework.sources.store import KeyedTable, StoredTable

SCHEMA = "key bigint, n bigint"


def rows(spark, *values):
    return create_df(spark, values, SCHEMA)


def test_unwritten_table_is_empty(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA)
    assert (table.version, table.folders(), table.read().collect()) == (-1, [], [])


def test_append_is_idempotent_and_earlier_versions_stay_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, (1, 1)), version=1)
    table.append(rows(spark, (2, 2)), version=2)
    table.append(rows(spark, (9, 9)), version=2)
    assert to_multiset(table.read()) == to_multiset([(1, 1), (2, 2)])
    assert to_multiset(table.read(before=2)) == to_multiset([(1, 1)])
    assert to_multiset(table.read_delta(2)) == to_multiset([(2, 2)])
    assert to_multiset(spark.read.parquet(*table.folders())) == to_multiset(
        table.read()
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, (1, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("id key", "if(id = 7, raise_error('lost'), id) n")
        )
    assert to_multiset(table.read()) == to_multiset([(1, 1)])
    assert to_multiset(table.replace(rows(spark, (2, 2)))) == to_multiset([(2, 2)])


@pytest.mark.parametrize("broadcast_bytes", ["0", "100", "1000000"])
def test_counters_are_upserted_and_deleted_at_zero(spark, tmp_path, broadcast_bytes):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES_KEY, broadcast_bytes)
    table = KeyedTable(session, str(tmp_path), SCHEMA, key=["key"])
    table.replace(rows(session, (1, 5), (2, 5), (3, 5)))
    table.add(rows(session, (1, -5), (2, 1), (3, 0), (4, 2)), version=1)
    assert to_multiset(table.read()) == to_multiset([(2, 6), (3, 5), (4, 2)])
    assert table.read_delta(1).count() == 3
    table.add(rows(session, (1, 1), (4, -2)), version=2)
    table.add(rows(session, (1, 1), (4, -2)), version=2)
    assert to_multiset(table.read()) == to_multiset([(1, 1), (2, 6), (3, 5)])
    assert to_multiset(
        table.unseen(rows(session, (1, 0), (4, 0)), ["key"])
    ) == to_multiset([(4, 0)])


def test_compaction_preserves_data_and_supersedes_old_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_DELTAS", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"])
    for version in range(1, 6):
        table.add(rows(spark, (0, 1), (version, 1)), version)
    expected = to_multiset([(0, 5), *((version, 1) for version in range(1, 6))])
    assert len(table.folders()) == 3 and len(table.superseded()) == 3
    for folder in table.superseded():
        Path(folder, "_SUCCESS").unlink()
    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, key=["key"])
    assert to_multiset(reopened.read()) == expected
    assert reopened.read(before=5).count() == 5
