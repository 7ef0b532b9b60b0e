"""Helpers for comparing results as multisets of rows, with each other or with DuckDB SQL output."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wedgework.sources.tables import SCHEMAS

EDGES_SCHEMA = "src bigint, dst bigint"


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = EDGES_SCHEMA
) -> DataFrame:
    """Create a JVM-backed DataFrame from `rows`, so reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*table.to_pydict().values()))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter[tuple]:
    """Count the occurrences of each row, converting array values to tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = to_tuples(rows)
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
    )


def roc_auc(scores: list[tuple], labels: Mapping[int, bool | None]) -> float:
    """Compute ROC AUC over the test split of `(key, split, score)` rows."""
    positive_scores, negative_scores = (
        [
            score
            for key, split, score in scores
            if split == "test" and labels[key] is label
        ]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Only floats use a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = [
        name
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    ]
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
