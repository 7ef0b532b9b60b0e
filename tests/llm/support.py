"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"
DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc_key",
    "_key_0",
    "_NOTE_0",
    "_fields_0",
    "_lines_0",
    "words",
    "count",
    "a.b",
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with internal columns and `output_columns`."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *output_columns], F.lit("extra"))
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, converting nested lists and structs to tuples too."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, (df.select(*columns) if columns else df).collect()))


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    assert set(
        collect_row_counts(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {("extra",) * len(CONFLICTING_COLUMNS)}


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]
