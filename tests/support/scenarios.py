"""Test scenarios: the input datasets and Spark settings used to run every query."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support.brute_force import SmallGraph
from tests.support.compare import to_tuples
from wedgework.plans import settings

# Force a few hundred rows through the large-data code paths: hubs are sharded, nothing is broadcast,
# and no level or component fits in one task. The time zone has a large, half-hour UTC offset.
STRESS_SETTINGS = {
    settings.MIN_SHARD_ROWS_KEY: "8",
    settings.BROADCAST_BYTES_KEY: "0",
    settings.TASK_ROWS_KEY: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "America/St_Johns",
}

SYNTHETIC_SCENARIOS = ("odd", "odd_strained", "empty")
ALL_SCENARIOS = (*SYNTHETIC_SCENARIOS, "sf0.001")


@dataclass
class Scenario:
    """A folder of input tables and the Spark session that reads it."""

    spark: SparkSession
    folder: str

    def rows(self, table_name: str) -> list[tuple]:
        return to_tuples(pq.read_table(f"{self.folder}/{table_name}.parquet"))

    @cached_property
    def graph(self) -> SmallGraph:
        return SmallGraph(self.rows("graph_edges"))


def parametrize_queries(
    *names: str, on: tuple[str, ...] = ALL_SCENARIOS
) -> pytest.MarkDecorator:
    """Parametrize a test with the `result` of each named query for each scenario in `on`."""
    return pytest.mark.parametrize(
        ("query", "case"), [(q, case) for q in names for case in on]
    )
