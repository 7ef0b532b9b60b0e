"""Shared fixtures for Spark sessions, input tables and query results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support.scenarios import STRESS_SETTINGS, Scenario
from tests.support.tables import generate_edge_case_tables, write_tables
from wedgework.queries.catalog import QUERIES
from wedgework.session import build_session

# Job planning dominates query time on small inputs, so run several queries concurrently.
N_PARALLEL_QUERIES = 4


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Order tests that need a query result last, so other tests run while the queries execute."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "2",
        # Fail on missing join keys instead of running a slow implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("wedgework tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session configured to exercise large-scale code paths on small data."""
    session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def scenarios(
    spark: SparkSession,
    strained: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> dict[str, Scenario]:
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )
    data_dir = os.environ["TEST_DATA_DIR"]
    return {
        "odd": Scenario(spark, edge_case_dir),
        "odd_strained": Scenario(strained, edge_case_dir),
        "empty": Scenario(spark, write_tables(tmp_path_factory.mktemp("empty"))),
        **{
            scale: Scenario(spark, f"{data_dir}/{scale}")
            for scale in ("sf0.001", "sf0.01", "sf0.1")
        },
    }


@pytest.fixture(scope="session", autouse=True)
def running_queries(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the queries whose `result` the selected tests need, in test order, and yield futures."""
    tests = [item for item in request.session.items if "result" in item.fixturenames]
    query_cases = [
        (test.callspec.params["query"], test.callspec.params["case"]) for test in tests
    ]
    scenarios = request.getfixturevalue("scenarios") if query_cases else {}

    def run_query(query: str, case: str) -> pa.Table:
        return (
            QUERIES[query].run(scenarios[case].spark, scenarios[case].folder).toArrow()
        )

    if any(query.startswith("stream_") for query, _ in query_cases):
        # PySpark initializes `foreachBatch` without a lock, so the first call must run serially.
        run_query("stream_edge_ingest", "empty")
    pool = ThreadPoolExecutor(N_PARALLEL_QUERIES)
    yield {key: pool.submit(run_query, *key) for key in dict.fromkeys(query_cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def scenario(scenarios: dict[str, Scenario], case: str) -> Scenario:
    return scenarios[case]


@pytest.fixture
def result(
    running_queries: dict[tuple[str, str], Future], query: str, case: str
) -> pa.Table:
    return running_queries[query, case].result()
