"""Tests that every query with a SQL definition returns exactly the same result as that SQL."""

from tests.support.compare import assert_same_table, run_sql
from tests.support.scenarios import parametrize_queries
from wedgework.queries.catalog import QUERIES


@parametrize_queries(*(name for name, query in QUERIES.items() if query.sql))
def test_query_matches_reference_sql(query, case, scenario, result):
    assert_same_table(result, run_sql(scenario.folder, QUERIES[query].sql))
    if case.startswith("odd"):
        assert (
            result.num_rows
        ), "the built tables should give every query something to find"
