"""Test boilerplate removal against exact distinct site counts per line."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    DOCS_WITH_SOURCE_SCHEMA,
    assert_extra_columns_unchanged,
    collect_row_counts,
    table,
    with_conflicting_columns,
)
from wedgework.llm.line_dedup import remove_boilerplate

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def brute_force_line_dedup(docs, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in docs:
        for line in filter(None, map(str.strip, (text or "").split("\n"))):
            sites_by_line[line].add(site)
    for doc_id, text, _ in docs:
        lines = text.split("\n") if text else []
        retained_lines = [
            line for line in lines if len(sites_by_line[line.strip()]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_edge_case_rows_and_high_frequency_line(request, session):
    docs = [(n, f"menu\nown {n}\n\nsite {n % 4}", f"s{n % 4}") for n in range(120)] + [
        (200, None, "s0"),
        (201, "", None),
        (None, " menu\r\nthree", None),
        (None, "three\ntwo", None),
        (5, "three\ntwo\ntwo\n", "s1"),
        (5, "three\ntwo\ntwo\n", "s1"),
        (202, "three", "s2"),
        (203, "menu\nlong\n" * 40_000, "s3"),
    ]
    docs_df = with_conflicting_columns(
        table(request.getfixturevalue(session), docs, DOCS_WITH_SOURCE_SCHEMA),
        "n_removed",
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert collect_row_counts(cleaned_df, *RESULT_COLUMNS) == Counter(
        brute_force_line_dedup(docs, 3)
    )
    assert_extra_columns_unchanged(cleaned_df)


def test_threshold_is_exact_despite_sketch_error(spark):
    rng = random.Random(0)
    lines_by_site = defaultdict(list)
    for n_sites in [20, 100, *range(290, 311), 900]:
        for site in rng.sample(range(1000), n_sites):
            lines_by_site[site].append(f"on {n_sites} sites")
    docs = [
        (site, "\n".join(lines), str(site)) for site, lines in lines_by_site.items()
    ]
    cleaned_df = remove_boilerplate(
        table(spark, docs, DOCS_WITH_SOURCE_SCHEMA), min_sites=300, sketch_bits=8
    )
    assert collect_row_counts(cleaned_df, *RESULT_COLUMNS) == Counter(
        brute_force_line_dedup(docs, 300)
    )


def test_empty_input(spark):
    assert remove_boilerplate(table(spark, [], DOCS_WITH_SOURCE_SCHEMA)).collect() == []
