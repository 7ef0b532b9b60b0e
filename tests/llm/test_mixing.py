"""Test source mixing against iteratively computed targets and its rounding guarantees."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCS_WITH_SOURCE_SCHEMA,
    assert_extra_columns_unchanged,
    collect_row_counts,
    table,
    with_conflicting_columns,
)
from tests.support.brute_force import group_by_key
from wedgework.llm.mixing import assign_copies, mix_sources
from wedgework.llm.recipe import source_weight


def redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def odd_docs():
    rng = random.Random(0)
    sources = rng.choices(
        ["Z", "a", "b", "c", "é", None], [1, 300, 20, 60, 30, 10], k=7000
    )
    docs = [(n, "w\t" * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    docs += [
        (-1, None, "a"),
        (-2, " ", "wordless"),
        (None, "no id", "a"),
        (None, "nor I", "a"),
    ]
    return docs + [
        (1, "twice", "b"),
        (1, "twice", "b"),
        (1, "twice", "c"),
        (-3, "w " * 9999, "é"),
    ]


def test_sources_meet_their_targets_within_half_a_document(spark, odd_docs):
    docs = with_conflicting_columns(
        table(spark, odd_docs, DOCS_WITH_SOURCE_SCHEMA), "size", "copies"
    )
    assigned_df = assign_copies(docs, source_weight())
    rows_by_source = group_by_key((row.source, row) for row in assigned_df.collect())
    sizes = {
        s: sum(len((r.text or "").split()) for r in rows)
        for s, rows in rows_by_source.items()
    }
    assert sum(map(len, rows_by_source.values())) == len(odd_docs)
    for source, target in redistributed_targets(sizes).items():
        rows = rows_by_source[source]
        [source_stats] = {(r.source_size, r.target) for r in rows}
        assert source_stats == (sizes[source], pytest.approx(target))
        assert (
            abs(sum(r.size * r.copies for r in rows) - target)
            <= max(r.size for r in rows) / 2
        )
        assert all(
            abs(r.copies - (r.size and target / r.source_size)) < 1 for r in rows
        )
    assert_extra_columns_unchanged(assigned_df)


def test_mix_is_independent_of_row_order_and_partitioning(spark, strained, odd_docs):
    mixes = [
        collect_row_counts(
            mix_sources(table(session, docs, DOCS_WITH_SOURCE_SCHEMA), source_weight())
        )
        for session, docs in [(spark, odd_docs), (strained, odd_docs[::-1])]
    ]
    assert mixes[0] == mixes[1] and mixes[0].keys() <= set(odd_docs)


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = [(n, "w " * (1, 30)[n % 2], "a") for n in range(8000)] + [
        (-1, "w", "unwanted")
    ]
    weight = F.when(F.col("source") == "a", 1)
    rows = assign_copies(
        table(spark, docs, DOCS_WITH_SOURCE_SCHEMA), weight, budget=0.3
    ).collect()
    copies = group_by_key(((row.source, row.size), row.copies) for row in rows)
    assert copies.pop(("unwanted", 1)) == [0]
    assert all(
        statistics.mean(counts) == pytest.approx(0.3, abs=0.03)
        for counts in copies.values()
    )


@pytest.mark.parametrize("docs", [[], [(None, None, None)]])
def test_input_without_words_yields_empty_mix(spark, docs):
    assert (
        mix_sources(
            table(spark, docs, DOCS_WITH_SOURCE_SCHEMA), source_weight()
        ).collect()
        == []
    )
