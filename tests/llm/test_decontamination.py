"""Test decontamination on exact and edited copies of synthetic benchmark items."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    random_words,
    collect_row_counts,
    table,
    with_conflicting_columns,
)
from tests.llm.test_words import best_local_alignment_score
from wedgework.llm.decontamination import drop_contaminated, flag_contamination
from wedgework.llm.kernels.alignment import score_upper_bound

ITEMS_SCHEMA = "item_id bigint, text string"


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["other"], ["added", words[pos]]])
    return words


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_edited_copy_scores_match_brute_force_alignment(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    items = [random_words(rng, length) for length in (16, 24, 40)]
    docs = [
        random_words(rng, n % 7)
        + apply_random_edits(rng, items[n % 3], n // 6)
        + random_words(rng, n % 5)
        for n in range(42)
    ] + [
        items[0][:7] + random_words(rng, 9),
        items[2][5:18],
        items[0] + items[1],
        random_words(rng, 50),
    ]
    expected = {
        (doc_id, item_id): pytest.approx(score / len(item))
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (score := best_local_alignment_score(item, doc) / 2)
        >= min(len(item) / 2, 13)
    }
    flagged_rows = flag_contamination(
        table(spark, enumerate(map(" ".join, docs))),
        table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    ).collect()
    assert {
        (r.doc_id, m.item_id): m.score for r in flagged_rows for m in r.matches
    } == expected
    assert 30 < sum(row.contaminated for row in flagged_rows) < len(docs)


def test_drops_widely_leaked_item_but_keeps_common_phrase(strained):
    rng = random.Random(1)
    common_phrase = "which of the following".split()
    item = common_phrase + random_words(rng, 20)
    leaks = [
        random_words(rng, 2)
        + apply_random_edits(rng, item, n % 3)
        + random_words(rng, 2)
        for n in range(300)
    ]
    clean = [
        random_words(rng, 3) + common_phrase + random_words(rng, 3) for _ in range(300)
    ]
    docs = table(strained, enumerate(map(" ".join, leaks + clean)))
    decontaminated_df = drop_contaminated(
        docs, table(strained, [(0, " ".join(item))], ITEMS_SCHEMA)
    )
    assert decontaminated_df.columns == docs.columns
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == list(
        range(300, 600)
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_flags_widely_leaked_excerpt_with_and_without_edits(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(2)
    item, docs = random_words(rng, 50), []
    # Synthetic leaks of the first 20 words; every other leak has one word replaced at random.
    for n in range(1000):
        excerpt = item[:20]
        if n % 2:
            excerpt[rng.randrange(20)] = f"other{n}"
        docs.append(random_words(rng, 3) + excerpt + random_words(rng, 3))
    docs += [random_words(rng, 3) + item[:12] + random_words(rng, 3) for _ in range(50)]
    flagged_df = flag_contamination(
        table(spark, enumerate(map(" ".join, docs))),
        table(spark, [(0, " ".join(item))], ITEMS_SCHEMA),
    )
    contaminated_ids = [
        row.doc_id for row in flagged_df.filter("contaminated").collect()
    ]
    assert len(contaminated_ids) == 1000
    assert sorted(contaminated_ids) == list(range(1000))


def test_alignment_score_never_exceeds_upper_bound():
    rng = random.Random(3)
    for _ in range(1000):
        item = rng.choices(range(8), k=rng.randint(1, 10))
        passage = rng.choices(range(12), k=rng.randint(0, 30))
        bound = score_upper_bound(np.array(item), np.array(passage))
        assert (
            best_local_alignment_score(item, passage) / 2
            <= bound
            <= sum(w in item for w in passage)
        )


def test_edge_case_rows(spark):
    item = "Où est la gare du nord"
    docs = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (None, "so: “OÙ EST, la gare\ndu Nord?”"),
        *[(4, item)] * 2,
        (4, "another text under the same id"),
        (5, "filler " * 200_000 + item),
    ]
    items = table(
        spark, [(8, item), (7, item), (7, item), (None, None), (9, "yes")], ITEMS_SCHEMA
    )
    flagged_df = flag_contamination(
        with_conflicting_columns(table(spark, docs), "matches"), items
    )

    def expected_matches(start):
        return tuple((1.0, item_id, start, start + 6) for item_id in (7, 8))

    assert collect_row_counts(flagged_df, "doc_id", "matches") == {
        **{(doc_id, ()): 1 for doc_id in (1, 2, 3, 4)},
        (None, expected_matches(1)): 1,
        (4, expected_matches(0)): 2,
        (5, expected_matches(200_000)): 1,
    }
    assert_extra_columns_unchanged(flagged_df)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_tables(spark, docs, items):
    assert (
        drop_contaminated(
            table(spark, docs), table(spark, items, ITEMS_SCHEMA)
        ).collect()
        == docs
    )
