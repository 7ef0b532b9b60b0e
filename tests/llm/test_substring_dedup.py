"""Test substring deduplication against a brute-force sliding window reference."""

import itertools
import random
from collections import Counter

import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    random_words,
    collect_row_counts,
    table,
    with_conflicting_columns,
)
from wedgework.llm.substring_dedup import remove_duplicate_substrings


def brute_force_substring_dedup(docs, window):
    seen = set()
    for doc_id, words in enumerate(docs):
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed_positions = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        runs = [
            list(run)
            for _, run in itertools.groupby(
                range(len(words)), removed_positions.__contains__
            )
        ]
        duplicate_spans = tuple(
            (run[0], run[-1] + 1) for run in runs if run[0] in removed_positions
        )
        retained_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, retained_words, len(words), len(
            removed_positions
        ), duplicate_spans
        seen.update(ngrams)


@pytest.mark.parametrize(
    ("session", "window", "anchor_words", "vocabulary"),
    [
        ("strained", 13, None, 2),
        ("spark", 13, None, 1000),
        ("spark", 5, 5, 6),
        ("spark", 50, 3, 9),
    ],
)
def test_removed_spans_match_brute_force(
    request, session, window, anchor_words, vocabulary
):
    rng, docs = random.Random(window), []
    passages = [random_words(rng, 3 * window, vocabulary) for _ in range(3)]
    for _ in range(100):
        excerpt = rng.choice(passages)[
            rng.randrange(window) : rng.randrange(4 * window)
        ]
        prefix, suffix = (
            random_words(rng, rng.randrange(20), vocabulary) for _ in range(2)
        )
        docs.append(prefix + excerpt * rng.choice([1, 1, 2]) + suffix)
    docs_df = table(
        request.getfixturevalue(session), list(enumerate(map(" ".join, docs)))[::-1]
    )
    deduped_rows = remove_duplicate_substrings(
        docs_df, min_words=window, anchor_words=anchor_words
    ).collect()
    assert Counter(
        (
            row.doc_id,
            tuple(row.text.split()),
            row.n_words,
            row.n_removed,
            tuple(row.repeats),
        )
        for row in deduped_rows
    ) == Counter(brute_force_substring_dedup(docs, window))


def test_shared_passage_is_kept_only_in_first_document(strained):
    rng = random.Random(0)
    passage = random_words(rng, 15)
    docs = [
        random_words(rng, n % 3, 2) + passage + random_words(rng, n % 4, 2)
        for n in range(400)
    ]
    deduped_df = remove_duplicate_substrings(
        table(strained, enumerate(map(" ".join, docs))), min_words=13
    )
    assert collect_row_counts(deduped_df, "doc_id", "repeats") == Counter(
        row[::4] for row in brute_force_substring_dedup(docs, 13)
    )


def test_edge_case_rows(spark):
    docs = [
        (None, "x y z"),
        (-5, "é b c"),
        (-5, "é b c"),
        (1, None),
        (2, ""),
        (None, "é b c"),
    ]
    docs += [(3, " x y z\né\tb  c\nÉ b c"), (4, "la " * 60_000), (5, "so la la la")]
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(table(spark, docs), "repeats"), min_words=3
    )
    assert collect_row_counts(deduped_df, "doc_id", "text", "n_words", "repeats") == {
        (None, "x y z", 3, ()): 1,
        (None, "é b c", 3, ()): 1,
        (-5, "é b c", 3, ()): 2,
        (1, None, 0, ()): 1,
        (2, "", 0, ()): 1,
        (3, " x y z\nÉ b c", 9, ((3, 6),)): 1,
        (4, "la " * 60_000, 60_000, ()): 1,
        (5, "so ", 4, ((1, 4),)): 1,
    }
    assert_extra_columns_unchanged(deduped_df)


def test_empty_input(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
