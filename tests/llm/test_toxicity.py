"""Tests for lexicon matching and fitting. The insults and obfuscations are synthetic test data."""

import math
import random

import pytest

from tests.llm.support import (
    assert_extra_columns_unchanged,
    random_words,
    table,
    with_conflicting_columns,
)
from wedgework.llm.kernels.lexicon import LexiconMatcher, folded_words
from wedgework.llm.toxicity import ENGLISH_LEXICON, Lexicon, fit_lexicon, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
TERMS = ["idiot*", "loser", "trash", "shut up", "ass"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("IDIOT, idiots and 1d10t!", {"idiot*": 3}),
        ("l0$er 1oser lo5er!!! loser$$$", {"loser": 4}),
        (
            "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}diot ｉｄｉｏｔ",
            {"idiot*": 2},
        ),
        ("id\N{ZERO WIDTH SPACE}i\N{GREEK SMALL LETTER OMICRON}t", {"idiot*": 1}),
        ("Shut\n up, a$$", {"shut up": 1, "ass": 1}),
        ("closer to class 455, shut upper", {}),
        ("tr@sh goes in the trash can, trash", {"trash": 2}),
        ("an 1diot-proof trash cannon", {"trash": 1}),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, expected):
    counts = LexiconMatcher(TERMS, ["trash can", "idiot proof"]).count(
        folded_words(text)
    )
    assert {TERMS[index]: count for index, count in counts.items()} == expected


def test_scores_edge_case_rows(spark):
    docs = [(1, None), (2, ""), (None, "bad"), *[(3, "bad bad fine")] * 2]
    docs.append((4, "fine " * 299_999 + "bad"))
    lexicon = Lexicon({"bad": 3.0}, bias=-2.0, length_power=0.5)
    scored = score_toxicity(
        with_conflicting_columns(table(spark, docs), "score"), lexicon
    )
    assert scored.count() == len(docs)
    for row in scored.collect():
        words = (row.text or "").split()
        logit = -2 + 3 * words.count("bad") / math.sqrt(1 + len(words) / 100)
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
        assert (row.n_words, row.terms) == (len(words), ["bad"] * ("bad" in words))
    assert_extra_columns_unchanged(scored)


def test_fit_learns_new_stems_and_downweights_benign_terms(spark):
    rng = random.Random(0)

    def generate_text(doc_id):
        extra = [
            f"grum{rng.choice('aeiou')}{'x' * (doc_id // 50)}",
            "fine",
            "trash",
            "",
            "",
        ]
        return " ".join([*random_words(rng, 60, vocabulary=300), extra[doc_id % 5]])

    docs = table(
        spark,
        [(n, generate_text(n)) for n in range(600)] + [(None, "grum"), (601, None)],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (601, 0),
    ]
    labels = with_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text")
    lexicon = fit_lexicon(
        with_conflicting_columns(docs, "toxic"), labels, max_examples=300
    )
    assert lexicon.weights.keys() - ENGLISH_LEXICON.weights.keys() == {"grum*"}
    held_out = score_toxicity(docs.filter("doc_id >= 400"), lexicon).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in held_out)


def test_handles_empty_tables_and_empty_lexicon(spark):
    assert (
        fit_lexicon(table(spark, []), table(spark, [], LABELS_SCHEMA))
        == ENGLISH_LEXICON
    )
    assert score_toxicity(table(spark, [])).collect() == []
    assert (
        score_toxicity(table(spark, [(1, "idiot")]), Lexicon({}, bias=0)).first().score
        == 0.5
    )
