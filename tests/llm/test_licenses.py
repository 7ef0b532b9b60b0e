"""Test license scanning against brute-force search and on synthetic edits of real notices."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import collect_row_counts, table, with_conflicting_columns
from wedgework.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from wedgework.llm.licenses import scan_licenses


def test_finds_all_phrase_occurrences(strained):
    rng = random.Random(0)
    vocabulary = "MIT mit apache General public license LICENSE licensé the".split()
    templates = [*BASE_PHRASES, LicenseTemplate("stutter", "other", "the the the")]
    docs = [rng.choices(vocabulary, k=n) for n in range(0, 600, 7)]
    texts = ["".join(word + rng.choice(" \n_-.") for word in words) for words in docs]

    def expected_spans(words):
        for name, label, text, _ in templates:
            phrase = text.lower().split()
            for start in range(len(words)):
                if [
                    word.lower() for word in words[start : start + len(phrase)]
                ] == phrase:
                    yield start, start + len(phrase), name, label, 1.0

    assert collect_row_counts(
        scan_licenses(table(strained, enumerate(texts)), templates)
    ) == Counter(
        (doc_id, len(words), tuple(sorted(expected_spans(words))))
        for doc_id, words in enumerate(docs)
    )


def test_matches_edited_notices_but_not_fragments(spark):
    words = NOTICES[0].text.split()
    n = len(words)
    texts = [
        ["Note:", *words[:8], "kind", "and", *words[8:18], *words[19:]],
        words + words,
        words[: n // 2],
        words[18:] + words[9:18] + words[:9],
    ]
    rows = scan_licenses(
        table(spark, enumerate(map(" ".join, texts))), NOTICES
    ).collect()
    assert {
        r.doc_id: [(s.start, s.stop, s.label, s.score) for s in r.licenses]
        for r in rows
    } == {
        0: [(1, n + 2, "mit", (n - 2.5) / n)],
        1: [(0, n, "mit", 1.0), (n, 2 * n, "mit", 1.0)],
        2: [],
        3: [],
    }


def test_nearby_notices_are_each_reported_once(spark):
    apache = re.findall(r"\w+", NOTICES[1].text)
    n, gaps = len(apache), range(20)
    # Synthetic variant of the notice with one word replaced.
    edited = [*apache[:15], "other", *apache[16:]]
    score = (n - 1.5) / n
    cases = [
        (apache + ["x"] * gap + apache, [(0, 1.0), (n + gap, 1.0)]) for gap in gaps
    ]
    cases += [
        (edited + ["x"] * gap + edited, [(0, score), (n + gap, score)]) for gap in gaps
    ]
    cases += [
        (apache[:prefix_len] + apache, [(prefix_len, 1.0)]) for prefix_len in range(22)
    ]
    cases += [
        (
            (edited + apache) * 200,
            [(i * n, 1.0 if i % 2 else score) for i in range(400)],
        )
    ]
    docs = table(spark, enumerate(" ".join(words) for words, _ in cases))
    rows = scan_licenses(docs, NOTICES).collect()
    assert sum(len(row.licenses) for row in rows) == sum(
        len(spans) for _, spans in cases
    )
    assert {
        r.doc_id: [(s.start, s.stop, s.score) for s in r.licenses] for r in rows
    } == {
        doc_id: [(start, start + n, score) for start, score in spans]
        for doc_id, (_, spans) in enumerate(cases)
    }


def test_exact_matches_of_fuzzy_template_may_overlap(spark):
    templates = [LicenseTemplate("refrain", "other", "a b c a b c", 0.7)]
    [row] = scan_licenses(table(spark, [(0, "a b c " * 4)]), templates).collect()
    assert [(span.start, span.stop) for span in row.licenses] == [
        (0, 6),
        (3, 9),
        (6, 12),
    ]


def test_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "MIT License"),
        *[(3, "mit license")] * 2,
        (3, "license"),
    ]
    docs.append((4, "word " * 300_000 + "MIT License"))

    def expected_mit_spans(start):
        return ((start, start + 2, "mit-name", "mit", 1.0),)

    assert collect_row_counts(
        scan_licenses(with_conflicting_columns(table(spark, docs), "licenses", "gram"))
    ) == {
        (1, 0, ()): 1,
        (2, 0, ()): 1,
        (None, 2, expected_mit_spans(0)): 1,
        (3, 2, expected_mit_spans(0)): 2,
        (3, 1, ()): 1,
        (4, 300_002, expected_mit_spans(300_000)): 1,
    }


def test_no_documents_or_no_templates(spark):
    assert scan_licenses(table(spark, [])).collect() == []
    assert scan_licenses(table(spark, [(1, "MIT License")]), []).collect() == [
        (1, 2, [])
    ]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(table(spark, []), [LicenseTemplate("short", "mit", "MIT")])
