"""Normalization of obfuscated spellings and lexicon matching with an Aho-Corasick automaton."""

from __future__ import annotations

import bisect
import itertools
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick

# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_WILDCARD = "*"

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁһӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχıɡ",
    "ABEKMHOPCTYXSIJabekmhopctyxsijdhlABEZHIKMNOPTYXaeikvoptuxig",
)
# Leetspeak substitutions. "1", "!" and "|" can mean i or l, so they map to a separate placeholder.
_LEET_SUBSTITUTIONS = str.maketrans("0345789@$!|", "oeastbgas11")
_AMBIGUOUS_CHAR = "1"
_MAX_AMBIGUOUS_CHARS = 6

_NON_LATIN1 = re.compile(r"[^\x00-\xac\xae-\xff]")
_INVISIBLE = re.compile(r"[\xad\u0300-\u036f\u200b-\u200f\u2060\ufeff]")
_HAS_LEET_CHAR = re.compile(r"[0-9@$!|]")
_WORD_WITH_SYMBOLS = re.compile(
    r"(?<!\$)\$?[^\W_]+(?:(?:[@!|]|\${1,2})[^\W_]+)*(?:\${1,2}(?!\$))?"
)
_WORD = re.compile(r"[^\W_]+")


def folded_words(text: str) -> list[str]:
    """Split `text` into case-folded words, normalizing homoglyphs and leetspeak.

    Leetspeak is only substituted in words that contain a letter, so numbers are left unchanged.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        if _NON_LATIN1.search(text):
            text = _INVISIBLE.sub("", text).translate(_HOMOGLYPHS)
    text = text.casefold()
    if not _HAS_LEET_CHAR.search(text):
        return _WORD.findall(text)
    words = _WORD_WITH_SYMBOLS.findall(text)
    return [
        w.translate(_LEET_SUBSTITUTIONS) if not w.isalpha() and w.islower() else w
        for w in words
    ]


class LexiconMatcher:
    """Counts `terms` as whole words or phrases, ignoring matches inside any of the `exceptions`."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]) -> None:
        self._terms, self._exceptions = terms, exceptions

    def count(self, words: Sequence[str]) -> Counter[int]:
        """Count term occurrences in the normalized `words` of a text, keyed by term index."""
        if not len(self._automaton):
            return Counter()
        hits, exception_hits = [], []
        for end, entries in self._automaton.iter(f" {' '.join(words)} "):
            for term_idx, length in entries:
                (exception_hits if term_idx is None else hits).append(
                    (end - length, end, term_idx)
                )
        exception_hits.sort()
        starts = [start for start, _, _ in exception_hits]
        max_ends = [
            -1,
            *itertools.accumulate((end for _, end, _ in exception_hits), max),
        ]
        return Counter(
            i for start, end, i in hits if max_ends[bisect.bisect(starts, start)] < end
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        phrases = [
            *enumerate(self._terms),
            *((None, phrase) for phrase in self._exceptions),
        ]
        for term_idx, phrase in phrases:
            for pattern in _expand_patterns(phrase):
                automaton.add_word(
                    pattern, [*automaton.get(pattern, []), (term_idx, len(pattern))]
                )
        automaton.make_automaton()
        return automaton


def _expand_patterns(phrase: str) -> Iterator[str]:
    """Return space-delimited patterns for the normalized phrase, with "1" variants for i and l."""
    if not (words := folded_words(phrase)):
        return iter(())
    choices = list(f" {' '.join(words)}{'' if phrase.endswith(STEM_WILDCARD) else ' '}")
    ambiguous_positions = [pos for pos, char in enumerate(choices) if char in "il"]
    for pos in ambiguous_positions[:_MAX_AMBIGUOUS_CHARS]:
        choices[pos] += _AMBIGUOUS_CHAR
    return map("".join, itertools.product(*choices))
