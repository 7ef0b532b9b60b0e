"""Score toxicity with a weighted lexicon, and fit the lexicon to labeled documents.

Text is normalized so that obfuscations such as `1d10t` or Cyrillic homoglyphs match plain words. A
single Aho-Corasick pass then finds all terms and exception phrases, regardless of lexicon size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.chunks import as_strings, chunked_struct_udf, iter_chunks, map_chunks
from wedgework.llm.frames import with_struct_fields
from wedgework.llm.kernels.lexicon import STEM_WILDCARD, LexiconMatcher, folded_words
from wedgework.llm.kernels.term_weights import TermOccurrences, fit_weights
from wedgework.plans.joins import sized
from wedgework.plans.scratch import discard, materialize_with_totals

_STEM_LENGTHS = range(4, 8)
# A candidate term must occur in at least this many toxic examples, and in more toxic than clean.
_MIN_TOXIC_EXAMPLES = 2
_MAX_COUNTED_TERMS = 500_000


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (`idiot*`), plus exception phrases where they are benign.

    The log-odds that a text is toxic are `bias` plus the total weight of its matches, with that
    total divided by `(1 + n_words / 100) ** length_power`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0
    length_power: float = 0.25

    def dilution(self, n_words: int) -> float:
        """Return the length normalization divisor for weights in a text of `n_words` words."""
        return (1 + n_words / 100) ** self.length_power


# Common English insults weighted by how strongly they indicate abuse, with benign uses exempted.
ENGLISH_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            ["asshole*", "bitch*", "fuck*", "kill yourself", "piece of shit"], 12.0
        ),
        **dict.fromkeys(["bastard*", "dumbass*", "idiot*", "imbecile*", "moron*"], 8.0),
        **dict.fromkeys(["scum", "scumbag*"], 8.0),
        **dict.fromkeys(["loser", "losers", "pathetic", "stupid", "worthless"], 6.0),
        **dict.fromkeys(
            ["clown", "clowns", "disgusting", "dumb", "jerk", "trash"], 4.0
        ),
        **dict.fromkeys(["creep", "fool", "freak", "garbage", "shut up", "ugly"], 2.0),
    },
    exceptions=(
        "circus clown*",
        "clown fish",
        "feature creep",
        "freak accident*",
        "garbage collect*",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "take out the trash",
        "trash bag*",
        "trash can",
    ),
)


def toxicity_struct(text: Column, lexicon: Lexicon = ENGLISH_LEXICON) -> Column:
    """Return a struct of the toxicity `score` (0 to 1), `n_words` and the sorted matched `terms`."""
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    matcher = LexiconMatcher(terms, lexicon.exceptions)

    def score_texts(chunk: pa.RecordBatch) -> list[tuple]:
        results = []
        for words in map(folded_words, as_strings(chunk["text"])):
            counts = matcher.count(words)
            total_weight = sum(
                weights[term_id] * count for term_id, count in counts.items()
            )
            logit = lexicon.bias + total_weight / lexicon.dilution(len(words))
            matched_terms = sorted(terms[term_id] for term_id in counts)
            results.append(((1 + math.tanh(logit / 2)) / 2, len(words), matched_terms))
        return results

    return chunked_struct_udf(
        score_texts, "score double, n_words bigint, terms array<string>", text=text
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Add the `toxicity_struct` fields to `docs`. They depend only on `text` and need no shuffle.

    All rows are returned, and the three columns overwrite any with the same name. Null text is
    treated as empty and, like any text with no matches, gets the low baseline score set by the
    lexicon's bias. Texts are never truncated, duplicate rows get identical scores, and empty input
    produces empty output.
    """
    return with_struct_fields(docs, toxicity_struct(F.col("text"), lexicon))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_LEXICON,
    *,
    max_examples: int = 40_000,
    max_new_terms: int = 2_000,
) -> Lexicon:
    """Fit `base_lexicon` to `(doc_id, toxic)` labels, reweighting terms and adding words and stems.

    Training uses at most `max_examples` distinct labeled texts, sampled by hash, and considers
    their `max_new_terms` most predictive terms. Null ids and labels are ignored, null text is
    treated as empty, and a text is toxic if any of its labels is 1. With no examples, the result
    equals `base_lexicon`.
    """
    examples, totals = materialize_with_totals(
        _sample_labeled_examples(docs, labels, max_examples),
        n="count(*)",
        n_toxic="count_if(toxic)",
    )
    base_rate = (totals["n_toxic"] + 1) / (totals["n"] + 2)
    new_terms = _select_predictive_terms(examples, base_rate, max_new_terms)
    priors = {
        **base_lexicon.weights,
        **{term: base_lexicon.weights.get(term, 0.0) for term in new_terms},
    }
    occurrences, is_toxic = _find_term_occurrences(
        examples, replace(base_lexicon, weights=priors)
    )
    discard(examples)
    weights, bias = fit_weights(
        occurrences, is_toxic, np.array(list(priors.values())), base_lexicon.bias
    )
    nonzero_weights = {
        term: weight for term, weight in zip(priors, weights.tolist()) if weight
    }
    return replace(base_lexicon, weights=nonzero_weights, bias=bias)


def _sample_labeled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `(digest, text, toxic)` for the labeled texts with the smallest hashes."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    sampled = (
        texts.join(doc_labels.dropna(), "doc_id")
        .groupBy("digest")
        .agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
        .orderBy("digest")
        .limit(max_examples)
    )
    return (
        texts.join(sized(sampled, max_examples), ["digest", "doc_id"])
        .drop("doc_id")
        .distinct()
    )


def _select_predictive_terms(
    examples: DataFrame, base_rate: float, n_terms: int
) -> list[str]:
    """Return the words and stems most associated with toxic examples, most significant first."""
    # Log-likelihood ratio of the term's toxicity rate against the overall base rate.
    llr_expr = f"""
        n_toxic * ln(n_toxic / n / {base_rate})
        + (n - n_toxic) * ln(greatest(n - n_toxic, 1) / n / {1 - base_rate})"""
    top_terms = (
        examples.mapInArrow(_count_terms, "term string, n bigint, n_toxic bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter(f"n_toxic >= {_MIN_TOXIC_EXAMPLES} AND 2 * n_toxic > n")
        .orderBy(F.expr(llr_expr).desc(), F.length("term").desc(), "term")
        .limit(n_terms)
    )
    precision: dict[str, float] = {}
    for term, n, n_toxic in top_terms.collect():
        # A term is redundant if a higher-ranked stem covers it with at least the same precision.
        if all(
            precision.get(term[:size] + STEM_WILDCARD, 0) < n_toxic / n
            for size in _STEM_LENGTHS
        ):
            precision[term] = n_toxic / n
    return list(precision)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each word and stem, overall and in toxic examples."""
    total_counts, toxic_counts = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        columns = [
            list(total_counts),
            list(total_counts.values()),
            [toxic_counts.get(t, 0) for t in total_counts],
        ]
        total_counts.clear()
        toxic_counts.clear()
        fields = {"term": pa.string(), "n": pa.int64(), "n_toxic": pa.int64()}
        return pa.record_batch(columns, schema=pa.schema(fields))

    for chunk in iter_chunks(batches):
        for text, is_toxic in zip(
            as_strings(chunk["text"]), chunk["toxic"].to_pylist()
        ):
            words = set(folded_words(text))
            terms = words | {
                w[:n] + STEM_WILDCARD
                for n in _STEM_LENGTHS
                for w in words
                if len(w) >= n
            }
            total_counts.update(terms)
            if is_toxic:
                toxic_counts.update(terms)
        if len(total_counts) > _MAX_COUNTED_TERMS:
            yield flush()
    yield flush()


def _find_term_occurrences(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[list[TermOccurrences], np.ndarray]:
    """Return each `lexicon` term's occurrences in the examples, and the examples' toxic labels."""
    matcher = LexiconMatcher(list(lexicon.weights), lexicon.exceptions)

    def match_examples(chunk: pa.RecordBatch) -> dict:
        hits = [
            [
                (term_id, n / lexicon.dilution(len(words)))
                for term_id, n in matcher.count(words).items()
            ]
            for words in map(folded_words, as_strings(chunk["text"]))
        ]
        return {"digest": chunk["digest"], "toxic": chunk["toxic"], "hits": hits}

    schema = "digest bigint, toxic boolean, hits array<struct<term int, value double>>"
    matched = map_chunks(examples, match_examples, schema).toArrow().sort_by("digest")
    hits = matched["hits"].combine_chunks()
    row_indices = pc.list_parent_indices(hits).to_numpy()
    term_ids, values = (
        hits.flatten().field(name).to_numpy() for name in ("term", "value")
    )
    indices_by_term = (
        np.flatnonzero(term_ids == term_id) for term_id in range(len(lexicon.weights))
    )
    return [
        TermOccurrences(row_indices[idx], values[idx]) for idx in indices_by_term
    ], matched["toxic"].to_numpy()
