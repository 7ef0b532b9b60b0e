"""Detect license names and notices in documents using n-gram matching and diagonal voting.

Every word n-gram in the corpus is joined to the template n-grams. Each hit votes for a *diagonal*,
the word position at which the template would start. Insertions and deletions in a notice shift its
later votes, so neighboring diagonals are grouped into a *band* and their votes summed. In bands
with enough votes, each diagonal is verified against the template. Hits carry the surrounding words
needed for verification, so the full texts are read once and never shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wedgework.llm.chunks import as_bytes, chunked_struct_udf, map_chunks
from wedgework.llm.frames import doc_key, write_scratch_table, join_annotations
from wedgework.llm.kernels.alignment import GAP, MATCH, Alignment, align
from wedgework.llm.kernels.words import LOWER_ALPHANUMERIC_TABLE, WordSpans
from wedgework.llm.license_templates import TEMPLATES, LicenseTemplate
from wedgework.plans.scratch import materialize

# N-gram sizes for two-word templates and for longer ones, whose bigrams would match most prose.
SHORT_GRAM, LONG_GRAM = 2, 3
# Limit the size of the broadcast n-gram table and of the passage carried by each hit. Represent
# longer licenses with one or more excerpts.
MAX_TEMPLATES, MAX_TEMPLATE_WORDS = 2_000, 200
# Minimum fraction of a template's n-grams that a band must match. Filters out common phrases.
MIN_VOTE_SHARE = 0.2

_CANDIDATE_COLUMNS = ("doc_key", "doc_id", "template", "slack", "min_votes")


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return `(doc_id, n_words, licenses)` for every row of `docs`.

    `licenses` is a sorted array of `(start, stop, template, label, score)`, one per word span that
    matches a template. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased, indexed from 0. `score` is 1 for an exact match and decreases with each edit.
    Adjacent and overlapping spans are all reported, except that a fuzzy match never overlaps
    another span of the same template, so each notice is reported once, with its best alignment.

    Null text is treated as empty, with no words or spans. Duplicate rows are preserved, ids may be
    null or duplicated, and other columns are ignored. Texts are never truncated, and empty input
    produces empty output.
    """
    word_hashes = WordSpans(
        [t.text.encode() for t in templates], LOWER_ALPHANUMERIC_TABLE
    ).hash_lists()
    patterns = [words.values.to_numpy() for words in word_hashes]
    if not all(
        SHORT_GRAM <= len(pattern) <= MAX_TEMPLATE_WORDS for pattern in patterns
    ):
        raise ValueError(
            f"a template has at least {SHORT_GRAM} words, up to {MAX_TEMPLATE_WORDS}"
        )
    if len(templates) > MAX_TEMPLATES:
        raise ValueError(f"scan for at most {MAX_TEMPLATES} templates at a time")

    hits = materialize(
        _find_ngram_hits(
            docs, _build_template_ngrams(docs.sparkSession, templates, patterns)
        )
    )
    candidates = _merge_overlapping_passages(
        _filter_bands_by_votes(
            _count_diagonal_votes(hits.filter("template IS NOT NULL"))
        )
    )
    spans = write_scratch_table(
        candidates.select(
            "doc_key",
            "doc_id",
            _verify_candidates(templates, patterns).alias("verified"),
        )
        .withColumn("span", F.explode("verified.spans"))
        .groupBy("doc_key", "doc_id")
        .agg(F.sort_array(F.collect_set("span")).alias("licenses"))
    )
    scanned, annotation_col = join_annotations(
        hits.filter("template IS NULL"), spans.sized(), F.col("doc_key")
    )
    licenses = F.coalesce(F.col(annotation_col).licenses, F.array())
    return scanned.select("doc_id", "n_words", licenses.alias("licenses"))


def _ngram_hash(length: int, start_col: str) -> Column:
    """Hash `length` elements of `words` starting at `start_col`. Truncated n-grams never match."""
    words = (F.get("words", F.col(start_col) + i) for i in range(length))
    return F.xxhash64(F.lit(length), *words)


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    patterns: Sequence[np.ndarray],
) -> DataFrame:
    """Return `(gram, template, offset, length, slack, min_votes)` for every template n-gram.

    `slack` is the maximum number of edits a span can have and still reach the template's
    `min_score`. Each edit breaks at most n n-grams, so stricter templates get a higher `min_votes`.
    """
    rows = []
    for template_id, (template, pattern) in enumerate(zip(templates, patterns)):
        gram_size = min(LONG_GRAM, len(pattern))
        slack = int((1 - template.min_score) * len(pattern) * MATCH / -GAP)
        n_grams = len(pattern) - gram_size + 1
        min_votes = max(
            n_grams - gram_size * slack, math.ceil(MIN_VOTE_SHARE * n_grams)
        )
        rows.append((template_id, pattern, n_grams, slack, min_votes))
    names = ("template", "words", "n_grams", "slack", "min_votes")
    fields = [
        (name, pa.list_(pa.int64()) if name == "words" else pa.int32())
        for name in names
    ]
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))
    gram = F.when(F.size("words") < LONG_GRAM, _ngram_hash(SHORT_GRAM, "offset"))
    return (
        spark.createDataFrame(table)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n_grams") - 1)))
        .withColumn("gram", gram.otherwise(_ngram_hash(LONG_GRAM, "offset")))
        .withColumn("length", F.size("words"))
        .drop("words", "n_grams")
    )


def _find_ngram_hits(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return a row per hit with its surrounding `passage`, and a null-template row per document."""

    def hash_words(chunk: pa.RecordBatch) -> dict:
        words = WordSpans(
            as_bytes(chunk["text"]), LOWER_ALPHANUMERIC_TABLE
        ).hash_lists()
        return {"doc_key": chunk["doc_key"], "doc_id": chunk["doc_id"], "words": words}

    texts = docs.select(doc_key(), F.col("doc_id").cast("bigint"), "text")
    ngrams = F.array(
        _ngram_hash(SHORT_GRAM, "position"), _ngram_hash(LONG_GRAM, "position")
    )
    return (
        map_chunks(
            texts, hash_words, "doc_key bigint, doc_id bigint, words array<bigint>"
        )
        # Position -1 is a sentinel for the document-level row.
        .withColumn(
            "position", F.explode_outer(F.sequence(F.lit(-1), F.size("words") - 1))
        )
        .select("*", F.posexplode_outer(ngrams).alias("kind", "gram"))
        .join(F.broadcast(template_ngrams), "gram", "left")
        .filter("template IS NOT NULL OR position < 0 AND kind = 0")
        .withColumn("diagonal", F.expr("position - offset"))
        .withColumn("first", F.expr("greatest(diagonal - slack, 0)"))
        .selectExpr(
            *_CANDIDATE_COLUMNS,
            "bigint(size(words)) AS n_words",
            "offset",
            "diagonal",
            "struct(first, slice(words, first + 1, diagonal + length + slack - first) AS words) "
            "AS passage",
        )
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Return the `votes` and `passage` of each diagonal, counting duplicate hits once."""
    return hits.groupBy(*_CANDIDATE_COLUMNS, "diagonal").agg(
        F.size(F.collect_set("offset")).alias("votes"),
        F.first("passage").alias("passage"),
    )


def _filter_bands_by_votes(diagonals: DataFrame) -> DataFrame:
    """Keep the diagonals whose band has at least `min_votes` votes in total."""
    window = Window.partitionBy(*_CANDIDATE_COLUMNS).orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("slack")
    return (
        diagonals.withColumn("band", F.count_if(is_new_band).over(window))
        .withColumn(
            "votes",
            F.sum("votes").over(Window.partitionBy(*_CANDIDATE_COLUMNS, "band")),
        )
        .filter("votes >= min_votes")
    )


def _merge_overlapping_passages(diagonals: DataFrame) -> DataFrame:
    """Merge overlapping passages into a `stretch` struct of `(first, words, diagonals)`."""
    window = Window.partitionBy(*_CANDIDATE_COLUMNS).orderBy("diagonal")
    start = F.col("passage.first")
    length = F.size("passage.words")
    overlap = F.greatest(F.lag(start + length).over(window) - start, F.lit(0))
    new_words = F.slice("passage.words", F.col("n_shared") + 1, length).alias("words")
    return (
        diagonals.withColumn("n_shared", overlap)
        .withColumn("first", F.max(F.when(F.col("n_shared") == 0, start)).over(window))
        .groupBy(*_CANDIDATE_COLUMNS, "first")
        .agg(
            F.sort_array(F.collect_list(F.struct("diagonal", new_words))).alias("parts")
        )
        .selectExpr(
            *_CANDIDATE_COLUMNS,
            "struct(first, flatten(parts.words) AS words, parts.diagonal AS diagonals) AS stretch",
        )
    )


def _verify_candidates(
    templates: Sequence[LicenseTemplate], patterns: Sequence[np.ndarray]
) -> Column:
    """Return a struct with the `spans` in `stretch` that reach the template's `min_score`."""

    def verify_chunk(chunk: pa.RecordBatch) -> list[tuple]:
        results = []
        template_ids = chunk["template"].to_pylist()
        slacks = chunk["slack"].to_pylist()
        for template_id, slack, passage in zip(template_ids, slacks, chunk["stretch"]):
            (name, label, _, min_score), pattern = (
                templates[template_id],
                patterns[template_id],
            )
            offset, words = passage["first"].as_py(), passage["words"].values.to_numpy()
            diagonals = [diagonal - offset for diagonal in passage["diagonals"].as_py()]
            spans = [
                (offset + start, offset + stop, name, label, score / len(pattern))
                for score, start, stop in _find_alignments(
                    pattern, words, diagonals, slack, min_score
                )
            ]
            results.append((spans,))
        return results

    span_schema = (
        "start bigint, stop bigint, template string, label string, score double"
    )
    inputs = {name: F.col(name) for name in ("template", "slack", "stretch")}
    return chunked_struct_udf(
        verify_chunk, f"spans array<struct<{span_schema}>>", **inputs
    )


def _find_alignments(
    pattern: np.ndarray,
    words: np.ndarray,
    diagonals: Sequence[int],
    slack: int,
    min_score: float,
) -> list[Alignment]:
    """Find exact matches at `diagonals`, then fuzzy matches in the remaining words, best first."""
    length = len(pattern)
    is_unmatched = np.ones(len(words), bool)
    alignments, candidates = [], []

    def add_alignment(score: float, start: int, stop: int) -> None:
        alignments.append(Alignment(score, start, stop))
        is_unmatched[start:stop] = False

    def push_candidates(low: int, high: int) -> None:
        edges = low + np.flatnonzero(
            np.diff(is_unmatched[low:high], prepend=False, append=False)
        )
        for begin, end in edges.reshape(-1, 2).tolist():
            if (end - begin) / length >= min_score:
                score, start, stop = align(pattern, words[begin:end])
                if score and score / length >= min_score:
                    heapq.heappush(
                        candidates, (-score, stop - start, begin + start, begin, end)
                    )

    for diagonal in diagonals:
        if diagonal >= 0 and np.array_equal(
            words[diagonal : diagonal + length], pattern
        ):
            add_alignment(length, diagonal, diagonal + length)
    for diagonal in diagonals:
        push_candidates(max(diagonal - slack, 0), diagonal + length + slack)
    while candidates:
        neg_score, n_words, start, low, high = heapq.heappop(candidates)
        if is_unmatched[start : start + n_words].all():
            add_alignment(-neg_score, start, start + n_words)
        # Words not covered by this span or a higher-scoring one may contain another match.
        push_candidates(low, high)
    return alignments
