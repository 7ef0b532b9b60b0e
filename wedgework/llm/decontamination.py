"""Detect benchmark contamination in training documents, including edited or reworded copies.

A single scan finds the word n-grams, or *seeds*, that the corpus shares with the benchmark. Joining
seeds to their items gives candidate passages, which are aligned with those items by Smith-Waterman.

Frequent seeds are not filtered out, because a widely leaked excerpt is as common as a stock phrase.
Alignment is skipped only if an upper bound on the score rules out a match.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.llm.bloom import build_bloom_filter, may_contain
from wedgework.llm.chunks import as_bytes, map_chunks
from wedgework.llm.frames import (
    ScratchTable,
    doc_key,
    write_scratch_table,
    join_annotations,
)
from wedgework.llm.kernels.alignment import align, score_upper_bound
from wedgework.llm.kernels.words import (
    LOWER_ALPHANUMERIC_TABLE,
    WordSpans,
    to_list_array,
    ngram_hashes,
)
from wedgework.plans.joins import sized
from wedgework.plans.scratch import discard
from wedgework.plans.skew import find_hot_keys

_UNICODE_PUNCTUATION = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u303f]")


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a passage matches a benchmark item.

    An alignment's raw score (`worth`) is its number of matching words minus 0.5 per substitution,
    insertion or deletion. Its normalized score is the raw score divided by the item's length. It
    is a match if the raw score reaches `sure_words`, or if the normalized score reaches
    `min_score` and the raw score reaches either `min_words` or the item's length.

    A match is detected as long as it retains `seed_words` consecutive words of the item.
    """

    seed_words: int = 3
    min_score: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def needed_worth(self, item_length: int) -> float:
        """Return the minimum raw score required to match an item of `item_length` words."""
        return min(
            max(item_length * self.min_score, self.min_words),
            item_length,
            self.sure_words,
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add `contaminated` and `matches` columns to `docs`, given `(item_id, text)` benchmark rows.

    `matches` lists `(score, item_id, start, stop)` for the best alignment with each matched item,
    ordered by descending score, then item id. `start:stop` are word offsets. Matching ignores case
    and punctuation.

    All rows are preserved, including duplicates, and existing columns with these names are
    overwritten. On either side, texts that are null or shorter than a seed never match. Ids may be
    null or duplicated, and an empty benchmark flags no documents. Texts are never truncated, and
    empty `docs` gives an empty result.
    """
    docs, annotation_col = join_annotations(
        docs, _find_matches(docs, benchmark, rule).sized()
    )
    matches = F.coalesce(F.col(annotation_col).matches, F.array())
    return docs.withColumns(
        {"contaminated": F.size(matches) > 0, "matches": matches}
    ).drop(annotation_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows of `docs` that `flag_contamination` would flag, leaving the rest unchanged."""
    docs, annotation_col = join_annotations(
        docs, _find_matches(docs, benchmark, rule).sized().drop("matches")
    )
    return docs.filter(F.col(annotation_col).isNull()).drop(annotation_col)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> ScratchTable:
    items = write_scratch_table(_prepare_benchmark_items(benchmark, rule.seed_words))
    passages = write_scratch_table(
        _find_candidate_passages(docs, items, rule.seed_words)
    )
    matches = write_scratch_table(
        _select_best_matches(_align_passages(docs, passages, rule))
    )
    discard(items.rows, passages.rows)
    return matches


def _tokenize(texts: pa.Array) -> WordSpans:
    def normalize(text: bytes) -> bytes:
        normalized = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        return _UNICODE_PUNCTUATION.sub(" ", normalized).encode()

    return WordSpans(
        [t if t.isascii() else normalize(t) for t in as_bytes(texts)],
        LOWER_ALPHANUMERIC_TABLE,
    )


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate items and hash their words and seeds into `(item_key, item_id, words, seeds)`."""

    def hash_items(chunk: pa.RecordBatch) -> dict:
        words = _tokenize(chunk["text"])
        seeds = ngram_hashes(words.hashes(), seed_words)[words.run_starts(seed_words)]
        return {
            "item_key": chunk["item_key"],
            "item_id": chunk["item_id"],
            "words": words.hash_lists(),
            "seeds": to_list_array(
                seeds, np.maximum(np.diff(words.bounds) - seed_words + 1, 0)
            ),
        }

    return map_chunks(
        benchmark.selectExpr(
            "xxhash64(item_id, text) item_key", "bigint(item_id)", "text"
        ).distinct(),
        hash_items,
        "item_key bigint, item_id bigint, words array<bigint>, seeds array<bigint>",
    )


def _find_seed_positions(
    docs: DataFrame, seeds: ScratchTable, seed_words: int
) -> DataFrame:
    """Return `(doc_key, position, seed)` for every seed hit, plus Bloom filter false positives."""
    bloom_filter = build_bloom_filter(seeds.rows, "seed", seeds.n_rows)

    def find_seeds(chunk: pa.RecordBatch) -> dict:
        words = _tokenize(chunk["text"])
        ngrams = ngram_hashes(words.hashes(), seed_words)
        starts = words.run_starts(seed_words)
        starts = starts[may_contain(bloom_filter.value, ngrams[starts])]
        row_indices, positions = words.locate(starts)
        doc_keys = chunk["doc_key"].take(row_indices)
        return {"doc_key": doc_keys, "position": positions, "seed": ngrams[starts]}

    schema = "doc_key bigint, position int, seed bigint"
    return map_chunks(docs.select(doc_key(), "text"), find_seeds, schema)


def _find_candidate_passages(
    docs: DataFrame, items: ScratchTable, seed_words: int
) -> DataFrame:
    """Return `(doc_key, passages)`, listing `(item_id, words, start, stop)` around seed hits."""
    seeds = write_scratch_table(
        items.rows.selectExpr(
            "item_key",
            "size(words) AS item_words",
            "posexplode(seeds) AS (offset, seed)",
        )
    )
    seed_hits = write_scratch_table(_find_seed_positions(docs, seeds, seed_words))
    hot_seeds = find_hot_keys(seed_hits.rows, seed_hits.n_rows, "seed")

    # A seed's diagonal is the item's start position in the document, assuming no earlier edits.
    diagonal = F.col("position") - F.col("offset")
    item_length = F.col("item_words")
    bands = write_scratch_table(
        hot_seeds.join(seed_hits.rows, seeds.rows, "seed", n_few=seeds.n_rows)
        .groupBy(
            "doc_key",
            "item_key",
            "item_words",
            F.floor(diagonal / item_length).alias("band"),
        )
        .agg(
            F.greatest(F.min(diagonal) - item_length, F.lit(0)).alias("start"),
            (F.max(diagonal) + 2 * item_length).alias("stop"),
        )
    )
    discard(seeds.rows, seed_hits.rows)
    hot_items = find_hot_keys(bands.rows, bands.n_rows, "item_key")
    item_words = (items.hashed() if hot_items else items.sized()).drop("seeds")
    return (
        hot_items.join(bands.rows, item_words, "item_key")
        .groupBy("doc_key")
        .agg(
            F.collect_list(F.struct("item_id", "words", "start", "stop")).alias(
                "passages"
            )
        )
    )


def _align_passages(
    docs: DataFrame, passages: ScratchTable, rule: MatchRule
) -> DataFrame:
    """Return `(doc_key, doc_id, item_id, item_words, worth, start, stop)` per matching passage."""

    def align_passages(chunk: pa.RecordBatch) -> dict:
        matches = []
        for words, candidates in zip(
            _tokenize(chunk["text"]).hash_lists(), chunk["passages"]
        ):
            words = words.values.to_numpy()
            matches.append(
                [
                    match
                    for passage in candidates
                    if (match := _match_passage(words, passage, rule))
                ]
            )
        return {
            "doc_key": chunk["doc_key"],
            "doc_id": chunk["doc_id"],
            "found": matches,
        }

    texts = docs.select(doc_key(), F.col("doc_id").cast("bigint"), "text")
    # The keys alone may be small enough to broadcast, which filters the texts before the shuffle.
    texts = texts.join(
        sized(passages.rows.select("doc_key"), passages.n_rows), "doc_key", "semi"
    )
    return map_chunks(
        texts.join(passages.hashed(), "doc_key"),
        align_passages,
        "doc_key bigint, doc_id bigint, "
        "found array<struct<item_id bigint, item_words int, worth double, start int, stop int>>",
    ).select("doc_key", "doc_id", F.inline("found"))


def _match_passage(
    words: np.ndarray, passage: pa.StructScalar, rule: MatchRule
) -> tuple | None:
    item = passage["words"].values.to_numpy()
    offset = passage["start"].as_py()
    words = words[offset : passage["stop"].as_py()]
    threshold = rule.needed_worth(len(item))
    if score_upper_bound(item, words) < threshold:
        return None
    raw_score, start, stop = align(item, words)
    match = (
        passage["item_id"].as_py(),
        len(item),
        raw_score,
        offset + start,
        offset + stop,
    )
    return match if raw_score >= threshold else None


def _select_best_matches(alignments: DataFrame) -> DataFrame:
    """Return `(doc_key, doc_id, matches)`, keeping the best match per document and item."""
    sort_key = F.expr("struct(-worth / item_words AS rank, item_id, start, stop)")
    matches_sql = """transform(
        sort_array(collect_list(best)), m -> struct(-m.rank AS score, m.item_id, m.start, m.stop)
    )"""
    return (
        alignments.groupBy("doc_key", "doc_id", "item_id")
        .agg(F.min(sort_key).alias("best"))
        .groupBy("doc_key", "doc_id")
        .agg(F.expr(matches_sql).alias("matches"))
    )
