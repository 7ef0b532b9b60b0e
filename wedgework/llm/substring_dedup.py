"""Remove substrings that appear in an earlier document, using seed-and-extend matching.

1. Winnowing selects a small subset of k-grams as *anchors*, such that two identical windows of the
   minimum length always contain the same anchor at the same offset.
2. *Context* is fetched only for anchors that occur more than once: the words on both sides, up to
   the bounds of the windows that selected the anchor. Text beyond that belongs to the next anchor.
3. Each occurrence is paired with the anchor's first occurrence, and the match is extended in both
   directions. One comparison per occurrence keeps the work linear however often a passage repeats.
4. If the extension ends early, the text may still match another occurrence. Any such occurrence
   diverges at the same word, so these unmatched windows are self-joined in a second pass.
5. Each document's matches are merged into maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.llm.chunks import as_bytes, chunked_struct_udf, map_chunks
from wedgework.llm.frames import (
    ScratchTable,
    doc_key,
    short_lived_shuffles,
    write_scratch_table,
    with_struct_fields,
    join_annotations,
)
from wedgework.llm.kernels.winnowing import winnow
from wedgework.llm.kernels.words import (
    VERBATIM_TABLE,
    WordSpans,
    to_list_array,
    concat_ranges,
)
from wedgework.plans.joins import hashed
from wedgework.plans.scratch import discard, materialize
from wedgework.plans.skew import HotKeys, KeyProfile, profile_keys


def remove_duplicate_substrings(
    docs: DataFrame, *, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Remove from `text` every span of `min_words` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared verbatim using 64-bit hashes. Spans are matched
    against the original input, so the result is independent of processing order. Whitespace after a
    span is removed with it. `repeats` lists the maximal `(start, stop)` word ranges removed, and
    `n_words` and `n_removed` count the original and removed words. `anchor_words` only affects
    performance: longer anchors have fewer chance matches, but more of them are needed. It defaults
    to half of `min_words`.

    All rows are returned, including duplicates, and the new columns overwrite any with the same
    name. Null text stays null and has no words. Rows with the same id are never deduplicated
    against each other, and rows with a null id are excluded from matching. Texts of any length are
    compared in full, and empty input produces empty output.
    """
    anchor_words = anchor_words or max(min_words // 2, 1)
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    texts = docs.filter("doc_id IS NOT NULL").select(
        doc_key(), F.col("doc_id").cast("bigint"), "text"
    )
    with short_lived_shuffles(docs.sparkSession):
        seeds, hot_keys = _find_repeated_anchors(texts, min_words, anchor_words)
        occurrences = _with_context_hashes(texts, seeds, min_words, anchor_words)
        extended = materialize(
            _extend_matches(
                _pair_with_first_occurrence(occurrences, hot_keys),
                min_words,
                anchor_words,
            )
        )
        matches = _collect_matches(extended, min_words)
        discard(seeds.rows, extended)

    docs, annotation_col = join_annotations(docs, matches.hashed())
    results = chunked_struct_udf(
        _cut,
        "text string, n_words bigint, n_removed bigint, repeats array<struct<start int, stop int>>",
        text=F.col("text"),
        matches=F.col(annotation_col).matches,
    )
    return with_struct_fields(docs, results).drop(annotation_col)


def _skew_aware_shuffle_join(
    profile: KeyProfile, df: DataFrame, lookup: DataFrame, on: str
) -> DataFrame:
    """Join `df` to a narrow `lookup` table that grows with the corpus, splitting hot keys."""
    return profile.hot.join(df, hashed(lookup, profile.n_keys), on)


def _find_repeated_anchors(
    texts: DataFrame, window_size: int, anchor_words: int
) -> tuple[ScratchTable, HotKeys]:
    """Return `(doc_key, positions)` for anchors that occur more than once, and their hot keys."""

    def find_anchors(chunk: pa.RecordBatch) -> dict:
        words = WordSpans(as_bytes(chunk["text"]), VERBATIM_TABLE)
        selected = winnow(words, words.hashes(), window_size, anchor_words)
        row_indices, positions = words.locate(selected.at)
        return {
            "doc_key": chunk["doc_key"].take(row_indices),
            "position": positions,
            "anchor": selected.hashes,
        }

    schema = "doc_key bigint, position int, anchor bigint"
    anchors = materialize(map_chunks(texts, find_anchors, schema))
    repeated = profile_keys(
        anchors.groupBy("anchor").count().filter("count > 1"), "anchor", "count"
    )
    seeds = write_scratch_table(
        _skew_aware_shuffle_join(
            repeated, anchors, repeated.table.select("anchor"), "anchor"
        )
        .groupBy("doc_key")
        .agg(F.collect_set("position").alias("positions"))
    )
    discard(anchors, repeated.table)
    return seeds, repeated.hot


def _with_context_hashes(
    texts: DataFrame, seeds: ScratchTable, window_size: int, anchor_words: int
) -> DataFrame:
    """Return one row per seed with word hashes `before` and `after` its anchor, nearest first."""

    def extract_context(chunk: pa.RecordBatch) -> dict:
        words = WordSpans(as_bytes(chunk["text"]), VERBATIM_TABLE)
        hashes = words.hashes()
        anchors = winnow(words, hashes, window_size, anchor_words)
        parent_indices = pc.list_parent_indices(chunk["positions"]).to_numpy()
        seed_offsets = (
            words.bounds[parent_indices] + chunk["positions"].flatten().to_numpy()
        )
        is_seed = np.isin(anchors.at, seed_offsets, kind="table")
        anchor_hashes, offsets, first_window, last_window = (
            values[is_seed] for values in anchors
        )
        row_indices, positions = words.locate(offsets)
        n_before = offsets - first_window
        n_after = last_window + window_size - (offsets + anchor_words)
        return {
            "doc_key": chunk["doc_key"].take(row_indices),
            "doc_id": chunk["doc_id"].take(row_indices),
            "position": positions,
            "anchor": anchor_hashes,
            "before": to_list_array(
                hashes[-concat_ranges(1 - offsets, n_before)], n_before
            ),
            "after": to_list_array(
                hashes[concat_ranges(offsets + anchor_words, n_after)], n_after
            ),
        }

    return map_chunks(
        texts.join(seeds.hashed(), "doc_key"),
        extract_context,
        "doc_key bigint, doc_id bigint, position int, anchor bigint, "
        "before array<bigint>, after array<bigint>",
    )


def _pair_with_first_occurrence(occurrences: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Pair each occurrence with the `first` occurrence of its anchor.

    Hot anchors are salted into shards, each with its own first occurrence. Another shard may have
    an earlier one, so the first document in such a shard is left unpaired, with all its windows
    unmatched.
    """
    n_shards = hot_keys.n_shards("anchor") if hot_keys else F.lit(1)
    window_spec = Window.partitionBy("anchor", "shard").orderBy(
        "doc_id", "doc_key", "position"
    )
    first = F.first(F.struct("doc_id", "before", "after"))
    can_pair = (n_shards == 1) | F.expr("first.doc_id < doc_id")
    return (
        occurrences.withColumn("shard", F.pmod(F.hash("doc_key", "position"), n_shards))
        .withColumn(
            "first", first.over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
        )
        .withColumn("first", F.when(can_pair, F.col("first")))
    )


def _extend_matches(
    paired: DataFrame, window_size: int, anchor_words: int
) -> DataFrame:
    """Return each occurrence's `match` with an earlier document, if any, and `unmatched` windows."""
    context_size = window_size - anchor_words
    # A window is identified by `n`, the number of its words that precede the anchor.
    unmatched_expr = f"""transform(
        filter(
            sequence({context_size} - size(after), size(before)),
            n -> first IS NULL OR n > n_before OR {context_size} - n > n_after
        ),
        n -> struct(
            position - n AS start,
            xxhash64(n, slice(before, 1, n), anchor, slice(after, 1, {context_size} - n)) AS window
        )
    )"""
    match_expr = f"""if(
        first.doc_id < doc_id AND n_before + n_after >= {context_size},
        struct(position - n_before AS start, position + {anchor_words} + n_after AS stop),
        NULL
    )"""
    extended = paired.withColumns(
        {f"n_{side}": _context_match_length(side) for side in ("before", "after")}
    )
    return extended.selectExpr(
        "doc_key", "doc_id", f"{match_expr} match", f"{unmatched_expr} unmatched"
    )


def _context_match_length(side: str) -> Column:
    """Count consecutive words on `side` that match the first occurrence, from the anchor outward."""
    context = F.col(side)
    first_context = F.col("first")[side]
    first_mismatch = F.array_position(
        F.zip_with(context, first_context, lambda a, b: a.eqNullSafe(b)), False
    )
    return F.when(context == first_context, F.size(context)).otherwise(
        first_mismatch.cast("int") - 1
    )


def _collect_matches(extended: DataFrame, window_size: int) -> ScratchTable:
    """Return `(doc_key, doc_id, matches)`, including duplicates among the unmatched windows."""
    windows = extended.select("doc_key", "doc_id", F.inline("unmatched"))
    repeated = profile_keys(
        windows.groupBy("window")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias("count"),
        )
        .filter("first_id < last_id"),
        "window",
        "count",
    )
    duplicate_windows = (
        _skew_aware_shuffle_join(
            repeated, windows, repeated.table.select("window", "first_id"), "window"
        )
        .filter("first_id < doc_id")
        .selectExpr(
            "doc_key",
            "doc_id",
            f"struct(start, start + {window_size} AS stop) AS match",
        )
    )
    matches = write_scratch_table(
        duplicate_windows.unionByName(
            extended.filter("match IS NOT NULL").drop("unmatched")
        )
        .groupBy("doc_key", "doc_id")
        .agg(F.collect_set("match").alias("matches"))
    )
    discard(repeated.table)
    return matches


def _cut(chunk: pa.RecordBatch) -> list[tuple]:
    """Remove matched spans and return `(text, n_words, n_removed, repeats)` for each row."""
    texts = as_bytes(chunk["text"])
    words = WordSpans(texts, VERBATIM_TABLE)
    results = []
    for row, (text, matches) in enumerate(zip(texts, chunk["matches"])):
        starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
        if not matches.is_valid:
            results.append(
                (text if chunk["text"][row].is_valid else None, len(starts), 0, [])
            )
            continue
        start_counts, stop_counts = (
            np.bincount(matches.values.field(field_name), minlength=len(starts) + 1)
            for field_name in ("start", "stop")
        )
        is_removed = np.cumsum(start_counts - stop_counts) > 0
        span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False))
        byte_offsets = [
            0,
            *np.append(starts - words.origins[row], len(text))[span_bounds],
            len(text),
        ]
        deduped_text = b"".join(
            text[start:stop]
            for start, stop in zip(byte_offsets[0::2], byte_offsets[1::2])
        )
        repeats = list(zip(span_bounds[0::2].tolist(), span_bounds[1::2].tolist()))
        results.append((deduped_text, len(starts), int(is_removed.sum()), repeats))
    return results
