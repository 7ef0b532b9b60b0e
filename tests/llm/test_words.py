"""Check the shared word-level helpers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import deterministic_settings
from wedgework.llm.bloom import build_bloom_filter, may_contain
from wedgework.llm.chunks import CHUNK_BYTES, iter_chunks
from wedgework.llm.kernels.alignment import GAP, MATCH, MISMATCH, align
from wedgework.llm.kernels.winnowing import winnow
from wedgework.llm.kernels.words import (
    LOWER_ALPHANUMERIC_TABLE,
    VERBATIM_TABLE,
    WordSpans,
)

texts = st.lists(st.text("aaaaaaB1é\0.\t \n", max_size=60).map(str.encode), max_size=5)
sequences = st.lists(st.integers(0, 3), min_size=1, max_size=14).map(np.array)


@deterministic_settings
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    splitters = {
        VERBATIM_TABLE: bytes.split,
        LOWER_ALPHANUMERIC_TABLE: lambda text: re.findall(
            rb"[a-z0-9\x80-\xff]+", text.lower()
        ),
    }
    for translation_table, split in splitters.items():
        hashes = WordSpans(texts, translation_table).hash_lists().to_pylist()
        pairs = {
            p
            for text, h in zip(texts, hashes)
            for p in zip(split(text), h, strict=True)
        }
        assert (
            len(pairs) == len({word for word, _ in pairs}) == len({h for _, h in pairs})
        )


def best_local_alignment_score(pattern, passage):
    scores = np.zeros((len(pattern) + 1, len(passage) + 1))
    for i, j in np.ndindex(len(pattern), len(passage)):
        diagonal_score = scores[i, j] + (
            MATCH if pattern[i] == passage[j] else MISMATCH
        )
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@deterministic_settings
@given(sequences, sequences)
def test_alignment_matches_full_score_matrix(pattern, passage):
    score, start, stop = align(pattern, passage)
    assert score * MATCH == best_local_alignment_score(pattern, passage)
    assert score * MATCH == best_local_alignment_score(pattern, passage[start:stop])


@deterministic_settings
@given(st.lists(st.text("ab", max_size=30), max_size=4), st.integers(1, 6))
def test_identical_windows_select_the_same_anchor(docs, anchor_words):
    words = WordSpans([" ".join(text).encode() for text in docs], VERBATIM_TABLE)
    joined = "".join(docs)
    selections = [
        (start, joined[start : start + 6], anchor, position - start)
        for anchor, position, first, last in zip(
            *winnow(words, words.hashes(), 6, anchor_words)
        )
        for start in range(first, last + 1)
    ]
    assert [selection[0] for selection in selections] == words.run_starts(6).tolist()
    assert len({selection[1:] for selection in selections}) == len(
        {selection[1] for selection in selections}
    )


def test_chunks_preserve_rows_and_respect_byte_limit():
    values = ["x" * size for size in [10, CHUNK_BYTES // 3, 2 * CHUNK_BYTES, 0] * 5]
    chunks = list(iter_chunks([pa.record_batch({"text": values})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == values
    assert all(chunk.nbytes <= CHUNK_BYTES or chunk.num_rows == 1 for chunk in chunks)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    bloom_filter = build_bloom_filter(
        spark.createDataFrame(pa.table({"key": hashes[:1000]})), "key", 1000
    )
    hits = may_contain(bloom_filter.value, hashes)
    assert hits[:1000].all() and hits[1000:].mean() < 0.01
