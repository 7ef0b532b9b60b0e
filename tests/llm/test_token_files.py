"""Check Huffman codes against exhaustive search and token files against the tokenizer library."""

import itertools
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    random_words,
    deterministic_settings,
    table,
    with_conflicting_columns,
)
from wedgework.llm.kernels.huffman import HuffmanCode, code_lengths
from wedgework.llm.kernels.tokenizing import PackedTokenEncoder
from wedgework.llm.token_files import (
    CHECKPOINT_INTERVAL,
    read_token_files,
    write_token_files,
)

TEXT_FRAGMENTS = [
    *"aAsßÉéíàΣİ1'.,!<| \n\x1c\x85\xa0字😀",
    "\N{COMBINING ACUTE ACCENT}",
    "the",
    "'ll",
]
SPECIAL_TOKENS = ["<|endoftext|>", "<|ENDOFTEXT|>"]

edge_case_texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + SPECIAL_TOKENS + [" "] * 9), min_size=20
).map("".join)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library_and_packer():
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), PackedTokenEncoder(
        tokenizer_json, np.dtype("<u2")
    )


@deterministic_settings
@given(st.lists(edge_case_texts | st.text()))
def test_packed_encoder_matches_reference_tokenizer(library_and_packer, texts):
    tokenizer, encoder = library_and_packer
    packed = encoder.pack(pa.array(["before", *texts]).slice(1)).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@deterministic_settings
@given(
    st.lists(st.integers(0, 12).map(lambda n: 2**n), min_size=2, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = code_lengths(np.array(counts), max_bits)
    assert (
        lengths.max() <= max_bits
        and (0.5**lengths).sum() <= 1
        and lengths @ counts == min_cost
    )


def test_canonical_codes_are_ordered_by_length_then_symbol():
    [stream], [checkpoints] = HuffmanCode(np.array([2, 1, 3, 3]), 2).encode(
        np.arange(4), np.array([4])
    )
    assert stream == bytes([0b10_0_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 29), min_size=1), min_size=1),
    st.sampled_from([5, 9, 24]),
)
def test_huffman_encode_decode_round_trip(sequences, max_bits):
    code = HuffmanCode(code_lengths(2 ** np.arange(30), max_bits), interval=4)
    symbols = np.concatenate(sequences)
    sizes = np.array([len(sequence) for sequence in sequences])
    streams, checkpoints = code.encode(symbols, sizes)
    stream_starts = itertools.accumulate(map(len, streams), initial=0)
    offsets = np.concatenate(
        [
            8 * start + bit_offsets
            for start, bit_offsets in zip(stream_starts, checkpoints)
        ]
    )
    assert code.decode(b"".join(streams), offsets, sizes).tolist() == symbols.tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_exactly(strained, tmp_path, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    docs = [
        (rng.randrange(-(2**63), 2**63), " ".join(random_words(rng, n)))
        for n in range(200)
    ]
    docs += [(1, None), (2, ""), (None, "No id."), (3, "a"), (3, "a"), (3, "Ünï 字")]
    docs += [(4, " ".join(random_words(rng, 100_000)))]
    docs_df = with_conflicting_columns(table(strained, docs), "ids", "serial")
    write_token_files(
        docs_df, str(tmp_path), tokenizer_path(name), end_id=1, block_ids=2000
    )

    stored = read_token_files(strained, str(tmp_path)).orderBy("start").collect()
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in stored
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in docs
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(n for n, _ in docs if n is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]


def test_decoding_can_start_at_a_block_checkpoint(spark, tmp_path):
    text = " ".join(random_words(random.Random(0), 200))
    ids = (
        Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    )
    docs = table(spark, [(1, "first"), (2, text)])
    write_token_files(docs, str(tmp_path), tokenizer_path(), end_id=70_000, block_ids=1)

    lengths = pq.read_table(tmp_path / "code")
    code = HuffmanCode(
        np.bincount(lengths["token_id"], lengths["n_bits"]).astype(int), 10
    )
    [block] = [
        row
        for row in pq.read_table(tmp_path / "blocks").to_pylist()
        if 2 in row["doc_ids"]
    ]
    decoded = code.decode(
        block["payload"], np.array(block["checkpoints"][3:4]), np.array([10])
    )
    assert decoded.tolist() == ids[3 * CHECKPOINT_INTERVAL :][:10]
    assert len(block["payload"]) < len(ids)


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path, docs):
    write_token_files(table(spark, docs), str(tmp_path), tokenizer_path(), end_id=1)
    stored = read_token_files(spark, str(tmp_path)).collect()
    assert stored == [(1, 0, 1, b"\1\0\0\0")] * len(docs)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(table(spark, docs), str(tmp_path), tokenizer_path(), end_id=1)
