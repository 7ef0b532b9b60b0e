"""Encoding of texts as packed token ids using the `tokenizers` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wedgework.llm.chunks import as_strings

# With these settings, a tokenizer lowercases text, drops whitespace and encodes each run of letters
# separately, so a word's token ids do not depend on its context.
_WORDWISE_SETTINGS = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Lowercase Latin letters, which the settings above leave unchanged, plus any trailing punctuation.
_PLAIN_WORD = "^(?P<letters>[a-zß-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"
# A special token matching this pattern never spans words or occurs inside a plain word.
_BRACKETED = re.compile(r"<\S*[a-z]\S*>")
_WORDS_PER_BATCH = 200


class PackedTokenEncoder:
    """Encodes texts as packed bytes of `id_type` token ids, without adding special tokens.

    The library spends most of its time normalizing and splitting repeated words. When the
    tokenizer's settings allow it, each distinct word in a batch is encoded only once.
    """

    def __init__(self, tokenizer_json: str, id_type: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_type
        self._word_ends = _get_word_end_ids(json.loads(tokenizer_json))
        self._of_letters = Tokenizer(self._tokenizer.model)
        self._of_letters.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.CharDelimiterSplit(" "),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )

    def pack(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, treating nulls as empty strings."""
        if self._word_ends is None:
            return self._pack_each(texts)
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        ids = _map_distinct_values(self._pack_words, words.values)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _pack_words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(
            pc.ascii_lower(words), _PLAIN_WORD
        ).flatten()
        return pc.binary_join_element_wise(
            _map_distinct_values(self._pack_letters, letters).fill_null(b""),
            _map_distinct_values(self._pack_each, pc.coalesce(punctuation, words)),
            b"",
        )

    def _pack_letters(self, words: pa.Array) -> pa.Array:
        """Batch-encode letter-only words, splitting the ids after each end-of-word token."""
        batches = [np.empty(0, self._id_type)]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            joined = " ".join(
                words.slice(start, _WORDS_PER_BATCH).to_numpy(zero_copy_only=False)
            )
            batches.append(self._ids(self._of_letters, joined))
        ids = np.concatenate(batches)
        offsets = (
            np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)
            * ids.itemsize
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _pack_each(self, texts: pa.Array) -> pa.Array:
        packed = [
            self._ids(self._tokenizer, text).tobytes() for text in as_strings(texts)
        ]
        return pa.array(packed, pa.binary())

    def _ids(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, self._id_type
        )


def _map_distinct_values(
    func: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    encoded = values.dictionary_encode()
    return func(encoded.dictionary).take(encoded.indices)


def _get_word_end_ids(settings: dict) -> list[int] | None:
    """Return the end-of-word token ids, or None if the tokenizer cannot be applied word by word."""
    model = settings["model"]
    suffix = model.get("end_of_word_suffix")
    is_wordwise = (
        suffix
        and not model.get("dropout")
        and not model.get("ignore_merges")
        and all(settings.get(key) == value for key, value in _WORDWISE_SETTINGS.items())
        and all(
            byte + suffix in model["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and all(
            _BRACKETED.fullmatch(token["content"]) for token in settings["added_tokens"]
        )
    )
    if not is_wordwise:
        return None
    return [
        token_id for token, token_id in model["vocab"].items() if token.endswith(suffix)
    ]
