"""Vectorized word splitting and hashing for a chunk of texts, with no per-word Python objects."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_SPACE = 0x20
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Byte translation tables that map word separators to spaces.
VERBATIM_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class WordSpans:
    """Byte spans of the words in a chunk of texts, indexed consecutively across all texts.

    Word `i` occupies bytes `starts[i]:stops[i]` of the concatenated texts. Text `t` starts at byte
    `origins[t]` and contains words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        # Pad the buffer so that 8-byte reads of the last word stay in bounds.
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.stops = edges[0::2], edges[1::2]
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each word, computed over all its bytes."""
        lengths = self.stops - self.starts
        hashes = self._hash_eight_bytes(self.starts, lengths)
        if (long_idx := np.flatnonzero(lengths > 8)).size:
            n_tail = (lengths[long_idx] - 1) >> 3
            idx = np.repeat(long_idx, n_tail)
            pos = 8 * concat_ranges(np.ones_like(n_tail), n_tail)
            tail_hashes = self._hash_eight_bytes(
                self.starts[idx] + pos, lengths[idx] - pos
            )
            hashes[long_idx] += np.add.reduceat(tail_hashes, np.cumsum(n_tail) - n_tail)
        return hashes.view(np.int64)

    def hash_lists(self) -> pa.ListArray:
        """Return one list of word hashes per text."""
        return to_list_array(self.hashes(), np.diff(self.bounds))

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - length + 1, 0)
        )

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map ascending `word_indices` to their text indices and positions within those texts."""
        counts_per_text = np.diff(np.searchsorted(word_indices, self.bounds))
        text_indices = np.repeat(np.arange(len(counts_per_text)), counts_per_text)
        return text_indices, (word_indices - self.bounds[text_indices]).astype(np.int32)

    def _hash_eight_bytes(
        self, offsets: np.ndarray, n_remaining: np.ndarray
    ) -> np.ndarray:
        values = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))[
            offsets
        ]
        values <<= (64 - 8 * np.minimum(n_remaining, 8)).view(np.uint64)
        values += n_remaining.view(np.uint64) * _GOLDEN
        for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
            values ^= values >> np.uint64(shift)
            values *= multiplier
        return values ^ (values >> np.uint64(31))


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of each n-gram of `length` words, including those spanning texts."""
    n_grams = max(len(word_hashes) - length + 1, 0)
    unsigned = word_hashes.view(np.uint64)
    hashes = unsigned[:n_grams].copy()
    for offset in range(1, length):
        hashes *= _GOLDEN
        hashes += unsigned[offset : offset + n_grams]
    return hashes.view(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given `lengths`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
