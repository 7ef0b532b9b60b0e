"""Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003): the minimum-hash k-gram per window."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wedgework.llm.kernels.words import WordSpans, ngram_hashes


class Anchors(NamedTuple):
    """Anchor `i` starts at word `at[i]` and was selected by windows `first[i]` to `last[i]`."""

    hashes: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray


def winnow(
    words: WordSpans, word_hashes: np.ndarray, window: int, anchor_words: int
) -> Anchors:
    """Select the leftmost minimum-hash k-gram in each sliding window of `window` words in a text.

    Selection depends only on a window's contents, so identical windows select the same k-gram.
    Adjacent windows usually share an anchor.
    """
    starts = words.run_starts(window)
    n_candidates = window - anchor_words + 1
    n_windows = max(len(word_hashes) - window + 1, 0)
    kgram_hashes = ngram_hashes(word_hashes, anchor_words)
    # Pack the offset into the low bits so that the minimum also encodes its position.
    offset_mask = (1 << n_candidates.bit_length()) - 1
    sort_keys = kgram_hashes & ~offset_mask
    min_keys = sort_keys[:n_windows].copy()
    for offset in range(1, n_candidates):
        np.minimum(
            min_keys, sort_keys[offset : offset + n_windows] | offset, out=min_keys
        )
    selected = starts + (min_keys[starts] & offset_mask)
    is_first = np.diff(selected, prepend=-1) != 0
    is_last = np.diff(selected, append=-1) != 0
    positions = selected[is_first]
    return Anchors(
        kgram_hashes[positions], positions, starts[is_first], starts[is_last]
    )
