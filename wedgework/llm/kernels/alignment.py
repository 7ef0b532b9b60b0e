"""Smith-Waterman local alignment of two word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
# Each cell packs the alignment's start offset into these low bits and its score into the high bits.
_START_BITS = 32


class Alignment(NamedTuple):
    """An aligned word span `start:stop` of a passage; `worth` is its score in units of `MATCH`."""

    worth: float
    start: int
    stop: int


def align(pattern: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end, then shortest span.

    Only one row of the score matrix is kept, so memory is linear in the passage length.
    """
    if np.array_equal(pattern, passage):
        return Alignment(len(pattern), 0, len(passage))
    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * gap
    row, best = initial_row, Alignment(0, 0, 0)
    for word in pattern:
        candidates = np.maximum(row + gap, initial_row)
        diagonal = row[:-1] + np.where(passage == word, match, mismatch)
        np.maximum(candidates[1:], diagonal, out=candidates[1:])
        # A cumulative maximum evaluates all horizontal gap lengths in one pass.
        row = np.maximum.accumulate(candidates - gap_penalties) + gap_penalties
        stop = int(np.argmax(row >> _START_BITS))
        score, start = divmod(int(row[stop]), 1 << _START_BITS)
        if score > best.worth * MATCH:
            best = Alignment(score / MATCH, start, stop)
    return best


def score_upper_bound(pattern: np.ndarray, passage: np.ndarray) -> float:
    """Return an upper bound on the `align` score, treating any word in `pattern` as a match."""
    sorted_pattern = np.sort(pattern)
    in_pattern = (
        sorted_pattern.take(sorted_pattern.searchsorted(passage), mode="clip")
        == passage
    )
    cumsum = np.where(in_pattern, MATCH, max(MISMATCH, GAP)).cumsum()
    return (cumsum - np.minimum.accumulate(np.minimum(cumsum, 0))).max(
        initial=0
    ) / MATCH
