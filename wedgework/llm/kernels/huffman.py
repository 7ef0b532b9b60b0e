"""Length-limited canonical Huffman coding with vectorized bitstream encoding and decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from wedgework.llm.kernels.words import concat_ranges

# Bounds the size of the decoding table, which has 2 ** (longest code length) entries.
MAX_CODE_BITS = 24
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most `max_bits`, with 0 for unused symbols.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_BITS or len(symbols) > 1 << max_bits:
        raise ValueError(f"{len(symbols)} ids cannot be coded within {max_bits} bits")
    lengths = np.zeros(len(counts), np.int64)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths

    leaves = counts[symbols].astype(np.int64)
    items, levels = leaves[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        levels.append(order < len(leaves))
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from `lengths`, with codes ordered by length, then by symbol.

    Streams are written most significant bit first. A stream's *checkpoints* are the bit offsets of
    every `interval`-th symbol; decoding can start at any checkpoint.
    """

    def __init__(self, lengths: np.ndarray, interval: int) -> None:
        self._lengths, self._interval = lengths, interval
        self._width = int(lengths.max(initial=1))

    def encode(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[list[bytes], list[np.ndarray]]:
        """Encode each segment of `symbols` as a stream and checkpoints. `sizes` must be nonzero."""
        n_bits = self._lengths.take(symbols)
        offsets = np.cumsum(n_bits) - n_bits
        starts = np.cumsum(sizes) - sizes
        byte_bounds = np.append(
            0, np.cumsum((np.add.reduceat(n_bits, starts) + 7) >> 3)
        )
        offsets += np.repeat(8 * byte_bounds[:-1] - offsets[starts], sizes)

        # Align each code in a 64-bit window covering its starting 32-bit word and the next one.
        aligned = self._left_aligned_codes.take(symbols) >> (offsets & 31).view(
            np.uint64
        )
        word_idx = offsets >> 5
        group_starts = np.append(0, np.flatnonzero(word_idx[1:] != word_idx[:-1]) + 1)
        windows = np.bitwise_or.reduceat(aligned, group_starts)
        packed = np.zeros(word_idx[-1] + 2, np.uint32)
        packed[word_idx[group_starts]] = windows >> np.uint64(32)
        packed[word_idx[group_starts] + 1] |= windows.astype(np.uint32)
        data = packed.astype(">u4").tobytes()

        streams = [
            data[start:stop] for start, stop in zip(byte_bounds, byte_bounds[1:])
        ]
        return streams, [
            offsets[start : start + size : self._interval] - offsets[start]
            for start, size in zip(starts, sizes)
        ]

    def decode(
        self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode streams of `sizes` symbols, vectorized with one lane per checkpoint."""
        n_lanes = -(-sizes // self._interval)
        lane_starts = self._interval * concat_ranges(np.zeros_like(n_lanes), n_lanes)
        lane_sizes = np.minimum(np.repeat(sizes, n_lanes) - lane_starts, self._interval)
        n_steps = int(lane_sizes.max())
        # Finished lanes keep reading, so pad the buffer to keep them in bounds.
        padded = data + bytes(n_steps * MAX_CODE_BITS // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        entries = np.empty((n_steps, len(checkpoints)), np.uint32)
        offsets = checkpoints.astype(np.int64)
        for step_entries in entries:
            lookahead = windows.take(offsets >> 3) << (offsets & 7).astype(np.uint32)
            step_entries[:] = self._table.take(lookahead >> (32 - self._width))
            offsets += step_entries & ((1 << _LENGTH_BITS) - 1)
        return entries.T[np.arange(n_steps) < lane_sizes[:, None]] >> _LENGTH_BITS

    @cached_property
    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The used symbols in canonical order and the number of decoding table entries for each."""
        symbols = np.flatnonzero(self._lengths)
        symbols = symbols[np.argsort(self._lengths[symbols], kind="stable")]
        return symbols, 1 << (self._width - self._lengths[symbols])

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        symbols, n_patterns = self._in_code_order
        codes = np.zeros(len(self._lengths), np.uint64)
        codes[symbols] = np.cumsum(n_patterns) - n_patterns
        return codes << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table from each full-width bit pattern to its first symbol and code length."""
        symbols, n_patterns = self._in_code_order
        entries = (symbols << _LENGTH_BITS | self._lengths[symbols]).astype(np.uint32)
        return np.resize(np.repeat(entries, n_patterns), 1 << self._width)
