"""Hamming distance search using the generalized pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into `m` partitions and assign each a threshold of at least -1, with the thresholds
summing to `d - m + 1`. Two fingerprints within Hamming distance `d` are then within the threshold
in at least one partition. Thresholds are allocated per fingerprint, so each fingerprint can skip
the partitions where it would generate many candidates.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

N_BITS = 64
# Bits per piece (sub-partition). Candidate counts are estimated from exact per-piece histograms.
PIECE_BITS = 12


def to_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    as_bytes = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def group_correlated_bits(
    cooccurrence: np.ndarray, n: int, n_partitions: int
) -> list[list[int]]:
    """Build partitions of near-equal size, greedily adding the most correlated bit to each.

    `cooccurrence[i, j]` is how many of the `n` fingerprints have both bits `i` and `j` set.
    Grouping correlated bits confines skew to a few partitions, where fingerprints with hot keys
    can use a low threshold.
    """
    bit_freq = np.diag(cooccurrence) / n
    std = np.sqrt(np.maximum(bit_freq * (1 - bit_freq), 1e-12))
    correlation = np.abs(cooccurrence / n - np.outer(bit_freq, bit_freq)) / np.outer(
        std, std
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(N_BITS)), []
    for n_remaining in range(n_partitions, 0, -1):
        partition: list[int] = []
        for _ in range(len(unassigned) // n_remaining):
            scores = correlation[np.ix_(unassigned, partition or unassigned)].sum(
                axis=1
            )
            partition.append(unassigned.pop(int(scores.argmax())))
        partitions.append(partition)
    return partitions


class BitPartitioning:
    """Bit partitions used to find fingerprint pairs within Hamming distance `max_distance`."""

    def __init__(self, partitions: Sequence[Sequence[int]], max_distance: int) -> None:
        self.partitions = partitions
        self.max_distance = max_distance
        self.pieces = [
            (part_idx, piece)
            for part_idx, bits in enumerate(partitions)
            for piece in np.array_split(bits, -(-len(bits) // PIECE_BITS))
        ]

    def histograms(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a histogram of each piece's values across `fingerprints`."""
        piece_values = self._piece_values(fingerprints)
        return np.stack(
            [np.bincount(values, minlength=1 << PIECE_BITS) for values in piece_values]
        )

    def distance_shares(self, histograms: np.ndarray) -> np.ndarray:
        """Return `[piece, value, d]`: the fraction of fingerprints at distance `d` from `value`."""
        fractions = np.zeros((*histograms.shape, self.max_distance + 1))
        fractions[..., 0] = histograms / np.maximum(
            histograms.sum(axis=1, keepdims=True), 1
        )
        for bit in range(PIECE_BITS):
            fractions[..., 1:] += fractions[
                :, np.arange(1 << PIECE_BITS) ^ (1 << bit), :-1
            ]
        return fractions.astype(np.float32)

    def candidate_shares(
        self, fingerprints: np.ndarray, fractions: np.ndarray
    ) -> np.ndarray:
        """Estimate `[partition, fingerprint, t]`: the fraction of fingerprints within distance `t`.

        Assumes that pieces are independent.
        """
        pmf = np.zeros((len(self.partitions), len(fingerprints), self.max_distance + 1))
        pmf[..., 0] = 1
        by_piece = zip(self.pieces, fractions, self._piece_values(fingerprints))
        for (part_idx, _), table, values in by_piece:
            prev_pmf = pmf[part_idx].copy()
            piece_pmf = table[values]
            for d in range(self.max_distance + 1):
                pmf[part_idx, :, d] = (prev_pmf[:, : d + 1] * piece_pmf[:, d::-1]).sum(
                    axis=1
                )
        return pmf.cumsum(axis=2)

    def n_probes(self) -> np.ndarray:
        """Return `[partition, t]`: the number of probe keys within distance `t` of a key."""
        widths = np.array([[len(bits)] for bits in self.partitions])
        distances = np.arange(1, self.max_distance + 1)
        key_counts = np.cumprod(
            np.maximum(widths - distances + 1, 0) / distances, axis=1
        )
        return np.hstack([np.ones(widths.shape), key_counts]).cumsum(axis=1)

    def keys(
        self, fingerprints: np.ndarray, part_idx: int, threshold: int = 0
    ) -> np.ndarray:
        """Return a row per fingerprint of the partition's keys within `threshold` of its key."""
        bits = [1 << bit for bit in self.partitions[part_idx]]
        flip_masks = [
            sum(c)
            for n in range(threshold + 1)
            for c in itertools.combinations(bits, n)
        ]
        base_keys = fingerprints.view(np.uint64) & np.uint64(sum(bits))
        return (base_keys[:, None] ^ np.array(flip_masks, np.uint64)).view(np.int64)

    def _piece_values(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        bits = to_bits(fingerprints)
        return (
            bits[:, piece] @ (1 << np.arange(len(piece))) for _, piece in self.pieces
        )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return `[partition, fingerprint]`: the minimum-cost thresholds that guarantee full recall.

    `costs[partition, fingerprint, t]` is the cost of threshold `t`, up to the maximum distance.
    Dynamic programming splits a budget of `max_distance + 1` units across the partitions; a
    partition allocated `u` units gets threshold `u - 1`.
    """
    costs = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    n_partitions, n, n_budgets = costs.shape
    min_cost = costs[0]
    allocation = np.zeros(costs.shape, np.int64)
    allocation[0] = np.arange(n_budgets)
    for i in range(1, n_partitions):
        prev_cost = min_cost
        min_cost = np.empty_like(min_cost)
        for units in range(n_budgets):
            totals = costs[i, :, : units + 1] + prev_cost[:, units::-1]
            min_cost[:, units], allocation[i, :, units] = totals.min(
                axis=1
            ), totals.argmin(axis=1)

    thresholds = np.empty((n_partitions, n), np.int64)
    remaining = np.full(n, n_budgets - 1)
    for i in reversed(range(n_partitions)):
        thresholds[i] = allocation[i, np.arange(n), remaining] - 1
        remaining -= thresholds[i] + 1
    return thresholds
