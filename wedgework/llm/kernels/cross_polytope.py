"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., NIPS 2015)."""

from __future__ import annotations

import numpy as np

# Rounds of random sign flips and Hadamard transforms used to approximate a random rotation.
_N_ROTATIONS = 3
# Minimum padded dimension; smaller ones allow too few distinct pseudo-random rotations.
_MIN_WIDTH = 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-2 length."""
    width = len(columns)
    result = np.ascontiguousarray(columns * width**-0.5)
    for level in range(width.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result


class CrossPolytopeTables:
    """`n_tables` LSH tables of `2 ** n_bits` buckets each, with bucket ids unique across tables.

    Each hash rotates a unit vector and returns the nearest signed axis. A table's key concatenates
    enough hashes to fill `n_bits`; the last uses only as many axes as the remaining bits encode.
    """

    def __init__(self, dimension: int, n_tables: int, n_bits: int, seed: int) -> None:
        self.dimension = dimension
        self.n_tables = n_tables
        self._width = max(1 << (dimension - 1).bit_length(), _MIN_WIDTH)
        n_full, n_remaining_bits = divmod(n_bits, self._width.bit_length())
        self._n_axes = [self._width] * n_full + [1 << n_remaining_bits >> 1] * (
            n_remaining_bits > 0
        )
        shape = (n_tables, len(self._n_axes), _N_ROTATIONS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return bucket ids indexed by `[vector, table, probe]`.

        Probe 0 is the vector's own bucket; the rest follow in descending order of similarity.
        """
        # Scale by the largest component first to avoid overflow or underflow in the norm.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self._width, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = scaled.T / np.linalg.norm(scaled, axis=1)
        return np.stack(
            [self._best_keys(unit_vectors, n, n_probes) for n in range(self.n_tables)],
            axis=1,
        )

    def _best_keys(
        self, unit_vectors: np.ndarray, table_index: int, n_probes: int
    ) -> np.ndarray:
        n = unit_vectors.shape[1]
        keys = np.full((n, 1), table_index)
        scores = np.zeros((n, 1), np.float32)
        for n_axes, rotation_signs in zip(self._n_axes, self._signs[table_index]):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[:n_axes].T
            vertices, vertex_scores = _top_n(
                np.hstack([projections, -projections]), n_probes
            )
            candidate_keys = (
                2 * n_axes * keys[:, :, None] + vertices[:, None, :]
            ).reshape(n, -1)
            candidate_scores = (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                n, -1
            )
            top_indices, scores = _top_n(candidate_scores, n_probes)
            keys = np.take_along_axis(candidate_keys, top_indices, axis=1)
        return keys


def _top_n(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the top `n` scores in each row, in descending order."""
    indices = (
        scores.argmax(axis=1)[:, None]
        if n == 1
        else np.argsort(-scores, kind="stable")[:, :n]
    )
    return indices, np.take_along_axis(scores, indices, axis=1)
