"""Exact k-nearest-neighbor search between two blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rounding error bound for distances computed from dot products, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-11
_VALUES_PER_STEP = 1 << 20
_PAIR_DTYPE = np.dtype(
    [("query_id", np.int64), ("score", np.float64), ("vec_id", np.int64)]
)


class VectorBlock(NamedTuple):
    """A matrix of row vectors and their ids."""

    ids: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray) -> VectorBlock:
        return VectorBlock(self.ids[rows], self.vectors[rows])


def to_vector_block(batch: pa.Table | pa.RecordBatch, dimension: int) -> VectorBlock:
    """Convert `vec_id` and `embedding` columns to a float64 block, zero-padded to `dimension`."""
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    vectors = np.zeros((len(lengths), dimension))
    vectors[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        batch["embedding"]
    )
    return VectorBlock(batch["vec_id"].to_numpy(), vectors)


def nearest_pairs(queries: VectorBlock, corpus: VectorBlock, k: int) -> np.ndarray:
    """Return pairs that include each query's `k` nearest ids, scored by Euclidean distance.

    Self-matches are excluded. A matrix product prunes most pairs, and exact distances for the
    remaining candidates are computed from their vector differences.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        norms = (queries.vectors**2).sum(axis=1)[:, None] + (corpus.vectors**2).sum(
            axis=1
        )
        sq_dists = norms - 2 * queries.vectors @ corpus.vectors.T
        error = _ROUNDING_TOLERANCE * norms
        not_self = queries.ids[:, None] != corpus.ids
        n_duplicate_ids = len(corpus.ids) - len(np.unique(corpus.ids))
        kth = min(k + n_duplicate_ids, len(corpus.ids)) - 1
        bound = np.partition(np.where(not_self, sq_dists + error, np.inf), kth)[
            :, kth, None
        ]
        rows, columns = np.nonzero(not_self & ~(sq_dists - error > bound))

        pairs = np.empty(len(rows), _PAIR_DTYPE)
        pairs["query_id"], pairs["vec_id"] = queries.ids[rows], corpus.ids[columns]
        step = max(_VALUES_PER_STEP // queries.vectors.shape[1], 1)
        for batch in (
            slice(start, start + step) for start in range(0, len(rows), step)
        ):
            differences = queries.vectors[rows[batch]] - corpus.vectors[columns[batch]]
            pairs["score"][batch] = np.sqrt((differences**2).sum(axis=1))
    return pairs if len(pairs) <= k * len(queries.ids) else top_k_pairs([pairs], k)


def top_k_pairs(pair_batches: Iterable[np.ndarray], k: int) -> np.ndarray:
    """Deduplicate pairs and keep the `k` nearest per query, breaking ties by lower id."""
    pairs = np.concatenate([np.empty(0, _PAIR_DTYPE), *pair_batches])
    pairs = pairs[np.lexsort((pairs["score"], pairs["vec_id"], pairs["query_id"]))]
    ids = pairs[["query_id", "vec_id"]]
    pairs = np.concatenate([pairs[:1], pairs[1:][ids[1:] != ids[:-1]]])
    pairs = pairs[np.lexsort((pairs["score"], pairs["query_id"]))]
    return pairs[
        np.arange(len(pairs)) - np.searchsorted(pairs["query_id"], pairs["query_id"])
        < k
    ]


def pairs_to_table(pairs: np.ndarray) -> pa.Table:
    """Convert pairs to an Arrow table with columns `(query_id, score, vec_id)`."""
    return pa.table(
        {name: np.ascontiguousarray(pairs[name]) for name in _PAIR_DTYPE.names}
    )
