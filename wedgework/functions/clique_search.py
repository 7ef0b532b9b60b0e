"""Step-limited maximal clique search (Tomita, Tanaka and Takahashi, 2006).

A search *branch* is a clique plus its common neighbors, split into *candidates* that can still be
added and *excluded* nodes that were already explored (the `tried` column). Spark finds the edges
among those neighbors and passes them in as forward adjacency lists (`Fan` rows): a node `v` and its
later neighbors `ws`. Node sets are represented as bitmasks.
"""

from __future__ import annotations

import itertools
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Branch = tuple[list[int], list[int], list[int]]
Fan = tuple[list[int], int, bool, list[int]]

BRANCH_SCHEMA = "clique array<bigint>, candidates array<bigint>, tried array<bigint>"
_BRANCH_ARROW_TYPE = pa.struct(
    [(name, pa.list_(pa.int64())) for name in ("clique", "candidates", "tried")]
)
_BATCH_ROWS = 10_000


def search_branches(
    batches: Iterable[pa.RecordBatch], min_size: int, max_steps: int
) -> Iterator[pa.RecordBatch]:
    """Apply `expand_branch` to `(clique, v, is_tried, ws)` rows, which must be sorted by clique."""
    adjacency_rows = (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )
    branches = itertools.groupby(adjacency_rows, key=lambda row: row[0])
    output_rows = (
        row
        for clique, group in branches
        for row in expand_branch(clique, group, min_size, max_steps)
    )
    while chunk := list(itertools.islice(output_rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _BRANCH_ARROW_TYPE))


def expand_branch(
    clique: list[int], adjacency_rows: Iterable[Fan], min_size: int, max_steps: int
) -> Iterator[Branch]:
    """Yield maximal cliques (no candidates) found within `max_steps`, then unfinished branches."""
    nodes, masks, excluded = _build_neighbor_masks(adjacency_rows)
    pending = [(clique, (1 << len(nodes)) - 1 & ~excluded, excluded)]
    for _ in range(max_steps):
        if not pending:
            return
        clique, candidates, excluded = pending.pop()
        if len(clique) + candidates.bit_count() < min_size:
            continue
        if not candidates | excluded:
            yield clique, [], []
            continue
        pivot = max(
            _iter_set_bits(candidates | excluded),
            key=lambda n: (masks[n] & candidates).bit_count(),
        )
        for node in _iter_set_bits(candidates & ~masks[pivot]):
            pending.append(
                (
                    [*clique, nodes[node]],
                    candidates & masks[node],
                    excluded & masks[node],
                )
            )
            candidates ^= 1 << node
            excluded |= 1 << node
    for clique, candidates, excluded in pending:
        if (candidates or not excluded) and len(
            clique
        ) + candidates.bit_count() >= min_size:
            yield clique, [nodes[n] for n in _iter_set_bits(candidates)], [
                nodes[n] for n in _iter_set_bits(excluded)
            ]


def _build_neighbor_masks(
    adjacency_rows: Iterable[Fan],
) -> tuple[list[int], dict[int, int], int]:
    """Return the node ids, a neighbor bitmask per node, and the bitmask of excluded nodes."""
    node_index: dict[int, int] = defaultdict(lambda: len(node_index))
    masks, excluded = defaultdict(int), 0
    for _, node, is_excluded, neighbors in adjacency_rows:
        v = node_index[node]
        excluded |= is_excluded << v
        for w in map(node_index.__getitem__, neighbors):
            masks[v] |= 1 << w
            masks[w] |= 1 << v
    return list(node_index), masks, excluded


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        lowest_bit = mask & -mask
        yield lowest_bit.bit_length() - 1
        mask ^= lowest_bit
