"""Array kernels that run iterative graph algorithms to convergence within one block of rows.

In Spark, every iteration would need a shuffle. Instead, Spark partitions the work into blocks of
bounded size, and each of these functions processes one block locally.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(links: pa.Table) -> pa.Table:
    """Return `(node, component)` for `(a, b)` edges, labeling each component with a member's id."""
    nodes, endpoints = _factorize(np.concatenate([links["a"], links["b"]]))
    return pa.table(
        {
            "node": nodes,
            "component": nodes[_find_component_roots(endpoints.reshape(2, -1))],
        }
    )


def label_patches(links: pa.Table, capacity: int) -> pa.Table:
    """Group the nodes of `(a, b, a_size, b_size)` edges into connected clusters within `capacity`.

    Each round marks a random half of the clusters as merge targets. Every other cluster picks an
    adjacent target, which absorbs as many as fit. Returns `(node, patch)`, where `patch` is the
    cluster label.
    """
    nodes, endpoints = _factorize(np.concatenate([links["a"], links["b"]]))
    sizes = np.zeros(len(nodes), np.int64)
    sizes[endpoints] = np.concatenate([links["a_size"], links["b_size"]])
    pairs = endpoints.reshape(2, -1)
    labels = np.arange(len(nodes))
    rng = np.random.default_rng(0)
    while (
        pairs := pairs[
            :, (pairs[0] != pairs[1]) & (sizes[pairs].sum(axis=0) <= capacity)
        ]
    ).size:
        is_target = rng.random(len(nodes)) < 0.5
        candidates = np.hstack([pairs, pairs[::-1]])
        candidates = candidates[:, ~is_target[candidates[0]] & is_target[candidates[1]]]
        candidates = candidates[:, rng.permutation(candidates.shape[1])]
        candidates = candidates[:, np.unique(candidates[0], return_index=True)[1]]
        sources, targets = candidates[:, np.argsort(candidates[1])]
        cumulative_sizes = np.cumsum(sizes[sources])
        cumulative_sizes -= (cumulative_sizes - sizes[sources])[
            np.searchsorted(targets, targets)
        ]
        fits = sizes[targets] + cumulative_sizes <= capacity
        np.add.at(sizes, targets[fits], sizes[sources[fits]])
        label_map = np.arange(len(nodes))
        label_map[sources[fits]] = targets[fits]
        pairs = label_map[pairs]
        labels = label_map[labels]
    return pa.table({"node": nodes, "patch": nodes[labels]})


def circle_sizes(corners: pa.Table) -> pa.Table:
    """Return `(node, size)` for each component of a node's ego network, given as `(node, a, b)`."""
    nodes, ego_indices = _factorize(corners["node"].to_numpy())
    neighbors, endpoints = _factorize(np.concatenate([corners["a"], corners["b"]]))
    ego_neighbor_keys, links = _factorize(
        np.tile(ego_indices, 2) * len(neighbors) + endpoints
    )
    roots, sizes = np.unique(
        _find_component_roots(links.reshape(2, -1)), return_counts=True
    )
    return pa.table(
        {"node": nodes[ego_neighbor_keys[roots] // len(neighbors)], "size": sizes}
    )


def triangle_pieces(triangles: pa.RecordBatch) -> pa.RecordBatch:
    """Return `(src, dsts, piece)` for the edges of `(id, u, v, w)` triangles.

    Vertices must be in rank order. Triangles connected through shared edges form a component, whose
    label `piece` is the `id` of one of them. Each output row is an adjacency list (a *bundle*): the
    edges of one component that point from `src` to the higher-ranked nodes `dsts`.
    """
    nodes, node_indices = _factorize(
        np.concatenate([triangles[name] for name in "uvw"])
    )
    u, v, w = node_indices.reshape(3, -1)
    edges, edge_indices = _factorize(
        np.concatenate([u, u, v]) * len(nodes) + np.concatenate([v, w, w])
    )
    edge_indices = edge_indices.reshape(3, -1)
    roots = _find_component_roots(np.hstack([edge_indices[:2], edge_indices[1:]]))
    labels = np.zeros(len(edges), np.int64)
    labels[roots[edge_indices[0]]] = triangles["id"].to_numpy()
    low, high = np.divmod(edges, len(nodes))
    group_keys, dsts = _group_distinct_values(roots * len(nodes) + low, nodes[high])
    root, src = np.divmod(group_keys, len(nodes))
    return pa.record_batch({"src": nodes[src], "dsts": dsts, "piece": labels[root]})


def merge_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge `(src, dsts, pieces)` rows until no two share an edge.

    Input must be sorted by `src`. Both output lists are deduplicated and sorted ascending.
    """
    carryover = []
    for batch in batches:
        merged = _merge_bundles([*carryover, batch])
        is_last_src = pc.equal(merged["src"], batch["src"][-1])
        carryover = [merged.filter(is_last_src)]
        yield merged.filter(pc.invert(is_last_src))
    yield from carryover


def _merge_bundles(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    src = np.concatenate([batch["src"] for batch in batches])

    def explode_column(name: str) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.concatenate([batch[name].value_lengths() for batch in batches])
        values = np.concatenate([batch[name].flatten() for batch in batches])
        return np.repeat(np.arange(len(src)), lengths), values

    rows, dsts = explode_column("dsts")
    distinct_dsts, dst_indices = _factorize(dsts)
    _, edge_indices = _factorize(
        _factorize(src)[1][rows] * len(distinct_dsts) + dst_indices
    )
    roots = _find_component_roots(np.stack([rows, len(src) + edge_indices]))
    root_rows, dsts = _group_distinct_values(roots[rows], dsts)
    rows, component_ids = explode_column("pieces")
    _, component_ids = _group_distinct_values(roots[rows], component_ids)
    return pa.record_batch(
        {"src": src[root_rows], "dsts": dsts, "pieces": component_ids}
    )


def _group_distinct_values(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct keys and a list of distinct values per key, all sorted ascending."""
    order = np.lexsort((values, keys))
    keys, values = keys[order], values[order]
    is_first = np.append(True, (keys[1:] != keys[:-1]) | (values[1:] != values[:-1]))
    keys, starts = np.unique(keys[is_first], return_index=True)
    offsets = np.append(starts, is_first.sum()).astype(np.int32)
    return keys, pa.ListArray.from_arrays(offsets, values[is_first])


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each input's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _find_component_roots(links: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, using hooking and pointer jumping."""
    parent = np.arange(links.max() + 1)
    while links.size:
        np.minimum.at(parent, links.max(axis=0), links.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        links = parent[links]
        links = links[:, links[0] != links[1]]
    return parent


def converge_levels(incidences: pa.Table, min_level: int = 1) -> pa.Table:
    """Run h-index iteration to convergence on one block and return the items whose level decreased.

    Each item's level is lowered until it has `level` hyperedges with a value of at least `level`,
    but never below `min_level`. An input row represents `weight` hyperedges containing `item`.
    Their value is the minimum of `cap` and the current levels of the `partner*` items that belong
    to this block.
    """
    incidences = incidences.take(np.argsort(incidences["item"].to_numpy()))
    items, item_indices = _factorize(incidences["item"].to_numpy())
    n_rows = np.bincount(item_indices)
    first_row = np.cumsum(n_rows) - n_rows
    partners = np.column_stack(
        [
            pc.coalesce(
                pc.index_in(incidences[name], pa.array(items)), item_indices
            ).to_numpy()
            for name in incidences.column_names
            if name.startswith("partner")
        ]
    )
    caps = incidences["cap"].to_numpy()
    weights = incidences["weight"].to_numpy()
    initial_levels = incidences["level"].to_numpy()[first_row]

    levels = initial_levels.copy()
    is_active = (
        np.add.reduceat(weights * (caps == initial_levels[item_indices]), first_row)
        < initial_levels
    )
    while (active := np.flatnonzero(is_active)).size:
        lengths = n_rows[active]
        offsets = first_row[active] - (np.cumsum(lengths) - lengths)
        rows = np.arange(lengths.sum()) + np.repeat(offsets, lengths)
        values = np.minimum.reduce(
            [caps[rows], levels[item_indices[rows]], *levels[partners[rows]].T]
        )
        levels[active] = np.maximum(
            h_indexes(values, weights[rows], lengths), min_level
        )
        # A hyperedge valued above its item's new level has decreased, so recheck its other items.
        decreased_rows = rows[values > levels[item_indices[rows]]]
        affected = partners[decreased_rows]
        is_active[active] = False
        is_active[affected[affected != item_indices[decreased_rows, None]]] = True
    is_lowered = levels < initial_levels
    return pa.table(
        {
            "item": items[is_lowered],
            "level": levels[is_lowered],
            "start": initial_levels[is_lowered],
        }
    )


def h_indexes(
    values: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the weighted h-index of each group of consecutive rows, with group sizes `lengths`.

    This is the largest `h` such that rows with a value >= `h` have a total weight >= `h`.
    """
    starts = np.cumsum(lengths) - lengths
    group_ids = np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(group_ids * (values.max() + 1) - values, kind="stable")
    values, weights = values[order], weights[order]
    cumulative_weights = np.cumsum(weights)
    cumulative_weights -= (cumulative_weights - weights)[starts][group_ids]
    return np.maximum.reduceat(np.minimum(values, cumulative_weights), starts)
