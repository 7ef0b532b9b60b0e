"""Array kernels for `operators.block_peeling`.

Hyperedges (`ties`) are split into *blocks*, and each item is hashed to a *home* partition. Each
kernel processes one block or one home partition.

A *route* connects a block to a home partition. It lists the block's items in that partition in a
fixed order, so the values sent along it need no ids. `counts` holds each item's hyperedge count
within the block. Once the routes have a `known` column with values from an earlier iteration, only
the decreases since then are sent. These deltas are mostly zero and compress very well.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from wedgework.functions.kernels import h_indexes

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel block id for the row in which a home partition stores the levels of all its items.
OWN_BLOCK = -1


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int, n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield routes per block of about `block_size` consecutive `(unique id, item, item, ...)` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, len(batch), block_size):
            buffer.append(batch.slice(start, block_size))
            n_buffered += len(buffer[-1])
            if n_buffered >= block_size:
                yield _build_routes(pa.Table.from_batches(buffer), n_partitions)
                buffer, n_buffered = [], 0
    if buffer:
        yield _build_routes(pa.Table.from_batches(buffer), n_partitions)


def _build_routes(hyperedges: pa.Table, n_partitions: int) -> pa.RecordBatch:
    """Return `(block, home, items, counts, ties)`; `ties` lists hyperedge indices, item by item."""
    members = np.concatenate(hyperedges.columns[1:])
    partition_ids = (
        members.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    ) % n_partitions
    order = np.lexsort((members, partition_ids))
    routes = []
    for indices in np.split(order, np.flatnonzero(np.diff(partition_ids[order])) + 1):
        items, counts = np.unique(members[indices], return_counts=True)
        route_key = {
            "block": hyperedges[0][0].as_py(),
            "home": int(partition_ids[indices[0]]),
        }
        payload = {
            "items": items,
            "counts": _pack(counts),
            "ties": _pack(indices % len(hyperedges)),
        }
        routes.append(route_key | payload)
    return pa.RecordBatch.from_pylist(routes)


def number_items(routes: pa.Table) -> pa.Table:
    """Index the items of a home partition, returning `(block, home, counts, slots, items)`.

    `slots` holds the partition-local indices of each route's items. An `OWN_BLOCK` row lists all
    `items` in the partition, with their total hyperedge `counts`.
    """
    members = routes["items"].combine_chunks()
    items, slots = np.unique(members.flatten().to_numpy(), return_inverse=True)
    degrees = np.bincount(
        slots, np.concatenate(_unpack_column(routes["counts"]))
    ).astype(np.int64)
    slots = np.split(slots, np.cumsum(members.value_lengths().to_numpy())[:-1])
    return pa.table(
        {
            "block": [OWN_BLOCK, *routes["block"].to_pylist()],
            "home": pa.repeat(routes["home"][0], len(routes) + 1),
            "counts": [_pack(degrees), *routes["counts"].to_pylist()],
            "slots": [None, *map(_pack, slots)],
            "items": [items, *[items[:0]] * len(routes)],
        }
    )


def weigh_ties(routes: pa.Table, levels: pa.Table) -> pa.Table:
    """Compute each item's hyperedge values (minimum member level) from the levels sent to a block."""
    routes = routes.sort_by("home")
    levels = levels.sort_by("home")
    indices_by_route = _unpack_column(routes["ties"])
    counts = np.concatenate(_unpack_column(routes["counts"]))
    hyperedge_indices = np.concatenate(indices_by_route).astype(np.intp)

    def compute_min_levels(levels_by_route: list[np.ndarray]) -> np.ndarray:
        item_levels = np.concatenate(levels_by_route)
        min_levels = np.full(hyperedge_indices.max() + 1, item_levels.max())
        np.minimum.at(min_levels, hyperedge_indices, np.repeat(item_levels, counts))
        return min_levels

    payload = compute_min_levels(_current(routes, levels))
    if baseline := _unpack_known(routes):
        payload = compute_min_levels(baseline) - payload
    numbers = pa.array([_pack(payload[indices]) for indices in indices_by_route])
    return routes.select(["block", "home"]).append_column("numbers", numbers)


def lower_levels(
    routes: pa.Table, received: pa.Table, floor: int, ceiling: int
) -> pa.Table:
    """Compute a home partition's outgoing levels from its hyperedge values and `OWN_BLOCK` row.

    With no received or known values, each level is initialized to the item's hyperedge count. Only
    levels in `(floor, ceiling]` can decrease. The output `OWN_BLOCK` row reports the number of
    lowered items (`n`), their minimum new level (`floor`), their maximum previous level
    (`ceiling`), and the total hyperedge count of the items within the given bounds (`n_open`).
    """
    routes = routes.sort_by("block")
    degrees, *counts = _unpack_column(routes["counts"])
    slots = _unpack_column(routes["slots"][1:])
    previous_levels = levels = degrees
    if numbers := _current(routes, received.sort_by("block")):
        previous_levels, *values = numbers
        levels = _cap_levels_by_support(
            previous_levels, list(zip(slots, counts, values)), floor, ceiling
        )
    baseline = _unpack_known(routes[:1])
    payload = baseline[0] - levels if baseline else levels
    is_lowered = levels < previous_levels
    partition_id = routes["home"][0].as_py()
    own = {
        "block": OWN_BLOCK,
        "home": partition_id,
        "numbers": _pack(payload),
        "n": int(is_lowered.sum()),
    }
    own["floor"] = int(levels[is_lowered].min()) if own["n"] else ceiling
    own["ceiling"] = int(previous_levels[is_lowered].max()) if own["n"] else floor
    own["n_open"] = int(degrees[(levels > floor) & (levels <= ceiling)].sum())
    messages = (
        {"block": block, "home": partition_id, "numbers": _pack(payload[route_slots])}
        for block, route_slots in zip(routes["block"][1:].to_pylist(), slots)
    )
    return pa.Table.from_pylist([own, *messages])


def remember(
    routes: pa.Table, received: pa.Table, key_col: str, sender_col: str
) -> pa.Table:
    """Snapshot the current values of a block or home partition as one `(key_col, known)` row.

    `known` maps each sender to its absolute values, the baseline for later deltas.
    """
    routes = routes.sort_by(sender_col)
    numbers = map(_pack, _current(routes, received.sort_by(sender_col)))
    baseline = [list(zip(routes[sender_col].to_pylist(), numbers))]
    return pa.table(
        {
            key_col: routes[key_col][:1],
            "known": pa.array(baseline, pa.map_(pa.int64(), pa.binary())),
        }
    )


def list_levels(own: pa.Table, received: pa.Table) -> pa.Table:
    """Return `(item, level, n_ties)` from a home partition's stored and latest `OWN_BLOCK` rows."""
    return pa.table(
        {
            "item": own["items"].combine_chunks().flatten(),
            "level": _current(own, received)[0].astype(np.int64),
            "n_ties": _unpack_column(own["counts"])[0].astype(np.int64),
        }
    )


def _unpack_known(routes: pa.Table) -> list[np.ndarray]:
    return _unpack_column(routes["known"]) if "known" in routes.column_names else []


def _current(routes: pa.Table, received: pa.Table) -> list[np.ndarray]:
    """Return each route's absolute values, applying any deltas. Inputs must be in the same order."""
    baseline = _unpack_known(routes)
    numbers = _unpack_column(received["numbers"])
    if baseline and numbers:
        return [
            previous - delta for previous, delta in zip(baseline, numbers, strict=True)
        ]
    return baseline or numbers


def _cap_levels_by_support(
    levels: np.ndarray, routes: list[tuple[np.ndarray, ...]], floor: int, ceiling: int
) -> np.ndarray:
    """Cap levels in `(floor, ceiling]` at their h-index over the `(slots, counts, values)` routes."""
    support = np.zeros(len(levels), np.int64)
    for slots, counts, values in routes:
        starts = np.cumsum(counts, dtype=np.int64) - counts
        supports_level = values >= np.repeat(levels[slots], counts)
        support[slots] += np.add.reduceat(supports_level, starts, dtype=np.int64)
    needs_update = (support < levels) & (levels > floor) & (levels <= ceiling)
    if not needs_update.any():
        return levels
    # Pre-aggregate equal values per route to avoid sorting all of a hub's hyperedges at once.
    base = int(levels[needs_update].max()) + 1
    partial_counts = []
    for slots, counts, values in routes:
        mask = needs_update[slots]
        item_indices = np.repeat(slots[mask].astype(np.int64), counts[mask])
        keys = item_indices * base + values[np.repeat(mask, counts)]
        partial_counts.append(np.unique(keys, return_counts=True))
    keys, weights = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    item_indices, values = np.divmod(keys[order], base)
    new_levels = levels.copy()
    new_levels[needs_update] = h_indexes(
        values, weights[order], np.unique(item_indices, return_counts=True)[1]
    )
    return new_levels


def _pack(numbers: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype that fits and compress them."""
    downcast = numbers.astype(np.min_scalar_type(numbers.max()))
    header = np.array([downcast.itemsize, downcast.nbytes], np.uint32).tobytes()
    return header + pa.compress(downcast.tobytes(), "zstd", asbytes=True)


def _unpack_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    def unpack(packed: bytes) -> np.ndarray:
        itemsize, n_bytes = np.frombuffer(packed[:8], np.uint32).tolist()
        return np.frombuffer(pa.decompress(packed[8:], n_bytes, "zstd"), f"u{itemsize}")

    return [unpack(packed) for packed in column.to_pylist()]
