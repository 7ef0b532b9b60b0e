"""Test splitting a skewed bucket across tasks."""

from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support.brute_force import group_by_key
from wedgework.llm.tiles import group_in_cells


def probe_member_pairs(entries):
    """Count the probe-member pairs that share a key, given `(key, is_probe, id)` rows."""
    ids_by_side = group_by_key(
        ((key, is_probe), entry_id) for key, is_probe, entry_id in entries
    )
    keys = {key for key, _ in ids_by_side}
    return Counter(
        pair
        for key in keys
        for pair in product(
            ids_by_side.get((key, True), []), ids_by_side.get((key, False), [])
        )
    )


def test_tiles_are_bounded_and_cover_each_probe_member_pair_once(strained):
    entries = [(0 if n % 3 == 0 else n % 50, n % 7 < 3, n) for n in range(1500)]
    entries += [(99, True, n) for n in range(100)]
    entries_df = table(strained, entries, "bucket bigint, is_probe boolean, id bigint")
    cells = group_in_cells(
        entries_df, "id", n_entries=len(entries), tile_rows=40, cell_rows=100
    )
    collected_cells = cells.agg(
        F.collect_list(F.struct("tile", "is_probe", "id"))
    ).collect()
    tiled_entries = [entry for _, cell in collected_cells for entry in cell]
    assert probe_member_pairs(tiled_entries) == probe_member_pairs(entries)
    assert max(Counter(entry[:2] for entry in tiled_entries).values()) <= 60
