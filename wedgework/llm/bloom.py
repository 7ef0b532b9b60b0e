"""A size-bounded Bloom filter for dropping non-matching rows before a join's shuffle."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MB. Excess keys raise the false positive rate but cause no false negatives.
MAX_SLOT_BITS = 22
# Offsets of the six-bit hash fields that each select one bit to set in the key's 64-bit slot.
_FIELD_SHIFTS = (0, 6, 12, 18)


def build_bloom_filter(df: DataFrame, column: str, n_rows: int) -> Broadcast:
    """Build a Bloom filter over the 64-bit hashes in `column` and broadcast its slot array."""
    slot_bits = min(max(n_rows.bit_length(), 1), MAX_SLOT_BITS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {n}) & 63))" for n in _FIELD_SHIFTS
    )
    nonzero_slots = (
        df.groupBy(F.shiftrightunsigned(column, 64 - slot_bits).alias("slot"))
        .agg(F.bit_or(F.expr(mask)).alias("bits"))
        .toArrow()
    )
    slots = np.zeros(1 << slot_bits, np.int64)
    slots[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(slots)


def may_contain(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash against the filter: true means possibly present, false definitely absent."""
    slot_bits = len(slots).bit_length() - 1
    slot_values = slots[(hashes >> (64 - slot_bits)) & (len(slots) - 1)]
    shifted = (slot_values >> ((hashes >> n) & 63) for n in _FIELD_SHIFTS)
    return (reduce(np.bitwise_and, shifted) & 1).astype(bool)
