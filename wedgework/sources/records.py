"""Parse and format the semicolon-delimited records used by other triangle tools.

* neighbor list: `node`, `neighbors` as `n1;n2;...`
* pair record: `pair_key` as `a;b`, `nodes` as `u1;u2;...` and an edge `marker`
* listing line: the node responsible for a triangle, a tab and a `pair_key`

A single invalid ID causes the entire record to be rejected.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import evaluate_once
from wedgework.functions.ids import (
    FIELD_SEPARATOR,
    LIST_SEPARATOR,
    format_id_list,
    parse_id,
    parse_id_list,
)

# Marker value indicating that a record's node pair is an edge.
EDGE_MARKER = "$"


class ValidationResult(NamedTuple):
    """Accepted records as typed rows, and rejected records in raw form with a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def parse_neighbor_lists(records: DataFrame) -> ValidationResult:
    """Parse records into `(node, neighbors)`, rejecting any with an invalid node or neighbor ID."""
    parsed = evaluate_once(
        owner=parse_id(F.col("node")), ids=parse_id_list(F.col("neighbors"))
    )
    reason = F.when(F.isnull("owner"), "bad_node").when(F.isnull("ids"), "bad_entry")
    return _split_valid_and_rejected(
        records, parsed, reason, "owner AS node", "ids AS neighbors"
    )


def parse_pair_records(records: DataFrame) -> ValidationResult:
    """Parse records into `(a, b, nodes)`, requiring a two-ID key and a valid ID list.

    The order of the IDs in the key is preserved, and the marker is ignored.
    """
    parsed = evaluate_once(
        ends=parse_id_list(F.col("pair_key")), ids=parse_id_list(F.col("nodes"))
    )
    is_pair = F.array_size("ends").eqNullSafe(2)
    reason = F.when(~is_pair, "bad_key").when(F.isnull("ids"), "bad_entry")
    select_exprs = ("get(ends, 0) AS a", "get(ends, 1) AS b", "ids AS nodes")
    return _split_valid_and_rejected(records, parsed, reason, *select_exprs)


def _split_valid_and_rejected(
    records: DataFrame, parsed: Column, reason: Column, *select_exprs: str
) -> ValidationResult:
    validated = records.select("*", parsed).withColumn("reason", reason)
    return ValidationResult(
        accepted=validated.filter("reason IS NULL").selectExpr(*select_exprs),
        rejected=validated.filter("reason IS NOT NULL").select(
            *records.columns, "reason"
        ),
    )


def format_neighbor_lists(neighbor_lists: DataFrame) -> DataFrame:
    """Format `(node, neighbors)` rows as neighbor-list records."""
    return neighbor_lists.select(
        F.col("node").cast("string"),
        format_id_list(F.col("neighbors")).alias("neighbors"),
    )


def format_pair_records(closed_pairs: DataFrame) -> DataFrame:
    """Format `(a, b, nodes)` closed pairs as pair records."""
    return closed_pairs.select(
        F.concat_ws(LIST_SEPARATOR, "a", "b").alias("pair_key"),
        format_id_list(F.col("nodes")).alias("nodes"),
        F.lit(EDGE_MARKER).alias("marker"),
    )


def format_listing(triangles: DataFrame) -> DataFrame:
    """Format `(node, a, b)` triangles as listing lines in a `value` column."""
    pair_key = F.concat_ws(LIST_SEPARATOR, "a", "b")
    return triangles.select(
        F.concat_ws(FIELD_SEPARATOR, "node", pair_key).alias("value")
    )


def parse_listing(lines: DataFrame) -> DataFrame:
    """Parse listing lines from the `value` column into `(node, pair_key)`."""
    return lines.select(
        F.substring_index("value", FIELD_SEPARATOR, 1).cast("bigint").alias("node"),
        F.substring_index("value", FIELD_SEPARATOR, -1).alias("pair_key"),
    )
