"""Parsing and formatting of node ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Id pattern, field delimiter and list delimiter used by the text formats.
ID_PATTERN = "[+-]?[0-9]+"
FIELD_SEPARATOR = "\t"
LIST_SEPARATOR = ";"


def parse_id(text: Column) -> Column:
    """Parse `text` as a 64-bit id (optional sign and ASCII digits), or return null if invalid."""
    return F.when(text.rlike(rf"\A{ID_PATTERN}\z"), text.try_cast("bigint"))


def parse_id_list(text: Column) -> Column:
    """Parse a `;`-delimited list of ids, or return null if any entry is invalid.

    Trailing separators are ignored, and null or empty input yields an empty array.
    """
    trimmed = F.rtrim(F.coalesce(text, F.lit("")), F.lit(LIST_SEPARATOR))
    ids = F.split(trimmed, LIST_SEPARATOR).try_cast("array<bigint>")
    # The cast alone would accept whitespace around an entry.
    is_valid = ~trimmed.rlike(f"[^-+0-9{LIST_SEPARATOR}]") & F.forall(ids, F.isnotnull)
    return F.when(trimmed == "", F.array().cast("array<bigint>")).when(is_valid, ids)


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as a `;`-delimited string of decimal integers."""
    return F.array_join(ids.cast("array<string>"), LIST_SEPARATOR)
