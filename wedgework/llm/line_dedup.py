"""Remove boilerplate lines, such as menus and notices, that appear on many sites.

Distinct sites per line are estimated with HyperLogLog sketches, built map-side and merged in the
shuffle, so even a line in every document costs only one small row per task. Exact counts are
computed only for lines whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.frames import (
    doc_key,
    write_scratch_table,
    unique_column_name,
    join_annotations,
)
from wedgework.plans.scratch import discard, materialize
from wedgework.plans.skew import KeyProfile, profile_keys

# How many standard errors an estimate must be from the threshold to skip the exact count.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame, *, site: str = "source", min_sites: int = 5, sketch_bits: int = 10
) -> DataFrame:
    """Remove lines from `text` that occur on at least `min_sites` distinct sites.

    Lines are split on line feeds and compared after trimming whitespace; blank lines are kept.
    Each sketch has up to `2 ** sketch_bits` registers; with fewer, more lines need an exact count.

    All rows are returned, including duplicates, with `n_lines` and `n_removed` added or replaced.
    Null text stays null, and both null and empty texts have zero lines. Null sites count as a
    single site. Ids may be null or duplicated. Texts are never truncated, and empty input produces
    empty output.
    """
    occurrences = materialize(_explode_line_occurrences(docs, site))
    boilerplate = _find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    removals = write_scratch_table(
        boilerplate.join(
            occurrences, boilerplate.table.select("line"), "line", "left_semi"
        )
        .groupBy("doc_key", "doc_id")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )
    discard(occurrences, boilerplate.table)

    docs, annotation_col = join_annotations(docs, removals.hashed())
    removed = F.coalesce(F.col(annotation_col).line_nos, F.array())
    lines_col = unique_column_name(docs, "lines")
    lines = F.col(lines_col)
    retained = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed),
        lambda i: lines[i],
    )
    output_cols = {
        "text": F.when(F.size(removed) > 0, F.array_join(retained, "\n")).otherwise(
            F.col("text")
        ),
        "n_lines": F.when(F.col("text") != "", F.size(lines))
        .otherwise(0)
        .cast("bigint"),
        "n_removed": F.size(removed).cast("bigint"),
    }
    return (
        docs.withColumn(lines_col, _split_lines())
        .withColumns(output_cols)
        .drop(lines_col, annotation_col)
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _explode_line_occurrences(docs: DataFrame, site: str) -> DataFrame:
    """Return `(doc_key, doc_id, site, line_no, line)` per non-blank line, hashing site and line."""
    return (
        docs.select(doc_key(), "doc_id", F.xxhash64(site).alias("site"), "text")
        .select(
            "doc_key",
            "doc_id",
            "site",
            F.posexplode(_split_lines()).alias("line_no", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(" \t\v\f\r")))
        .filter("line <> ''")
        .withColumn("line", F.xxhash64("line"))
    )


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> KeyProfile:
    """Return a key profile of `(line, n_places)` for lines found on at least `min_sites` sites."""
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    margin = math.ceil(_SKETCH_ERROR_MARGIN * standard_error * min_sites)
    estimates = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
        F.count("*").alias("n_places"),
    )
    n_sites = F.col("n_sites")
    candidates = profile_keys(
        estimates.filter(n_sites >= min_sites - margin), "line", "n_places"
    )
    is_above_margin = n_sites > min_sites + margin
    confirmed = (
        candidates.join(
            occurrences,
            candidates.table.filter(~is_above_margin).select("line"),
            "line",
            "left_semi",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"), F.count("*").alias("n_places"))
        .filter(n_sites >= min_sites)
    )
    lines = (
        candidates.table.filter(is_above_margin).unionByName(confirmed).drop("n_sites")
    )
    boilerplate = profile_keys(lines, "line", "n_places")
    discard(candidates.table)
    return boilerplate
