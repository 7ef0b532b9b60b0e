"""Tab-separated edge lists: source ID, destination ID and optional extra fields, which are ignored.

An ID is an optional sign followed by ASCII digits, with no whitespace, and must fit in 64 bits;
`007` parses as 7. Any other line is malformed, including blank lines and headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wedgework.functions.formulas import evaluate_once
from wedgework.functions.ids import FIELD_SEPARATOR, ID_PATTERN
from wedgework.plans.scratch import materialize
from wedgework.plans.skew import profile_keys

MALFORMED_MODES = ("fail", "drop")

_EDGE_LINE_PATTERN = rf"\A{ID_PATTERN}\t{ID_PATTERN}(?:\t|\z)"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Spark URL-encodes special characters in file names, except for `+`.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the text files in `input_dir` into a `line` column, including blank lines."""
    return spark.read.text(input_dir).selectExpr("value AS line")


def stream_lines(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream the text files arriving in `input_dir` as `(file_name, line)` rows."""
    return (
        spark.readStream.options(**options)
        .text(input_dir)
        .selectExpr(_FILE_NAME_EXPR, "value AS line")
    )


def read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read text files as `(file_name, line_no, line)` rows, numbered from 1 within each file.

    Large files are read in blocks by multiple tasks. Lines are numbered within each block, and only
    the per-block line counts are shuffled to compute the offsets.
    """
    block_key = ["file_name", "block_start"]
    lines = materialize(
        spark.read.text(input_dir).selectExpr(
            _FILE_NAME_EXPR,
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = (
        lines.groupBy(block_key)
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .withColumn("shift", cumulative_lines - F.col("last_position"))
    )
    block_profile = profile_keys(offsets, block_key, "n_lines")
    return block_profile.join(lines, block_profile.table, block_key).selectExpr(
        "file_name", "position + shift AS line_no", "line"
    )


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Append the `line` column to `output_dir` as text that round-trips through `read_lines`."""
    line = F.col("line")
    # Readers strip one BOM at the start of a file, so add another if the first line starts with one.
    is_first_line = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    needs_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    text = F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    lines.select(text).write.mode("append").text(output_dir)


def parse_lines(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Parse the `line` column and add `src` and `dst` columns.

    In `fail` mode, a malformed line fails the job with an error that includes the line. In `drop`
    mode, both endpoints are set to null so the caller can count the row before filtering it out.
    """
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(
            f"on_malformed must be one of {MALFORMED_MODES}, not {on_malformed!r}"
        )
    has_two_ids = F.col("line").rlike(_EDGE_LINE_PATTERN)
    id_pair = F.substring_index("line", FIELD_SEPARATOR, 2)
    fields = {
        name: F.when(
            has_two_ids,
            F.substring_index(id_pair, FIELD_SEPARATOR, side).try_cast("bigint"),
        )
        for name, side in (("_first", 1), ("_second", -1))
    }
    is_valid = F.expr("_first IS NOT NULL AND _second IS NOT NULL")
    src, dst = (F.when(is_valid, F.col(name)) for name in fields)
    if on_malformed == "fail":
        src = src.otherwise(
            F.raise_error(F.format_string("malformed edge line: '%s'", "line"))
        )
    return lines.withColumns(fields).select(
        *lines.columns, evaluate_once(src=src, dst=dst)
    )


def edge_list_ingest(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Return `(src, dst)` for each valid line, preserving direction, duplicates and self-loops."""
    return (
        parse_lines(lines, on_malformed).filter("src IS NOT NULL").select("src", "dst")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed rows of `lines`, each with the first matching rejection `reason`."""
    line = F.col("line")
    reason = (
        F.when(line.isNull() | line.rlike(r"\A[ \t]*\z"), "blank")
        .when(line.startswith("#"), "comment")
        .when(~line.rlike(r"\A[^\t]+\t[^\t]"), "missing_field")
        .when(~line.rlike(_EDGE_LINE_PATTERN), "not_integer")
        .otherwise("out_of_range")
    )
    rejected = parse_lines(lines, on_malformed="drop").filter("src IS NULL")
    return rejected.select(*lines.columns, reason.alias("reason"))
