"""Extract the main text of web pages using tag-path ratios.

Tag paths are scored within each page, so extraction needs no shuffle and is unaffected by skew
across hosts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.llm.chunks import as_strings, chunked_struct_udf
from wedgework.llm.frames import with_struct_fields
from wedgework.llm.kernels.html_blocks import parse_blocks
from wedgework.llm.kernels.tag_paths import select_content


def extract_main_text(pages: DataFrame, *, threshold: float = 0.4) -> DataFrame:
    """Extract the main content of `html` into `text`, with block counts `n_blocks` and `n_kept`.

    Text length and punctuation are summed per tag path, smoothed over related paths and combined
    into a score. Paths that reach `threshold` times the best score are kept as content. Scores
    inside `<article>` or `<main>` are doubled. Boilerplate identified by the markup, such as menus,
    ads and comments, is always excluded. Character references are decoded, whitespace within a
    block is collapsed, and blocks are joined with newlines. `<br>` also ends a block.

    All rows are preserved, and existing columns with these three names are overwritten. Pages that
    are null, empty or without content get an empty `text`. Malformed HTML is parsed on a
    best-effort basis. There is no limit on page length or nesting depth. Duplicate rows give
    identical results, and empty input gives an empty result.
    """

    def extract(chunk: pa.RecordBatch) -> list[tuple]:
        results = []
        for elements, blocks in map(parse_blocks, as_strings(chunk["html"])):
            content = select_content(elements, blocks, threshold)
            results.append(("\n".join(content), len(blocks), len(content)))
        return results

    schema = "text string, n_blocks bigint, n_kept bigint"
    return with_struct_fields(
        pages, chunked_struct_udf(extract, schema, html=F.col("html"))
    )
