"""Running array code over a DataFrame in chunks that are bounded by bytes, not by rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

# The arrays derived from this much text still fit a processor's cache.
CHUNK_BYTES = 1 << 19


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most `max_bytes`; a larger row is a slice by itself."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            half = batch.num_rows // 2
            yield from iter_chunks([batch.slice(0, half), batch.slice(half)], max_bytes)
        elif batch.num_rows:
            yield batch


def map_chunks(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Replace each chunk of `rows` by the columns that `compute` returns, of any length."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.RecordBatch.from_pydict(compute(chunk), arrow_schema)

    run.__name__ = compute.__name__
    return rows.mapInArrow(run, schema)


def chunked_struct_udf(
    compute: Callable[[pa.RecordBatch], Sequence[tuple]], schema: str, **inputs: Column
) -> Column:
    """A struct column that `compute` fills with one tuple for each row of a chunk of `inputs`."""
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)
    names = list(inputs)

    def run(*arrays: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch(list(arrays), names=names)])
        parts = [pa.array(compute(chunk), arrow_type) for chunk in chunks]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    run.__name__ = compute.__name__
    return F.arrow_udf(run, result_type)(*inputs.values())


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Each text as a string; null is empty, and invalid bytes become replacement characters."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def sum_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """The sum over all chunks of an array of counts. Each task passes on one such array at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            map(compute, iter_chunks(batches)), np.zeros(shape, np.int64)
        ).ravel()
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    run.__name__ = compute.__name__
    partial = rows.mapInArrow(run, "slot bigint, count bigint")
    totals = partial.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape, np.int64)
    counts.flat[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return counts
