"""Split historical data into consecutive batches to backfill an incremental job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import Expression, as_column


def split_into_batches(
    df: DataFrame, order_by: Expression, n_batches: int = 3
) -> list[DataFrame]:
    """Split `df` into roughly equal, consecutive batches by the numeric expression `order_by`.

    Each row belongs to exactly one batch. Rows where `order_by` is null go to the first batch.
    """
    if n_batches < 2:
        return [df]
    order_by = as_column(order_by)
    probabilities = [index / n_batches for index in range(1, n_batches)]
    bounds = df.select(order_by.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    batch_index = sum(
        (F.when(order_by > bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )
    return [df.filter(batch_index == index) for index in range(n_batches)]
