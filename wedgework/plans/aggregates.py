"""Aggregation and top-N helpers that do most of their work before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    combined = dfs[0]
    for df in dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union `dfs` and sum each non-key column by `keys`, treating missing values as 0.

    This takes one shuffle of partial sums, whereas outer joins would sort and shuffle each input.
    """
    combined = union_all(*dfs)
    value_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in value_cols)
    )


def unpivot_totals(
    df: DataFrame, totals: Mapping[str | int, Column], label_col: str, value_col: str
) -> DataFrame:
    """Return a `(label_col, value_col)` row per aggregate in `totals`, with 0 if `df` is empty."""
    entries = [
        F.struct(
            F.lit(name).alias(label_col), F.coalesce(total, F.lit(0)).alias(value_col)
        )
        for name, total in totals.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).selectExpr("inline(entries)")


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows with a leading `rank` column. Each task emits at most `n` rows."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def top_n_per_key(
    df: DataFrame, key: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top `n` rows per `key` according to `order_by`, with a `rank` column.

    Spark also applies the limit before the shuffle, so no task receives all rows of a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
