"""Co-locate hash table probes with index entries, splitting skewed buckets into tiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wedgework.llm.frames import write_scratch_table
from wedgework.plans import settings


def group_in_cells(
    entries: DataFrame, id_col: str, *, n_entries: int, tile_rows: int, cell_rows: int
) -> GroupedData:
    """Group about `n_entries` rows with a `bucket` and `is_probe` into cells of about `cell_rows`.

    Each row is assigned a `tile`, and tiles never span cells. Every probe shares exactly one tile
    with every index entry in its bucket. A bucket with more than `tile_rows` rows on either side is
    split into a grid: a hash of `id_col` assigns index entries to its rows and probes to its columns.
    """
    is_probe = F.col("is_probe")
    grids = write_scratch_table(
        entries.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(~is_probe) / tile_rows).alias("height"),
            F.ceil(F.count_if(is_probe) / tile_rows).alias("width"),
        )
        .filter("height > 1 OR width > 1")
    )
    if grids.n_rows:
        entries = _assign_grid_tiles(
            entries.join(grids.sized(), "bucket", "left"), id_col
        )
    else:
        entries = entries.withColumnRenamed("bucket", "tile")

    n_partitions = settings.shuffle_partitions(entries.sparkSession)
    n_cells = max(
        settings.SHARDS_PER_PARTITION * n_partitions, math.ceil(n_entries / cell_rows)
    )
    entries = entries.withColumn(
        "cell", F.pmod(F.xxhash64("tile"), F.lit(n_cells)).cast("int")
    )
    return entries.repartition(n_partitions, "cell").groupBy("cell")


def _assign_grid_tiles(entries: DataFrame, id_col: str) -> DataFrame:
    height, width = (F.coalesce(dim, F.lit(1)) for dim in ("height", "width"))

    def select_by_side(index_value: Column, probe_value: Column) -> Column:
        return F.when(F.col("is_probe"), probe_value).otherwise(index_value)

    salt = F.pmod(F.xxhash64(id_col), select_by_side(height, width))
    replica = F.col("copy")
    return (
        entries.filter(height * width > 0)
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(0), select_by_side(width, height) - 1))
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", select_by_side(salt, replica), select_by_side(replica, salt)
            ),
        )
        .drop("bucket", "height", "width", "copy")
    )
