"""Publish batch job results as plain Spark outputs that are fully replaced on each run."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from wedgework.sources.files import exists, move_folder

logger = logging.getLogger(__name__)


def publish(
    df: DataFrame, output_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Replace `<output_dir>/<name>` with `df` and return a DataFrame over the published files.

    Data is written to a staging directory and moved into place once complete, so a failed write
    leaves the previous result intact. The previous result is archived under `_replaced`.
    """
    spark = df.sparkSession
    target_dir = f"{output_dir}/{name}"
    run_id = f"{name}-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{output_dir}/_pending-{run_id}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.save(staging_dir, file_format)
    if exists(spark, target_dir):
        move_folder(spark, target_dir, f"{output_dir}/_replaced/{run_id}")
    move_folder(spark, staging_dir, target_dir)
    logger.info("wrote %s", target_dir)
    return spark.read.load(target_dir, file_format, df.schema)


def is_published(spark: SparkSession, output_dir: str, name: str) -> bool:
    """Return whether `<output_dir>/<name>` contains a complete result, marked by `_SUCCESS`."""
    return exists(spark, f"{output_dir}/{name}/_SUCCESS")
