"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List entry names in `directory`, non-recursively. Return `[]` if it does not exist."""
    fs, path = resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within the same file system. `target` must not already exist."""
    fs, path = resolve_hadoop_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")
