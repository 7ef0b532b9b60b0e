"""Input table schemas and readers. Each table is a file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "graph_edges": "src bigint, dst bigint, seen_at timestamp, weight int",
    "graph_nodes": "node_id bigint, district string, is_spam boolean",
    "edge_events": (
        "event_id bigint, op string, src bigint, dst bigint, "
        "event_at timestamp, logged_at timestamp"
    ),
    "candidate_pairs": "pair_id bigint, node_a bigint, node_b bigint, accepted boolean",
    "group_members": "group_id bigint, node_id bigint",
    "edge_lines": "file_name string, line_no bigint, line string",
    "neighbor_lists": "node string, neighbors string",
    "pair_records": "pair_key string, nodes string, marker string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream the Parquet files arriving in `input_dir` using the schema of table `name`."""
    return spark.readStream.options(**options).schema(SCHEMAS[name]).parquet(input_dir)
