"""Jobs that import records from, or export records to, external tools.

Results overwrite those of any previous run under `output`. Rejected records are written to the
`quarantine` table in the same location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.analytics.directed import closed_out_pairs, directed_graph
from wedgework.operators.graph import Graph, neighbor_chunks
from wedgework.operators.pairs import responsible_node_edges
from wedgework.operators.triangles import (
    responsible_node_counts,
    find_triangles_with_edge_values,
)
from wedgework.plans.scratch import scratch_scope
from wedgework.sources import records
from wedgework.sources.results import publish


@scratch_scope()
def count_from_neighbor_lists(lists: DataFrame, output: str) -> DataFrame:
    """Write each node's number of neighbor pairs connected in either direction to `counts`.

    Records for the same node are combined into one list. The lists are converted to a directed
    graph whose triangles are attributed to the source nodes, which avoids exploding a long list
    into all of its pairs.
    """
    accepted, rejected = records.parse_neighbor_lists(lists)
    publish(rejected, output, "quarantine")
    directed_edges = accepted.selectExpr("node AS src", "explode(neighbors) AS dst")
    counts = responsible_node_counts(closed_out_pairs(directed_graph(directed_edges)))
    return publish(counts, output, "counts")


def count_from_pair_records(pairs: DataFrame, output: str) -> DataFrame:
    """Write how often each node is listed as responsible, including duplicates, to `counts`."""
    accepted, rejected = records.parse_pair_records(pairs)
    publish(rejected, output, "quarantine")
    counts = responsible_node_counts(responsible_node_edges(accepted))
    return publish(counts, output, "counts")


def export_neighbor_lists(
    graph: Graph, output: str, ids_per_record: int = 1000
) -> DataFrame:
    """Write each node's neighbors to `neighbor_lists`, in records of about `ids_per_record` ids.

    A high-degree node spans multiple records, which readers must combine.
    """
    lists = neighbor_chunks(graph, chunk_size=ids_per_record).select(
        "node", F.sort_array("entries").alias("neighbors")
    )
    formatted = records.format_neighbor_lists(lists)
    return publish(formatted, output, "neighbor_lists")


def export_pair_records(
    graph: Graph, output: str, ids_per_record: int = 1000
) -> DataFrame:
    """Write the closed pairs and their responsible nodes to `pair_records`.

    A pair has fewer responsible nodes than its smaller endpoint degree. When that degree exceeds
    `ids_per_record`, the nodes are hash-bucketed into enough records to stay at about that size.
    """
    bucket = F.pmod(F.xxhash64("u"), F.ceil(F.col("uv") / ids_per_record))
    closed_pairs = (
        find_triangles_with_edge_values(graph, "dst_degree")
        .groupBy(F.expr("least(v, w) AS a"), F.expr("greatest(v, w) AS b"), bucket)
        .agg(F.sort_array(F.collect_list("u")).alias("nodes"))
    )
    formatted = records.format_pair_records(closed_pairs)
    return publish(formatted, output, "pair_records")
