"""Triangle listing, counting and analytics for large, skewed graphs on Spark."""

from wedgework.operators.edges import adjacency_lists, canonical_edges
from wedgework.operators.graph import Graph, orient_edges
from wedgework.operators.pairs import (
    filter_closed_pairs,
    neighbor_pairs,
    collect_responsible_nodes,
    responsible_node_edges,
)
from wedgework.operators.triangles import (
    count_triangles_per_node,
    responsible_node_counts,
    triangle_count,
    triangle_listing,
)
from wedgework.plans.scratch import scratch_scope
from wedgework.session import build_session
from wedgework.sources.edge_text import edge_list_ingest, read_lines

__all__ = [
    "Graph",
    "build_session",
    "edge_list_ingest",
    "neighbor_pairs",
    "read_lines",
    "responsible_node_edges",
    "scratch_scope",
]
