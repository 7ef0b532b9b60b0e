"""Queries for subgraph patterns larger than triangles: cliques, 4-node motifs and butterflies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.analytics import clique_estimates, cliques, motifs
from wedgework.functions.ids import format_id_list
from wedgework.queries.inputs import read_graph
from wedgework.queries.sql import GRAPH_CTES
from wedgework.sources.tables import read_table

_FOUR_CLIQUES = f"""{GRAPH_CTES},
    fours AS (
        SELECT x.node, x.a, x.b, y.b AS c
        FROM listing x JOIN listing y ON y.node = x.node AND y.a = x.a
                       JOIN edges e ON e.a = x.b AND e.b = y.b
    )"""


def node_four_clique_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the 4-cliques each node belongs to and those it is responsible for.

    Returns `(node, n_cliques, n_responsible)`. As with triangles, the responsible node is the
    member with the lowest degree.
    """
    return cliques.node_four_clique_counts(read_graph(spark, sf_dir))


NODE_FOUR_CLIQUE_COUNTS_SQL = f"""
    WITH {_FOUR_CLIQUES}
    SELECT member AS node, count(*) AS n_cliques, count(*) FILTER (member = owner) AS n_responsible
    FROM (SELECT node AS owner, unnest([node, a, b, c]) AS member FROM fours) GROUP BY member"""


def clique_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact counts of the cliques of size 3, 4 and 5.

    Returns `(k, n_cliques)`. Non-maximal cliques are included.
    """
    return cliques.clique_totals(read_graph(spark, sf_dir))


CLIQUE_TOTALS_SQL = f"""
    WITH {_FOUR_CLIQUES}
    SELECT 3 AS k, count(*) AS n_cliques FROM listing
    UNION ALL SELECT 4, count(*) FROM fours
    UNION ALL SELECT 5, count(*)
    FROM fours x JOIN fours y USING (node, a, b) JOIN edges e ON e.a = x.c AND e.b = y.c"""


def maximal_cliques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enumerate the maximal cliques with at least four nodes.

    Returns `(members, n_members)`, where `members` is a `;`-delimited list of ascending ids.
    """
    return cliques.maximal_cliques(read_graph(spark, sf_dir)).select(
        format_id_list(F.col("members")).alias("members"),
        F.size("members").alias("n_members"),
    )


def large_clique_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the counts of cliques of size 6, 7 and 8, which are too numerous to enumerate.

    Returns `(k, estimate)`. Estimates are deterministic and within 10% of the exact count.
    """
    return clique_estimates.large_clique_estimates(read_graph(spark, sf_dir))


def four_node_motifs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact counts of the six connected 4-node motifs to profile the graph's structure.

    Returns `(motif, n_sets)`. Each set of four nodes is counted once, under the motif that matches
    its induced subgraph.
    """
    return motifs.four_node_motifs(read_graph(spark, sf_dir))


def node_square_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the 4-cycles (squares) that contain each node.

    Many squares with few triangles indicate users who follow the same accounts but are not
    connected to each other. Returns `(node, n_squares)`.
    """
    return motifs.node_square_counts(read_graph(spark, sf_dir))


NODE_SQUARE_COUNTS_SQL = f"""
    WITH {GRAPH_CTES},
    opposite AS (
        SELECT x.node, y.node AS other, count(*) AS c
        FROM ties x JOIN ties y USING (neighbor) WHERE x.node <> y.node GROUP BY ALL
    )
    SELECT node, sum(c * (c - 1) // 2)::BIGINT AS n_squares
    FROM opposite WHERE c > 1 GROUP BY node"""


def membership_butterflies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count butterflies per group in the bipartite membership graph.

    A butterfly, the bipartite analog of a triangle, is two members that share two groups. Returns
    `(group_id, n_members, n_butterflies)`.
    """
    return motifs.membership_butterflies(read_table(spark, sf_dir, "group_members"))


MEMBERSHIP_BUTTERFLIES_SQL = """
    WITH members AS (SELECT DISTINCT * FROM group_members WHERE node_id IS NOT NULL),
    shared AS (
        SELECT x.group_id, y.group_id AS other, count(*) AS c
        FROM members x JOIN members y USING (node_id) GROUP BY ALL
    )
    SELECT group_id, max(c) AS n_members,
           sum(if(other = group_id, 0, c * (c - 1) // 2))::BIGINT AS n_butterflies
    FROM shared GROUP BY group_id"""
