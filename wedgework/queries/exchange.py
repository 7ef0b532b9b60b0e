"""Queries on the `;`-delimited interchange formats: neighbor lists and pair records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import cliques, quality
from wedgework.jobs import exchange
from wedgework.operators import pairs
from wedgework.plans.scratch import new_scratch_path
from wedgework.queries.inputs import read_graph
from wedgework.queries.sql import parse_id_sql, parse_id_list_sql
from wedgework.sources.records import parse_neighbor_lists, parse_pair_records
from wedgework.sources.tables import read_table

_LISTS = f"""
    split AS (SELECT {parse_id_sql("node")} AS owner, {parse_id_list_sql("neighbors")} AS ids FROM neighbor_lists),
    lists AS (
        SELECT row_number() OVER () AS record, owner, ids
        FROM split WHERE owner IS NOT NULL AND list_count(ids) = len(ids)
    ),
    entries AS (SELECT record, owner AS node, unnest(ids) AS id FROM lists)"""

_HANDED_PAIRS = f"""
    split AS (SELECT {parse_id_list_sql("pair_key")} AS ends, {parse_id_list_sql("nodes")} AS ids FROM pair_records),
    accepted AS (
        FROM split WHERE len(ends) = 2 AND list_count(ends) = 2 AND list_count(ids) = len(ids)
    ),
    handed AS (SELECT unnest(ids) AS node, ends[1] AS a, ends[2] AS b FROM accepted)"""


def neighbor_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each valid neighbor list into neighbor pairs, tagged with the list's source node.

    Returns `(a, b, node)` with `a < b`. Records are processed independently and are not cleaned:
    duplicate entries produce duplicate pairs, and self-references are paired like any other entry.
    """
    parsed_lists = parse_neighbor_lists(read_table(spark, sf_dir, "neighbor_lists"))
    return pairs.neighbor_pairs(parsed_lists.accepted)


NEIGHBOR_PAIRS_SQL = f"""
    WITH {_LISTS}
    SELECT x.id AS a, y.id AS b, x.node
    FROM entries x JOIN entries y ON x.record = y.record AND x.id < y.id"""


def neighbor_lists_to_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the closed pairs in each node's exported neighbor list and write the result.

    Returns `(node, n_triangles)`. A node's records are merged into one set that excludes the node
    itself, and a pair is closed if either node lists the other. Rejected records are quarantined.
    """
    raw_lists = read_table(spark, sf_dir, "neighbor_lists")
    return exchange.count_from_neighbor_lists(
        raw_lists, new_scratch_path(spark, "output")
    )


NEIGHBOR_LISTS_TO_COUNTS_SQL = f"""
    WITH {_LISTS},
    sets AS (SELECT DISTINCT node, id FROM entries WHERE node <> id),
    links AS (SELECT DISTINCT least(node, id) AS a, greatest(node, id) AS b FROM sets)
    SELECT x.node, count(*) AS n_triangles
    FROM sets x JOIN sets y ON x.node = y.node JOIN links ON a = x.id AND b = y.id
    GROUP BY x.node"""


def responsible_node_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each valid pair record into one row per responsible node.

    Returns `(node, a, b)` per entry, preserving the pair's original endpoint order. Duplicates are
    kept.
    """
    parsed_records = parse_pair_records(read_table(spark, sf_dir, "pair_records"))
    return pairs.responsible_node_edges(parsed_records.accepted)


RESPONSIBLE_NODE_EDGES_SQL = f"WITH {_HANDED_PAIRS} SELECT node, a, b FROM handed"


def pair_records_to_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count triangles per responsible node from pair records and write the result.

    Completes a run started by an external tool. Returns `(node, n_triangles)`, counting every entry
    of a valid record, including duplicates. Rejected records are quarantined.
    """
    raw_records = read_table(spark, sf_dir, "pair_records")
    return exchange.count_from_pair_records(
        raw_records, new_scratch_path(spark, "output")
    )


PAIR_RECORDS_TO_COUNTS_SQL = f"""
    WITH {_HANDED_PAIRS} SELECT node, count(*) AS n_triangles FROM handed GROUP BY node"""


def pair_records_to_clique_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count 4-cliques per responsible node from pair records.

    Extends an external run without needing its graph. Returns `(node, n_triangles, n_cliques)`: the
    number of distinct pairs per node and the number of triangles those pairs form.
    """
    return cliques.four_cliques_in_listing(responsible_node_edges(spark, sf_dir))


PAIR_RECORDS_TO_CLIQUE_COUNTS_SQL = f"""
    WITH {_HANDED_PAIRS},
    owned AS (
        SELECT DISTINCT node, least(a, b) AS x, greatest(a, b) AS y
        FROM handed WHERE a <> b AND node NOT IN (a, b)
    ),
    fours AS (
        SELECT p.node, count(*) AS n
        FROM owned p JOIN owned q ON q.node = p.node AND q.x = p.y
                     JOIN owned r ON r.node = p.node AND r.x = p.x AND r.y = q.y
        GROUP BY p.node
    )
    SELECT node, count(*) AS n_triangles, coalesce(max(n), 0) AS n_cliques
    FROM owned LEFT JOIN fours USING (node) GROUP BY node"""


def neighbor_list_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find edges that appear in one endpoint's neighbor list but not in the other's.

    Asymmetric lists undercount triangles. Returns `(node, missing)` for each id that must be added
    to an existing list to make the export symmetric.
    """
    parsed_lists = parse_neighbor_lists(read_table(spark, sf_dir, "neighbor_lists"))
    return quality.neighbor_list_gaps(parsed_lists.accepted)


NEIGHBOR_LIST_GAPS_SQL = f"""
    WITH {_LISTS}
    SELECT id AS node, entries.node AS missing FROM entries WHERE id IN (SELECT owner FROM lists)
    EXCEPT SELECT node, id FROM entries"""


def pair_records_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute data quality metrics for the triangles listed in pair records.

    Shows how reliable their counts are. Returns one row with the total and rejected record counts,
    and a breakdown of accepted entries into degenerate triples, distinct triangles and duplicates.
    """
    return quality.pair_records_audit(
        parse_pair_records(read_table(spark, sf_dir, "pair_records"))
    )


PAIR_RECORDS_AUDIT_SQL = f"""
    WITH {_HANDED_PAIRS}
    SELECT (SELECT count(*) FROM split) AS n_records,
           (SELECT count(*) FROM split) - (SELECT count(*) FROM accepted) AS n_rejected,
           count(*) AS n_entries,
           count(*) FILTER (len(ids) < 3) AS n_degenerate,
           count(DISTINCT ids) FILTER (len(ids) = 3) AS n_triangles,
           n_entries - n_degenerate - n_triangles AS n_repeats
    FROM (SELECT list_sort(list_distinct([node, a, b])) AS ids FROM handed)"""


def neighbor_lists_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the graph as symmetric neighbor lists for external tools.

    Returns the written `(node, neighbors)` records. A hub's list is split into records of about
    1,000 ids. Re-importing the lists yields every node's triangle count.
    """
    return exchange.export_neighbor_lists(
        read_graph(spark, sf_dir), new_scratch_path(spark, "output")
    )


def pair_records_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the graph's closed pairs as pair records for external tools.

    Returns the written `(pair_key, nodes, marker)` records. A pair of hubs spans several records.
    Re-importing the records yields the triangles each node is responsible for.
    """
    return exchange.export_pair_records(
        read_graph(spark, sf_dir), new_scratch_path(spark, "output")
    )
