"""Queries for clustering metrics at the node, edge, district and group level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import clustering, costs, groups, ranking
from wedgework.queries.inputs import read_graph
from wedgework.queries.sql import GRAPH_CTES
from wedgework.sources.tables import read_table


def orientation_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the neighbor pairs each edge orientation would generate, as a measure of degree skew.

    Returns `(orientation, n_arcs, n_lists, longest_list, n_pairs)` without generating the pairs.
    """
    return costs.orientation_costs(read_graph(spark, sf_dir))


ORIENTATION_COSTS_SQL = f"""
    WITH {GRAPH_CTES},
    lists AS (
        SELECT unnest(['degree', 'id', 'both']) AS orientation, 0 AS d
        UNION ALL SELECT 'degree', count(*) FROM arcs GROUP BY src
        UNION ALL SELECT 'id', count(*) FROM edges GROUP BY a
        UNION ALL SELECT 'both', degree FROM degrees
    )
    SELECT orientation, sum(d)::BIGINT AS n_arcs, count(*) FILTER (d > 0) AS n_lists,
           max(d) AS longest_list, sum(d * (d - 1) // 2)::BIGINT AS n_pairs
    FROM lists GROUP BY orientation"""


def degree_cap_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of the graph remains after dropping nodes above each degree cap.

    Shows what a tool that caps degrees would miss. Returns
    `(max_degree, n_nodes, n_edges, n_triangles, triangle_share)` for each power-of-two cap that
    includes additional nodes.
    """
    return costs.degree_cap_coverage(read_graph(spark, sf_dir))


DEGREE_CAP_COVERAGE_SQL = f"""
    WITH {GRAPH_CTES},
    caps AS (SELECT DISTINCT pow(2, ceil(log2(degree)))::BIGINT AS max_degree FROM degrees),
    shapes AS (
        SELECT len(ids) AS size, max(degree) AS degree
        FROM (
            SELECT ids, unnest(ids) AS node
            FROM (SELECT [node] AS ids FROM degrees UNION ALL SELECT [a, b] FROM edges
                  UNION ALL SELECT [a, b, c] FROM triangles)
        ) JOIN degrees USING (node) GROUP BY ids
    )
    SELECT max_degree, count(*) FILTER (size = 1) AS n_nodes, count(*) FILTER (size = 2) AS n_edges,
           count(*) FILTER (size = 3) AS n_triangles,
           coalesce(n_triangles / nullif((SELECT count(*) FROM triangles), 0), 0) AS triangle_share
    FROM caps JOIN shapes ON degree <= max_degree GROUP BY max_degree"""


def local_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the local clustering coefficient of each node.

    The coefficient is the fraction of the node's neighbor pairs that are adjacent, or 0 for a node
    of degree 1. Returns `(node, degree, n_triangles, clustering)`.
    """
    return clustering.local_clustering(read_graph(spark, sf_dir))


LOCAL_CLUSTERING_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT *, if(degree > 1, 2 * n_triangles / (degree * (degree - 1)), 0) AS clustering
    FROM nodes"""


def closure_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the local closure coefficient of each node.

    The coefficient is the fraction of two-hop paths from the node that end at one of its neighbors.
    Unlike the clustering coefficient, it does not drop just because the node has a high degree.
    Returns `(node, n_paths, n_triangles, closure)`.
    """
    return clustering.closure_coefficients(read_graph(spark, sf_dir))


CLOSURE_COEFFICIENTS_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT x.node, count(y.neighbor) AS n_paths, count(z.node) // 2 AS n_triangles,
           coalesce(count(z.node) / nullif(n_paths, 0), 0) AS closure
    FROM ties x LEFT JOIN ties y ON y.node = x.neighbor AND y.neighbor <> x.node
                LEFT JOIN ties z ON z.node = x.node AND z.neighbor = y.neighbor
    GROUP BY x.node"""


def graph_transitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the graph's transitivity and average clustering coefficient.

    Returns one row with the node, edge, wedge and triangle counts and both ratios. Transitivity
    weights wedges equally, so hubs dominate it; the average weights nodes equally.
    """
    return clustering.graph_transitivity(read_graph(spark, sf_dir))


GRAPH_TRANSITIVITY_SQL = f"""
    SELECT count(*) AS n_nodes,
           coalesce(sum(degree) // 2, 0)::BIGINT AS n_edges,
           coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS n_wedges,
           coalesce(sum(n.n_triangles) // 3, 0)::BIGINT AS n_triangles,
           if(n_wedges > 0, sum(n.n_triangles) / n_wedges, 0) AS transitivity,
           coalesce(avg(clustering), 0) AS avg_clustering
    FROM ({LOCAL_CLUSTERING_SQL}) n"""


def clustering_by_degree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the degree distribution and the average clustering coefficient per degree.

    Returns `(degree, n_nodes, n_corners, avg_clustering)`, where `n_corners` is the sum of the
    triangle counts of the nodes with that degree.
    """
    return clustering.clustering_by_degree(read_graph(spark, sf_dir))


CLUSTERING_BY_DEGREE_SQL = f"""
    SELECT degree, count(*) AS n_nodes, sum(n_triangles)::BIGINT AS n_corners,
           avg(clustering) AS avg_clustering
    FROM ({LOCAL_CLUSTERING_SQL}) GROUP BY degree"""


def edge_triangle_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the triangle support and neighborhood overlap of each edge.

    These distinguish strong ties from bridges. Returns `(a, b, support, overlap)` for every edge.
    Overlap is the Jaccard similarity of the endpoints' neighbor sets, excluding the endpoints.
    """
    return clustering.edge_triangle_support(read_graph(spark, sf_dir))


EDGE_TRIANGLE_SUPPORT_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT a, b, support,
           if(support > 0, support / (x.degree + y.degree - 2 - support), 0) AS overlap
    FROM supports JOIN degrees x ON x.node = a JOIN degrees y ON y.node = b"""


def triangle_backbone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sparsify the graph to each node's top three edges by triangle support.

    Returns `(a, b, support, mutual)` for edges selected by either endpoint. Edges with zero support
    are never selected.
    """
    return clustering.triangle_backbone(read_graph(spark, sf_dir))


TRIANGLE_BACKBONE_SQL = f"""
    WITH {GRAPH_CTES},
    picks AS (
        FROM (SELECT *, unnest([a, b]) AS node, unnest([b, a]) AS other FROM supports)
        WHERE support > 0
        QUALIFY row_number() OVER (PARTITION BY node ORDER BY support DESC, other) <= 3
    )
    SELECT a, b, support, count(*) = 2 AS mutual FROM picks GROUP BY ALL"""


def top_triangle_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 100 nodes by triangle count, with their district and share of all triangles.

    Returns `(rank, node, n_triangles, share, district)`. Ties are broken by ascending node id.
    """
    nodes = read_table(spark, sf_dir, "graph_nodes")
    return ranking.top_triangle_nodes(read_graph(spark, sf_dir), nodes)


TOP_TRIANGLE_NODES_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT row_number() OVER (ORDER BY n_triangles DESC, node)::INT AS rank, node, n_triangles,
           n_triangles / (SELECT count(*) FROM triangles) AS share, district
    FROM nodes LEFT JOIN graph_nodes ON node_id = node
    WHERE n_triangles > 0 QUALIFY rank <= 100"""


def triangle_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the triangle centrality of each node.

    Measures the share of all triangles that involve the node or a neighbor, which identifies
    influential nodes that triangle counts alone miss. Returns `(node, centrality)`, with values
    from 0 to 1.
    """
    return ranking.triangle_centrality(read_graph(spark, sf_dir))


TRIANGLE_CENTRALITY_SQL = f"""
    WITH {GRAPH_CTES},
    near AS (
        SELECT unnest([a, b]) AS center, unnest([b, a]) AS node, support > 0 AS partner
        FROM supports UNION ALL SELECT node, node, true FROM nodes
    )
    SELECT center AS node,
           coalesce(sum(n_triangles / if(partner, 3, 1))
                    / nullif((SELECT count(*) FROM triangles), 0), 0) AS centrality
    FROM near JOIN nodes USING (node) GROUP BY center"""


def triangle_weighted_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run 20 PageRank iterations with edges weighted by triangle support.

    Edges with zero support contribute nothing. Returns `(node, score)` for nodes in at least one
    triangle; the scores sum to 1.
    """
    return ranking.triangle_weighted_rank(read_graph(spark, sf_dir))


TRIANGLE_WEIGHTED_RANK_SQL = f"""
    WITH RECURSIVE {GRAPH_CTES},
    flows AS (
        SELECT node, other, support / sum(support) OVER (PARTITION BY node) AS share,
               count(DISTINCT node) OVER () AS n
        FROM (SELECT support, unnest([a, b]) AS node, unnest([b, a]) AS other FROM supports)
        WHERE support > 0
    ),
    scores AS (
        SELECT DISTINCT 0 AS step, node, 1 / n AS score FROM flows
        UNION ALL
        SELECT step + 1, other, 0.15 / n + 0.85 * sum(score * share)
        FROM scores JOIN flows USING (node) WHERE step < 20 GROUP BY step, other, n
    )
    SELECT node, score FROM scores WHERE step = 20"""


def district_triangle_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the triangles with one, two or three nodes in each district.

    Shows how self-contained a district is. Returns `(district, n_one, n_two, n_three)`. District
    names are matched exactly, and nodes without a district are grouped under null.
    """
    nodes = read_table(spark, sf_dir, "graph_nodes")
    return groups.district_triangle_mix(read_graph(spark, sf_dir), nodes)


DISTRICT_TRIANGLE_MIX_SQL = f"""
    WITH {GRAPH_CTES},
    homes AS (
        SELECT district, count(*) AS n
        FROM (SELECT *, unnest([a, b, c]) AS node_id FROM triangles)
        LEFT JOIN graph_nodes USING (node_id)
        GROUP BY a, b, c, district
    )
    SELECT district, count(*) FILTER (n = 1) AS n_one, count(*) FILTER (n = 2) AS n_two,
           count(*) FILTER (n = 3) AS n_three
    FROM homes GROUP BY district"""


def group_cohesion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each group's internal edges and triangles to identify cohesive communities.

    Returns `(group_id, n_members, n_edges, n_triangles, participation)` for every group in
    `group_members`. Participation is the fraction of members in a triangle within the group.
    """
    members = read_table(spark, sf_dir, "group_members")
    return groups.group_cohesion(read_graph(spark, sf_dir), members)


GROUP_COHESION_SQL = f"""
    WITH {GRAPH_CTES},
    members AS (SELECT DISTINCT group_id, node_id FROM group_members),
    inner_edges AS (
        SELECT x.group_id, a, b
        FROM edges JOIN members x ON x.node_id = a
                   JOIN members y ON y.node_id = b AND y.group_id = x.group_id
    ),
    inner_corners AS (
        SELECT e.group_id, unnest([a, b, c]) AS node
        FROM triangles JOIN inner_edges e USING (a, b)
                       JOIN members m ON m.node_id = c AND m.group_id = e.group_id
    )
    SELECT group_id, n_members, coalesce(e.n, 0) AS n_edges, coalesce(t.n, 0) AS n_triangles,
           coalesce(n_active / n_members, 0) AS participation
    FROM (SELECT group_id, count(node_id) AS n_members FROM members GROUP BY ALL)
    LEFT JOIN (SELECT group_id, count(*) AS n FROM inner_edges GROUP BY ALL) e USING (group_id)
    LEFT JOIN (
        SELECT group_id, count(*) // 3 AS n, count(DISTINCT node) AS n_active
        FROM inner_corners GROUP BY group_id
    ) t USING (group_id)"""
