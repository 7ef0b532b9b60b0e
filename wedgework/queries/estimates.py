"""Queries for approximate counting, sampling and machine learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.analytics import estimates, models, roles
from wedgework.plans.scratch import new_scratch_path
from wedgework.queries.inputs import read_graph
from wedgework.sources.tables import read_table


def triangle_count_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the total triangle count from a 25% random sample of the edges.

    Returns one row `(n_kept, n_found, estimate)`. Each triangle is sampled with probability 1/64.
    """
    return estimates.triangle_count_estimate(read_table(spark, sf_dir, "graph_edges"))


def wedge_closure_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the clustering coefficient of each degree bucket by wedge sampling.

    Returns `(band, n_nodes, n_wedges, closed_share)`. Only `closed_share` is approximate, to within
    about 0.01.
    """
    return estimates.wedge_closure_estimate(read_graph(spark, sf_dir))


def node_triangle_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each node's triangle count by sampling a third of the neighbor pairs.

    Returns `(node, degree, estimate)`. The estimate is always 0 for a node in no triangle.
    """
    return estimates.node_triangle_estimates(read_graph(spark, sf_dir))


def uniform_triangle_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 1,000 triangles uniformly without replacement, for inspection.

    Returns `(a, b, c)` with `a < b < c`. The sample is deterministic for a given graph.
    """
    return estimates.uniform_triangle_sample(read_graph(spark, sf_dir))


def two_step_reach_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of nodes within two hops of each node.

    Enumerating the exact pairs is too expensive around hubs. Returns `(node, degree, estimate)`,
    with a relative error that is almost always within 10%.
    """
    return estimates.two_step_reach_estimates(read_graph(spark, sf_dir))


def link_acceptance_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each candidate link is accepted.

    Uses common neighbors and degrees as features. Returns `(pair_id, split, score)`; only labels
    from the `train` split are used.
    """
    graph = read_graph(spark, sf_dir)
    candidates = read_table(spark, sf_dir, "candidate_pairs")
    return models.link_acceptance_scores(
        graph, candidates, new_scratch_path(spark, "model")
    )


def spam_node_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each node in `graph_nodes` is a spam account.

    Uses degree, triangle count and clustering coefficient as features. Returns
    `(node_id, split, score)`; only labels from the `train` split are used.
    """
    graph = read_graph(spark, sf_dir)
    nodes = read_table(spark, sf_dir, "graph_nodes")
    return models.spam_scores(graph, nodes, new_scratch_path(spark, "model"))


def node_role_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all nodes into five roles by degree, triangle count and clustering coefficient.

    Returns `(node, degree, n_triangles, role)`, with roles numbered by ascending mean degree.
    """
    return roles.node_role_clusters(read_graph(spark, sf_dir))
