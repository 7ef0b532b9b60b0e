"""Tests for models and role clustering on planted graphs and insufficient training data."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.support.compare import roc_auc, to_multiset, create_df
from wedgework import Graph
from wedgework.analytics.models import (
    fit_and_score,
    link_acceptance_scores,
    spam_scores,
)
from wedgework.analytics.roles import fit_best_centers, node_role_clusters
from wedgework.sources.tables import SCHEMAS

PEOPLE, SPAMMERS = range(400), range(-100, 0)


@pytest.fixture(scope="module")
def graph(spark):
    """Build a synthetic graph of ten-person communities and spammers linked to random people."""
    rng = random.Random(0)
    community_edges = [
        pair
        for start in PEOPLE[::10]
        for pair in combinations(range(start, start + 10), 2)
    ]
    spam_edges = [
        (spammer, target) for spammer in SPAMMERS for target in rng.sample(PEOPLE, 7)
    ]
    dirty_edges = [(3, 3), (None, 4), *spam_edges[:20]]
    return Graph.from_edges(
        create_df(spark, rng.sample(community_edges, 1100) + spam_edges + dirty_edges)
    )


def test_spam_model_detects_planted_spammers_in_held_out_nodes(spark, graph, tmp_path):
    labels = {node: node in SPAMMERS for node in [*SPAMMERS, *PEOPLE, 1000, 1001]} | {
        3: None
    }
    rows = [(node, None, is_spam) for node, is_spam in labels.items()]
    nodes = create_df(spark, rows, SCHEMAS["graph_nodes"])
    scores = spam_scores(graph, nodes, str(tmp_path / "model"))
    assert roc_auc(scores.collect(), labels) > 0.95


def test_link_model_separates_intra_and_inter_community_pairs(spark, graph, tmp_path):
    intra_pairs = [(node, node ^ 1, True) for node in PEOPLE]
    inter_pairs = [(node, (node + 50) % len(PEOPLE), False) for node in PEOPLE]
    edge_cases = [(1, 1, True), (None, 2, True), (1000, 1001, False), (1, 2, None)]
    rows = [
        (key, *pair) for key, pair in enumerate(intra_pairs + inter_pairs + edge_cases)
    ]
    candidates = create_df(spark, rows, SCHEMAS["candidate_pairs"])
    scores = link_acceptance_scores(graph, candidates, str(tmp_path / "model"))
    assert roc_auc(scores.collect(), {key: label for key, *_, label in rows}) > 0.9


def test_fewer_distinct_points_than_roles_get_one_role_each(spark):
    graph = Graph.from_edges(create_df(spark, [(0, 1), (0, 2), (0, 3)]))
    roles = node_role_clusters(graph).select("node", "role")
    assert to_multiset(roles) == to_multiset([(0, 1), (1, 0), (2, 0), (3, 0)])


def test_empty_cluster_is_reseeded(spark):
    x_values = [0.0, 1.0, 10.0, 11.0, 500.0]
    rows = [(degree, 0, x, 0.0, 0.0, 1) for degree, x in enumerate(x_values)]
    schema = (
        "degree bigint, n_triangles bigint, x double, y double, z double, count bigint"
    )
    initial_centers = np.array([[0.0, 0, 0], [500, 0, 0], [-900, 0, 0]])
    centers = fit_best_centers(
        create_df(spark, rows, schema), {0: initial_centers}, k=3
    )
    assert centers[:, 0].tolist() == [0.5, 10.5, 500.0]


def test_roles_cover_all_nodes(graph):
    roles = node_role_clusters(graph).collect()
    assert len(roles) == graph.n_nodes and {row.role for row in roles} == set(range(5))


def test_scores_default_to_half_for_single_class_training_data(spark, tmp_path):
    df = create_df(
        spark,
        [(1, True), (2, True), (5, False), (6, None)],
        "key bigint, label boolean",
    )
    scores = fit_and_score(df, "key", "label", {"size": "key"}, str(tmp_path / "model"))
    assert [row.score for row in scores.collect()] == [0.5] * 4


def test_model_is_saved_with_separable_labels_and_constant_features(spark, tmp_path):
    df = spark.range(40).selectExpr("id AS key", "id >= 20 AS label")
    features = {"size": "key", "twice": "2 * key", "constant": "1", "zero": "0"}
    scores = fit_and_score(
        df, "key", "label", features, str(tmp_path / "model")
    ).collect()
    assert all((row.score > 0.5) == (row.key > 20) for row in scores if row.key != 20)
    assert (tmp_path / "model" / "metadata").is_dir()
