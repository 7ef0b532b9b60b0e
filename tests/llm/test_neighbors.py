"""Test nearest neighbor search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import table, with_conflicting_columns
from tests.support.brute_force import group_by_key
from wedgework.llm.kernels.cross_polytope import CrossPolytopeTables, hadamard_transform
from wedgework.llm.neighbors import nearest_neighbors

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize("n_bits", [1, 5, 8])
def test_probes_start_at_primary_bucket_and_visit_each_bucket_once(n_bits):
    vectors = np.random.default_rng(0).normal(size=(20, 10))
    tables = CrossPolytopeTables(10, n_tables=3, n_bits=n_bits, seed=0)
    probes = tables.buckets(vectors, 2**n_bits)
    assert (probes[..., :1] == tables.buckets(vectors * 2.0**600)).all()
    assert (np.sort(probes).reshape(20, -1) == np.arange(3 << n_bits)).all()


@pytest.mark.parametrize("shape", ["uniform", "uneven_lengths", "one_third_alike"])
def test_recall_holds_for_out_of_sample_queries(strained, shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 24))
    if shape == "uneven_lengths":
        points *= rng.lognormal(size=(3000, 1))
    if shape == "one_third_alike":
        points[::3] = points[0]
    vectors = table(strained, enumerate(points.tolist()), VECTORS_SCHEMA)
    neighbors_df = nearest_neighbors(
        vectors, F.expr("vec_id % 10 = 0"), sample_queries=60, tile_rows=64
    )

    results = group_by_key(
        (query, rest) for query, *rest in sorted(neighbors_df.collect())
    )
    n_true_positives = 0
    assert list(results) == list(range(0, 3000, 10))
    for query, rows in results.items():
        ranks, ids, scores = map(list, zip(*rows))
        distances = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distances[query] = math.inf
        assert ranks == list(range(1, 11)) and scores == distances[ids].tolist()
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        n_true_positives += len(
            set(ids) & set(np.argsort(distances, kind="stable")[:10])
        )
    assert n_true_positives >= 0.93 * 10 * len(results)


def test_outlier_query_returns_k_neighbors(spark):
    rows = [(n, [1.0, 1.0, 1.0]) for n in range(200)] + [(200, [-1.0, 0.5, 0.0])]
    neighbors_df = nearest_neighbors(
        table(spark, rows, VECTORS_SCHEMA), F.lit(True), k=3
    )
    assert neighbors_df.count() == 3 * len(rows)
    assert sorted(
        row.vec_id for row in neighbors_df.filter("query_id = 200").collect()
    ) == [0, 1, 2]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0])] * 2 + [
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [9.0, 9.0]),
        (4, [4.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "is_query", "score", "bucket"
    )
    neighbors_df = nearest_neighbors(vectors, F.expr("vec_id = 0 OR vec_id >= 10"))
    assert sorted(neighbors_df.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, 3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_no_vectors_no_candidates_or_no_queries(spark, rows):
    assert (
        nearest_neighbors(
            table(spark, rows, VECTORS_SCHEMA), F.expr("vec_id = 0")
        ).collect()
        == []
    )
