"""Tests for skew handling, size-based join selection, physical plans and scratch tables."""

from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import wedgework as ww
from tests.support.compare import to_multiset, create_df
from wedgework.analytics.clustering import triangle_backbone
from wedgework.operators.changes import find_new_triangles
from wedgework.plans import settings
from wedgework.plans.joins import sized, tiled_join
from wedgework.plans.scratch import (
    discard,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from wedgework.plans.skew import find_hot_keys
from wedgework.sources.tables import read_table


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_table_folder(table):
    return Path(urlparse(table.inputFiles()[0]).path).parent


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(settings.MIN_SHARD_ROWS_KEY, "10")
    return session


def skewed(session):
    """Return 3,000 rows, of which a third have key 0 and a sixth have a null key."""
    key_expr = "if(id % 3 = 0, 0, if(id % 6 = 1, NULL, id)) AS key"
    return session.range(3000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(shuffling, how):
    large_df = skewed(shuffling)
    small_df = shuffling.range(1000).selectExpr("int(id div 2) AS key", "id AS value")
    hot_keys = find_hot_keys(large_df, 3000, "key")
    assert sum(map(len, hot_keys.hashes.values())) == 2
    assert to_multiset(hot_keys.join(large_df, small_df, "key", how)) == to_multiset(
        large_df.join(small_df, "key", how)
    )


def test_skew_join_spreads_hot_key_across_partitions(shuffling):
    skewed_df = skewed(shuffling)
    lookup_df = shuffling.range(3000).toDF("key")
    assert largest_task_share(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
    hot_keys = find_hot_keys(skewed_df, 3000, "key")
    assert largest_task_share(hot_keys.join(skewed_df, lookup_df, "key", "left")) < 0.15


def test_skew_join_rejects_join_types_that_would_duplicate_rows(shuffling):
    skewed_df = skewed(shuffling)
    with pytest.raises(ValueError, match="copies"):
        find_hot_keys(skewed_df, 3000, "key").join(skewed_df, skewed_df, "key", "full")


def test_tiled_join_spreads_single_key_across_partitions(shuffling):
    large_df = shuffling.range(60_000).selectExpr(
        "id div 60000 AS key", "60000 AS n", "id AS x"
    )
    small_df = shuffling.range(5).selectExpr("id div 5 AS key", "60000 AS n", "id AS y")
    joined_df = tiled_join(large_df, small_df, "key", "n", n_rows=60_000)
    assert joined_df.count() == joined_df.distinct().count() == 300_000
    assert largest_task_share(joined_df) < 0.2


def test_neighbor_pairs_of_long_list_are_spread_across_partitions(shuffling):
    adjacency_df = shuffling.range(1).selectExpr(
        "id AS node", "sequence(id, id + 2999) AS neighbors"
    )
    assert largest_task_share(ww.neighbor_pairs(adjacency_df)) < 0.15


@pytest.mark.parametrize(
    ("n_rows", "join"),
    [(10, "BroadcastHashJoin"), (10**7, "ShuffledHashJoin"), (10**12, "SortMergeJoin")],
)
def test_row_count_determines_join_strategy(shuffling, n_rows, join):
    shuffling.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    hinted_df = sized(shuffling.range(10).toDF("key"), n_rows)
    assert join in get_final_plan(skewed(shuffling).join(hinted_df, "key"))


def test_canonical_edges_prunes_columns_and_deduplicates_before_shuffle(
    spark, scenarios
):
    plan = get_final_plan(
        ww.canonical_edges(read_table(spark, scenarios["odd"].folder, "graph_edges"))
    )
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert plan.count("Exchange") == 1 and plan.count("HashAggregate") == 2


@pytest.mark.parametrize(("min_shard_rows", "n_shuffles"), [("1000", 2), ("10", 3)])
def test_listing_takes_two_shuffles_and_one_more_to_split_hubs(
    shuffling, scenarios, min_shard_rows, n_shuffles
):
    shuffling.conf.set(settings.MIN_SHARD_ROWS_KEY, min_shard_rows)
    graph = ww.Graph.from_edges(
        read_table(shuffling, scenarios["odd"].folder, "graph_edges")
    )
    plan = get_final_plan(ww.triangle_listing(graph))
    assert plan.count("+- Exchange") == n_shuffles
    assert plan.count("array_intersect") == 1
    assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_closed_pairs_are_computed_once_when_several_hubs_are_split(shuffling):
    shuffling.conf.set(settings.MIN_SHARD_ROWS_KEY, "10")
    edges = [(hub, node) for hub in range(3) for node in range(hub + 1, 200)]
    graph = ww.Graph.from_edges(create_df(shuffling, edges))
    closed_pairs = ww.collect_responsible_nodes(ww.triangle_listing(graph), graph.hubs)
    assert graph.hubs and get_final_plan(closed_pairs).count("array_intersect") == 1
    non_hubs = list(range(3, 200))
    assert to_multiset(closed_pairs) == to_multiset(
        [(0, 1, non_hubs), (0, 2, non_hubs), (1, 2, [0, *non_hubs])]
    )


def test_top_edges_per_node_are_limited_before_shuffle(shuffling, scenarios):
    graph = ww.Graph.from_edges(
        read_table(shuffling, scenarios["odd"].folder, "graph_edges")
    )
    assert "row_number(), 3, Partial" in get_final_plan(triangle_backbone(graph))


def test_small_batch_does_not_shuffle_stored_graph(shuffling):
    stored_edges = materialize(
        create_df(shuffling, pairwise(range(500)), "a bigint, b bigint")
    )
    new_triangles = find_new_triangles(
        stored_edges, create_df(shuffling, [(3, 5)], "a bigint, b bigint")
    )
    assert "+- Exchange" not in get_final_plan(new_triangles)
    assert to_multiset(new_triangles) == to_multiset([(3, 4, 5)])


def test_scratch_tables_remain_in_checkpoint_dir_until_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = get_table_folder(materialize(spark.range(3)))
        assert (
            inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_path.exists()
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_discard_ignores_non_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    discard(external_df)
    assert external_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
