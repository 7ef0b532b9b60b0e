"""Generate and group neighbor pairs, match them against edges, and map them back to nodes.

A node is *responsible* for every pair `a < b` in its adjacency list. The pair is *closed* when `a`
and `b` are adjacent, so that the three nodes form a triangle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.operators.edges import CANONICAL_ENDPOINT_EXPRS
from wedgework.operators.graph import Graph
from wedgework.plans.joins import salted_join, repartition_for_fanout
from wedgework.plans.scratch import materialize
from wedgework.plans.skew import NO_HOT_KEYS, HotKeys, profile_keys

TILE_SIDE = 256


def neighbor_pairs(adjacency: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Return `(a, b, node)` for every pair of entries `a < b` in a `(node, neighbors)` list.

    Duplicate entries produce duplicate pairs. The pairs of a long list are split into square tiles
    that are shuffled before being exploded, so no task generates more than `tile_side ** 2` rows
    from one input row, and the pairs themselves are never shuffled.
    """
    row, column = F.col("row"), F.col("column")
    last_tile = F.ceil(F.size("ids") / tile_side).cast("int") - 1
    tiles = (
        adjacency.selectExpr("node", "sort_array(neighbors) AS ids")
        .filter("size(ids) > 1")
        .withColumn("row", F.explode(F.sequence(F.lit(0), last_tile)))
        .withColumn("column", F.explode(F.sequence(row, last_tile)))
        .select(
            "node",
            F.slice("ids", row * tile_side + 1, tile_side).alias("lows"),
            F.when(
                row < column, F.slice("ids", column * tile_side + 1, tile_side)
            ).alias("highs"),
        )
    )
    # A tile on the diagonal has no `highs` and pairs its `lows` with each other.
    return (
        repartition_for_fanout(tiles)
        .selectExpr("*", "posexplode(lows) AS (i, a)")
        .selectExpr(
            "a", "explode(coalesce(highs, slice(lows, i + 2, size(lows)))) AS b", "node"
        )
        .filter("a < b")
    )


def collect_responsible_nodes(
    pairs: DataFrame, hubs: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return `(a, b, nodes)` with the nodes responsible for each pair, in ascending order.

    Only a pair of two `hubs` can have too many rows for one task. Such pairs are pre-aggregated in
    shards, and the partial lists are then merged. The full list still ends up in one row; if that
    is too large, `jobs.exchange.export_pair_records` writes it as several rows.
    """
    sorted_nodes = F.sort_array(F.collect_list("node")).alias("nodes")
    n_shards = hubs.n_pair_shards("a", "b")
    if n_shards is None:
        return pairs.groupBy("a", "b").agg(sorted_nodes)
    # A filter on an aggregate is not pushed below the shuffle, so both branches reuse the exchange.
    shards = pairs.groupBy("a", "b", F.pmod(F.xxhash64("node"), n_shards)).agg(
        sorted_nodes, F.bool_or(n_shards > 1).alias("is_split")
    )
    hub_pairs = (
        shards.filter("is_split")
        .groupBy("a", "b")
        .agg(F.sort_array(F.flatten(F.collect_list("nodes"))).alias("nodes"))
    )
    return shards.filter("NOT is_split").select("a", "b", "nodes").union(hub_pairs)


def filter_closed_pairs(pairs: DataFrame, graph: Graph) -> DataFrame:
    """Keep the rows whose pair is an edge of `graph`, from any DataFrame with columns `a < b`."""
    return salted_join(
        pairs,
        graph.edges.select("a", "b"),
        ["a", "b"],
        "left_semi",
        n_shards=graph.hubs.n_pair_shards("a", "b"),
        n_few=graph.n_edges,
    )


def responsible_node_edges(closed_pairs: DataFrame) -> DataFrame:
    """Explode `(a, b, nodes)` into one `(node, a, b)` row per entry of `nodes`."""
    return closed_pairs.selectExpr("explode(nodes) AS node", "a", "b")


def build_ego_networks(ego_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build one graph with a disjoint subgraph for each `node` from `(node, a, b)` rows.

    Each `(node, member)` combination gets a surrogate key, `spoke`, and each input row becomes an
    edge between two such keys. Returns the materialized edges `(a, b)` and mapping `(spoke, node)`.
    Any graph operator can then process all ego networks at once, however large a single one is.
    """
    ego_edges = materialize(ego_edges)
    member_profile = profile_keys(
        ego_edges.selectExpr("node", "explode(array(a, b)) AS member")
        .groupBy("node", "member")
        .count()
        .withColumn("spoke", F.monotonically_increasing_id()),
        ["node", "member"],
        "count",
    )
    for endpoint, id_column in (("a", "src"), ("b", "dst")):
        id_lookup = member_profile.table.selectExpr(
            "node", f"member AS {endpoint}", f"spoke AS {id_column}"
        )
        ego_edges = member_profile.join(ego_edges, id_lookup, ["node", endpoint])
    return materialize(
        ego_edges.selectExpr(*CANONICAL_ENDPOINT_EXPRS)
    ), member_profile.table.select("spoke", "node")
