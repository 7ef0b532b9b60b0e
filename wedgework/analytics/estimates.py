"""Sampling and approximate metrics. Randomness comes from id hashes, so results are reproducible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import (
    n_choose_2,
    floor_power_of_two,
    safe_divide,
    deterministic_uniform,
)
from wedgework.operators.edges import CANONICAL_ENDPOINT_EXPRS
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    sort_vertices_by_id,
    find_ranked_triangles,
    sample_triangles,
    explode_triangle_vertices,
)
from wedgework.plans.aggregates import sum_by_key
from wedgework.plans.joins import sized
from wedgework.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_totals,
)

# One degree band per power of two that fits in 64 bits.
_MAX_BANDS = 64


def sample_edges(edges: DataFrame, one_in: int, seed: int = 0) -> DataFrame:
    """Sample undirected edges with probability `1 / one_in`.

    All `(src, dst)` rows of the same edge are kept or dropped together.
    """
    return edges.filter(
        deterministic_uniform(seed, *CANONICAL_ENDPOINT_EXPRS) < 1 / one_in
    )


def triangle_count_estimate(
    edges: DataFrame, one_in: int = 4, seed: int = 0
) -> DataFrame:
    """Estimate the total triangle count by sampling raw edges (Tsourakakis et al., KDD 2009).

    Returns one `(n_kept, n_found, estimate)` row. Sampling happens in the scan, before any shuffle.
    """
    graph = Graph.from_edges(sample_edges(edges, one_in, seed))
    return find_ranked_triangles(graph).agg(
        F.lit(graph.n_edges).cast("bigint").alias("n_kept"),
        F.count("*").alias("n_found"),
        (F.count("*") * one_in**3).alias("estimate"),
    )


def uniform_triangle_sample(graph: Graph, n: int = 1000, seed: int = 0) -> DataFrame:
    """Sample `n` triangles `(a, b, c)` without replacement, or return all if there are fewer."""
    triangles = sort_vertices_by_id(find_ranked_triangles(graph))
    return triangles.orderBy(
        deterministic_uniform(seed, "a", "b", "c"), "a", "b", "c"
    ).limit(n)


def node_triangle_estimates(
    graph: Graph, one_in: int = 3, tolerance: float = 0.38, seed: int = 0
) -> DataFrame:
    """Estimate per-node triangle counts by sampling neighbor pairs at rate `1 / one_in`.

    Returns `(node, degree, estimate)`. For a true count `t`, the estimate is unbiased with variance
    `(one_in - 1) * t`. The sample is also used to check that the total expected error, relative to
    the sum of the counts, is within `tolerance`. If triangles are too sparse for that, the graph is
    resampled at a rate high enough to meet the tolerance.
    """
    while True:
        sampled_vertices = explode_triangle_vertices(
            sample_triangles(graph, one_in, seed)
        )
        estimate = (F.col("n_triangles") * float(one_in)).alias("estimate")
        estimates, totals = materialize_with_totals(
            sum_by_key(["node"], graph.degrees, sampled_vertices).select(
                "node", "degree", estimate
            ),
            # At most (sum(t) / sum(sqrt(t)))^2, by the Cauchy-Schwarz inequality.
            typical_count=safe_divide(
                "pow(sum(estimate), 2)",
                "sum(degree - 1) * sum(try_divide(estimate, degree - 1))",
            ),
        )
        max_one_in = 1 + int(tolerance**2 * totals["typical_count"])
        if one_in <= max_one_in:
            return estimates
        one_in = max_one_in


def wedge_closure_estimate(
    graph: Graph, n_samples: int = 20_000, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of closed wedges in each power-of-two degree band.

    Returns `(band, n_nodes, n_wedges, closed_share)`. About `n_samples` wedges are sampled
    uniformly per band, regardless of graph size (Seshadhri, Pinar and Kolda, SDM 2013). The default
    keeps the standard error below 0.005.
    """
    nodes = graph.degrees.filter("degree >= 2").withColumns(
        {"band": floor_power_of_two("degree"), "own_wedges": n_choose_2("degree")}
    )
    bands = sum_by_key(
        ["band"], nodes.selectExpr("band", "1 AS n_nodes", "own_wedges AS n_wedges")
    )
    n_draws = F.floor(
        F.expr("own_wedges / n_wedges") * n_samples
        + deterministic_uniform(seed, "node")
    )
    centers, n_centers = materialize_with_count(
        nodes.join(sized(bands, _MAX_BANDS), "band")
        .select("node", "degree", "band", n_draws.alias("n_draws"))
        .filter("n_draws > 0")
    )
    # Subsample hub neighbors to bound array size. A random pair from the sample is still uniform.
    neighbor_samples = (
        graph.hubs.join(graph.half_edges, centers, "node", n_few=n_centers)
        .filter(
            deterministic_uniform(seed, "node", "neighbor") * F.col("degree")
            < 4 * n_samples
        )
        .groupBy("band", "node", "n_draws")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("pool"))
    )
    sampled_pairs, n_pairs = materialize_with_count(
        sum_by_key(["band", "a", "b"], _sample_pairs(neighbor_samples, seed))
    )
    closed_pairs = graph.edges.join(sized(sampled_pairs, n_pairs), ["a", "b"])
    totals = sum_by_key(
        ["band"],
        bands,
        sampled_pairs.drop("a", "b"),
        closed_pairs.selectExpr("band", "n_drawn AS n_closed"),
    )
    return totals.select(
        *bands.columns, safe_divide("n_closed", "n_drawn").alias("closed_share")
    )


def _sample_pairs(neighbor_samples: DataFrame, seed: int) -> DataFrame:
    """Sample `n_draws` pairs per `pool` with replacement, returning `(band, a, b, n_drawn)`."""
    size = F.size("pool")
    first_idx = F.floor(deterministic_uniform(seed, "node", "draw", "1") * size)
    second_idx = (
        first_idx
        + 1
        + F.floor(deterministic_uniform(seed, "node", "draw", "2") * (size - 1))
    ) % size
    x, y = (F.get("pool", index.cast("int")) for index in (first_idx, second_idx))
    return (
        neighbor_samples.filter(size > 1)
        .selectExpr("*", "explode(sequence(1, n_draws)) AS draw")
        .select("band", x.alias("x"), y.alias("y"))
        .selectExpr("band", "least(x, y) AS a", "greatest(x, y) AS b", "1 AS n_drawn")
    )


def two_step_reach_estimates(
    graph: Graph, precision: int = 11, max_gap: float = 0.15
) -> DataFrame:
    """Estimate the number of distinct other nodes within two hops of each node.

    Returns `(node, degree, estimate)`. The lower bound is the maximum degree among a node and its
    neighbors, and the upper bound is the sum of the neighbors' degrees. If their relative gap is
    within `max_gap`, as for most neighbors of a hub, the midpoint is used. Otherwise the estimate
    comes from merging the neighbors' HyperLogLog sketches, which have `2 ** precision` registers
    and a standard error of `1.04 / sqrt(2 ** precision)`.
    """
    bounds = materialize(
        graph.ranked_half_edges.groupBy("node", "degree").agg(
            F.greatest("degree", F.max("neighbor_degree")).alias("low"),
            F.least(F.sum("neighbor_degree"), F.lit(graph.n_nodes - 1)).alias("high"),
        )
    )
    adjacency = graph.half_edges.select("node", "neighbor")
    sketches = (
        adjacency.union(graph.degrees.select("node", "node"))
        .groupBy("neighbor")
        .agg(F.hll_sketch_agg("node", precision).alias("sketch"))
    )
    nodes_to_sketch = bounds.filter(
        F.col("high") > F.col("low") * (1 + max_gap)
    ).select("node")
    hll_estimates = (
        graph.hubs.join(
            graph.nodes.join(adjacency, nodes_to_sketch, "node", "left_semi"),
            sketches,
            "neighbor",
        )
        .groupBy("node")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        # Union the sketch with itself to force the estimator that ignores insertion order.
        .selectExpr(
            "node", "hll_sketch_estimate(hll_union(sketch, sketch)) - 1 AS sketched"
        )
    )
    return bounds.join(hll_estimates, "node", "left").selectExpr(
        "node",
        "degree",
        "greatest(low, least(high, coalesce(sketched, (low + high) div 2))) AS estimate",
    )
