"""Approximate counts of large cliques with bounded relative error.

A *fan* is a clique together with the higher-ranked candidate nodes `ws` that can extend it. Every
large clique is one fan plus a fully connected subset of its `ws`, so sampling subsets uniformly and
testing them gives an unbiased estimate. By the Chernoff bound, the error depends only on the number
of successful samples, so the sample size grows until there are enough. When sampling would cost more
than exactly extending every fan by one node, the fans are extended instead. This raises the success
probability, as in a Turán shadow (Jain and Seshadhri, WWW 2017), and ends in the exact count when
there are few cliques.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.formulas import deterministic_uniform
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import (
    extend_fans,
    build_adjacency_lists,
    find_triangle_fans,
)
from wedgework.plans.joins import repartition_for_fanout
from wedgework.plans.scratch import discard, materialize, materialize_with_totals

_SAMPLES_PER_ROW = 1024
_GROWTH_FACTOR = 8


def large_clique_estimates(
    graph: Graph,
    sizes: Sequence[int] = (6, 7, 8),
    rel_error: float = 0.1,
    failure_prob: float = 1e-6,
) -> DataFrame:
    """Estimate the number of `k`-cliques for each `k` in `sizes`, returning `(k, estimate)`.

    Each estimate's relative error exceeds `rel_error` with probability about `failure_prob`.
    Results are deterministic for a given graph, and 0 if it has no clique of that size.
    """
    if min(sizes) < 3:
        raise ValueError("sizes must be at least 3")
    min_successes = math.ceil(
        (1 + rel_error) * (2 + rel_error) * math.log(2 / failure_prob) / rel_error**2
    )
    adjacency = materialize(build_adjacency_lists(graph))
    next_fans = find_triangle_fans(graph, adjacency).selectExpr(
        "ws", "cast(1 AS decimal(38)) AS copies"
    )
    estimates: dict[int, float] = {}
    fans, clique_size = next_fans, 2
    while nodes_needed := {k: k - clique_size for k in sizes if k not in estimates}:
        previous_fans = fans
        fans, totals = materialize_with_totals(
            _deduplicate_fans(next_fans, min(nodes_needed.values())),
            cost="coalesce(sum(size(ws)), 0)",
            **{f"sets_{k}": F.sum(_count_subsets(n)) for k, n in nodes_needed.items()},
        )
        discard(previous_fans)
        n_subsets = {k: totals[f"sets_{k}"] or 0.0 for k in nodes_needed}
        estimates |= {
            k: n_subsets[k]
            for k, n in nodes_needed.items()
            if n == 1 or not n_subsets[k]
        }
        n_samples = _GROWTH_FACTOR * min_successes
        while n_samples <= totals["cost"] and (
            pending_sizes := nodes_needed.keys() - estimates.keys()
        ):
            # Round to a power of two so floating-point error in the sum does not affect the rate.
            rates = {
                k: 2.0 ** round(math.log2(n_samples / n_subsets[k]))
                for k in pending_sizes
            }
            successes = _count_sampled_cliques(
                graph, adjacency, _sample_subsets(fans, nodes_needed, rates, n_samples)
            )
            estimates |= {
                k: n / rates[k] for k, n in successes.items() if n >= min_successes
            }
            n_samples *= _GROWTH_FACTOR
        next_fans, clique_size = (
            extend_fans(graph, fans, adjacency, "member"),
            clique_size + 1,
        )
    discard(fans, adjacency)
    return graph.spark.createDataFrame(
        [(k, estimates[k]) for k in sizes], "k int, estimate double"
    )


def _deduplicate_fans(fans: DataFrame, min_candidates: int) -> DataFrame:
    """Return `(ws, copies)` for fans with at least `min_candidates` candidates, merging duplicates."""
    eligible = fans.selectExpr(
        f"explode(if(size(ws) >= {min_candidates}, array(ws), NULL)) AS ws", "copies"
    )
    return eligible.groupBy("ws").agg(F.sum("copies").alias("copies"))


def _count_subsets(n: int) -> Column:
    """Count the `n`-node subsets of a row's `ws`, weighted by `copies`."""
    factors = (F.greatest(F.size("ws") - i, F.lit(0)) for i in range(n))
    return math.prod(factors, start=F.col("copies").cast("double")) / math.factorial(n)


def _sample_subsets(
    fans: DataFrame,
    nodes_needed: Mapping[int, int],
    rates: Mapping[int, float],
    n_samples: int,
) -> DataFrame:
    """Sample the candidate subsets that would extend a fan to size `k`, returning `(k, draw, ws)`.

    Each subset is sampled `rates[k]` times in expectation. The work for a large fan is distributed
    across tasks before its samples are generated.
    """
    quotas = [
        F.struct(
            F.lit(k).alias("k"),
            F.lit(nodes_needed[k]).alias("n"),
            F.floor(
                rate * _count_subsets(nodes_needed[k]) + deterministic_uniform(k, "ws")
            ).alias("quota"),
        )
        for k, rate in rates.items()
    ]
    batches = (
        fans.select("ws", F.inline(F.array(*quotas)))
        .filter("quota > 0")
        .withColumn(
            "first", F.expr(f"explode(sequence(1, quota, {_SAMPLES_PER_ROW}L))")
        )
    )
    # Floyd's algorithm: sample `n` positions uniformly without replacement.
    positions_expr = """aggregate(
        sequence(size(ws) - n, size(ws) - 1),
        cast(array() AS array<int>),
        (chosen, last) -> array_append(chosen, if(
            array_contains(chosen, int(pmod(xxhash64(draw, last), last + 1))),
            last,
            int(pmod(xxhash64(draw, last), last + 1))
        ))
    )"""
    sample_numbers_expr = (
        f"sequence(first, least(first + {_SAMPLES_PER_ROW - 1}, quota))"
    )
    return (
        repartition_for_fanout(batches, "ws", "first", n_rows=n_samples)
        .selectExpr("*", f"explode({sample_numbers_expr}) AS number")
        .withColumn("draw", F.xxhash64("k", "number", "ws"))
        .selectExpr(
            "k", "draw", f"transform(sort_array({positions_expr}), i -> ws[i]) AS ws"
        )
    )


def _count_sampled_cliques(
    graph: Graph, adjacency: DataFrame, samples: DataFrame
) -> dict[int, int]:
    """Count the samples that form a clique, for each `k`."""
    with_pair_counts = samples.selectExpr(
        "*", "size(ws) * (size(ws) - 1) div 2 AS n_pairs"
    )
    return dict(
        extend_fans(graph, with_pair_counts, adjacency, "member")
        .groupBy("k", "draw", "n_pairs")
        .agg(F.sum(F.size("ws")).alias("n_linked"))
        .filter("n_linked = n_pairs")
        .groupBy("k")
        .count()
        .collect()
    )
