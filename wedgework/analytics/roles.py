"""Structural roles: k-means over each node's degree, triangle count and clustering coefficient.

Nodes with the same degree and triangle count collapse to one weighted point. Several k-means++ runs
are batched, so sampling a center or running a Lloyd iteration takes one aggregation for all runs.
MLlib's initialization ignores weights, and hubs are such outliers that each would get its own role.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.analytics.clustering import local_clustering
from wedgework.functions.formulas import deterministic_uniform
from wedgework.operators.graph import Graph
from wedgework.plans.scratch import materialize_with_count, materialize_with_totals

FEATURES = {"x": "log1p(degree)", "y": "log1p(n_triangles)", "z": "clustering"}
N_RUNS = 16
# A run has converged once an iteration lowers its cost by less than this fraction.
TOLERANCE = 1e-3

# Cluster centers keyed by run id.
CentersByRun = dict[int, np.ndarray]


class _Clustering(NamedTuple):
    """The cost of a clustering and the centers of its non-empty clusters, sorted by mean degree."""

    cost: float
    centers: np.ndarray


def node_role_clusters(graph: Graph, n_roles: int = 5) -> DataFrame:
    """Return `(node, degree, n_triangles, role)`, numbering roles from 0 by ascending mean degree.

    There are fewer than `n_roles` roles only if there are fewer distinct points.
    """
    nodes = _standardize_features(local_clustering(graph))
    role = F.lit(0)
    if graph.n_nodes:
        weighted_points = nodes.groupBy("degree", "n_triangles", *FEATURES).count()
        points, n_points = materialize_with_count(weighted_points)
        empty_centers = dict.fromkeys(range(N_RUNS), np.empty((0, len(FEATURES))))
        centers = fit_best_centers(points, empty_centers, min(n_roles, n_points))
        role = _nearest_center(
            _nested_literal(centers.tolist(), "array<array<double>>")
        ).role
    return nodes.select("node", "degree", "n_triangles", role.alias("role"))


def fit_best_centers(points: DataFrame, runs: CentersByRun, k: int) -> np.ndarray:
    """Iterate all `runs` to convergence with `k` centers and return the lowest-cost centers.

    A run with fewer than `k` centers, initially or after a cluster becomes empty, samples new ones.
    """
    latest_results: dict[int, _Clustering] = {}
    while runs:
        if incomplete_runs := {
            run: centers for run, centers in runs.items() if len(centers) < k
        }:
            runs = runs | _add_sampled_center(points, incomplete_runs)
            continue
        updated_runs = {}
        for run, clusters in _cluster_means(points, runs).groupby("run"):
            cost = clusters["cost"].sum()
            if (
                len(clusters) < k
                or run not in latest_results
                or cost < (1 - TOLERANCE) * latest_results[run].cost
            ):
                updated_runs[run] = clusters[list(FEATURES)].to_numpy()
            if len(clusters) == k:
                degree_order = np.argsort(clusters["degree"].to_numpy(), kind="stable")
                latest_results[run] = _Clustering(cost, runs[run][degree_order])
        runs = updated_runs
    # Compare costs as float32 so that rounding errors do not break ties between equivalent runs.
    return min(
        latest_results.values(), key=lambda clustering: np.float32(clustering.cost)
    ).centers


def _standardize_features(nodes: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns, scaled to mean 0 and variance 1. Constant features become 0."""
    stat_exprs = {}
    for feature, sql in FEATURES.items():
        stat_exprs[f"{feature}_mean"] = f"coalesce(avg({sql}), 0D)"
        stat_exprs[f"{feature}_scale"] = (
            f"if(min({sql}) < max({sql}), 1 / stddev_pop({sql}), 0D)"
        )
    nodes, stats = materialize_with_totals(nodes, **stat_exprs)
    return nodes.withColumns(
        {
            feature: (F.expr(sql) - stats[f"{feature}_mean"])
            * stats[f"{feature}_scale"]
            for feature, sql in FEATURES.items()
        }
    )


def _nested_literal(value: list, schema: str) -> Column:
    """Encode a nested value as one literal, so changing it does not recompile generated code."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _nearest_center(centers: Column) -> Column:
    """Return a struct of the squared `distance` to the nearest center and its index as `role`."""

    def compute_distance(center: Column, role: Column) -> Column:
        distance = sum(
            (F.col(feature) - center[index]) ** 2
            for index, feature in enumerate(FEATURES)
        )
        return F.struct(distance.alias("distance"), role.alias("role"))

    return F.array_min(F.transform(centers, compute_distance))


def _assign_clusters(points: DataFrame, runs: CentersByRun) -> DataFrame:
    """Return a row per point and `run` with `distance` and `role`, null if the run has no centers."""
    run_records = [
        {"run": int(run), "centers": centers.tolist()} for run, centers in runs.items()
    ]
    run_columns = F.inline(
        _nested_literal(
            run_records, "array<struct<run int, centers array<array<double>>>>"
        )
    )
    nearest = _nearest_center(F.col("centers")).alias("nearest")
    return points.select("*", run_columns).select("*", nearest).select("*", "nearest.*")


def _add_sampled_center(points: DataFrame, runs: CentersByRun) -> CentersByRun:
    """Add one center to each run, sampled in proportion to node count times squared distance."""
    weight = F.col("count") * F.coalesce("distance", F.lit(1.0))
    # Weighted sampling: each exponential key is the minimum with probability proportional to its rate.
    uniform = deterministic_uniform(0, "run", "size(centers)", "degree", "n_triangles")
    sampling_key = F.try_divide(-F.log1p(-uniform), weight)
    sampled_centers = (
        _assign_clusters(points, runs)
        .groupBy("run")
        .agg(F.min_by(F.array(*FEATURES), sampling_key))
    )
    return {
        run: np.vstack([runs[run], point]) for run, point in sampled_centers.collect()
    }


def _cluster_means(points: DataFrame, runs: CentersByRun) -> pd.DataFrame:
    """Return each non-empty cluster's centroid, mean `degree` and `cost`, sorted by `run` and `role`."""
    means = (
        F.expr(f"sum(double({column}) * count) / sum(count) AS {column}")
        for column in [*FEATURES, "degree"]
    )
    cost = F.expr("sum(distance * count) AS cost")
    clusters = _assign_clusters(points, runs).groupBy("run", "role").agg(*means, cost)
    return clusters.toPandas().sort_values(["run", "role"])
