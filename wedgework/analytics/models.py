"""Classifiers that predict link acceptance and spam nodes from graph features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.analytics.clustering import embedded_edges
from wedgework.analytics.links import with_pair_evidence
from wedgework.operators.graph import Graph
from wedgework.plans.aggregates import sum_by_key
from wedgework.plans.scratch import materialize_with_totals

# All link features are symmetric in the two nodes.
LINK_FEATURES = {
    "has_common": "n_common > 0",
    "common": "log1p(n_common)",
    "adamic_adar": "log1p(adamic_adar)",
    "jaccard": "sqrt(jaccard)",
    "linked": "linked",
    "lower_degree": "log1p(least(a_degree, b_degree))",
    "higher_degree": "log1p(greatest(a_degree, b_degree))",
}
# Null features default to 0. All features are null for an isolated node.
NODE_FEATURES = {
    "has_edges": "degree > 0",
    "degree": "log1p(degree)",
    "degree_squared": "pow(log1p(degree), 2)",
    "triangles": "log1p(n_triangles)",
    "clustering": "sqrt(try_divide(2 * n_triangles, double(degree) * (degree - 1)))",
    "backed_share": "n_backed / degree",
    "well_backed_share": "n_well_backed / degree",
    "neighbor_degree": "log_neighbor_degrees / 1e6 / degree",
}

# Labeled rows whose key is a multiple of this are held out.
TEST_ONE_IN = 5


def link_acceptance_scores(
    graph: Graph, candidates: DataFrame, model_path: str
) -> DataFrame:
    """Return `(pair_id, split, score)` for `(pair_id, node_a, node_b, accepted)` candidates.

    Self-pairs and pairs with a null node are dropped.
    """
    pairs = candidates.filter("node_a <> node_b").selectExpr(
        "pair_id",
        "accepted",
        "least(node_a, node_b) AS a",
        "greatest(node_a, node_b) AS b",
    )
    pair_features = with_pair_evidence(graph, pairs)
    return fit_and_score(
        pair_features, "pair_id", "accepted", LINK_FEATURES, model_path
    )


def spam_scores(graph: Graph, nodes: DataFrame, model_path: str) -> DataFrame:
    """Return `(node_id, split, score)` per `(node_id, is_spam)` row, including isolated nodes."""
    edge_metrics = (
        embedded_edges(graph)
        .selectExpr(
            "support",
            "stack(2, a, b_degree, b, a_degree) AS (node_id, neighbor_degree)",
        )
        .selectExpr(
            "node_id",
            "1 AS degree",
            "support / 2 AS n_triangles",
            "int(support > 0) AS n_backed",
            "int(support > 1) AS n_well_backed",
            # Scale to integer millionths so the sum does not depend on row order.
            "bigint(1e6 * ln(neighbor_degree)) AS log_neighbor_degrees",
        )
    )
    node_features = nodes.join(sum_by_key(["node_id"], edge_metrics), "node_id", "left")
    return fit_and_score(node_features, "node_id", "is_spam", NODE_FEATURES, model_path)


def fit_and_score(
    df: DataFrame,
    key_col: str,
    label_col: str,
    features: Mapping[str, str],
    model_path: str,
) -> DataFrame:
    """Fit a logistic regression, save it to `model_path` (which must not exist) and score all rows.

    Unlabeled rows go in the `open` split. A fixed fraction of labeled rows is held out as `test`
    and the rest are `train`. If `train` lacks either class, no model is fitted and all scores are 0.5.
    """
    is_held_out = F.col(key_col) % TEST_ONE_IN == 0
    split = (
        F.when(F.isnull(label_col), "open").when(is_held_out, "test").otherwise("train")
    )
    examples, label_stats = materialize_with_totals(
        df.select(
            key_col,
            split.alias("split"),
            F.when(~is_held_out, F.col(label_col).cast("double")).alias("label"),
            *(
                F.expr(f"coalesce(double({sql}), 0) AS {name}")
                for name, sql in features.items()
            ),
        ),
        has_both="coalesce(min(label) < max(label), false)",
    )
    if not label_stats["has_both"]:
        return examples.select(key_col, "split", F.lit(0.5).alias("score"))
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    # With so few features, Newton's method needs far fewer passes than gradient descent.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-3, predictionCol="score"
    )
    estimator.fit(examples.filter("split = 'train'")).save(model_path)
    model = GeneralizedLinearRegressionModel.load(model_path)
    return model.transform(examples).select(key_col, "split", "score")
