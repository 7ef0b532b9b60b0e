"""Triangle counting in checkpointed stages, so that a long run can stop and resume."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wedgework.operators.edges import adjacency_lists, canonical_edges
from wedgework.operators.graph import Graph, orient_edges
from wedgework.operators.pairs import neighbor_pairs
from wedgework.operators.triangles import responsible_node_counts
from wedgework.plans.aggregates import union_all
from wedgework.plans.scratch import scratch_scope
from wedgework.plans.skew import profile_keys
from wedgework.sources.results import is_published, publish

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage: its build function, input table names and output schema."""

    build: Callable[..., DataFrame]
    inputs: list[str]
    schema: str


def _build_arcs(canonical: DataFrame) -> DataFrame:
    return orient_edges(Graph.from_canonical(canonical))


def _group_pairs(pairs: DataFrame) -> DataFrame:
    """Count the nodes per pair; collecting them into a list would be unbounded for two hubs."""
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n_nodes"))


def _filter_closed_pairs(groups: DataFrame, canonical: DataFrame) -> DataFrame:
    return groups.join(canonical, ["a", "b"], "left_semi")


def _build_triangles(pairs: DataFrame, closed: DataFrame) -> DataFrame:
    profile = profile_keys(closed, ["a", "b"], "n_nodes")
    return profile.join(pairs, profile.table, ["a", "b"], "left_semi")


STAGES = {
    "canonical": Stage(canonical_edges, ["edges"], "a bigint, b bigint"),
    "arcs": Stage(_build_arcs, ["canonical"], "src bigint, dst bigint"),
    "adjacency": Stage(
        adjacency_lists, ["arcs"], "node bigint, neighbors array<bigint>"
    ),
    "pairs": Stage(neighbor_pairs, ["adjacency"], "a bigint, b bigint, node bigint"),
    "groups": Stage(_group_pairs, ["pairs"], "a bigint, b bigint, n_nodes bigint"),
    "closed": Stage(
        _filter_closed_pairs,
        ["groups", "canonical"],
        "a bigint, b bigint, n_nodes bigint",
    ),
    "triangles": Stage(
        _build_triangles, ["pairs", "closed"], "node bigint, a bigint, b bigint"
    ),
    "counts": Stage(
        responsible_node_counts, ["triangles"], "node bigint, n_triangles bigint"
    ),
}


class StagedRun:
    """A resumable run over raw `(src, dst)` edges that writes one table per stage under `output`.

    The output directory is tied to one input and rejects any other. A new run reuses completed
    stages and recomputes those whose output is incomplete.
    """

    def __init__(self, edges: DataFrame, output: str):
        self.spark = edges.sparkSession
        self.edges = edges
        self.output = output

    def read(self, name: str) -> DataFrame:
        """Return a stage's output, or the input `edges`. A stage that has not run is empty."""
        if name == "edges":
            return self.edges
        if not is_published(self.spark, self.output, name):
            return self.spark.createDataFrame([], STAGES[name].schema)
        return self.spark.read.schema(STAGES[name].schema).parquet(
            f"{self.output}/{name}"
        )

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the incomplete stages in order and return the names of those computed."""
        if stop_after is not None and stop_after not in STAGES:
            raise ValueError(
                f"stop_after must be one of {list(STAGES)}, not {stop_after!r}"
            )
        self._claim_folder()
        computed_stages = []
        for name, stage in STAGES.items():
            if is_published(self.spark, self.output, name):
                logger.info("stage %s is finished and is reused", name)
            else:
                logger.info("stage %s is being computed", name)
                with scratch_scope():
                    stage_df = stage.build(*map(self.read, stage.inputs))
                    publish(
                        stage_df.to(StructType.fromDDL(stage.schema)), self.output, name
                    )
                computed_stages.append(name)
            if name == stop_after:
                break
        return computed_stages

    def _claim_folder(self) -> None:
        """Write an order-independent input fingerprint, or validate against the existing one."""
        row_hash = F.xxhash64(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
        fingerprint = self.edges.agg(
            F.count("*").alias("n_rows"),
            F.sum(row_hash.cast("decimal(20)")).alias("hash_sum"),
        )
        if not is_published(self.spark, self.output, "input"):
            publish(fingerprint, self.output, "input")
        elif (
            self.spark.read.parquet(f"{self.output}/input").first()
            != fingerprint.first()
        ):
            raise ValueError(f"{self.output} holds the stages of another input")

    def sizes(self) -> DataFrame:
        """Return the row count of each stage's stored output as `(stage, n_rows)`."""
        return union_all(
            *(
                self.read(name).select(
                    F.lit(name).alias("stage"), F.count("*").alias("n_rows")
                )
                for name in STAGES
            )
        )
