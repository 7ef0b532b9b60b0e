"""Approximate nearest neighbor search using multi-probe cross-polytope LSH and exact reranking.

Each vector is assigned to one bucket per hash table, and each query probes the few buckets per
table most likely to contain its neighbors. A shuffle co-locates the two. The number of probes
depends on the data, so it is tuned: a sample of queries is searched by brute force, and the
smallest probe count that reaches the target recall is used.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.chunks import iter_chunks, map_chunks
from wedgework.llm.kernels.cross_polytope import CrossPolytopeTables
from wedgework.llm.kernels.nearest import (
    VectorBlock,
    to_vector_block,
    pairs_to_table,
    top_k_pairs,
    nearest_pairs,
)
from wedgework.llm.kernels.words import to_list_array
from wedgework.llm.tiles import group_in_cells
from wedgework.plans.aggregates import top_n_per_key, union_all
from wedgework.plans.joins import sized
from wedgework.plans.scratch import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_totals,
)

logger = logging.getLogger(__name__)

_PAIRS_SCHEMA = "query_id bigint, score double, vec_id bigint"
_VALUES_PER_CELL = 1 << 21
_PROBES_PER_BATCH = 1 << 14


def nearest_neighbors(
    vectors: DataFrame,
    is_query: Column,
    *,
    k: int = 10,
    target_recall: float = 0.97,
    sample_queries: int = 256,
    n_tables: int = 8,
    bucket_rows: int = 64,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the approximate top `k` of each `is_query` row.

    `vectors` must have `vec_id` and `embedding`, and all of its rows are indexed. `score` is the
    exact Euclidean distance, with ties broken by smaller id. The probe count is tuned to reach
    `target_recall` on at most `sample_queries` queries, and queries with fewer than `k` results are
    retried with more probes. Hash tables are sized for about `bucket_rows` vectors per bucket;
    buckets larger than `tile_rows` are split across tasks, never truncated.

    Rows are skipped if the id or vector is null, or if the vector is zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows that share an id are treated as one
    item, which is scored by its nearest vector and is never its own neighbor. Other columns are
    ignored. The result is empty if there are no queries or no other vectors.
    """
    valid, totals = materialize_with_totals(
        _filter_valid_vectors(vectors, is_query),
        n_rows="count(*)",
        n_queries="count_if(is_query)",
        dimension="coalesce(max(size(embedding)), 1)",
    )
    n_rows = totals["n_rows"]
    n_queries = totals["n_queries"]
    dimension = totals["dimension"]
    n_bits = max(
        math.ceil(n_rows / bucket_rows).bit_length() - 1, dimension.bit_length()
    )
    tables = CrossPolytopeTables(dimension, n_tables, n_bits, seed)
    queries, neighbors = _sample_ground_truth(valid, dimension, k, sample_queries)
    n_probes = _tune_probe_count(tables, queries, neighbors, target_recall)
    logger.info("%d probes of %d reach the recall on the sample", n_probes, 1 << n_bits)
    effective_k = len(neighbors.ids) // max(len(set(queries.ids)), 1)

    results, search_df = [], valid
    while True:
        n_entries = n_tables * (n_rows + n_probes * n_queries)
        top_k = _search_buckets(
            search_df, tables, n_probes, k, n_entries=n_entries, tile_rows=tile_rows
        )
        completed_ids = top_k.filter(F.col("rank") == effective_k).select("query_id")
        query_ids = search_df.filter("is_query").selectExpr("vec_id AS query_id")
        pending_ids, n_queries = materialize_with_count(
            query_ids.subtract(completed_ids)
        )
        if not n_queries or not effective_k:
            discard(valid, pending_ids)
            return union_all(*results, top_k)
        results.append(
            top_k.join(sized(pending_ids, n_queries), "query_id", "left_anti")
        )
        retries = sized(
            pending_ids.selectExpr("query_id AS vec_id", "true AS is_query"), n_queries
        )
        search_df = (
            valid.drop("is_query")
            .join(retries, "vec_id", "left")
            .fillna(False, "is_query")
        )
        n_probes *= 4


def _search_buckets(
    vectors: DataFrame,
    tables: CrossPolytopeTables,
    n_probes: int,
    k: int,
    *,
    n_entries: int,
    tile_rows: int,
) -> DataFrame:
    """Materialize each query's `k` nearest neighbors from its top `n_probes` buckets per table."""
    bucketed = materialize(_with_buckets(vectors, tables, n_probes))

    def explode_buckets(buckets_col: str, is_probe: bool) -> DataFrame:
        bucket = F.explode(buckets_col).alias("bucket")
        return bucketed.select(
            "vec_id", "embedding", F.lit(is_probe).alias("is_probe"), bucket
        )

    def rerank(cell: pa.Table) -> pa.Table:
        return pairs_to_table(
            top_k_pairs(_score_pairs_by_tile(cell, tables.dimension, k), k)
        )

    cells = group_in_cells(
        explode_buckets("homes", False).union(explode_buckets("probes", True)),
        "vec_id",
        n_entries=n_entries,
        tile_rows=tile_rows,
        cell_rows=max(_VALUES_PER_CELL // tables.dimension, tile_rows),
    )
    top_k = materialize(_rank_top_k(cells.applyInArrow(rerank, _PAIRS_SCHEMA), k))
    discard(bucketed)
    return top_k


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return vectors.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_key(distinct_pairs, "query_id", k, "score", "vec_id")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _sample_ground_truth(
    vectors: DataFrame, dimension: int, k: int, sample_queries: int
) -> tuple[VectorBlock, VectorBlock]:
    """Return sampled queries and their exact neighbors among all rows, keyed by query id."""
    shuffled = vectors.filter("is_query").orderBy(F.xxhash64("vec_id", "embedding"))
    queries = to_vector_block(shuffled.limit(sample_queries).toArrow(), dimension)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = top_k_pairs([], k)
        for chunk in iter_chunks(batches):
            top_k = top_k_pairs(
                [top_k, nearest_pairs(queries, to_vector_block(chunk, dimension), k)], k
            )
        yield from pairs_to_table(top_k).to_batches()

    ground_truth = _rank_top_k(vectors.mapInArrow(brute_force_search, _PAIRS_SCHEMA), k)
    neighbors = (
        vectors.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "rank")
        .agg(F.min("embedding").alias("embedding"))
        .withColumnRenamed("query_id", "vec_id")
    )
    return queries, to_vector_block(neighbors.toArrow(), dimension)


def _tune_probe_count(
    tables: CrossPolytopeTables,
    queries: VectorBlock,
    neighbors: VectorBlock,
    target_recall: float,
) -> int:
    """Return the minimum probes per table needed to reach `target_recall` on `queries`."""
    if not len(neighbors.ids):
        return 1
    neighbor_buckets = tables.buckets(neighbors.vectors)
    max_probes, n_required = 1, math.inf
    while math.isinf(n_required):
        max_probes *= 4
        probe_ranks = np.full(len(neighbor_buckets), math.inf)
        for query_id, vector in zip(*queries):
            idx = np.flatnonzero(neighbors.ids == query_id)
            is_hit = (
                neighbor_buckets[idx] == tables.buckets(vector[None], max_probes)
            ).any(axis=1)
            first_hit = np.where(
                is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, math.inf
            )
            probe_ranks[idx] = np.minimum(probe_ranks[idx], first_hit)
        n_required = np.sort(probe_ranks)[
            math.ceil(target_recall * len(probe_ranks)) - 1
        ]
    return int(n_required)


def _with_buckets(
    df: DataFrame, tables: CrossPolytopeTables, n_probes: int
) -> DataFrame:
    """Add `homes` (each vector's bucket per table) and `probes` (the buckets a query searches)."""

    def hash_vectors(chunk: pa.RecordBatch) -> dict:
        vectors = to_vector_block(chunk, tables.dimension).vectors
        is_query = chunk["is_query"].to_numpy(zero_copy_only=False)
        queries = vectors[is_query]
        batch_size = max(_PROBES_PER_BATCH // n_probes, 1)
        probes = [
            tables.buckets(queries[start : start + batch_size], n_probes).ravel()
            for start in range(0, len(queries), batch_size)
        ]
        buckets = tables.buckets(vectors).ravel()
        return {
            "vec_id": chunk["vec_id"],
            "embedding": chunk["embedding"],
            "homes": to_list_array(buckets, np.full(len(vectors), tables.n_tables)),
            "probes": to_list_array(
                np.concatenate([buckets[:0], *probes]),
                is_query * tables.n_tables * n_probes,
            ),
        }

    embedding_type = df.schema["embedding"].dataType.simpleString()
    schema = f"vec_id bigint, embedding {embedding_type}, homes array<bigint>, probes array<bigint>"
    return map_chunks(df, hash_vectors, schema)


def _score_pairs_by_tile(
    cell: pa.Table, dimension: int, k: int
) -> Iterator[np.ndarray]:
    block = to_vector_block(cell, dimension)
    is_probe = cell["is_probe"].to_numpy()
    tiles = cell["tile"].to_numpy()
    order = np.argsort(tiles)
    for row_idx in np.split(order, np.flatnonzero(np.diff(tiles[order])) + 1):
        query_idx = row_idx[is_probe[row_idx]]
        candidate_idx = row_idx[~is_probe[row_idx]]
        if len(query_idx) and len(candidate_idx):
            yield nearest_pairs(block.take(query_idx), block.take(candidate_idx), k)
