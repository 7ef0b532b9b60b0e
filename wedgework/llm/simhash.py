"""SimHash near-duplicate clustering, with exact search by the generalized pigeonhole principle.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Global statistics
determine the bit partitioning and each fingerprint's probe thresholds. Tasks verify the candidate
pairs in their buckets and emit a spanning forest rather than every matching pair.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.kernels import label_components
from wedgework.llm.chunks import as_bytes, iter_chunks, map_chunks, sum_chunks
from wedgework.llm.frames import (
    doc_key,
    write_scratch_table,
    unique_column_name,
    join_annotations,
)
from wedgework.llm.kernels.pigeonhole import (
    N_BITS,
    PIECE_BITS,
    BitPartitioning,
    allocate_thresholds,
    group_correlated_bits,
    to_bits,
)
from wedgework.llm.kernels.words import concat_ranges
from wedgework.llm.tiles import group_in_cells
from wedgework.operators.components import connected_components, with_component_totals
from wedgework.plans.scratch import discard, materialize
from wedgework.plans.skew import KeyProfile, profile_keys

HASH_SEED = 42
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_ROWS_PER_CELL = 500_000
_PAIRS_PER_BATCH = 1 << 20
_FINGERPRINTS_PER_BATCH = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row of `docs`.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit of the 64-bit
    `fingerprint` is set if it is set in more than half of the shingles' XXH64 hashes; a text
    shorter than `shingle_words` is a single shingle. Fingerprints within Hamming distance
    `max_distance` are linked, and `component_id` is the minimum id in the connected component.
    Buckets with more than `tile_rows` rows are split across tasks.

    Texts that are null or have no words get fingerprint 0 and are clustered normally. Duplicate
    rows are preserved. Rows with null ids are clustered but never supply the `component_id`, which
    is null if the cluster has only such rows. Other columns are ignored. Texts are never truncated,
    and empty input produces empty output.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance, tile_rows)
    return clusters.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one unmodified row of `docs` per cluster (see `cluster_near_duplicates`).

    The row with the minimum id is kept. Null ids sort last, and a row hash breaks ties.
    """
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "doc_key", "count")
    representatives = write_scratch_table(
        _assign_clusters(docs, shingle_words, max_distance, tile_rows)
        .groupBy("component", "doc_id", "doc_key")
        .count()
        .groupBy("component")
        .agg(F.min(sort_key).alias("keeper"))
        .select("keeper.doc_key", "keeper.doc_id", "keeper.count")
    )
    annotated, annotation_col = join_annotations(docs, representatives.hashed())
    deduped = annotated.filter(F.col(annotation_col).isNotNull())
    if not representatives.rows.filter("count > 1").isEmpty():
        rank_col = unique_column_name(deduped, "rank")
        window = Window.partitionBy(F.col(annotation_col)).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        deduped = (
            deduped.withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    return deduped.drop(annotation_col)


def link_similar_fingerprints(
    fingerprints: DataFrame, n: int, *, max_distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Return edges `(a, b)` with the same connectivity as all pairs within `max_distance` bits.

    `fingerprints` must be a materialized table with `n` distinct `fingerprint` values.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must be between 0 and {N_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    partitioning = _fit_partitioning(fingerprints, max(n, 2), max_distance)
    uniform_threshold = max_distance // len(partitioning.partitions)
    cells = group_in_cells(
        _build_index_and_probes(fingerprints, n, partitioning),
        "fingerprint",
        n_entries=n
        * int(
            partitioning.n_probes()[:, uniform_threshold].sum()
            + len(partitioning.partitions)
        ),
        tile_rows=tile_rows,
        cell_rows=_ROWS_PER_CELL,
    )

    def verify_candidates(cell: pa.Table) -> pa.Table:
        return _find_spanning_links(cell, max_distance)

    return cells.applyInArrow(verify_candidates, "a bigint, b bigint")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    if not (words := text.lower().split()):
        return 0
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    is_set = to_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(np.packbits(is_set, bitorder="little"), "little", signed=True)


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's `doc_key`, `doc_id`, `fingerprint`, `component` and `component_id`."""

    def fingerprint_texts(chunk: pa.RecordBatch) -> dict:
        fingerprints = [
            simhash(text, shingle_words) for text in as_bytes(chunk["text"])
        ]
        return {
            "doc_key": chunk["doc_key"],
            "doc_id": chunk["doc_id"],
            "fingerprint": fingerprints,
        }

    texts = docs.select(doc_key(), F.col("doc_id").cast("bigint"), "text")
    schema = "doc_key bigint, doc_id bigint, fingerprint bigint"
    fingerprinted = materialize(map_chunks(texts, fingerprint_texts, schema))
    profile = profile_keys(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n")
        ),
        "fingerprint",
        "n",
    )
    edges = materialize(
        link_similar_fingerprints(
            profile.table,
            profile.n_keys,
            max_distance=max_distance,
            tile_rows=tile_rows,
        )
    )
    clusters = write_scratch_table(_find_duplicate_clusters(profile, edges))
    discard(profile.table, edges)
    return profile.hot.join(
        fingerprinted, clusters.rows, "fingerprint", "left", clusters.n_rows
    ).withColumns(
        {
            "component": F.coalesce("component", "fingerprint"),
            "component_id": F.coalesce("component_id", "doc_id"),
        }
    )


def _find_duplicate_clusters(profile: KeyProfile, edges: DataFrame) -> DataFrame:
    """Return `(fingerprint, component, component_id)` for clusters with more than one row."""
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labeled = with_component_totals(
        components.join(profile.table, "fingerprint"), component_id=F.min("first_id")
    )
    return (
        profile.table.join(labeled.drop("first_id", "n"), "fingerprint", "left")
        .filter("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint",
            "component",
            "coalesce(component_id, first_id) AS component_id",
        )
    )


def _fit_partitioning(
    fingerprints: DataFrame, n: int, max_distance: int
) -> BitPartitioning:
    """Fit partitions about `log2(n)` bits wide, so unrelated fingerprints rarely share a key."""

    def count_bit_pairs(chunk: pa.RecordBatch) -> np.ndarray:
        bits = to_bits(chunk["fingerprint"].to_numpy()).astype(np.float32)
        return (bits.T @ bits).astype(np.int64)

    # Thresholds above 2 need too many probes; at `max_distance` partitions, allocation is fixed.
    min_partitions = max_distance // 3 + 1
    max_partitions = max(max_distance, 1)
    n_partitions = min(
        max(math.ceil(N_BITS / math.log2(n)), min_partitions), max_partitions
    )
    cooccurrences = sum_chunks(fingerprints, count_bit_pairs, (N_BITS, N_BITS))
    return BitPartitioning(
        group_correlated_bits(cooccurrences, n, n_partitions), max_distance
    )


def _build_index_and_probes(
    fingerprints: DataFrame, n: int, partitioning: BitPartitioning
) -> DataFrame:
    """Return `(bucket, is_probe, fingerprint)` for index keys and within-threshold probe keys."""

    def compute_histograms(chunk: pa.RecordBatch) -> np.ndarray:
        return partitioning.histograms(chunk["fingerprint"].to_numpy())

    histograms = sum_chunks(
        fingerprints, compute_histograms, (len(partitioning.pieces), 1 << PIECE_BITS)
    )
    distance_shares = partitioning.distance_shares(histograms)
    probe_costs = _PROBE_COST * partitioning.n_probes()[:, None, :]

    def build_entries(
        values: np.ndarray, partition_idx: int, threshold: int, is_probe: bool
    ) -> pa.RecordBatch:
        keys = partitioning.keys(values, partition_idx, threshold)
        return pa.record_batch(
            {
                "number": np.full(keys.size, partition_idx, np.int8),
                "key": keys.ravel(),
                "is_probe": np.full(keys.size, is_probe),
                "fingerprint": np.repeat(values, keys.shape[1]),
            }
        )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for start in range(0, chunk.num_rows, _FINGERPRINTS_PER_BATCH):
                batch = (
                    chunk["fingerprint"]
                    .slice(start, _FINGERPRINTS_PER_BATCH)
                    .to_numpy()
                )
                costs = (
                    n * partitioning.candidate_shares(batch, distance_shares)
                    + probe_costs
                )
                for partition_idx, thresholds in enumerate(allocate_thresholds(costs)):
                    yield build_entries(batch, partition_idx, 0, False)
                    for threshold in np.unique(thresholds[thresholds >= 0]):
                        yield build_entries(
                            batch[thresholds == threshold],
                            partition_idx,
                            threshold,
                            True,
                        )

    schema = "number tinyint, key bigint, is_probe boolean, fingerprint bigint"
    return fingerprints.mapInArrow(generate_entries, schema).select(
        F.xxhash64("number", "key").alias("bucket"), "is_probe", "fingerprint"
    )


def _find_spanning_links(cell: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with its tile's index entries and return a spanning forest of matches."""
    is_probe = cell["is_probe"].to_numpy()
    tiles = cell["tile"].to_numpy()
    fingerprints = cell["fingerprint"].to_numpy()
    # Either endpoint can find an edge, so a probe only checks index entries that sort before it.
    order = np.lexsort((~is_probe, fingerprints, tiles))
    is_probe = is_probe[order]
    tiles = tiles[order]
    fingerprints = fingerprints[order]
    indexed = fingerprints[~is_probe]
    probes = fingerprints[is_probe]
    tile_starts = np.searchsorted(tiles[~is_probe], tiles[is_probe])
    n_candidates = np.cumsum(~is_probe)[is_probe] - tile_starts

    edges = pa.table({"a": indexed[:0], "b": indexed[:0]})
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(n_candidates) // _PAIRS_PER_BATCH)) + 1
    )
    for probe_indices in np.split(np.arange(len(probes)), split_points):
        a = np.repeat(probes[probe_indices], n_candidates[probe_indices])
        b = indexed[
            concat_ranges(tile_starts[probe_indices], n_candidates[probe_indices])
        ]
        if (
            is_match := np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        ).any():
            edges = pa.concat_tables(
                [edges, pa.table({"a": a[is_match], "b": b[is_match]})]
            )
            edges = label_components(edges).rename_columns(["a", "b"])
    return edges.filter(edges["a"].to_numpy() != edges["b"].to_numpy())
