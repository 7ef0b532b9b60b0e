"""Test SimHash clustering against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    assert_extra_columns_unchanged,
    random_words,
    collect_row_counts,
    table,
    with_conflicting_columns,
)
from tests.support.brute_force import connected_components
from wedgework.llm.kernels.pigeonhole import (
    BitPartitioning,
    allocate_thresholds,
    group_correlated_bits,
    to_bits,
)
from wedgework.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    cluster_near_duplicates,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles
    )
    bit_counts = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))
    )


def near_duplicate_clusters(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return sorted(map(sorted, connected_components(set(fingerprints), edges)))


@pytest.fixture(scope="module")
def odd_docs():
    rng = random.Random(0)
    originals = [random_words(rng, 300) for _ in range(4)]
    docs = [(n, " ".join(originals[n % 4][n // 4 :])) for n in range(10, 70)]
    docs += [(n, "The same\ttext É") for n in range(100, 140)] + [
        (99, "the SAME text É\n")
    ]
    docs += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, ""),
        (None, "no id"),
        (4, "x y " * 100_000),
    ]
    return docs + [(5, "twice"), (5, "twice"), (5, "another text")]


def test_thresholds_minimize_cost_without_false_negatives():
    costs = np.random.default_rng(0).lognormal(sigma=2, size=(4, 50, 5)).cumsum(axis=2)
    allocations = [
        t for t in itertools.product(range(-1, 5), repeat=4) if sum(t) == 4 - 4 + 1
    ]
    for query_costs, thresholds in zip(
        costs.transpose(1, 0, 2), allocate_thresholds(costs).T
    ):
        total_costs = {
            t: sum(row[n] for row, n in zip(query_costs, t) if n >= 0)
            for t in allocations
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, 3::4] = bits[:, [3]]
    partitions = group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(partitions[0]) == list(range(3, 64, 4))
    assert sorted(sum(partitions, [])) == list(range(64))


def test_candidate_estimates_are_exact_for_single_subpartition():
    fingerprints = np.random.default_rng(0).integers(2**16, size=300)
    partitioning = BitPartitioning([range(8), range(8, 64)], max_distance=3)
    selectivities = partitioning.candidate_shares(
        fingerprints,
        partitioning.distance_shares(partitioning.histograms(fingerprints)),
    )
    distances = (
        to_bits(fingerprints)[:, None, :8] != to_bits(fingerprints)[:, :8]
    ).sum(axis=2)
    assert np.allclose(
        selectivities[0], (distances[..., None] <= np.arange(4)).mean(axis=1)
    )


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_skewed_buckets_preserve_connected_components(strained, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for n in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.append(
            (rng.choice(fingerprints) if n % 2 else fingerprints[0])
            ^ sum(1 << b for b in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = table(strained, zip(fingerprints), "fingerprint bigint")
    edges = link_similar_fingerprints(
        fingerprints_df, len(fingerprints), max_distance=max_distance, tile_rows=40
    ).collect()
    assert sorted(
        map(sorted, connected_components(fingerprints, edges))
    ) == near_duplicate_clusters(fingerprints, max_distance)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_clusters_edge_case_rows(request, session, odd_docs):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in odd_docs]
    cluster_ids = {
        value: min(
            (
                doc_id
                for doc_id, fingerprint in rows
                if fingerprint in cluster and doc_id is not None
            ),
            default=None,
        )
        for cluster in near_duplicate_clusters({value for _, value in rows}, 4)
        for value in cluster
    }
    docs = with_conflicting_columns(
        table(request.getfixturevalue(session), odd_docs), "fingerprint"
    )
    assert collect_row_counts(cluster_near_duplicates(docs)) == Counter(
        (*row, cluster_ids[row[1]]) for row in rows
    )


def test_keeps_exactly_one_row_per_cluster(spark, odd_docs):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in odd_docs]
    docs = with_conflicting_columns(table(spark, odd_docs))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        (
            min(
                (
                    doc_id
                    for doc_id, fingerprint in rows
                    if fingerprint in cluster and doc_id is not None
                ),
                default=None,
            ),
        )
        for cluster in near_duplicate_clusters({value for _, value in rows}, 4)
    )
    assert_extra_columns_unchanged(deduped_df)


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
