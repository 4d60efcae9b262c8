from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.queries import simhash_components
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import assert_rows, frame, reference_components, stored_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    hamming_distance,
    clustered_fingerprints,
    documents,
    reference_shingle_fingerprint,
    generate_text,
    with_clashing_columns,
)


def near_pairs(fingerprints: list[int], radius: int) -> set[frozenset]:
    return {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    }


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = {
        doc_id: reference_shingle_fingerprint(text) for doc_id, text in rows
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return [
        (id, fingerprints[id], component[0])
        for component in reference_components(edges)
        for id in component
    ]


@pytest.mark.parametrize("pivot_count", [1, 32])
def test_pivot_filtering_preserves_all_near_pairs(pivot_count):
    fingerprints = clustered_fingerprints()
    buckets = [fingerprints[::2], [], fingerprints[1::2]]
    pivots = np.random.default_rng(1).integers(0, 2**64, pivot_count, np.uint64)
    edge_batches = near_duplicates.find_near_pairs(pa.array(buckets), pivots, 2)
    actual = [
        frozenset(pair)
        for batch in edge_batches
        for pair in zip(*(endpoints.tolist() for endpoints in batch))
    ]
    assert len(actual) == len(set(actual))
    assert set(actual) == near_pairs(buckets[0], 2) | near_pairs(buckets[2], 2)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = clustered_fingerprints()
    fingerprints_df = frame(spark, "fingerprint long", zip(fingerprints))
    edges_df = near_duplicates.fingerprint_links(fingerprints_df, 2, bucket_size=16)
    assert reference_components(edges_df.collect()) == reference_components(
        near_pairs(fingerprints, 2)
    )


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    edges = near_duplicates.fingerprint_links(
        spark.range(1024).toDF("fingerprint"), 2
    ).collect()
    assert reference_components(edges) == [list(range(1024))] and len(edges) < 3 * 1024


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_near_duplicate_groups_match_brute_force(spark, settings, broadcast_limit):
    settings(BROADCAST_LIMIT_SETTING, broadcast_limit)
    words = generate_text(1, 700).split()
    sliding_windows = [
        " ".join(words[start : start + 600]) for start in range(0, 100, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A\x0bB",
        "a b",
        "É b",
        "é b",
        "a\u00a0b",
        *sliding_windows,
        *[generate_text(2)] * 30,
    ]
    rows = list(enumerate([*texts, generate_text(3, 30_000)], -5))
    docs = with_clashing_columns(documents(spark, [*rows, rows[20], (None, "a b")]))
    expected = brute_force_clusters(rows)
    assert any(
        hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
        if a[2] == b[2]
    )
    assert_rows(near_duplicates.find_near_duplicate_groups(docs), expected)


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        (3, generate_text(1)),
        (2, generate_text(1).upper()),
        (2, generate_text(1).upper()),
        (4, generate_text(2)),
    ]
    rows += [(5, None), (6, " "), (None, generate_text(1)), (None, generate_text(1))]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id"), zip([2, 4, 5, None, None]))
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).collect() == []


def test_simhash_components_query_matches_brute_force(spark, small_data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(small_data_dir, "documents")
    ]
    expected = [
        (id, f"{fingerprint % 2**64:016x}", group_id)
        for id, fingerprint, group_id in brute_force_clusters(rows)
    ]
    assert_rows(simhash_components(spark, small_data_dir), expected)
