"""Near-duplicate document detection using SimHash fingerprints and pivot-based pruning.

By the triangle inequality, if two fingerprints are within Hamming distance r, their distances to
any pivot (reference fingerprint) differ by at most r. Each fingerprint gets a vector of pivot
distances. A pair is pruned if its vectors differ by more than r for any pivot, and only the
remaining candidates are compared. Fingerprints are deduplicated first and sent to tasks in
bounded-size buckets, so the distance tables do not grow with the corpus.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    length,
    lit,
    lower,
    octet_length,
    split,
    translate,
    when,
)

from tallyhouse.llm.arrays import slice_batches, sizes_to_segment_ids
from tallyhouse.llm.fingerprints import (
    build_candidate_buckets,
    explode_shingles,
    compute_simhash,
)
from tallyhouse.llm.frames import quoted_columns, deduplicate_by_id, sanitize_text
from tallyhouse.operators.components import connected_components, find_component_roots
from tallyhouse.operators.joins import ROWS_PER_SALT, broadcast_if_small, salted_join
from tallyhouse.storage import materialize

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TABLE_ROWS = 500_000


def shingle_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint), weighting every shingle of the full text equally.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    text = col("text")
    is_ascii = length(text) == octet_length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    words = array_remove(split(sanitize_text(lowercased), r"[\x20\x09-\x0D]"), "")
    return compute_simhash(
        explode_shingles(docs, ["doc_id"], words, shingle_words), ["doc_id"], lit(1)
    )


def find_near_pairs(
    buckets: pa.ListArray, pivots: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of fingerprint pairs that share a bucket and differ in at most `radius` bits.

    Each bucket is sorted by distance to the first pivot, so a row's candidates immediately follow
    it. They are scanned at increasing offsets, vectorized over all rows.
    """
    fingerprints = buckets.flatten().to_numpy().view(np.uint64)
    # Distances are below 128, so sort keys from different buckets are never within the radius.
    sort_keys = 256 * sizes_to_segment_ids(buckets.value_lengths()) + np.bitwise_count(
        fingerprints ^ pivots[0]
    )
    order = np.argsort(sort_keys)
    fingerprints, sort_keys = fingerprints[order], sort_keys[order]
    distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], 1
    ).view(np.int8)
    scan_ends = np.searchsorted(sort_keys, sort_keys + radius, "right")
    rows = np.arange(len(fingerprints))
    for offset in count(1):
        rows = rows[rows + offset < scan_ends[rows]]
        if not len(rows):
            return
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(1) <= radius
        ]
        left = fingerprints[candidates]
        right = fingerprints[candidates + offset]
        is_match = np.bitwise_count(left ^ right) <= radius
        if is_match.any():
            yield left[is_match].view(np.int64), right[is_match].view(np.int64)


def _spanning_edges(
    buckets: pa.ListArray, pivots: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Reduce the matching pairs to at most one edge per fingerprint, preserving connectivity."""
    fingerprints = np.unique(buckets.flatten())
    roots = np.arange(len(fingerprints))
    for pairs in find_near_pairs(buckets, pivots, radius):
        roots = find_component_roots(
            roots[np.searchsorted(fingerprints, pairs)], len(fingerprints)
        )[roots]
    is_non_root = fingerprints[roots] != fingerprints
    return pa.record_batch(
        [fingerprints[is_non_root], fingerprints[roots[is_non_root]]], ["a", "b"]
    )


def fingerprint_links(
    distinct_fingerprints: DataFrame,
    radius: int,
    pivot_count: int = 32,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `radius` bits.

    Each task merges the pairs it finds, so a dense group's edge count is linear in its size.
    """
    pivots = np.random.default_rng(0).integers(0, 2**64, pivot_count, np.uint64)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _TABLE_ROWS // bucket_size + 1):
            yield _spanning_edges(batch["members"], pivots, radius)

    buckets = build_candidate_buckets(
        distinct_fingerprints, radius, bucket_size
    ).select("members")
    return buckets.mapInArrow(build_edges, "a long, b long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), labelling each component by its minimum doc_id.

    Documents are connected if their fingerprints differ in at most `radius` bits. A text that is
    null or has no words gets fingerprint 0 and is matched like any other. Rows that share a doc_id
    are treated as parts of one document, and rows with a null doc_id are excluded. Empty input
    returns no rows. A very long text takes about ten times its size in memory.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    fingerprints = materialize(
        shingle_fingerprints(docs_with_id, shingle_words), "fingerprints"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        ),
        "distinct_fingerprints",
    )
    edges = materialize(
        fingerprint_links(distinct_fingerprints, radius), "fingerprint_links"
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    duplicates = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        ),
        "shared_fingerprints",
    )
    min_ids = duplicates.groupBy("component").agg(F.min("first_id").alias("least_id"))
    labels = salted_join(duplicates, min_ids, ["component"], ROWS_PER_SALT)
    return salted_join(
        fingerprints, labels, ["fingerprint"], ROWS_PER_SALT, "left"
    ).selectExpr("doc_id", "fingerprint", "coalesce(least_id, doc_id) AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the minimum doc_id in each group, preserving all columns.

    Rows are deduplicated by doc_id first. Rows with a null doc_id are all kept without comparison.
    """
    deduplicated = deduplicate_by_id(docs, "doc_id")
    groups = find_near_duplicate_groups(deduplicated, shingle_words, radius)
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id"), "surplus_ids"
    )
    return deduplicated.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select(*quoted_columns(docs))
