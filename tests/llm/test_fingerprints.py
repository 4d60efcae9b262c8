import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from tallyhouse.llm import fingerprints
from tests.helpers import assert_rows, evaluate, frame, explain_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    hamming_distance,
    clustered_fingerprints,
    documents,
    reference_weighted_fingerprint,
    generate_text,
    with_clashing_columns,
)


def test_fingerprints_match_reference_simhash_without_python_udfs(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1),
                "y" * 99 + " z z",
                generate_text(2, 30_000),
            ]
        ),
        (None, "a b"),
    ]
    actual_df = fingerprints.fingerprint_documents(
        with_clashing_columns(documents(spark, rows * 2))
    )
    assert_rows(
        actual_df,
        [(doc_id, reference_weighted_fingerprint(text)) for doc_id, text in rows],
    )
    assert not re.search("Python|InArrow|ArrowEval", explain_plan(actual_df))


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    variants = [text.upper().replace(" ", "\t "), text[:-500] + other_text[:500]]
    variants += [text[:7000] + other_text[7000:], other_text]
    df = fingerprints.fingerprint_documents(documents(spark, enumerate(variants)))
    similarity = fingerprints.estimate_cosine_similarity(
        col("fingerprint"), lit(reference_weighted_fingerprint(text))
    )
    (exact,), (near,), (partial,), (unrelated,) = (
        df.orderBy("doc_id").select(similarity).collect()
    )
    assert 1 == exact > near > partial > unrelated >= 0


def test_hex_is_unsigned_and_padded(spark):
    actual = evaluate(spark, fingerprints.as_hex("x"), "long", [0, 171, -1])
    assert actual == ["0" * 16, "0" * 14 + "ab", "f" * 16]


@pytest.mark.parametrize("radius, bucket_size", [(0, 4), (2, 8), (3, 1000), (5, 64)])
def test_block_tables_find_each_near_duplicate_pair_once(spark, radius, bucket_size):
    hashes = clustered_fingerprints()
    distinct_df = frame(spark, "fingerprint long", zip(hashes))
    expected = [
        (a, b, d)
        for a, b in combinations(hashes, 2)
        if (d := hamming_distance(a, b)) <= radius
    ]
    assert_rows(
        fingerprints.find_near_fingerprint_pairs(distinct_df, radius, bucket_size),
        expected,
    )


def test_candidate_buckets_respect_size_limit(spark):
    distinct_df = spark.range(200).toDF("fingerprint")
    buckets_df = fingerprints.build_candidate_buckets(distinct_df, 1, 8)
    assert buckets_df.agg(F.max(size("members"))).first()[0] <= 8


def test_neighbour_counts_include_exact_duplicates(spark):
    hashes = [0, 0, 0, 0b111, 0b1111, -1, None]
    df = frame(spark, "neighbours int, fingerprint long", [(9, h) for h in hashes])
    assert_rows(
        fingerprints.count_neighbours(df), zip(hashes, [3, 3, 3, 4, 1, 0, None])
    )
    assert fingerprints.count_neighbours(df.limit(0)).collect() == []


def test_neighbour_counts_match_brute_force(spark):
    hashes = [
        h for n, h in enumerate(clustered_fingerprints()) for _ in range(1 + n % 3)
    ]
    expected = [
        (a, sum(hamming_distance(a, b) <= 3 for b in hashes) - 1) for a in hashes
    ]
    df = frame(spark, "fingerprint long", zip(hashes))
    assert_rows(fingerprints.count_neighbours(df), expected)
