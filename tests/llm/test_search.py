import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import search
from tallyhouse.llm.queries import top_inner_products
from tallyhouse.llm.queries_sql import TOP_INNER_PRODUCTS
from tests.helpers import assert_matches_sql, assert_rows, evaluate, frame
from tests.llm.samples import with_clashing_columns

SCHEMA = "id long, vector array<long>"


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def clamped_inner_product(left: list[int], right: list[int]) -> int:
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(left, right))))

    results = []
    for query_id, query_vector in queries:
        top_matches = sorted(
            (-clamped_inner_product(query_vector, vector), id)
            for id, vector in rows
            if id != query_id
        )[:k]
        results += [
            (query_id, rank, id, -neg_score)
            for rank, (neg_score, id) in enumerate(top_matches, 1)
        ]
    return results


def clustered_vectors(count: int, spread: int) -> list[tuple]:
    rng = np.random.default_rng(count)
    centroids = rng.integers(-1000, 1000, (12, 8))
    vectors = centroids[np.arange(count) % 12] + rng.integers(
        -spread, spread + 1, (count, 8)
    )
    return list(enumerate(vectors.tolist()))


@pytest.mark.parametrize("spread", [1, 40, 2000])
def test_top_k_matches_brute_force_with_many_duplicate_vectors(spark, spread):
    rows = clustered_vectors(600, spread)
    rows += [(id, rows[0][1]) for id in range(-300, 0)]
    queries = [*rows[::9], (1000, [0] * 8)]
    index = search.build_index(frame(spark, SCHEMA, rows), max_shard_rows=150)
    result_df = search.top_k(index, frame(spark, SCHEMA, queries), 7, block_queries=20)
    assert_rows(result_df, brute_force_top_k(rows, queries, 7))
    assert index.rows.groupBy("shard").count().agg(F.max("count")).first()[0] == 150


def test_search_prunes_most_comparisons_for_clustered_vectors(spark, monkeypatch):
    rows = clustered_vectors(3000, 20)
    comparison_counts = []
    original_scores = search._scores
    index = search.build_index(frame(spark, SCHEMA, rows))

    def scores_spy(queries, vectors):
        comparison_counts.append(len(queries) * len(vectors))
        return original_scores(queries, vectors)

    monkeypatch.setattr(search, "_scores", scores_spy)
    ids, vectors = zip(*rows[:30])
    queries = pa.table({"id": ids, "vector": vectors, "floor": [-(2**63)] * 30})
    actual = search.search_shards(queries, [index.rows.toArrow()], index.pivots, 5)
    expected = [
        (query_id, id, score)
        for query_id, _, id, score in brute_force_top_k(rows, rows[:30], 5)
    ]
    assert_rows(zip(*actual.to_pydict().values()), expected)
    assert sum(comparison_counts) < 0.2 * 30 * len(rows)


def test_queries_are_not_materialized_per_shard(spark, monkeypatch):
    def materialize_spy(df, purpose):
        materialized_df = original_materialize(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    rows = clustered_vectors(600, 2000)
    row_counts = []
    original_materialize = search.materialize
    index = search.build_index(frame(spark, SCHEMA, rows), max_shard_rows=20)
    monkeypatch.setattr(search, "materialize", materialize_spy)
    result_df = search.top_k(index, frame(spark, SCHEMA, rows[:50]), 1)
    assert_rows(result_df, brute_force_top_k(rows, rows[:50], 1))
    assert max(row_counts) == 50


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [3, -4]),
        (2, []),
        (3, [1]),
        (4, [2**62, 2**62]),
        (5, [-(2**62), 1, 5]),
    ]
    valid_rows += [(6, [2**30 + 1, 2**30 + 3]), (7, [2**30 + 5, 2**30 + 7])]
    rows = [*valid_rows, valid_rows[0], (8, None), (9, [1, None]), (None, [9, 9])]
    vectors_df = with_clashing_columns(frame(spark, SCHEMA, rows))
    result_df = search.top_k(search.build_index(vectors_df), vectors_df, 10)
    assert_rows(result_df, brute_force_top_k(valid_rows, valid_rows, 10))


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [])], [(1, [])])]
)
def test_top_k_is_empty_without_candidates_or_queries(spark, rows, queries):
    index = search.build_index(frame(spark, SCHEMA, rows))
    assert search.top_k(index, frame(spark, SCHEMA, queries), 3).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    quantized = evaluate(
        spark, search.quantize(col("x"), 1024), "array<float>", vectors
    )
    assert quantized == [[512, -1], [], None, None, None, None]


def test_top_inner_products_query_matches_sql(spark, data_dir, duck):
    assert_matches_sql(top_inner_products(spark, data_dir), duck, TOP_INNER_PRODUCTS)
