from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.llm.mixing import Margin, calibrate, sample_mixture, allocate_targets
from tallyhouse.llm.queries import mixed_sample
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import assert_rows, frame, stored_rows
from tests.llm.samples import plain_ids, with_clashing_columns

SCHEMA = "doc_id long, source string, lang string, size long"
TARGETS = {
    "source": {"web": 0.4, "books": 0.4, "code": 0.2},
    "lang": {"aa": 0.5, "": 0.5},
    "theme": {"0": 0.3, "1": 0.3, "2": 0.4},
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with correlated dimensions, skewed towards the web source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'code' END AS source",
        "if(id % 7 < if(id % 10 < 6, 5, 3), 'aa', NULL) AS lang",
        "least(id % 11 div 3, 2) AS theme",
        "1 + id % 13 * (1 + id % 2) AS size",
    )


def token_shares(df, column: str, token_count) -> dict[str, float]:
    label = coalesce(col(column).cast("string"), lit(""))
    totals = dict(df.groupBy(label).agg(F.sum(token_count)).collect())
    return {value: size / sum(totals.values()) for value, size in totals.items()}


def test_expected_and_sampled_shares_match_target_margins(corpus):
    margins = [Margin(col(n), weights) for n, weights in TARGETS.items()]
    size = col("size")
    rates_df = calibrate(corpus, size, margins, 0.6).rated(corpus)
    probability = col("probability")
    sample_df = sample_mixture(corpus, size, margins, 0.6)
    for name, weights in TARGETS.items():
        assert token_shares(rates_df, name, size * probability) == pytest.approx(
            weights, abs=1e-6
        )
        assert token_shares(sample_df, name, size) == pytest.approx(weights, abs=0.01)
    keep_share, max_probability = rates_df.agg(
        F.sum(size * probability) / F.sum(size), F.max(probability)
    ).first()
    assert (keep_share, max_probability) == pytest.approx((0.6, 1.0))


def test_calibration_matches_standard_raking_in_fewer_sweeps(corpus):
    cells = Counter()
    for *values, size in corpus.groupBy(*TARGETS).sum("size").collect():
        cells[tuple("" if value is None else str(value) for value in values)] = size
    weights, budget, sweeps, max_error = (
        dict.fromkeys(cells, 1.0),
        0.6 * cells.total(),
        0,
        1.0,
    )
    while max_error > 1e-7:
        sweeps, max_error = sweeps + 1, 0.0
        for dim, shares in enumerate(TARGETS.values()):
            for value, share in shares.items():
                matching_cells = [cell for cell in cells if cell[dim] == value]
                total = sum(
                    cells[cell] * min(1, weights[cell]) for cell in matching_cells
                )
                weights |= {
                    cell: weights[cell] * share * budget / total
                    for cell in matching_cells
                }
                max_error = max(max_error, abs(total - share * budget) / cells.total())

    fit = calibrate(
        corpus, col("size"), [Margin(col(n), w) for n, w in TARGETS.items()], 0.6
    )
    assert fit.converged and fit.sweeps < sweeps
    for source, lang, theme, p in (
        fit.rated(corpus).drop("doc_id", "size").distinct().collect()
    ):
        assert p == pytest.approx(
            min(1, weights[source, lang or "", str(theme)]), abs=1e-4
        )


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    def collect_sample(df, seed):
        return sorted(
            sample_mixture(
                df, col("size"), [Margin(col("source"))], 0.01, seed
            ).collect()
        )

    assert (
        collect_sample(corpus, 1)
        == collect_sample(corpus.repartition(7), 1)
        != collect_sample(corpus, 2)
    )


def test_allocate_targets_redistributes_shortfall():
    targets = allocate_targets(
        np.array([1, 1, 2, 0.0]), np.array([5, 30, 900, 50.0]), 100
    )
    assert targets.tolist() == [5, 30, 65, 0]


def test_long_tail_sources_use_square_root_weighting(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id < 10000, -1, id % 2000) AS source"
    )
    sample_df = sample_mixture(df, lit(1), [Margin(col("source"))])
    hot_key_share = sample_df.filter("source = -1").count() / sample_df.count()
    assert hot_key_share == pytest.approx(100 / (100 + 2000 * 10**0.5), abs=0.003)


@pytest.mark.parametrize("broadcast_limit", ["0", "10000000"])
def test_rare_values_are_calibrated_individually(spark, settings, broadcast_limit):
    settings(BROADCAST_LIMIT_SETTING, broadcast_limit)
    sizes = np.array([100_000, *(1 + n % 200 for n in range(2000))])
    df = frame(
        spark,
        SCHEMA,
        [(n, str(n), "aa", size) for n, size in enumerate(sizes.tolist())],
    )
    rates_df = calibrate(df, col("size"), [Margin(col("source"))]).rated(df)
    expected = allocate_targets(sizes**0.5, sizes, sizes.sum() / 2) / sizes
    assert [row.probability for row in sorted(rates_df.collect())] == pytest.approx(
        expected.tolist()
    )


def test_distributed_fit_matches_in_memory_fit(spark, settings):
    cells = [
        ("a", "x", 900),
        ("a", None, 301),
        ("b", "x", 300),
        ("b", None, 100),
        ("c", "y", 0),
    ]
    df = frame(spark, SCHEMA, [(n, *cell) for n, cell in enumerate(cells)])
    margins = [Margin(col("source"), {"a": 2, "b": 1}), Margin(col("lang"))]

    def fit_probabilities() -> list[float]:
        rates_df = calibrate(df, col("size"), margins, 0.3).rated(df)
        return [row.probability for row in sorted(rates_df.collect())]

    in_memory = fit_probabilities()
    settings(BROADCAST_LIMIT_SETTING, "100")
    assert (
        fit_probabilities() == pytest.approx(in_memory, rel=1e-9) and in_memory[-1] == 0
    )


def test_conflicting_margins_favour_first_and_log_non_convergence(spark, caplog):
    df = frame(spark, SCHEMA, [(1, "a", "x", 10), (2, "b", "y", 10)])
    margins = [
        Margin(col("source"), {"a": 3, "b": 1}),
        Margin(col("lang"), {"x": 1, "y": 3}),
    ]
    fit = calibrate(df, col("size"), margins)
    assert_rows(fit.rated(df).select("doc_id", "probability"), [(1, 0.75), (2, 0.25)])
    assert not fit.converged and "0.25 of all tokens off" in caplog.text


def test_handles_edge_case_rows(spark):
    expected = [
        (None, None, None, None),
        (1, "", "aa", 5),
        (1, "", "aa", 5),
        (2, None, "bb", -3),
    ]
    df = with_clashing_columns(
        frame(spark, SCHEMA, [*expected, (3, "unnamed", "aa", 9)])
    )
    margins = [Margin(col("source"), {"": 1, "absent": 1}), Margin(col("lang"))]
    sample_df = sample_mixture(df, col("size"), margins, keep_share=1)
    assert_rows(
        sample_df, with_clashing_columns(frame(spark, SCHEMA, expected)).collect()
    )
    assert sample_mixture(df.limit(0), col("size"), margins).collect() == []
    assert sample_mixture(df, lit(0), margins).count() == 5


def test_query_samples_about_half_of_tokens_and_favours_low_resource_languages(
    spark, data_dir
):
    docs = stored_rows(data_dir, "documents")
    tokens = {doc["doc_id"]: len(plain_ids(doc["text"])) + 1 for doc in docs}
    sample = mixed_sample(spark, data_dir).collect()
    assert all(
        row.tokens == tokens[row.doc_id] and 0 < row.probability <= 1 for row in sample
    )
    assert sum(row.tokens for row in sample) / sum(tokens.values()) == pytest.approx(
        0.5, abs=0.07
    )
    before = Counter(doc["lang"] for doc in docs)
    after = Counter(row.lang for row in sample)
    assert after["en"] / before["en"] < 0.5 < after["es"] / before["es"]
