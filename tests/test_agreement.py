"""Test series agreement matching against a brute-force pairwise comparison."""

import random
from itertools import product
from shutil import copytree

import pytest

from tallyhouse.operators.agreement import find_agreeing_series
from tallyhouse.plans.combined import indicator_label_matching
from tallyhouse.storage import materialize
from tests.helpers import assert_rows, frame, write_inputs

POINT_SCHEMA = "provider string, series int, place string, period int, value double"


def reference_agreement(series: dict[tuple[str, int], dict]) -> list[tuple]:
    matches = []
    for ((provider_a, id_a), points_a), ((provider_b, id_b), points_b) in product(
        series.items(), repeat=2
    ):
        overlap = [
            (points_a[key], points_b[key])
            for key in points_a
            if points_a[key] and points_b.get(key)
        ]
        agreement_count = sum(
            100 * abs(x - y) <= max(abs(x), abs(y)) for x, y in overlap
        )
        if (
            provider_a < provider_b
            and agreement_count >= 4
            and 5 * agreement_count >= 3 * len(overlap)
        ):
            matches.append((id_a, id_b, len(overlap), agreement_count))
    return matches


def as_points(spark, series: dict[tuple[str, int], dict]):
    rows = [
        (*series_key, *key, value)
        for series_key, points in series.items()
        for key, value in points.items()
    ]
    return frame(spark, POINT_SCHEMA, rows)


@pytest.mark.parametrize("points_per_block", [1_500, 10**6])
def test_finds_all_agreeing_pairs_with_exact_counts(
    spark, monkeypatch, points_per_block
):
    monkeypatch.setattr("tallyhouse.operators.agreement._COMPARISONS_AT_ONCE", 500)
    rng, series = random.Random(6), {}
    keys = [(f"p{place}", year) for place in range(30) for year in range(10)]
    base_values = {
        key: rng.choice([100.0, -100.0, 0.3, 5e-324, -1.7e308, 0.0]) for key in keys
    }
    factors = [1, 1, 1, 1, 1, 0.995, 0.99, 0.9899, 1.01, -1]
    for n in range(90):
        sampled_keys = rng.sample(keys, rng.choice([3, 12, 60, 300]))
        series["xyz"[n % 3], n] = {
            key: base_values[key] * rng.choice(factors) for key in sampled_keys
        }
    expected = reference_agreement(series)
    assert len(expected) > 100
    assert_rows(
        find_agreeing_series(as_points(spark, series), points_per_block), expected
    )


def test_spurious_candidate_pairs_are_not_materialized(spark, monkeypatch):
    row_counts = []

    def materialize_spy(*args):
        materialized_df = materialize(*args)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("tallyhouse.operators.agreement.materialize", materialize_spy)
    # All series agree in the first four years; only pairs (2k, 2k + 1) agree in the last four.
    series = {
        ("xy"[n % 2], n): {
            ("p", year): 1.1 ** (n // 2 * (year // 4)) for year in range(8)
        }
        for n in range(200)
    }
    result_df = find_agreeing_series(as_points(spark, series))
    assert_rows(result_df, [(n, n + 1, 8, 8) for n in range(0, 200, 2)])
    assert max(row_counts) <= 8 * len(series)


def test_empty_input_returns_no_pairs(spark):
    assert find_agreeing_series(frame(spark, POINT_SCHEMA, [])).collect() == []


def test_label_matching_excludes_identically_labelled_indicators(
    spark, small_data_dir, tmp_path
):
    labels = {
        "feed": "Made up",
        "cube_crime": "Made up",
        "stats_homicide": "Made up too",
    }
    series_rows = [
        (*label, None, "Oman", year, 1e15)
        for label in labels.items()
        for year in range(1900, 1905)
    ]
    input_dir = tmp_path / "inputs"
    copytree(small_data_dir, input_dir, ignore=lambda *_: ["provider_series.parquet"])
    input_dir.chmod(0o755)
    result_df = indicator_label_matching(
        spark, write_inputs(input_dir, provider_series=series_rows)
    )
    assert_rows(
        result_df.filter("indicator_a = 'Made up'").select("source_a", "source_b"),
        [("cube_crime", "stats_homicide"), ("feed", "stats_homicide")],
    )
