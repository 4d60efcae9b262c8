"""Test periodic run detection against a brute-force search of every period at every word."""

import random
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import periodic_runs
from tallyhouse.llm.periodic_runs import (
    RunDetector,
    find_periodic_runs,
    most_repeated_run,
)
from tests.helpers import explain_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_collapse_runs,
    reference_periodic_runs,
    reference_split_words,
    generate_text,
    with_clashing_columns,
)


def detect_runs(words, *limits: int) -> list[tuple]:
    detector = RunDetector(*limits)
    return sorted(
        detector.extend(words) + detector.finish(), key=lambda r: (r.start, r.period)
    )


def nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = nested_repeats(rng, depth - 1)
    repeated = (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]
    return rng.choices("abc", k=rng.randint(0, 3)) + repeated + nested_repeats(rng, 0)


def test_all_short_binary_sequences_match_reference():
    for words in product("ab", repeat=13):
        assert detect_runs(words, 4, 0) == reference_periodic_runs(words, 4, 0)


def test_detects_runs_of_exactly_four_periods_at_every_alignment():
    for period, start in product(range(2, 36), range(70)):
        words = [*range(-start, 0), *[*range(period)] * 4, "end"]
        assert detect_runs(words) == [(start, 4 * period, period)]
        assert detect_runs(words[:-2]) == []


@pytest.mark.parametrize("limits", [(4, 6), (5, 20)])
def test_nested_and_overlapping_runs(limits):
    for seed in range(300):
        words = nested_repeats(random.Random(seed), 3)
        assert detect_runs(words, *limits) == reference_periodic_runs(words, *limits)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_MODULUS", 1)
    for seed in range(50):
        words = nested_repeats(random.Random(seed), 3)
        assert detect_runs(words) == reference_periodic_runs(words)


def test_run_is_emitted_on_first_mismatching_word():
    detector = RunDetector()
    emitted = [detector.extend([word]) for word in "xababababay"]
    assert emitted == [[]] * 10 + [[(1, 9, 2)]]


def test_long_near_identical_runs_do_not_take_quadratic_time():
    words = (["a"] * 20_000 + ["b"]) * 4
    inner_runs = [(start, 20_000, 1) for start in range(0, len(words), 20_001)]
    assert detect_runs(words) == [
        inner_runs[0],
        (0, len(words), 20_001),
        *inner_runs[1:],
    ]


@pytest.mark.parametrize("unit", ["a", "abc", "the cat and the dog".split()])
def test_block_comparison_count_is_independent_of_run_length(monkeypatch, unit):
    def count_comparisons(repeats: int) -> int:
        detector = RunDetector()
        monkeypatch.setattr(detector, "_catch", spy := Mock(wraps=detector._catch))
        assert detector.extend([*unit * repeats, "end"]) == [
            (0, len(unit) * repeats, len(unit))
        ]
        return spy.call_count

    assert count_comparisons(5_000) == count_comparisons(50)


def test_detects_outer_run_when_blocks_end_inside_inner_runs():
    for inner_unit, repeats, start in product(
        ["a", "ab", "aab"], range(2, 12), range(33)
    ):
        words = [*range(start), *(inner_unit * repeats + "c") * 4]
        assert detect_runs(words) == reference_periodic_runs(words)


def test_rejects_min_repeats_below_four(spark):
    with pytest.raises(ValueError, match="four periods"):
        find_periodic_runs(documents(spark, []), min_repeats=3)


def test_edge_case_rows_match_reference_and_preserve_columns(spark):
    repetitive_texts = [
        " \t".join(nested_repeats(random.Random(seed), 3)) for seed in range(20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_text(1),
        "é x\x0b" * 6,
        "a A a a a a",
        "w" * 300_000,
    ]
    rows = [*enumerate(texts), (None, "no " * 7), (None, "no " * 7)]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("runs", lit(0))
    result_df = find_periodic_runs(docs)
    assert result_df.columns == [*docs.columns, "collapsed"]
    assert "Exchange" not in explain_plan(result_df)
    for (doc_id, text), row in zip(rows, result_df.collect(), strict=True):
        runs = reference_periodic_runs(reference_split_words(text))
        assert (row.doc_id, row.text, [*map(tuple, row.runs)]) == (doc_id, text, runs)
        assert row.collapsed == reference_collapse_runs(
            reference_split_words(text), runs
        )
    assert find_periodic_runs(documents(spark, [])).collect() == []


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    texts = [
        "x y " * 4 + "a b " * 6 + "c " * 6,
        "a b " * 6 + "c d e " * 6 + "c",
        "plain words",
    ]
    result_df = find_periodic_runs(documents(spark, enumerate(texts)))
    top_runs = [
        run for (run,) in result_df.select(most_repeated_run(col("runs"))).collect()
    ]
    assert top_runs == [(8, 12, 2), (12, 19, 3), None]
