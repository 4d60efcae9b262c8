"""Validate approximate and model-based jobs against error bounds and held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators.agreement import find_agreeing_series
from tallyhouse.operators.bayes import fit_naive_bayes, predict_naive_bayes
from tallyhouse.plans import (
    combined,
    combined_sql,
    current_sql,
    incidents,
    loads_sql,
    models,
    series,
)
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import Journal
from tests.helpers import assert_rows, countries, frame, write_incidents, write_inputs


def test_distinct_counts_are_within_five_percent(spark, data_dir, duck):
    exact = duck.sql("""
        SELECT region_txt, iyear, count(*), count(DISTINCT eventid), count(DISTINCT gname),
               count(DISTINCT city)
        FROM incidents WHERE region_txt IS NOT NULL AND iyear IS NOT NULL
        GROUP BY region_txt, ROLLUP (iyear)
    """).fetchall()
    actual = {
        row[:3]: row[3:]
        for row in incidents.approx_incident_distincts(spark, data_dir).collect()
    }
    assert len(actual) == len(exact)
    for row in exact:
        assert actual[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark, tmp_path):
    rows = [
        {"eventid": 1, "region_txt": "R", "iyear": 2000, "gname": ""},
        {"eventid": 1, "region_txt": "R", "iyear": 2001, "gname": "Unknown"},
        {"eventid": 2, "region_txt": "R", "iyear": 2001},
        {"eventid": 3, "region_txt": "R", "city": "Undated"},
    ]
    expected = [
        ("R", 2000, 1, 1, 1, 0),
        ("R", 2001, 2, 2, 1, 0),
        ("R", None, 3, 2, 2, 0),
    ]
    result_df = incidents.approx_incident_distincts(
        spark, write_incidents(tmp_path, rows)
    )
    assert_rows(result_df, expected)


def test_quantiles_skip_missing_values_and_keep_null_indicator(spark, tmp_path):
    cells = [[float(n) for n in range(1, 11)] + [None, float("nan"), float("inf")]]
    block = (
        1,
        "crime",
        datetime(2023, 1, 1),
        ["indicator"],
        [[None]] * 13,
        [None],
        cells,
    )
    result_df = series.approx_indicator_quantiles(
        spark, write_inputs(tmp_path, cube_blocks=[block])
    )
    assert_rows(result_df, [("crime", None, None, 10, 1.0, 1.0, 5.0, 9.0, 10.0)])


def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir, duck
):
    exact = duck.sql(f"""
        SELECT dataset, indicator, measure, list(value ORDER BY value)
        FROM ({loads_sql.LOAD_SERIES_CUBE}) WHERE value IS NOT NULL GROUP BY ALL
    """).fetchall()
    actual = {
        row[:3]: row[3:]
        for row in series.approx_indicator_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(exact)
    for row in exact:
        values = list(map(float, row[3]))
        count, min_value, *estimates, max_value = actual[row[:3]]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_attack_type_model_beats_baseline_and_scores_null_features_after_reload(
    spark, data_dir, duck, tmp_path
):
    rows = duck.sql(f"""
        SELECT eventid, attacktype1_txt, attacktype1_txt != 'Unknown' AND iyear < 2018
        FROM ({current_sql.CURRENT_INCIDENTS})
    """).fetchall()
    train_counts = Counter(label for _, label, is_training in rows if is_training)
    model_dir = str(tmp_path / "model")
    predictions = models.attack_type_model(spark, data_dir, model_dir).collect()
    assert_rows(
        [row[:2] for row in predictions], [row[:2] for row in rows if not row[2]]
    )
    assert all(
        row.predicted_type in train_counts and 0 <= row.confidence <= 1
        for row in predictions
    )

    held_out = [row for row in predictions if row.given_type not in (None, "Unknown")]
    accuracy = np.mean([row.predicted_type == row.given_type for row in held_out])
    baseline = np.mean(
        [train_counts.most_common(1)[0][0] == row.given_type for row in held_out]
    )
    assert accuracy >= baseline + 0.25
    assert Journal(spark, f"{model_dir}/evaluation").latest()[
        "accuracy"
    ] == pytest.approx(accuracy)

    null_features = dict.fromkeys(
        ["summary", *models.CATEGORICAL_FEATURES], lit(None).cast("string")
    )
    input_df = Inputs(spark, data_dir)["incidents"].withColumns(null_features)
    scored_df = models.predict_attack_types(
        models.load_attack_type_model(spark, model_dir), input_df
    )
    assert scored_df.select("predicted_type").dropna().distinct().count() == 1


def test_naive_bayes_join_scoring_matches_brute_force(spark):
    rng, smoothing = random.Random(4), 0.3
    examples = [
        (
            f"L{label}",
            [f"w{label + rng.randrange(6)}" for _ in range(rng.randint(0, 5))],
        )
        for label in rng.choices(range(40), range(1, 41), k=400)
    ]
    rows = [
        *enumerate(terms for _, terms in examples[:60]),
        (-1, ["unseen"]),
        (-2, ["w9"] * 900),
    ]
    priors = Counter(label for label, _ in examples)
    corpus_counts = Counter()
    term_counts = defaultdict(Counter)
    for label, terms in examples:
        term_counts[label].update(terms)
        corpus_counts.update(terms)

    def score(label: str, terms: list[str]) -> float:
        likelihoods = [
            (1 - smoothing)
            * term_counts[label][term]
            / max(term_counts[label].total(), 1)
            + smoothing * corpus_counts[term] / corpus_counts.total()
            for term in terms
            if term in corpus_counts
        ]
        return np.log([priors[label], *likelihoods]).sum()

    expected = []
    for row_id, terms in rows:
        scores = np.round([score(label, terms) for label in sorted(priors)], 9)
        confidence = 1 / np.exp(scores - scores.max()).sum()
        expected.append(
            (row_id, sorted(priors)[scores.argmax()], pytest.approx(confidence))
        )
    model = fit_naive_bayes(
        frame(spark, "label string, terms array<string>", examples), smoothing
    )
    predictions_df = predict_naive_bayes(
        model, frame(spark, "id int, terms array<string>", rows), ["id"]
    )
    assert sorted(map(tuple, predictions_df.collect())) == sorted(expected)


def test_attack_type_label_does_not_leak_into_prediction(spark, tmp_path):
    def make_incident(year, attack_type, summary):
        return {"iyear": year, "attacktype1_txt": attack_type, "summary": summary}

    # The summaries are synthetic test data.
    train_rows = [
        make_incident(2000, "Arson", "A fire."),
        make_incident(2017, "Siege", "A blockade."),
    ] * 3
    held_out = [
        make_incident(2018, "Siege", "FIRE"),
        make_incident(None, "New", "blockade"),
    ]
    rows = [*train_rows, train_rows[0], *held_out, make_incident(2000, "Unknown", None)]
    predictions_df = models.attack_type_model(spark, write_incidents(tmp_path, rows))
    expected = [("Siege", "Arson"), ("New", "Siege"), ("Unknown", "Arson")]
    assert_rows(predictions_df.select("given_type", "predicted_type"), expected)


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_assigns_one_cluster_per_profile_when_profiles_are_few(
    spark, tmp_path, profiles
):
    names = [f"C{n}" for n in range(2 * profiles)]
    write_inputs(
        tmp_path,
        countries=countries(**{name: name for name in names}),
        country_aliases=[],
    )
    rows = [
        {"country_txt": c, "attacktype1_txt": f"T{n // 2}"} for n, c in enumerate(names)
    ]
    rows += [
        rows[0],
        {"country_txt": "C0", "attacktype1_txt": "Unknown"},
        {"attacktype1_txt": "T"},
    ]
    actual = sorted(
        models.country_peer_clusters(spark, write_incidents(tmp_path, rows)).collect()
    )
    clusters = [row.cluster for row in actual]
    assert clusters[::2] == clusters[1::2] and sorted(clusters[::2]) == list(
        range(profiles)
    )
    assert {row.distance for row in actual} == {0.0}


def test_both_models_handle_high_cardinality_attack_types(spark, tmp_path):
    write_inputs(tmp_path, countries=countries(A="A", B="B", C="C"), country_aliases=[])
    examples = [
        {"attacktype1_txt": f"T{n}", "summary": f"w{n} v{n}"} for n in range(1200)
    ]
    rows = [
        {"iyear": 2000, "country_txt": "ABBC"[n % 4], **examples[n // 2]}
        for n in range(2400)
    ]
    data_dir = write_incidents(
        tmp_path, [*rows, {"iyear": 2020, "summary": "w1100 v1100"}]
    )
    assert models.attack_type_model(spark, data_dir).first().predicted_type == "T1100"
    clusters_df = models.country_peer_clusters(spark, data_dir).select(
        "incidents", "distance"
    )
    assert_rows(clusters_df, [(600, 0.0), (1200, 0.0), (600, 0.0)])


def test_peer_clusters_converge_and_explain_profile_variance(spark, data_dir, duck):
    type_counts = defaultdict(Counter)
    for code, attack_type in duck.sql(f"""
        SELECT country_code, attacktype1_txt FROM ({current_sql.CODED_INCIDENTS})
        WHERE country_code IS NOT NULL AND attacktype1_txt != 'Unknown'
    """).fetchall():
        type_counts[code][attack_type] += 1
    actual = models.country_peer_clusters(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in actual],
        [(code, n.total()) for code, n in type_counts.items()],
    )

    attack_types = sorted(sum(type_counts.values(), Counter()))
    profiles = np.array(
        [
            [type_counts[code][name] / n for name in attack_types]
            for code, n, _, _ in actual
        ]
    )
    clusters = np.array([row.cluster for row in actual])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = np.array([row.distance for row in actual])
    assert assigned_distances == pytest.approx(
        distances[np.arange(len(actual)), clusters]
    )
    assert (assigned_distances <= distances.min(axis=1) + 0.02).all()
    assert (assigned_distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_find_agreeing_series_ignores_unrelated_series(spark):
    rng = random.Random(4)
    keys = [
        (f"place {place}", year) for place in range(12) for year in range(2000, 2015)
    ]
    true_values = {key: rng.uniform(-20, 50) for key in keys}
    rows = [("exact", *key, value) for key, value in true_values.items()]
    rows += [
        ("sparse", *key, round(true_values[key], 1)) for key in rng.sample(keys, 70)
    ]
    rows += [(f"zeros {n}", *key, 0.0) for n in range(3) for key in keys]
    rows += [
        (f"other {n}", *key, rng.uniform(-20, 50)) for n in range(30) for key in keys
    ]
    values_df = frame(
        spark, "series string, place string, period int, value double", rows
    )
    matches_df = find_agreeing_series(values_df.withColumn("provider", col("series")))
    assert_rows(matches_df.select("a", "b", "shared"), [("exact", "sparse", 70)])


def test_find_agreeing_series_returns_all_pairs_regardless_of_coverage(spark):
    rng, rows = random.Random(5), []
    for pair in range(40):
        true_values = {
            (f"p{p}", year): rng.uniform(1, 9) for p in range(200) for year in range(5)
        }
        rows += [("wide", pair, *key, value) for key, value in true_values.items()]
        sampled_keys = [
            (f"p{p}", year) for p in rng.sample(range(200), 6) for year in range(5)
        ]
        factors = [0.9901] * 18 + [0.9899 if pair % 2 else 1] * 12
        rows += [
            ("narrow", 100 + pair, *key, true_values[key] * f)
            for key, f in zip(sampled_keys, factors)
        ]
    rows += [("xy"[n], n, f"p{place}", 0, 1.0) for n in (-1, -2) for place in range(20)]
    schema = "provider string, series int, place string, period int, value double"
    values_df = frame(spark, schema, rows)
    expected = [(100 + pair, pair, 30, 18 if pair % 2 else 30) for pair in range(40)]
    assert_rows(find_agreeing_series(values_df), [*expected, (-2, -1, 20, 20)])


def test_label_matching_links_homicide_rates_across_providers(spark, data_dir, duck):
    matches = combined.indicator_label_matching(spark, data_dir).collect()
    labels = ("Homicide rate", combined.FEED_HOMICIDE_RATE, "Homicide victims")
    overlap_counts = duck.sql(f"""
        SELECT count(cube_rate + feed_rate), count(cube_rate + stats_rate),
               count(feed_rate + stats_rate)
        FROM ({combined_sql.HOMICIDE_SOURCE_RECONCILIATION})
    """).fetchall()[0]
    expected_pairs = {
        pair
        for pair, count in zip(combinations(labels, 2), overlap_counts)
        if count >= 20
    }
    assert expected_pairs and expected_pairs <= {
        (row.indicator_a, row.indicator_b) for row in matches
    }
