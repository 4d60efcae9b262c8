import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language import (
    fit_language_filters,
    identify_languages,
    keep_known_languages,
)
from tallyhouse.llm.queries import language_predictions
from tests.helpers import assert_rows, stored_rows
from tests.llm.samples import SYLLABLES, documents, generate_text, with_clashing_columns

TRAINING = [
    (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(20)
]


def ngrams(text: str) -> list[str]:
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    return [
        f" {w} "[i : i + n]
        for w in words
        for n in (3, 5)
        for i in range(len(w) + 3 - n)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    edge_cases = [
        (1, None, "aa"),
        (2, "unlabelled", None),
        (3, "123", "zz"),
        TRAINING[0],
    ]
    return fit_language_filters(
        with_clashing_columns(documents(spark, TRAINING + edge_cases))
    )


@pytest.mark.parametrize("min_share, min_ratio", [(0, 0), (2e-4, 0.25)])
def test_ngram_shares_match_exact_set_membership(spark, min_share, min_ratio):
    training_rows = [*TRAINING, (99, generate_text(5, 600, "aa"), "bb")]
    model = fit_language_filters(
        documents(spark, training_rows), min_share, min_ratio, slot_bits=22
    )
    counts = {lang: Counter() for lang in model.languages}
    for _, text, lang in training_rows:
        counts[lang].update(ngrams(text))
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}

    def meets_threshold(lang: str, gram: str) -> bool:
        max_share = max(counts[other][gram] / totals[other] for other in counts)
        return counts[lang][gram] / totals[lang] >= max(
            min_share, min_ratio * max_share
        )

    vocabs = {
        lang: {gram for gram in counts[lang] if meets_threshold(lang, gram)}
        for lang in counts
    }
    texts = [
        generate_text(99, 50, "aa") + generate_text(99, 20, "cc"),
        "Unheard-of",
        generate_text(99, 30, "bb").upper(),
    ]
    expected = [
        [np.mean([g in vocab for g in ngrams(t)]) for vocab in vocabs.values()]
        for t in texts
    ]
    assert model.shares(pa.array(texts)) == pytest.approx(np.array(expected), abs=1e-4)


def test_saturated_filter_is_corrected_for_false_positives(spark):
    letters = np.random.default_rng(0).choice(list("abcdefghijklmnopqrstuvwxyz "), 8000)
    rows = [(1, "".join(letters), "noisy"), (2, generate_text(1, 100, "cc"), "cc")]
    model = fit_language_filters(documents(spark, rows), slot_bits=13)
    false_positive_rates = dict(zip(model.languages, model.false_positive_rates))
    (shares,) = model.shares(pa.array([generate_text(2, 2000, "cc")]))
    shares = dict(zip(model.languages, shares))
    assert shares["noisy"] < 0.3 < shares["cc"] < false_positive_rates["noisy"]


def test_supports_more_than_eight_languages(spark):
    rows = [(n, chr(ord("a") + n) * 6, f"l{n}") for n in range(19)]
    docs_df = documents(spark, rows)
    predictions_df = identify_languages(docs_df, fit_language_filters(docs_df))
    assert predictions_df.filter("lang = lang_pred AND score > 0.99").count() == len(
        rows
    )


def test_false_positive_rate_is_independent_of_language_count(
    spark, filters, monkeypatch
):
    docs_df = documents(
        spark, [*TRAINING, *((n, chr(0x4E00 + n) * 4, f"l{n}") for n in range(300))]
    )
    model = fit_language_filters(docs_df)
    assert len(model.languages) == 303 and model.false_positive_rates.max() <= 0.002
    assert len(model.masks[0]) == len(filters.masks[0]) > 100 * len(model.masks[-1])
    assert {
        len(mask) for mask in fit_language_filters(docs_df, slot_bits=12).masks
    } == {4096}
    monkeypatch.setattr("tallyhouse.llm.language.MAX_FILTER_BYTES", 1000)
    with pytest.raises(ValueError, match="raise error_rate"):
        fit_language_filters(docs_df)


def test_handles_edge_case_texts(spark, filters):
    mixed_language_text = generate_text(1, 10_000, "aa") + generate_text(
        1, 100_000, "cc"
    )
    texts = [None, "", "12 ?!", "\u0301", "qqq", mixed_language_text, "KAKITU"]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    actual = sorted(identify_languages(docs_df, filters).collect())
    assert [row.lang_pred for row in actual] == [
        *["und"] * 4,
        filters.languages[0],
        "cc",
        "aa",
    ]
    assert [row.score for row in actual[:5]] == [0] * 5 and actual[6].score > 0.99


def test_drops_unknown_languages_and_preserves_columns(spark, filters):
    rows = [
        (1, generate_text(50, 30, "bb"), None),
        (2, "xyzzy qwxz", "aa"),
        (3, None),
        (None, generate_text(51)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    filtered_df = keep_known_languages(docs_df, filters)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "lang", "score"),
        [(1, "bb", "score"), (None, "aa", "score")],
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_filters(documents(spark, []))
    predictions_df = identify_languages(documents(spark, [(1, "text")]), empty_model)
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_held_out_accuracy(spark, data_dir):
    docs = {row["doc_id"]: row for row in stored_rows(data_dir, "documents")}
    predictions = language_predictions(spark, data_dir).collect()
    assert len(predictions) == len(docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    held_out = [(row, docs[row.doc_id]) for row in predictions if row.held_out]
    correct = [
        row.lang_pred == doc["lang"]
        for row, doc in held_out
        if doc["lang"] and doc["text"]
    ]
    assert np.mean(correct) >= 0.98
