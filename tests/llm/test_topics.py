"""Test that the topic model recovers known topics from synthetic text."""

import random
from collections import Counter

from tallyhouse.llm.topics import fit_topics, stem_vector
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)


def generate_topic_text(topic: int, seed: int, lang: str) -> str:
    """Generate text with a quarter of its words drawn from a topic-specific vocabulary."""
    topic_rng = random.Random(topic)
    doc_rng = random.Random(seed)
    vocabulary = ["".join(topic_rng.choices("bcdfgloprsuvwy", k=7)) for _ in range(120)]
    return f"{generate_text(seed, 120, lang)} {' '.join(doc_rng.choices(vocabulary, k=40))}"


def fit_topic_model(docs, topic_count: int):
    vectors_df = docs.select("lang", stem_vector("text").alias("vector"))
    return fit_topics(vectors_df, topic_count, seed_rows=300)


def test_recovers_known_topics_across_languages(spark):
    languages = list(SYLLABLES)
    doc_specs = {n: (min(n % 5, 3), n, languages[n % 3]) for n in range(1200)}
    docs = documents(
        spark,
        [(n, generate_topic_text(*spec), spec[2]) for n, spec in doc_specs.items()],
    )
    predictions = (
        fit_topic_model(docs.filter("doc_id < 900"), 4)
        .label(docs.filter("doc_id >= 900"))
        .collect()
    )
    top_pairs = Counter(
        (doc_specs[row.doc_id][0], row.topic) for row in predictions
    ).most_common(4)
    assert {predicted for (_, predicted), _ in top_pairs} == {1, 2, 3, 4}
    assert sum(count for _, count in top_pairs) >= 0.95 * len(predictions)


def test_labelling_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS]
    rows += [
        (1, generate_text(1), "aa"),
        (1, generate_text(1), "aa"),
        (2, generate_text(2, 100_000), "unseen"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    for train_df in (docs.filter("lang IS DISTINCT FROM 'unseen'"), docs.limit(0)):
        labelled_df = fit_topic_model(train_df, 3).label(docs)
        assert sorted(labelled_df.columns) == sorted(docs.columns)
        actual = [
            (row.doc_id is not None, row.topic > 0) for row in labelled_df.collect()
        ]
        assert (
            sorted(actual)
            == [(False, False)] * len(EDGE_CASE_TEXTS) + [(True, True)] * 3
        )
