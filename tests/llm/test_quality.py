import zlib

import numpy as np
import pytest

from tallyhouse.llm.boosting import BoostingParams, Forest
from tallyhouse.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    quality_score,
    extract_text_features,
)
from tallyhouse.llm.queries import quality_scores
from tests.helpers import evaluate, frame, stored_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def walked(forest: Forest, row: np.ndarray) -> float:
    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 0] > 0.3) ^ (np.abs(features[:, 3]) > 0.7)).astype(float)
    forest = BoostingParams().fit(features[:3000], labels[:3000])
    scores = forest.predict(features[3000:])
    assert np.mean((scores >= 0.5) == labels[3000:]) > 0.97
    assert scores[:50] == pytest.approx(
        [walked(forest, row) for row in features[3000:3050]]
    )


def test_each_split_maximizes_gain():
    def split_gain(node_mask: np.ndarray, feature: int, threshold: float) -> float:
        def node_score(mask: np.ndarray) -> float:
            return (labels[mask] - base_prob).sum() ** 2 / (
                mask.sum() * base_prob * (1 - base_prob) + 1
            )

        right_mask = features[:, feature] > threshold
        return (
            node_score(node_mask & right_mask)
            + node_score(node_mask & ~right_mask)
            - node_score(node_mask)
        )

    rng = np.random.default_rng(1)
    features = rng.integers(0, 12, (600, 4)).astype(float)
    labels = (features @ [1, -2, 0, 1.5] + rng.normal(0, 6, 600) > 3).astype(float)
    forest = BoostingParams(trees=1, depth=3, min_gain=0).fit(features, labels)
    base_prob = 1 / (1 + np.exp(-forest.bias))
    node_masks = [np.ones(600, bool)]
    for node_mask, feature, threshold in zip(
        node_masks, forest.features[0], forest.thresholds[0]
    ):
        best_gain = max(
            split_gain(node_mask, candidate, cutoff)
            for candidate in range(4)
            for cutoff in range(12)
        )
        assert split_gain(node_mask, feature, threshold) == pytest.approx(best_gain)
        right_mask = features[:, feature] > threshold
        node_masks += [node_mask & ~right_mask, node_mask & right_mask]


def test_text_features_match_hand_computed_values(spark):
    texts = ["Aa b! Aa b!\n\n7 é#.\n7 é#.", None, ""]
    features, *blank_features = evaluate(
        spark, extract_text_features("x"), "string", texts
    )
    char_counts = {
        "upper": 2,
        "letter": 6,
        "digit": 2,
        "space": 8,
        "stop": 2,
        "shout": 2,
        "symbol": 2,
    }
    assert dict(zip(FEATURE_NAMES, features, strict=True)) == pytest.approx(
        {f"{char_class}_share": count / 24 for char_class, count in char_counts.items()}
        | {
            "characters": 24,
            "pause_share": 0,
            "words": 8,
            "mean_word_length": 2,
            "lines": 3,
        }
        | {"short_word_share": 1, "long_word_share": 0, "words_per_line": 8 / 3}
        | {
            "distinct_word_share": 4 / 8,
            "distinct_pair_share": 5 / 7,
            "distinct_line_share": 2 / 3,
        }
        | {"top_word_share": 2 / 8, "top_pair_share": 2 / 7, "top_line_share": 2 / 3}
    )
    assert blank_features == [[0.0] * len(FEATURE_NAMES)] * 2


def test_model_fit_on_capped_sample_with_edge_cases_separates_low_and_high_quality(
    spark,
):
    # The low-quality texts are synthetic.
    texts = [
        generate_text(n, 20 + n).replace(" ", " " if n % 2 else " | ")
        for n in range(200)
    ] + EDGE_CASE_TEXTS
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, "x")])
    )
    labels = [(n, n % 2) for n in range(300)] + [(1, None), (2, 1), (3, 7), (None, 1)]
    model = fit_quality_model(docs, frame(spark, LABEL_SCHEMA, labels), max_examples=80)
    unseen = [
        generate_text(900),
        generate_text(901).replace(" ", " | "),
        *EDGE_CASE_TEXTS,
        generate_text(902, 100_000),
    ]
    good, bad, null, empty, *rest = evaluate(
        spark, quality_score("x", model), "string", unseen
    )
    assert (
        bad < 0.5 < good
        and null == empty
        and all(0 <= score <= 1 for score in [null, *rest])
    )


@pytest.mark.parametrize("labels, side", [([], 0), ([(1, 1)], 1), ([(1, 0)], -1)])
def test_too_few_labels_produce_constant_score(spark, labels, side):
    model = fit_quality_model(
        documents(spark, [(1, "a")]), frame(spark, LABEL_SCHEMA, labels)
    )
    (score,) = set(
        evaluate(
            spark, quality_score("x", model), "string", ["a", None, generate_text(1)]
        )
    )
    assert np.sign(score - 0.5) == side
    assert documents(spark, []).select(quality_score("text", model)).collect() == []


def test_held_out_accuracy(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in stored_rows(data_dir, "labels")}
    predictions = quality_scores(spark, data_dir).collect()
    assert len(predictions) == len(stored_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            np.mean([row.predicted == label for row in held_out_rows])
            >= (0.7, 0.95)[label]
        )
