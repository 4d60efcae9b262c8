"""Text quality classifier using boosted trees over document-level features.

The features need no word lists, so one model covers all languages with space-delimited words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from tallyhouse.llm.arrays import (
    to_list_array,
    encode_characters,
    sizes_to_segment_ids,
    chunk_by_bytes,
    sum_over_words,
)
from tallyhouse.llm.boosting import BoostingParams, Forest
from tallyhouse.llm.frames import bounded_sample, sanitize_text

_CHARACTER_CLASSES = (
    "upper",
    "letter",
    "digit",
    "space",
    "stop",
    "pause",
    "shout",
    "symbol",
)
FEATURE_NAMES = (
    "characters",
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "lines",
    "words_per_line",
    "distinct_line_share",
    "top_line_share",
)

_CHUNK_BYTES = 256 * 1024


def _classify_character(character: str) -> int:
    """Return the index of the first class in `_CHARACTER_CLASSES` that matches the character."""
    matches = [
        character.isupper(),
        character.isalpha(),
        character.isdigit(),
        character.isspace(),
    ]
    matches += [character in marks for marks in (".。", ",;:'\"()-，、", "!?")]
    return [*matches, True].index(True)


def _flatten_and_encode(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent list index, dictionary code and length of each non-empty string."""
    strings = lists.flatten().dictionary_encode()
    codes = strings.indices.to_numpy().astype(np.int64)
    lengths = pc.utf8_length(strings.dictionary).to_numpy()[codes]
    non_empty = lengths > 0
    return (
        sizes_to_segment_ids(lists.value_lengths())[non_empty],
        codes[non_empty],
        lengths[non_empty],
    )


def _repetition_features(
    text_ids: np.ndarray, codes: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    num_codes = codes.max(initial=0) + 1
    distinct, counts = np.unique(text_ids * num_codes + codes, return_counts=True)
    distinct //= num_codes
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, distinct, counts)
    item_counts = np.maximum(np.bincount(text_ids, minlength=num_texts), 1)
    return [
        np.bincount(distinct, minlength=num_texts) / item_counts,
        max_counts / item_counts,
    ]


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    num_texts = len(texts)
    num_classes = len(_CHARACTER_CLASSES)
    class_ids, offsets = encode_characters(texts, _classify_character)
    bins = (
        np.repeat(np.arange(num_texts) * num_classes, np.diff(offsets)) + class_ids[:-1]
    )
    class_counts = np.bincount(bins, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )
    class_counts[:, _classify_character("\n")] -= 1
    return class_counts


def _compute_chunk_features(texts: pa.Array) -> np.ndarray:
    num_texts = len(texts)
    class_counts = sum_over_words(texts, _count_character_classes, _CHUNK_BYTES)
    char_counts = class_counts.sum(1)

    text_ids, codes, lengths = _flatten_and_encode(pc.utf8_split_whitespace(texts))
    word_counts = np.bincount(text_ids, minlength=num_texts)
    length_stats = [
        np.bincount(text_ids, weights, num_texts)
        for weights in (lengths, lengths <= 3, lengths > 20)
    ]
    bigrams = codes[:-1] * (codes.max(initial=0) + 1) + codes[1:]
    is_same_text = text_ids[:-1] == text_ids[1:]

    line_text_ids, line_codes, _ = _flatten_and_encode(pc.split_pattern(texts, "\n"))
    line_counts = np.bincount(line_text_ids, minlength=num_texts)
    return np.column_stack(
        [
            char_counts,
            class_counts / np.maximum(char_counts, 1)[:, None],
            word_counts,
            *(total / np.maximum(word_counts, 1) for total in length_stats),
            *_repetition_features(text_ids, codes, num_texts),
            *_repetition_features(
                text_ids[1:][is_same_text], bigrams[is_same_text], num_texts
            ),
            line_counts,
            word_counts / np.maximum(line_counts, 1),
            *_repetition_features(line_text_ids, line_codes, num_texts),
        ]
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            _compute_chunk_features(chunk)
            for chunk in chunk_by_bytes(texts, _CHUNK_BYTES)
        ]
    )


def extract_text_features(text: Column | str) -> Column:
    """Return a text's feature array in `FEATURE_NAMES` order; all zeros for null or empty text."""

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
        )

    return featurize(sanitize_text(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on (doc_id, text) and (doc_id, quality) rows, where quality 1 is good and 0 is bad.

    At most `max_examples` labelled documents are sampled by id hash, and their features rather than
    their text are collected to the driver. Null labels are ignored; conflicting ones are averaged.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(bounded_sample(doc_labels, "doc_id", max_examples)), "doc_id")
        .select("doc_id", "label", extract_text_features("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(examples["statistics"])
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return boosting.fit(features, examples["label"].to_numpy())


def quality_score(text: Column | str, model: Forest) -> Column:
    """Return the probability that a text is high quality. Null text is scored as empty.

    The full text is scored, so a very long one can use tens of times its size in memory.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_compute_features(texts)))

    return score(sanitize_text(text))
