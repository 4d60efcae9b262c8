"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: each slot holds one bit per language, so ANDing an n-gram's slots gives
the bitmask of all languages that contain it. A text is assigned the language with the most hits,
after correcting for each filter's false positive rate.
"""

import logging
import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    greatest,
    lit,
    log2,
    struct,
)

from tallyhouse.llm.arrays import (
    encode_characters,
    split_at_spaces,
    chunk_by_bytes,
    sum_over_words,
)
from tallyhouse.llm.frames import (
    with_pushdown_barrier,
    sanitize_text,
    with_struct_fields,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage import materialize

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_NGRAM_ORDERS = (3, 5)
_FNV_PRIME = np.uint32(0x01000193)
# One odd multiplier per Bloom filter hash function.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B], np.uint32)
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
# Every task needs all filters. Exceeding this limit raises an error rather than reducing accuracy.
MAX_FILTER_BYTES = 1024**3
_COUNTING_BYTES = 4 * 1024 * 1024
_LOOKUP_BYTES = 128 * 1024


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: `languages[i]` uses bit `i % 8` of each slot in `masks[i // 8]`.

    Each array in `masks` is sized for the largest of its eight filters.
    """

    languages: list[str]
    masks: list[np.ndarray]
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        counts = sum_over_words(texts, self._hits, _LOOKUP_BYTES)
        fp_rates = self.false_positive_rates
        hit_rates = counts[:, : len(fp_rates)] / np.maximum(counts[:, -1:], 1)
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def _hits(self, texts: pa.Array) -> np.ndarray:
        """Count each text's hits per filter. The last column holds its total number of n-grams."""
        counts = np.zeros((len(texts), 8 * len(self.masks) + 1))
        for ngrams, ngrams_per_text in _hash_ngrams(texts):
            hashes = _bloom_slots(ngrams, 32)
            bin_offsets = np.repeat(np.arange(len(texts)) * 256, ngrams_per_text)
            for index, plane in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce(
                    plane.take(hashes >> 33 - len(plane).bit_length())
                )
                histogram = np.bincount(
                    bin_offsets + hit_masks, minlength=256 * len(texts)
                )
                counts[:, 8 * index : 8 * index + 8] += (
                    histogram.reshape(-1, 256) @ _BYTE_TO_BITS
                )
            counts[:, -1] += ngrams_per_text
        return counts


def _letter_code(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the n-gram hashes of all texts and the count per text.

    An n-gram never spans words, but may include the word boundary at either end.
    """
    letters, offsets = encode_characters(texts, _letter_code)
    size = len(letters)
    letters = np.append(letters, np.zeros(max(_NGRAM_ORDERS), np.uint32))
    hashes = letters[:size] + np.uint32(1)
    within_word = np.ones(size, bool)
    for shift in range(1, max(_NGRAM_ORDERS)):
        next_letters = letters[shift : shift + size]
        hashes = hashes * _FNV_PRIME + next_letters
        if shift + 1 in _NGRAM_ORDERS:
            positions = np.flatnonzero(within_word)
            yield hashes.take(positions), np.diff(np.searchsorted(positions, offsets))
        within_word &= next_letters != 0


def _bloom_slots(ngrams: np.ndarray, slot_bits: int) -> np.ndarray:
    return ((ngrams ^ (ngrams >> 15)) * _HASH_MULTIPLIERS[:, None]) >> (32 - slot_bits)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_by_bytes(
                split_at_spaces(texts, _LOOKUP_BYTES)[0], _COUNTING_BYTES
            ):
                subchunks = chunk_by_bytes(chunk, _LOOKUP_BYTES)
                all_ngrams = np.concatenate(
                    [ngrams for part in subchunks for ngrams, _ in _hash_ngrams(part)]
                )
                ngrams, counts = np.unique(all_ngrams, return_counts=True)
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams.view(np.int32),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


def fit_language_filters(
    labelled_df: DataFrame,
    min_share: float = 1e-6,
    min_ratio: float = 0.25,
    error_rate: float = 0.002,
    slot_bits: int | None = None,
) -> LanguageFilters:
    """Fit one Bloom filter per language on all (text, lang) rows where neither value is null.

    An n-gram is added to a language's filter if its relative frequency is at least `min_share`, and
    at least `min_ratio` times its relative frequency in any other language. The first threshold
    bounds the number of entries for any corpus; the second excludes quotations and label noise.

    Each filter is sized for a false positive rate of at most `error_rate`, regardless of the number
    of languages. Set `slot_bits` to give every filter `2 ** slot_bits` slots instead.
    """
    counts_df = materialize(
        labelled_df.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), sanitize_text("text").alias("text"))
        .mapInArrow(_count_ngrams, "lang string, gram int, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count")),
        "ngram_counts",
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    share = col("count") / col("total")
    entries_df = materialize(
        lookup_join(counts_df, totals_df, ["lang"])
        .filter(share >= min_share)
        .withColumn("best", F.max(share).over(Window.partitionBy("gram")))
        .filter(share >= min_ratio * col("best"))
        .select("lang", "total", "gram"),
        "filter_entries",
    )
    slots_per_entry = -len(_HASH_MULTIPLIERS) / math.log1p(
        -(error_rate ** (1 / len(_HASH_MULTIPLIERS)))
    )
    required_bits = greatest(ceil(log2(count("*") * slots_per_entry)), lit(3))
    sizes_df = entries_df.groupBy("lang", "total").agg(
        lit(slot_bits) if slot_bits else required_bits
    )
    return _build_bit_sliced_filters(
        entries_df, sorted(sizes_df.collect(), key=lambda row: (-row.total, row.lang))
    )


def _build_bit_sliced_filters(
    entries_df: DataFrame, languages: list[Row]
) -> LanguageFilters:
    """Build a filter per (lang, total, slot bits) row on the executors, then bit-slice them."""
    lang_to_index = {row.lang: index for index, row in enumerate(languages)}
    plane_bits = [max(bits for *_, bits in group) for group in batched(languages, 8)]
    if (size := sum(1 << bits for bits in plane_bits)) > MAX_FILTER_BYTES:
        raise ValueError(
            f"the filters would take {size} bytes; raise error_rate or min_share"
        )

    def build_filter(lang_entries: pa.Table) -> pa.Table:
        index = lang_to_index[lang_entries["lang"][0].as_py()]
        bits = np.zeros(1 << plane_bits[index // 8], bool)
        bits[
            _bloom_slots(
                lang_entries["gram"].to_numpy().view(np.uint32), plane_bits[index // 8]
            )
        ] = True
        return pa.table({"number": [index], "bits": [np.packbits(bits).tobytes()]})

    filters_df = entries_df.groupBy("lang").applyInArrow(
        build_filter, "number long, bits binary"
    )
    masks = [np.zeros(1 << bits, np.uint8) for bits in plane_bits]
    fp_rates = np.zeros(len(lang_to_index))
    for index, packed in filters_df.collect():
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[index // 8] |= bits << index % 8
        fp_rates[index] = bits.mean() ** len(_HASH_MULTIPLIERS)
    return LanguageFilters(list(lang_to_index), masks, fp_rates)


def predict_language(
    spark: SparkSession, text: Column | str, filters: LanguageFilters
) -> Column:
    """Return a struct of `lang_pred` and `score`, the fraction of n-grams matching that language.

    Text that is null or has no letters is labelled "und" with score 0, as is all text if `filters`
    has no languages. Ties go to the language with the most training text.
    """
    languages = filters.languages
    fp_rates = filters.false_positive_rates
    if not languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    broadcast_masks = spark.sparkContext.broadcast(filters.masks)

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        shares = LanguageFilters(languages, broadcast_masks.value, fp_rates).shares(
            texts
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        labels = pc.if_else(
            has_letter, pa.array(languages).take(shares.argmax(1)), UNDETERMINED
        )
        scores = pc.if_else(has_letter, shares.max(1), 0.0)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    return identify(sanitize_text(text))


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score` for each row's text, replacing any columns with those names.

    Duplicate rows are preserved, and empty input returns no rows. A very long text is processed in
    chunks and needs little more memory than its own size.
    """
    return with_struct_fields(
        docs_df, predict_language(docs_df.sparkSession, "text", filters)
    )


def keep_known_languages(
    docs_df: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep rows whose text is in a known language, and set `lang` to the prediction.

    Rows whose text has no letters or scores below `min_score` are dropped. If `filters` has no
    languages, nothing can be classified and the input is returned unchanged.
    """
    if not filters.languages:
        log.warning("no language was learned, so no document is rejected")
        return docs_df
    scored_df, prediction = with_pushdown_barrier(
        docs_df, predict_language(docs_df.sparkSession, "text", filters)
    )
    accepted_df = scored_df.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
    return accepted_df.withColumn("lang", prediction["lang_pred"]).drop(prediction)
