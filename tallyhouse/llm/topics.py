"""Cluster an unlabelled corpus into topics using spherical k-means on hashed word stems.

Texts are vectorized with signed feature hashing. Each stem counts once per text and short words
are ignored, so frequent words do not outweigh informative ones. The component along the mean vector
of the text's language is then removed; otherwise the clusters would only separate the languages.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tallyhouse.llm.arrays import (
    to_list_array,
    encode_characters,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    chunk_by_bytes,
)
from tallyhouse.llm.frames import bounded_sample, quoted_columns, sanitize_text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage import materialize, unique_name

DIMENSIONS = 256

_SHORTEST_WORD, _STEM_LETTERS = 4, 6
_CHUNK_BYTES = 256 * 1024
_SEEDINGS, _SEEDING_PASSES = 4, 12


def _stem_vectors(texts: pa.Array) -> np.ndarray:
    letters, offsets = encode_characters(
        texts, lambda c: ord(c.lower()[0]) * c.isalpha()
    )
    starts, ends = (np.flatnonzero(np.diff(letters != 0)) + 1).reshape(-1, 2).T
    starts, ends = (
        bounds[ends - starts >= _SHORTEST_WORD] for bounds in (starts, ends)
    )
    stem_hashes = np.zeros(len(starts), np.uint32)
    for pos in range(_STEM_LETTERS):
        stem_hashes = (
            stem_hashes ^ letters[np.minimum(starts + pos, ends)]
        ) * np.uint32(0x9E3779B1)
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    row_stem_keys = np.sort(row_indices << 32 | stem_hashes)
    # The top bits of a stem's hash select its dimension, and the next bit selects its sign.
    buckets = (
        row_stem_keys[np.diff(row_stem_keys, prepend=-1) != 0]
        >> 32 - DIMENSIONS.bit_length()
    )
    sign_counts = np.bincount(buckets, minlength=len(texts) * DIMENSIONS * 2).reshape(
        -1, DIMENSIONS, 2
    )
    return _l2_normalise(sign_counts[..., 0] - sign_counts[..., 1]).astype("<f2")


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _serialize_vectors(vectors: np.ndarray) -> pa.Array:
    offsets = np.arange(len(vectors) + 1) * 2 * DIMENSIONS
    return unflatten_bytes(vectors.astype("<f2").ravel(), offsets).cast(pa.binary())


def _deserialize_vectors(vectors: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(vectors)[0].view("<f2").reshape(-1, DIMENSIONS).astype(np.float32)
    )


def _remove_mean_component(vectors: np.ndarray, means: pa.Array) -> np.ndarray:
    """Project out the mean direction and rescale to unit length. Zero vectors stay zero."""
    mean_vectors = _deserialize_vectors(means.fill_null(bytes(2 * DIMENSIONS)))
    return _l2_normalise(
        vectors - (vectors * mean_vectors).sum(1, keepdims=True) * mean_vectors
    )


def _vectorize_texts(texts: pa.Array) -> pa.Array:
    return _serialize_vectors(
        np.vstack([*map(_stem_vectors, chunk_by_bytes(texts, _CHUNK_BYTES))])
    )


def stem_vector(text: Column | str) -> Column:
    """Return the full text's stem vector as packed float16 values; zero for null or blank text."""
    return arrow_udf(_vectorize_texts, "binary")(sanitize_text(text))


def _sum_vectors_by_key(
    df: DataFrame, to_keyed_vectors: Callable[..., tuple[pa.Array, np.ndarray]]
) -> DataFrame:
    """Sum vectors into (key, total) rows. `to_keyed_vectors` maps a batch to (keys, vectors)."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, vectors in map(to_keyed_vectors, batches):
            keys = keys.cast(pa.string()).dictionary_encode()
            order = np.argsort(keys.indices.to_numpy())
            group_starts = sizes_to_offsets(np.bincount(keys.indices))[:-1]
            totals = np.add.reduceat(vectors[order], group_starts, dtype=np.float64)
            totals_array = to_list_array(
                totals.ravel(), np.arange(len(totals) + 1) * DIMENSIONS
            )
            yield pa.record_batch({"key": keys.dictionary, "total": totals_array})

    return (
        df.mapInArrow(compute_partial_sums, "key string, total array<double>")
        .select("key", posexplode("total"))
        .groupBy("key", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("pos", "sum")))["sum"].alias("total"))
    )


def _init_centroids(sample: np.ndarray, num_topics: int) -> np.ndarray:
    """Return the best centroids from several k-means runs on a sample, seeded k-means++ style."""

    def run_kmeans(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        centroids = sample[rng.integers(len(sample), size=1)]
        while len(centroids) < num_topics:
            weights = (
                np.maximum(1 - (sample @ centroids.T).max(1), 1e-9).astype(np.float64)
                ** 8
            )
            centroids = np.vstack(
                [centroids, rng.choice(sample, p=weights / weights.sum())]
            )
        for _ in range(_SEEDING_PASSES):
            centroids = _l2_normalise(
                np.eye(num_topics)[(sample @ centroids.T).argmax(1)].T @ sample
            )
        return centroids

    return max(
        map(run_kmeans, range(_SEEDINGS)),
        key=lambda centroids: (sample @ centroids.T).max(1).sum(),
    )


@dataclass(frozen=True)
class TopicModel:
    """A fitted model: per-language mean directions (`means`) and topic centroids (`centres`)."""

    means: DataFrame
    centres: np.ndarray

    def label(
        self, docs: DataFrame, output_col: str = "topic", vector: str | None = None
    ) -> DataFrame:
        """Add each row's topic ID as `output_col`. IDs start at 1; texts without stems get 0.

        Uses `lang` and either `text` or, if `vector` names one, a precomputed `stem_vector` column.
        """
        centroids = self.centres
        key = f"lang_{unique_name()}"

        @arrow_udf("long")
        def predict_topic(inputs: pa.Array, means: pa.Array) -> pa.Array:
            vectors = _deserialize_vectors(
                inputs if vector else _vectorize_texts(inputs)
            )
            topics = (_remove_mean_component(vectors, means) @ centroids.T).argmax(
                1
            ) + 1
            return pa.array(np.where(vectors.any(1), topics, 0))

        keyed_df = docs.withColumn(key, sanitize_text("lang"))
        joined_df = lookup_join(
            keyed_df, self.means.toDF(key, f"{key}_mean"), [key], "left"
        )
        topic = predict_topic(vector or sanitize_text("text"), f"{key}_mean").alias(
            output_col
        )
        return joined_df.select(*quoted_columns(docs.drop(output_col)), topic)


def fit_topics(
    vectors_df: DataFrame,
    num_topics: int = 8,
    num_iterations: int = 3,
    seed_rows: int = 4096,
) -> TopicModel:
    """Fit `num_topics` topics on materialized (lang, vector) rows, with vectors from `stem_vector`.

    Centroids are initialized from a sample of at most `seed_rows` rows, then refined on all rows
    `num_iterations` times. A null language is treated as "". Empty input produces a single topic.
    """

    @arrow_udf("binary")
    def to_unit_vectors(totals: pa.Array) -> pa.Array:
        return _serialize_vectors(
            _l2_normalise(totals.flatten().to_numpy().reshape(-1, DIMENSIONS))
        )

    def assign_topics(
        centroids: np.ndarray, batch: pa.RecordBatch
    ) -> tuple[pa.Array, np.ndarray]:
        centred = _remove_mean_component(
            _deserialize_vectors(batch["vector"]), batch["mean"]
        )
        return pa.array((centred @ centroids.T).argmax(1)), centred

    has_stems = col("vector") != lit(bytes(2 * DIMENSIONS))
    df = vectors_df.filter(has_stems).select(
        sanitize_text("lang").alias("key"), "vector"
    )
    totals_df = _sum_vectors_by_key(
        df, lambda batch: (batch["key"], _deserialize_vectors(batch["vector"]))
    )
    means_df = materialize(
        totals_df.select("key", to_unit_vectors("total").alias("mean")),
        "language_means",
    )
    df = lookup_join(df, means_df, ["key"]).drop("key")
    sample = (
        bounded_sample(df, "vector", seed_rows).toArrow().combine_chunks().to_batches()
    )
    if not sample or not len(sample[0]):
        return TopicModel(means_df, np.zeros((1, DIMENSIONS)))
    centroids = _init_centroids(
        _remove_mean_component(
            _deserialize_vectors(sample[0]["vector"]), sample[0]["mean"]
        ),
        num_topics,
    )
    for _ in range(num_iterations):
        for topic, total in _sum_vectors_by_key(
            df, partial(assign_topics, centroids.astype(np.float32))
        ).collect():
            centroids[int(topic)] = _l2_normalise(np.array([total]))
    return TopicModel(means_df, centroids.astype(np.float32))
