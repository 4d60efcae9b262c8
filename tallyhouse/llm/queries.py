"""Queries that run the corpus operators with standard settings on the tables in a directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import (
    fingerprints,
    language,
    mixing,
    packing,
    quality,
    search,
    secrets,
)
from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.collocations import mine_collocations
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.near_duplicates import find_near_duplicate_groups
from tallyhouse.llm.tokens import broadcast_vocabulary, token_count
from tallyhouse.llm.topics import fit_topics, stem_vector
from tallyhouse.storage import materialize

WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, assigned deterministically by a hash of its id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1024-token sequences and return each document's positions.

    Returns one row per piece, with the CRC-32 of the token ids in its slice of the sequence.
    """
    sequences = packing.pack_sequences(
        read_table(spark, data_dir, "documents"), raw=True
    )
    checksum = "crc32(substring(input_ids, 4 * piece.offset + 1, 4 * piece.length))"
    explode_expr = f"inline(transform(pieces, piece -> struct(piece, {checksum}))) AS (piece, ids_crc32)"
    pieces = sequences.selectExpr("sequence_id", explode_expr).select("*", "piece.*")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for every 100th embedding, quantized in steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"),
        search.quantize(col("embedding"), 1024).alias("vector"),
    )
    matches = search.top_k(
        search.build_index(vectors), vectors.filter("id % 100 = 0"), k=10
    )
    return matches.withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality.quality_score("text", model).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    filters = language.fit_language_filters(docs.filter(~is_held_out))
    return language.identify_languages(docs, filters).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", fingerprints.as_hex("fingerprint"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the pattern matches."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, secrets.PATTERN_KINDS),
        sha2(format_spans(filter_by_kind(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_findings(secrets.NOVEL),
    )


def training_token_count(spark: SparkSession) -> Column:
    """Return a document's packed token count, including its end-of-document token."""
    return token_count("text", broadcast_vocabulary(spark)) + 1


def flattened_margins(topic: Column) -> list[mixing.Margin]:
    """Return source, language and topic margins with shares proportional to sqrt(size)."""
    return [mixing.Margin(column) for column in (col("source"), col("lang"), topic)]


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rebalanced document sample with half the tokens, and its inclusion probabilities."""
    profiles = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            "lang",
            stem_vector("text").alias("vector"),
            training_token_count(spark).alias("tokens"),
        ),
        "document_profiles",
    )
    labelled = fit_topics(profiles).label(profiles, vector="vector")
    profiles = materialize(
        labelled.select("doc_id", "source", "lang", "topic", "tokens"), "topics"
    )
    calibration = mixing.calibrate(
        profiles, col("tokens"), flattened_margins(col("topic"))
    )
    return mixing.sample_by_probability(calibration.rated(profiles), col("probability"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts at the
    lowest-scoring split, and `n` is the language's total word count.
    """
    collocations = mine_collocations(read_table(spark, data_dir, "documents"))
    short_names = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    return collocations.withColumn("rank", col("rank").cast("long")).withColumnsRenamed(
        short_names
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, broadcast_vocabulary(spark, path), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
