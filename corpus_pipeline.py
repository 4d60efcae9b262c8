"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <inputs> <output>

Each stage takes the session, the previous stage's output and the input directory. All stages but
the last preserve the input columns. Each result is materialized to the shared directory before
the next stage reads it, so losing an executor recomputes at most part of one stage.
Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (
    language,
    mixing,
    near_duplicates,
    packing,
    queries,
    secrets,
    topics,
)
from tallyhouse.session import build_session
from tallyhouse.storage import materialize, unique_name


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit filters on the labelled languages, drop texts that match none, and correct `lang`.

    Null texts and texts with no letters are also dropped. An unlabelled corpus is left unchanged.
    """
    return language.keep_known_languages(docs, language.fit_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2.

    Null and blank texts form one cluster. Rows are also deduplicated by doc_id, and rows with a
    null doc_id are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and null texts stay null.

    Long numbers and hashes are only redacted when preceded by a keyword such as "key" or "token".
    """
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting smaller sources, languages and learned topics.

    A null source or language is its own category. Rows with the same doc_id share a random draw.
    """
    vectors = docs.select("lang", topics.stem_vector("text").alias("vector"))
    topic = f"topic_{unique_name()}"
    labelled = topics.fit_topics(materialize(vectors, "stem_vectors")).label(
        docs, topic
    )
    margins = queries.flattened_margins(labelled[topic])
    return mixing.sample_mixture(
        labelled, queries.training_token_count(spark), margins
    ).drop(topic)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into windows of 1024 token ids, preserving the sample's source mixture.

    Every row is packed, including duplicates. A null text yields only its end-of-document token.
    """
    return packing.pack_sequences(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed windows."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training windows."
    )
    parser.add_argument("inputs", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the windows")
    arguments = parser.parse_args()
    run(build_session(), arguments.inputs).write.parquet(arguments.output)
