"""SimHash document fingerprinting and near-duplicate search by Hamming distance.

Implemented entirely with built-in Spark functions.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    bit_count,
    col,
    collect_list,
    collect_set,
    concat_ws,
    cos,
    explode,
    expr,
    forall,
    from_json,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    pi,
    split,
    when,
    xxhash64,
)

from tallyhouse.functions.sql import quoted
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.operators.joins import (
    ROWS_PER_SALT,
    crowded_keys,
    lookup_join,
    salted_join,
)
from tallyhouse.storage import materialize

BITS = 64
MAX_RADIUS = 7


def explode_shingles(
    df: DataFrame, keys: Sequence[str], words: Column, size: int
) -> DataFrame:
    """Return the keys and a space-joined `term` for each `size`-word shingle, keeping duplicates.

    Fewer than `size` words yield a single term, and no words yield a single empty term.
    """
    num_shingles = greatest(F.size("_words") - (size - 1), lit(1))
    word_slices = [
        F.slice("_words", n + 1, num_shingles).alias(f"_word{n}") for n in range(size)
    ]
    key_cols = [quoted(key) for key in keys]
    return (
        df.select(*key_cols, words.alias("_words"))
        .select(*key_cols, inline_outer(arrays_zip(*word_slices)))
        .select(
            *key_cols, concat_ws(" ", *(f"_word{n}" for n in range(size))).alias("term")
        )
    )


def compute_simhash(
    terms_df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Return the keys and their SimHash `fingerprint` as a bigint.

    A bit is set if the terms whose XXH64 hash has that bit set make up more than half of the total
    weight. Empty terms have zero weight. Weights are partially aggregated before the shuffle.
    """
    key_cols = [quoted(key) for key in keys]
    hashed_df = terms_df.select(
        *key_cols,
        xxhash64("term").alias("_hash"),
        when(col("term") != "", weight).otherwise(0).cast("long").alias("_weight"),
    )
    bit_exprs = [
        f"if(2 * sum((shiftright(_hash, {bit}) & 1) * _weight) > sum(_weight),"
        f" shiftleft(1L, {bit}), 0L)"
        for bit in range(BITS)
    ]
    return hashed_df.groupBy(*key_cols).agg(
        expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def fingerprint_documents(
    docs_df: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_size: int = 2
) -> DataFrame:
    """Return the keys and the `fingerprint` of their full `text`, ignoring case and spacing.

    Each term is weighted by its length in bytes, capped at 32. Long terms tend to be rare, so this
    approximates inverse document frequency while keeping fingerprints comparable across corpora.

    Null or blank text has fingerprint 0. Rows with equal keys, including null keys, are treated as
    parts of one document, so duplicating a document has no effect. Empty input returns no rows. A
    very long text needs about ten times its size in memory.
    """
    words = array_remove(split(lower(sanitize_text("text")), r"(?U)\s"), "")
    terms_df = explode_shingles(docs_df, keys, words, shingle_size)
    return compute_simhash(terms_df, keys, least(octet_length("term"), lit(32)))


def as_hex(fingerprint: Column | str) -> Column:
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of weighted term vectors from their fingerprints."""
    return greatest(cos(pi() * hamming_distance(left, right) / BITS), lit(0.0))


def _json_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _block_masks(fixed_mask: int, num_blocks: int) -> list[int]:
    """Split the bits outside `fixed_mask` round-robin into masks. All masks are signed 64-bit."""
    all_bits = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    free_bits = [bit for bit in all_bits if not bit & fixed_mask]
    return [sum(free_bits[start::num_blocks]) for start in range(num_blocks)]


def build_candidate_buckets(
    distinct_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Bucket distinct fingerprints so that any two within Hamming distance `radius` share a bucket.

    Such a pair agrees on at least one of `radius + 1` bit blocks, so each block is the key of one
    hash table. Buckets with more than `bucket_size` fingerprints are split recursively on the
    remaining bits, never truncated.

    Each row holds a bucket's `members` and, in `passed`, the blocks skipped on the path to its
    table. A matching pair differs in every skipped block in exactly one of the buckets it shares,
    which lets callers deduplicate pairs.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_size < 2**radius:
        raise ValueError(
            f"the radius must be 0 to {MAX_RADIUS}, and a bucket hold 2 ** radius"
        )
    pending_df = distinct_df.select("fingerprint", lit(0).alias("table"))
    key_masks, skipped_blocks, tables_to_split, bucket_dfs = [0], [[]], [0], []
    while tables_to_split:
        parents = list(zip(key_masks, skipped_blocks))
        children = [[] for _ in key_masks]
        key_masks, skipped_blocks = [], []
        for parent in tables_to_split:
            parent_mask, parent_skipped = parents[parent]
            blocks = _block_masks(parent_mask, radius + 1)
            for block_index, block in enumerate(blocks):
                children[parent].append(len(key_masks))
                key_masks.append(parent_mask | block)
                skipped_blocks.append(parent_skipped + blocks[:block_index])

        table = col("table")
        bucket_keys = ["table", "key"]
        keyed_df = pending_df.select(
            "fingerprint",
            explode(_json_literal(children, "array<array<int>>")[table]).alias("table"),
        ).withColumn(
            "key",
            col("fingerprint").bitwiseAND(
                _json_literal(key_masks, "array<long>")[table]
            ),
        )
        oversized_df = materialize(
            crowded_keys(keyed_df, bucket_keys, bucket_size), "crowded_buckets"
        )
        tables_to_split = sorted(oversized_df.agg(collect_set("table")).first()[0])
        if tables_to_split:
            flagged_df = lookup_join(keyed_df, oversized_df, bucket_keys, "left")
            pending_df = materialize(
                flagged_df.filter("row_count IS NOT NULL"), "crowded_fingerprints"
            )
            keyed_df = flagged_df.filter("row_count IS NULL")
        bucket_dfs.append(
            keyed_df.groupBy(*bucket_keys)
            .agg(collect_list("fingerprint").alias("members"))
            .filter(F.size("members") > 1)
            .select(
                "members",
                _json_literal(skipped_blocks, "array<array<long>>")[table].alias(
                    "passed"
                ),
            )
        )
    return reduce(DataFrame.union, bucket_dfs)


def find_near_fingerprint_pairs(
    distinct_df: DataFrame, radius: int = 3, bucket_size: int = 256
) -> DataFrame:
    """Return one (low, high, distance) row per pair of distinct fingerprints within `radius` bits.

    `distinct_df` must be deduplicated on `fingerprint` and is scanned several times.
    """
    low = col("low")

    def is_canonical_match(high: Column) -> Column:
        diff_bits = low.bitwiseXOR(high)
        is_first_shared_bucket = forall(
            "passed", lambda block: diff_bits.bitwiseAND(block) != 0
        )
        return (low < high) & (bit_count(diff_bits) <= radius) & is_first_shared_bucket

    return (
        build_candidate_buckets(distinct_df, radius, bucket_size)
        .select("members", "passed", explode("members").alias("low"))
        .select("low", explode(F.filter("members", is_canonical_match)).alias("high"))
        .withColumn("distance", hamming_distance(low, col("high")))
    )


def count_neighbours(fingerprints_df: DataFrame, radius: int = 3) -> DataFrame:
    """Add `neighbours`, the number of other rows with a `fingerprint` within `radius` bits.

    Exact duplicates are counted without generating pairs, and a null fingerprint yields null. The
    input is scanned several times, so it should be materialized first.
    """
    non_null_df = fingerprints_df.select("fingerprint").dropna()
    counts_df = materialize(
        non_null_df.groupBy("fingerprint").count(), "fingerprint_copies"
    )
    symmetric_pairs_df = find_near_fingerprint_pairs(counts_df, radius).selectExpr(
        "stack(2, low, high, high, low) AS (centre, fingerprint)"
    )
    neighbour_counts_df = (
        symmetric_pairs_df.join(counts_df, "fingerprint")
        .selectExpr("centre AS fingerprint", "count")
        .union(counts_df)
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("neighbours"))
    )
    base_df = fingerprints_df.drop("neighbours")
    return salted_join(
        base_df, neighbour_counts_df, ["fingerprint"], ROWS_PER_SALT, "left"
    )
