"""Collocation mining: find phrases whose parts occur together far more often than separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    expr,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from tallyhouse.llm.phrase_counts import TaskLimits, count_phrases
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.operators.latest import top_n_per_key
from tallyhouse.storage import materialize

COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "lang_words",
    "score",
)
SCORE_SCALE = 1_000_000

# Spark only pushes rank limits of up to 1000 down to the map side, so each language is split into
# shards and this many top rows are taken from each.
_TOP_ROWS_PER_SHARD = 250

# Explode a phrase into all shorter contiguous subphrases of at least two words.
_SUBPHRASES_EXPR = """explode(flatten(transform(sequence(2, n_words - 1), size ->
    transform(sequence(size, n_words), last ->
        substring_index(substring_index(phrase, ' ', last), ' ', -size))
)))"""


def _drop_nested_phrases(counts: DataFrame, nested_percent: int) -> DataFrame:
    """Keep multi-word phrases unless a containing phrase reaches `nested_percent` of their count."""
    superphrase_counts = (
        counts.filter("n_words > 2")
        .select("lang", expr(_SUBPHRASES_EXPR).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    is_standalone = col("longer").isNull() | (
        100 * col("longer") < nested_percent * col("count")
    )
    phrases = counts.filter("n_words > 1").join(
        superphrase_counts.hint("merge"), ["lang", "phrase"], "left"
    )
    return phrases.filter(is_standalone).drop("longer")


def _score_weakest_splits(
    candidates: DataFrame, counts: DataFrame, n_words: int
) -> DataFrame:
    """Score each candidate of length `n_words` by its lowest-scoring split, the first if tied.

    Subphrase counts are joined as columns, so each candidate remains a single row throughout.
    """
    phrases = candidates.filter(col("n_words") == n_words)
    split_exprs = []
    numerator = f"CAST(count AS decimal(19)) * count * {SCORE_SCALE}"
    # A positive size selects a prefix of that many words; a negative size selects a suffix.
    sizes = [sign * size for size in range(1, n_words) for sign in (1, -1)]
    for size in sizes:
        part_counts = counts.filter(col("n_words") == abs(size))
        part_counts = part_counts.selectExpr(
            "lang", "phrase AS part", f"count AS `part {size}`"
        )
        parts = phrases.withColumn("part", substring_index("phrase", " ", size))
        phrases = lookup_join(parts, part_counts, ["lang", "part"])
    for split in range(1, n_words):
        left = f"`part {split}`"
        right = f"`part {split - n_words}`"
        score = f"({numerator}) div (CAST({left} AS decimal(19)) * {right}) AS score"
        split_exprs.append(
            f"struct({score}, {split} AS cut, {left} AS left_count, {right} AS right_count)"
        )
    weakest_split = array_min(array(*map(expr, split_exprs)))
    return phrases.withColumn("weakest", weakest_split).select(
        "lang", "phrase", "count", "weakest.*"
    )


def _prune_to_top_candidates(scored: DataFrame, top_n: int) -> DataFrame:
    """Return a small superset of each language's `top_n` rows, ordered by `standing`.

    If the per-shard top rows total at least `top_n`, any row that sorts after the last of them can
    safely be pruned.
    """
    num_shards = -(-top_n // _TOP_ROWS_PER_SHARD)
    sharded = scored.select(
        "lang", "standing", pmod(xxhash64("phrase"), num_shards).alias("share")
    )
    cutoffs = (
        top_n_per_key(
            sharded, ["lang", "share"], [col("standing")], _TOP_ROWS_PER_SHARD, "rank"
        )
        .groupBy("lang")
        .agg(when(count("*") >= top_n, F.max("standing")).alias("cutoff"))
    )
    with_cutoffs = lookup_join(scored, materialize(cutoffs, "cutoffs"), ["lang"])
    return with_cutoffs.filter("cutoff IS NULL OR standing <= cutoff")


def rank_collocations(
    counts: DataFrame, max_words: int = 3, nested_percent: int = 50, top_n: int = 2000
) -> DataFrame:
    """Rank collocations from materialized `count_phrases` output; see `mine_collocations`."""
    candidates = materialize(_drop_nested_phrases(counts, nested_percent), "candidates")
    lengths = range(2, max(max_words, 2) + 1)
    scored = union_by_name(
        _score_weakest_splits(candidates, counts, n_words) for n_words in lengths
    )
    sort_key = expr("named_struct('score', -score, 'count', -count, 'phrase', phrase)")
    scored = materialize(scored, "scored_phrases").withColumn("standing", sort_key)
    word_totals = (
        counts.filter("n_words = 0")
        .groupBy("lang")
        .agg(F.sum("count").alias("lang_words"))
    )
    return (
        top_n_per_key(
            _prune_to_top_candidates(scored, top_n),
            ["lang"],
            [col("standing")],
            top_n,
            "rank",
        )
        .join(broadcast_if_small(word_totals), "lang")
        .select(*COLUMNS)
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top_n: int = 2000,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return each language's `top_n` phrases of two or more words, with a 1-based `rank`.

    A phrase that occurs `count` times is split into two parts that occur `left_count` and
    `right_count` times. Its `score` is the minimum of count**2 / (left_count * right_count) over
    all splits, in integer millionths; the first split wins ties. A phrase is dropped if a longer
    phrase containing it meets `min_count` and has at least `nested_percent` of its count. Score
    ties are broken by descending count, then by phrase in byte order. `lang_words` is the total
    word count for the language.

    Words are counted as in `count_phrases`: null text is treated as empty, a null `lang` becomes
    'und', duplicate rows are each counted, other columns are ignored, and a very long text needs
    little more memory than its own size. Empty input returns no rows.
    """
    counts = materialize(
        count_phrases(docs, max_words, min_count, limits), "phrase_counts"
    )
    return rank_collocations(counts, max_words, nested_percent, top_n)
