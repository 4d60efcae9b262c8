"""Synthetic test documents and single-document reference implementations of the operators."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from itertools import groupby
from operator import eq
from pathlib import Path

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = """
    _value score lang_pred fingerprint component_id term table key place part queue ids block tokens
    topic probability row secrets licenses a.b
""".split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "?! 123", "x", "😀 é ß İ\u00a0\x00"]

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "bb": "sch ung keit ver ein lich pf ö ü berg".split(),
    "cc": "да не по ра то ли во ск ий ем".split(),
}


def generate_text(seed: int, num_words: int = 60, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).capitalize()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) rows."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    records = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return frame(spark, DOCUMENT_SCHEMA, records)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def vocabulary_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(name)))


def plain_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(words: list[str], size: int, weight_fn=lambda shingle: 1) -> int:
    starts = range(max(1, len(words) - size + 1) if words else 0)
    shingles = [" ".join(words[start : start + size]).encode() for start in starts]
    weighted_hashes = [(xxhash.xxh64_intdigest(s, 42), weight_fn(s)) for s in shingles]
    is_set = [
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
        for bit in range(64)
    ]
    return signed(sum(1 << bit for bit in range(64) if is_set[bit]))


def reference_shingle_fingerprint(text: str | None) -> int:
    lowercased = (text or "").encode().lower().decode()
    return reference_simhash(re.findall(r"[^\x20\x09-\x0D]+", lowercased), 3)


def reference_weighted_fingerprint(text: str | None) -> int:
    return reference_simhash(
        (text or "").lower().split(), 2, lambda shingle: min(len(shingle), 32)
    )


def clustered_fingerprints(count: int = 600) -> list[int]:
    """Generate distinct fingerprints: a third each from a tight cluster, a random walk and noise."""
    rng = random.Random(count)
    centre = walk_state = rng.getrandbits(64)
    fingerprints = {0, 1, 2**63, 2**63 + 1, 2**64 - 1}
    for step in range(count // 3):
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 3))
        )
        walk_state ^= sum(1 << bit for bit in rng.sample(range(64), 1 + step % 4))
        fingerprints |= {walk_state, rng.getrandbits(64)}
    return sorted(map(signed, fingerprints))


def reference_periodic_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Find periodic runs by brute force, as (start, length, period) sorted by start and period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(eq, words, words[period:])):
            group_size = len([*group])
            if is_match and group_size + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, group_size + period), period)
            start += group_size
    runs = [(start, length, period) for (start, length), period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    drop_indices = {
        i for start, size, period in runs for i in range(start + period, start + size)
    }
    return " ".join(word for i, word in enumerate(words) if i not in drop_indices)


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
