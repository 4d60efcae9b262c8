"""Online detection of periodic runs (consecutive exact repeats) using dyadic square catchers.

A square is a word sequence that occurs twice in a row, and a catcher watches for one block of words
to recur. Whenever a block of 2**k words ends at a multiple of half its size, a catcher is
registered for the next 2**k words. If the same block ends again q words later, the input so far
ends with a square of period q. The square is extended left immediately and right with each new
word, merging later squares of the same period, until it forms a maximal run. Every run of at least
four periods contains such a block and its recurrence, so none is missed.
"""

from array import array
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, get, when

from tallyhouse.llm.frames import sanitize_text, with_struct_fields

# Polynomial rolling hash parameters. Blocks are compared by hash, then verified word by word.
_BASE, _MODULUS = 1_000_003, 2**61 - 1
_BLOCK_FACTORS = [pow(_BASE, 2**level, _MODULUS) for level in range(48)]

_RESULT = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


class Run(NamedTuple):
    """A span of `length` words from word index `start`, with smallest period `period`."""

    start: int
    length: int
    period: int


class RunDetector:
    """Streaming detector for one text that emits each run at the first word that breaks it.

    At most two catchers of each size are active at a time, and a catcher is only checked when the
    last word of its block recurs. Ordinary prose therefore costs about one lookup per word.

    The same holds for long repetitions. A block that overlaps an open run by a full period can
    only recur as part of that run, so its catcher is removed until the run ends.
    """

    def __init__(self, min_repeats: int = 4, min_words: int = 6):
        self._min_repeats = min_repeats
        self._min_words = min_words
        self._words: list[bytes] = []
        self._prefix_hashes = array("q", [0])
        # Maps each word to the end positions of blocks ending with it, most recent first.
        self._catchers: dict[bytes, list[int]] = {}
        # Maps period to start index for each square or run that extends to the latest word.
        self._open: dict[int, int] = {}

    def extend(self, new_words: Iterable[bytes]) -> list[Run]:
        """Append words and return the runs they terminate."""
        words = self._words
        hashes = self._prefix_hashes
        catchers = self._catchers
        open_runs = self._open
        prefix_hash = hashes[-1]
        closed_runs = []
        for count, word in enumerate(new_words, len(words) + 1):
            if open_runs and (
                broken_periods := [
                    period for period in open_runs if words[-period] != word
                ]
            ):
                closed_runs += self._close(broken_periods)
            run_period, run_start = min(open_runs.items()) if open_runs else (count, 0)
            words.append(word)
            hashes.append(prefix_hash := (prefix_hash * _BASE + hash(word)) % _MODULUS)
            active_ends = [count]
            for end in catchers.get(word, ()):
                period = count - end
                # The size of the largest block ending at `end` is twice its lowest set bit.
                if period <= 2 * (end & -end) and (
                    period < run_period or end < run_start + run_period
                ):
                    active_ends.append(end)
                    # Check the word before an open run first, as it is the likeliest mismatch.
                    probe = run_start - 1 if end < run_start else count - 2
                    if period == 1 or words[probe - period] == words[probe]:
                        self._catch(end, period)
            catchers[word] = active_ends
        return closed_runs

    def finish(self) -> list[Run]:
        """Close and return the runs that extend to the end of the text."""
        return self._close(list(self._open))

    def _catch(self, end: int, period: int) -> None:
        """Open a square if the smallest block at `end` that spans `period` has just recurred."""
        words = self._words
        hashes = self._prefix_hashes
        level = (period - 1).bit_length()
        start = end - 2**level
        if start < 0:
            return
        prefix_delta = (hashes[start + period] - hashes[start]) * _BLOCK_FACTORS[level]
        if (hashes[-1] - hashes[end] - prefix_delta) % _MODULUS:
            return
        is_covered = any(
            period % run_period == 0 and run_start <= start
            for run_period, run_start in self._open.items()
        )
        if not is_covered and words[start:end] == words[start + period :]:
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            self._open[period] = start

    def _close(self, periods: list[int]) -> list[Run]:
        runs = []
        for period in periods:
            start = self._open.pop(period)
            length = len(self._words) - start
            if length >= max(self._min_words, self._min_repeats * period):
                runs.append(Run(start, length, period))
            self._set_catchers(start + period, len(self._words) - period)
        return runs

    def _set_catchers(self, min_end: int, max_end: int) -> None:
        """Restore unexpired catchers whose blocks end between `min_end` and `max_end` inclusive."""
        count, size = len(self._words), 1
        while max_end - max_end % size >= min_end:
            end = count - (count - size) % (2 * size)
            if min_end <= end <= max_end:
                word = self._words[end - 1]
                self._catchers[word] = sorted(
                    {end, *self._catchers[word]}, reverse=True
                )
            size *= 2


def _collapse_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    collapsed, cursor = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        collapsed += words[cursor:start]
        cursor = max(cursor, end)
    return collapsed + words[cursor:]


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add `runs` (sorted by start and period) and `collapsed` columns without a shuffle.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal
    periodic span whose length is at least `min_words` and at least `min_repeats` times its smallest
    period. Runs may overlap or be nested. `collapsed` removes the words of each run after its first
    period and joins the remaining words with single spaces.

    A null or blank text has no runs and collapses to ''. All rows are kept, including duplicates,
    and empty input returns no rows. Existing columns with the output names are overwritten. A very
    long text takes about twenty times its size in memory.
    """
    if min_repeats < 4:
        raise ValueError(
            "the catchers are only sure to find runs of four periods or more"
        )
    run_type = pa.struct([(name, pa.int64()) for name in Run._fields])

    @arrow_udf(_RESULT)
    def detect(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for text in texts:
            words = text.as_buffer().to_pybytes().split()
            detector = RunDetector(min_repeats, min_words)
            text_runs = detector.extend(words) + detector.finish()
            runs.append(sorted(text_runs, key=lambda run: (run.start, run.period)))
            collapsed.append(b" ".join(_collapse_repeats(words, text_runs)))
        columns = [pa.array(runs, pa.list_(run_type)), pa.array(collapsed, pa.string())]
        return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])

    return with_struct_fields(docs, detect(sanitize_text("text")))


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def select_most_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), select_most_repeated)
