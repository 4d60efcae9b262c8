"""Exact n-gram counts per language for a corpus, computed in a single shuffle.

Each task counts phrases in a HAT-trie over task-local word ids. When the trie is full, whole
subtrees are spilled as sorted runs, one per prefix partition they overlap. A run serializes a trie
depth first, so only the last word of each phrase is stored. Each partition's runs are then merged.

A prefix partition is a range of routing keys, which pack a phrase's word hashes in word order.
Phrases with the same rare first word therefore share a partition, while a frequent word or bigram
is split across partitions by the words that follow it. No vocabulary is shared between tasks.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    percentile_approx,
)

from tallyhouse.llm.arrays import (
    IncrementalIndexer,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
)
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.hat_trie import COUNT_TYPE, Trie

UNDETERMINED = "und"

# Phrases never span these punctuation marks or line breaks.
_PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_NORMALISATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{_PHRASE_DELIMITERS}".encode(),
    f"{ascii_lowercase} {'\n' * len(_PHRASE_DELIMITERS)}".encode(),
)
_WORD_SEPARATOR = re.compile(f"[ \t{_PHRASE_DELIMITERS}]".encode())
_NOTHING = pa.scalar(b"", pa.large_binary())
_SPACE = pa.scalar(b" ", pa.large_binary())

_RUNS_SCHEMA = "partition int, lang string, depths binary, words binary, counts binary"
_COUNTS_SCHEMA = "lang string, phrase string, n_words int, count long"

# Sampling for range bounds: bytes of text per range, and the 1-in-N phrase sampling rate.
_SAMPLE_BYTES, _SAMPLE_STEP = 256 * 1024, 256
# If more partitions are needed, each range is subdivided by hash.
_MAX_RANGES = 4096


@dataclass(frozen=True)
class TaskLimits:
    """Per-task memory limits. These do not affect the resulting counts."""

    window_bytes: int = 2**20
    container_keys: int = 2**16
    trie_keys: int = 2**21
    spilled_keys: int = 2**19
    vocabulary_bytes: int = 2**24
    partition_text_bytes: int = 2**22


def _word_bit_shifts(max_words: int) -> np.ndarray:
    """Return the bit offset of each word position in a packed phrase key."""
    return (63 // max_words) * np.arange(max_words)[::-1]


def _iter_word_windows(
    batch: pa.RecordBatch, size: int, overlap: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Tokenize a batch into (word, piece, row) windows of about `size` bytes of text.

    Each window starts with up to `overlap` words carried over from the previous one, and is
    yielded with the number of words carried over.
    """
    data, offsets = flatten_bytes(batch["text"])
    start, segment_offset, carryover = 0, 0, []
    while start < len(data):
        end = _WORD_SEPARATOR.search(data, min(start + size, len(data) - 1)).end()
        text = data[start:end].tobytes().translate(_NORMALISATION_TABLE)
        text_bytes = np.frombuffer(text, np.uint8)
        is_delimiter = text_bytes == ord("\n")
        boundaries = np.flatnonzero(
            np.diff(is_delimiter | (text_bytes == ord(" ")), prepend=True)
        )
        word_starts = boundaries[::2]
        word_bytes = np.frombuffer(text.translate(None, b" \n"), np.uint8)
        words = {
            "word": unflatten_bytes(
                word_bytes, sizes_to_offsets(boundaries[1::2] - word_starts)
            ),
            "piece": segment_offset
            + np.searchsorted(np.flatnonzero(is_delimiter), word_starts),
            "row": np.searchsorted(offsets, start + word_starts, "right") - 1,
        }
        window = pa.concat_batches([*carryover, pa.record_batch(words)])
        yield window, len(window) - len(word_starts)
        carryover = [window.slice(max(len(window) - overlap, 0))]
        start = end
        segment_offset = segment_offset + np.count_nonzero(is_delimiter)


def _phrase_keys(
    word_ids: np.ndarray, segment_ids: np.ndarray, overlap: int, max_words: int
) -> np.ndarray:
    """Return the keys of phrases within one segment that end after the first `overlap` words."""
    keys = np.zeros(len(word_ids) + 1, np.int64)
    keys_by_length = []
    for position, shift in enumerate(_word_bit_shifts(max_words)):
        keys = keys[:-1] | word_ids[position:] << shift
        is_valid = segment_ids[position:] == segment_ids[: len(keys)]
        is_valid[: max(overlap - position, 0)] = False
        keys_by_length.append(keys[is_valid])
    return np.concatenate(keys_by_length)


def _word_hashes(words: pa.Array, max_words: int) -> np.ndarray:
    hashes = np.fromiter(map(zlib.crc32, words.to_pylist()), np.int64, len(words))
    return hashes & (2 ** (63 // max_words) - 1)


@dataclass(frozen=True)
class PrefixPartitioner:
    """Range-partitions routing keys at `bounds`, then hashes each range into `fan` partitions."""

    bounds: np.ndarray
    fan: int

    def of(self, routing_keys: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self.bounds, routing_keys) * self.fan
            + routing_keys % (2**31 - 1) % self.fan
        )


def _fit_partitioner(
    texts: DataFrame, max_words: int, limits: TaskLimits
) -> PrefixPartitioner:
    """Fit a partitioner on a sample of the texts to balance phrases across partitions."""

    def sample_routing_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for batch in batches:
            for window, overlap in _iter_word_windows(
                batch, limits.window_bytes, max_words - 1
            ):
                words = window["word"].dictionary_encode()
                hashes = _word_hashes(words.dictionary, max_words)[
                    words.indices.to_numpy()
                ]
                keys = _phrase_keys(
                    hashes, window["piece"].to_numpy(), overlap, max_words
                )
                distinct_keys = pc.unique(pa.array(keys))
                is_sampled = rng.integers(_SAMPLE_STEP, size=len(distinct_keys)) == 0
                yield pa.record_batch({"route": distinct_keys.filter(is_sampled)})

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    target_partitions = -(-total_bytes // limits.partition_text_bytes)
    num_ranges = min(target_partitions, _MAX_RANGES)
    bounds = None
    if num_ranges > 1:
        sample = texts.sample(
            min(1.0, num_ranges * _SAMPLE_BYTES / total_bytes), seed=0
        )
        probabilities = [i / num_ranges for i in range(1, num_ranges)]
        quantiles = percentile_approx("route", probabilities, 10 * _MAX_RANGES)
        (bounds,) = (
            sample.mapInArrow(sample_routing_keys, "route long").agg(quantiles).first()
        )
    bounds = np.unique(np.array(bounds or [], np.int64))
    return PrefixPartitioner(bounds, -(-target_partitions // (len(bounds) + 1)))


class _PhraseCounter:
    """A trie of phrase counts and its vocabulary. Id n is the n-th distinct (language, word)."""

    def __init__(
        self, max_words: int, partitions: PrefixPartitioner, limits: TaskLimits
    ):
        self._max_words = max_words
        self._partitions = partitions
        self._limits = limits
        self._largest_id = 2 ** (63 // max_words) - 1
        self._trie = Trie(max_words, 63 // max_words, limits.container_keys)
        self._languages = IncrementalIndexer(pa.string())
        self._spellings = IncrementalIndexer(pa.large_binary())
        self._words = IncrementalIndexer(pa.int64())
        self._hashes = np.empty(0, np.int64)

    def has_room(self, num_words: int) -> bool:
        return (
            len(self._words) + num_words < self._largest_id
            and self._trie.occurrences + num_words < np.iinfo(COUNT_TYPE).max
            and self._spellings.values.nbytes < self._limits.vocabulary_bytes
        )

    def add(self, window: pa.RecordBatch, overlap: int, langs: pa.Array) -> None:
        lang_ids = self._languages.numbers_of(langs)[window["row"].to_numpy()]
        term_ids = self._spellings.numbers_of(window["word"])
        new_terms = self._spellings.values[len(self._hashes) :]
        self._hashes = np.append(self._hashes, _word_hashes(new_terms, self._max_words))
        word_ids = self._words.numbers_of(pa.array(lang_ids << 32 | term_ids)) + 1
        keys = _phrase_keys(
            word_ids, window["piece"].to_numpy(), overlap, self._max_words
        )
        keys, counts = np.unique(keys, return_counts=True)
        self._trie.add(keys, counts.astype(COUNT_TYPE))

    def spill(self, max_keys: int) -> Iterator[pa.RecordBatch]:
        while (size := self._trie.size) > max_keys:
            yield self._runs(
                *self._trie.spill(max(size - self._limits.spilled_keys, 0))
            )

    def _in_word_order(self, word_ids: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return each id's 1-based rank by (language, word bytes), and the words in that order."""
        used = np.flatnonzero(np.bincount(word_ids.ravel())[1:])
        lang_ids, term_ids = np.divmod(self._words.values.to_numpy()[used], 2**32)
        terms = self._spellings.values.take(term_ids)
        delimited_terms = pc.binary_join_element_wise(terms, _NOTHING, _SPACE)
        words = {
            "lang": lang_ids,
            "word": delimited_terms,
            "hash": self._hashes[term_ids],
            "id": used + 1,
        }
        words = pa.record_batch(words).sort_by(
            [("lang", "ascending"), ("word", "ascending")]
        )
        ranks = np.zeros(len(self._words) + 1, np.int64)
        ranks[words["id"].to_numpy()] = np.arange(1, len(words) + 1)
        return ranks[word_ids], words

    def _runs(self, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Serialize phrases as sorted runs of trie nodes, one row per partition and language.

        Nodes that only serve as prefixes of longer phrases have a count of 0.
        """
        shifts = _word_bit_shifts(self._max_words)[:, None]
        ranks, words = self._in_word_order(keys >> shifts & self._largest_id)
        order = np.argsort((ranks << shifts).sum(0))
        routing_keys = (np.append(0, words["hash"])[ranks] << shifts).sum(0)
        partition_ids = self._partitions.of(routing_keys[order])
        partition_order = np.argsort(partition_ids, kind="stable")
        order = order[partition_order]
        partition_ids = partition_ids[partition_order]
        ranks = ranks.take(order, axis=1)
        counts = counts[order]

        lang_ids = words["lang"].to_numpy()[ranks[0] - 1]
        is_run_start = (np.diff(partition_ids, prepend=-1) != 0) | (
            np.diff(lang_ids, prepend=-1) != 0
        )
        is_new_prefix = np.logical_or.accumulate(
            is_run_start | (np.diff(ranks, prepend=0) != 0)
        )
        is_node = is_new_prefix & (ranks > 0)
        phrase_indices, depths = np.nonzero(is_node.T)
        node_offsets = sizes_to_offsets(is_node.sum(0))
        node_counts = np.zeros(len(depths), COUNT_TYPE)
        node_counts[node_offsets[1:] - 1] = counts
        word_bytes, word_offsets = flatten_bytes(
            words["word"].take(ranks[depths, phrase_indices] - 1)
        )
        run_offsets = node_offsets[np.append(is_run_start, True)]
        return pa.record_batch(
            {
                "partition": partition_ids[is_run_start].astype(np.int32),
                "lang": self._languages.values.take(lang_ids[is_run_start]),
                "depths": unflatten_bytes(depths.astype(np.uint8), run_offsets).cast(
                    pa.binary()
                ),
                "words": unflatten_bytes(word_bytes, word_offsets[run_offsets]).cast(
                    pa.binary()
                ),
                "counts": unflatten_bytes(
                    node_counts, run_offsets * COUNT_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )


def _spill_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    max_words: int,
    partitions: PrefixPartitioner,
    limits: TaskLimits,
) -> Iterator[pa.RecordBatch]:
    # A word and its separator take at least two bytes, so one window cannot exhaust the id space.
    window_bytes = min(limits.window_bytes, 2 ** (63 // max_words))
    counter = _PhraseCounter(max_words, partitions, limits)
    for batch in batches:
        for window, overlap in _iter_word_windows(batch, window_bytes, max_words - 1):
            if not counter.has_room(len(window)):
                yield from counter.spill(0)
                counter = _PhraseCounter(max_words, partitions, limits)
            counter.add(window, overlap, batch["lang"])
            yield from counter.spill(limits.trie_keys)
            pa.default_memory_pool().release_unused()
    yield from counter.spill(0)


def _merged(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs, returning the distinct keys, their summed counts and inverse indices."""
    # NumPy's stable sort detects presorted runs and only has to merge them.
    order = np.argsort(keys, kind="stable")
    is_first = np.diff(keys[order], prepend=-1) != 0
    group_starts = np.flatnonzero(is_first)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return (
        keys[order[group_starts]],
        np.add.reduceat(counts[order], group_starts, dtype=np.int64),
        inverse,
    )


def _merge_partition(runs: pa.Table, min_count: int) -> pa.Table:
    """Merge a partition's tries level by level and decode the phrases that meet `min_count`."""
    word_bytes, _ = flatten_bytes(runs["words"].combine_chunks())
    words = unflatten_bytes(
        word_bytes, np.append(0, np.flatnonzero(word_bytes == ord(" ")) + 1)
    )
    words = words.dictionary_encode()
    languages = runs["lang"].combine_chunks().dictionary_encode()
    word_order = pc.sort_indices(words.dictionary).to_numpy()
    vocabulary = words.dictionary.take(word_order)
    ranks = np.argsort(word_order)[words.indices]
    depths, offsets = flatten_bytes(runs["depths"].combine_chunks())
    counts = flatten_bytes(runs["counts"].combine_chunks())[0].view(COUNT_TYPE)
    levels = []

    def decode_phrases(nodes: np.ndarray, totals: np.ndarray) -> pa.Table:
        phrases = pa.repeat(_NOTHING, len(nodes))
        for keys in reversed(levels):
            nodes, word_ranks = np.divmod(keys[nodes], len(vocabulary))
            phrases = pc.binary_join_element_wise(
                vocabulary.take(word_ranks), phrases, _NOTHING
            )
        return pa.table(
            {
                "lang": languages.dictionary.take(nodes),
                "phrase": pc.ascii_rtrim(phrases.cast(pa.string()), " "),
                "n_words": np.full(len(nodes), len(levels), np.int32),
                "count": totals,
            }
        )

    parent_positions, nodes = offsets[:-1], languages.indices.to_numpy().astype(
        np.int64
    )
    words_per_run = np.add.reduceat(
        counts * (depths == 0), parent_positions, dtype=np.int64
    )
    tables = [decode_phrases(*_merged(nodes, words_per_run)[:2])]
    for depth in range(depths.max() + 1):
        positions = np.flatnonzero(depths == depth)
        parents = np.repeat(
            nodes,
            np.diff(
                np.searchsorted(positions, parent_positions), append=len(positions)
            ),
        )
        keys, totals, nodes = _merged(
            parents * len(vocabulary) + ranks[positions], counts[positions]
        )
        parent_positions = positions
        frequent_nodes = np.flatnonzero(totals >= max(min_count, 1))
        levels.append(keys)
        tables.append(decode_phrases(frequent_nodes, totals[frequent_nodes]))
    return pa.concat_tables(tables)


def build_sorted_runs(
    docs: DataFrame, max_words: int = 3, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Return the sorted runs spilled by each task, keyed by `partition`.

    `docs` is eagerly sized and sampled to fit the partitioner before counting.
    """
    if not 1 <= max_words <= 5:
        raise ValueError("a phrase may have from one to five words")
    texts = docs.select(
        coalesce(make_valid_utf8("lang"), lit(UNDETERMINED)).alias("lang"),
        concat(sanitize_text("text"), lit("\n")).alias("text"),
    )
    partitioner = _fit_partitioner(texts, max_words, limits)
    spill_runs = partial(
        _spill_sorted_runs, max_words=max_words, partitions=partitioner, limits=limits
    )
    return texts.mapInArrow(spill_runs, _RUNS_SCHEMA)


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return (lang, phrase, n_words, count) for phrases seen `min_count`+ times in a language.

    A-Z are lowercased, words are split on spaces and tabs, and phrases never span a line break or
    any of `.,;:!?`. Overlapping occurrences and duplicate rows are all counted. The output also
    includes rows for the empty phrase, whose counts sum to the language's total word count.

    A null `lang` is treated as 'und' and null text as empty; input with no words produces no rows.
    Only `text` and `lang` are read. Very long texts are processed in windows, so memory usage stays
    close to the size of the text.
    """

    def merge_runs(runs: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return _merge_partition(runs, min_count)

    # Assign partitions to tasks round-robin; hashing so few keys would cause heavy skew.
    num_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = build_sorted_runs(docs, max_words, limits).repartitionById(
        num_tasks, "partition"
    )
    return runs.groupBy("partition").applyInArrow(merge_runs, _COUNTS_SCHEMA)
