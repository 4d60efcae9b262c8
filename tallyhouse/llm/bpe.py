"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is compatible,
meaning that encoding their concatenation yields the same two tokens. The encoder therefore never
applies merges. At each position it takes the longest Aho-Corasick match that is compatible with the
previous token, and backtracks if there is none. Dead-end positions are never retried, which keeps
the running time linear in the word length.

A vocabulary is a byte-level `tokenizers` file. That library is used only for normalization and
pre-tokenization, as configured in the file, so that its Unicode tables apply.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from math import inf
from typing import Any, Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyhouse.functions.sql import quoted
from tallyhouse.llm.arrays import (
    IncrementalIndexer,
    to_list_array,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    chunk_by_bytes,
)
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.tokens import (
    BYTE_TO_CODE_POINT,
    touches_words,
    find_word_boundaries,
)

_CHUNK_BYTES = 2 * 1024 * 1024
_DECODE_BATCH_IDS = 2**17
_MAX_CACHE_BYTES = 24 * 1024 * 1024
_MAX_CACHED_PAIRS = 2**19

_BYTE_ALPHABET = [chr(code_point) for code_point in BYTE_TO_CODE_POINT]
# Code point offset that marks a character as the last one in a word.
_END_OF_WORD = 0x200

# Pipelines that process each word independently of its context, identified by their step settings.
_SPACE_PRESERVING_STEPS = [("ByteLevel", True, False)]
_SPACE_DROPPING_STEPS = [
    ("NFC",),
    ("Replace", {"Regex": r"\s+"}, " "),
    ("Lowercase",),
    (
        "Split",
        {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
        "Removed",
        True,
    ),
    ("ByteLevel", False, False),
]
_STEP_CONFIG_KEYS = (
    "type",
    "pattern",
    "content",
    "behavior",
    "invert",
    "use_regex",
    "add_prefix_space",
)


def _get_preprocessing_steps(spec: dict[str, Any]) -> list[tuple]:
    """Return the settings of each normalizer and pre-tokenizer step."""
    stages = [
        (spec[name], f"{name.replace('_', '')}s")
        for name in ("normalizer", "pre_tokenizer")
    ]
    steps = [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    return [
        tuple(step[key] for key in _STEP_CONFIG_KEYS if key in step) for step in steps
    ]


def _validate_tokenizer_spec(spec: dict[str, Any]) -> None:
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if "merges" not in spec["model"] or any(map(spec["model"].get, unsupported)):
        raise ValueError(
            f"the vocabulary must be one of merges, without {', '.join(unsupported)}"
        )
    if "ByteLevel" not in [step[0] for step in _get_preprocessing_steps(spec)]:
        raise ValueError("the vocabulary must be byte-level")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("the vocabulary's decoder must be byte-level or absent")
    for token in spec["added_tokens"]:
        is_normalized = token["normalized"] and spec["normalizer"]
        if is_normalized or token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(
                f"the added token {token['content']} must be matched as it is written"
            )


class MergeTables:
    """Lookup tables for encoding individual words. Tokens are indexed in merge order.

    The pair compatibility table is quadratic in the vocabulary size, so it is populated lazily.
    """

    def __init__(
        self, ids: dict[str, int], merges: Sequence[Sequence[str]], suffix: str = ""
    ):
        patterns = {char: char for char in _BYTE_ALPHABET if char in ids}
        if suffix:
            patterns |= {
                char + suffix: chr(ord(char) + _END_OF_WORD) for char in patterns
            }
        self._marks_ends = bool(suffix)
        self._letters = len(patterns)
        self._halves: list[tuple[int, int] | None] = [None] * len(patterns)
        self._made_of: dict[tuple[int, int], int] = {}
        ranks = {name: token for token, name in enumerate(patterns)}
        for left, right in merges:
            pair, token = (ranks.get(left), ranks.get(right)), len(ranks)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if None not in pair and self._stay_apart(*pair):
                self._halves.append(pair)
                self._made_of[pair] = ranks[left + right] = token
                patterns[left + right] = patterns[left] + patterns[right]

        self._ids = [ids[name] for name in ranks]
        self._sizes = [*map(len, patterns.values())]
        tokens = {pattern: token for token, pattern in enumerate(patterns.values())}
        self._automaton = ahocorasick.Automaton()
        self._shorter = []
        for pattern, token in tokens.items():
            self._automaton.add_word(pattern, (len(pattern) - 1, token))
            prefixes = (pattern[:end] for end in range(len(pattern) - 1, 0, -1))
            self._shorter.append(
                next((tokens[p] for p in prefixes if p in tokens), None)
            )
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge crosses their boundary.

        Undo the merges on either side of the boundary, latest first. Each newly exposed pair must
        not have a merge that takes priority over the one just undone. Ties go to the leftmost
        merge.
        """
        rank_limit = inf
        while self._made_of.get((left, right), inf) >= rank_limit:
            if max(left, right) < self._letters:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word written in the vocabulary's byte-level alphabet."""
        if self._marks_ends:
            word = word[:-1] + chr(ord(word[-1]) + _END_OF_WORD)
        longest_match: list[int | None] = [None] * (len(word) + 1)
        for end, (end_offset, token) in self._automaton.iter(word):
            longest_match[end - end_offset] = token
        sizes = self._sizes
        next_prefix = self._shorter
        pair_cache = self._compatible
        tokens, dead_ends = [], bytearray(len(word) + 1)
        pos, token = 0, longest_match[0]
        while pos < len(word):
            if token is None:
                dead_ends[pos] = True
                pos -= sizes[tokens[-1]]
                token = next_prefix[tokens.pop()]
                continue
            is_valid = not dead_ends[pos + sizes[token]]
            if (
                is_valid
                and tokens
                and (is_valid := pair_cache.get(pair := tokens[-1] << 32 | token))
                is None
            ):
                if len(pair_cache) >= _MAX_CACHED_PAIRS:
                    pair_cache.clear()
                is_valid = pair_cache[pair] = self._stay_apart(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                pos += sizes[token]
                token = longest_match[pos]
            else:
                token = next_prefix[token]
        return [self._ids[token] for token in tokens]


class OffsetTable:
    """Decoding table holding the concatenated bytes of all tokens and each id's start offset.

    If the file has no decoder, ids decode to space-separated token names, matching the `tokenizers`
    library. Set `readable` to get the underlying text instead, with a space after each word.
    Out-of-vocabulary ids are skipped.
    """

    def __init__(self, spec: dict[str, Any], readable: bool = False):
        suffix = spec["model"].get("end_of_word_suffix")
        self._between = b"" if readable or spec["decoder"] else b" "
        code_point_to_byte = dict(zip(BYTE_TO_CODE_POINT.tolist(), range(256)))

        def decode_token(name: str) -> bytes:
            if self._between:
                return name.encode()
            text = (
                name.removesuffix(suffix) + " "
                if suffix and name.endswith(suffix)
                else name
            )
            return text.translate(code_point_to_byte).encode("latin-1")

        bytes_by_id = {
            token_id: decode_token(name)
            for name, token_id in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._unknown = max(bytes_by_id) + 1
        tokens = [
            self._between + bytes_by_id[i] if i in bytes_by_id else b""
            for i in range(self._unknown + 1)
        ]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = sizes_to_offsets([*map(len, tokens)]).astype(np.int32)

    def decode(self, rows: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Null lists decode to empty bytes."""
        row_offsets = sizes_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        ids = rows.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        starts = self._offsets[ids]
        ends = self._offsets[ids + 1]
        # Omit the separator before the first token of each row.
        non_empty = np.flatnonzero(ends > starts)
        first_in_row = np.unique(np.searchsorted(non_empty, row_offsets))[:-1]
        starts[non_empty[first_in_row]] += len(self._between)
        output_offsets = sizes_to_offsets(ends - starts)
        output = np.empty(output_offsets[-1], np.uint8)
        for batch_start in range(0, len(ids), _DECODE_BATCH_IDS):
            batch = slice(batch_start, min(batch_start + _DECODE_BATCH_IDS, len(ids)))
            low = output_offsets[batch.start]
            high = output_offsets[batch.stop]
            shifts = np.repeat(
                starts[batch] - output_offsets[batch], ends[batch] - starts[batch]
            )
            output[low:high] = self._bytes[shifts + np.arange(low, high)]
        return unflatten_bytes(output, output_offsets[row_offsets]).cast(pa.binary())


class BacktrackingEncoder:
    """Batch text encoder that caches the token ids of previously seen words."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        tokenizer = Tokenizer.from_str(vocabulary)
        model = spec["model"]
        added_tokens = tokenizer.get_added_tokens_decoder()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTables(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._normalized = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._by_word = _get_preprocessing_steps(spec) in (
            _SPACE_PRESERVING_STEPS,
            _SPACE_DROPPING_STEPS,
        ) and not any(map(touches_words, added_tokens.values()))
        self._forget()

    @classmethod
    def of(cls, vocabulary: Broadcast) -> Self:
        """Return the worker's encoder, cached across tasks for the lifetime of the broadcast."""
        if "backtracking" not in vars(vocabulary):
            vocabulary.backtracking = cls(vocabulary.value)
        return vocabulary.backtracking

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        if self._known.values.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, offsets = flatten_bytes(texts)
        boundaries = (
            find_word_boundaries(data, offsets) if self._by_word else np.unique(offsets)
        )
        cache_indices = self._known.numbers_of(unflatten_bytes(data, boundaries))
        uncached = (
            self._known.values[len(self._known_ids) :]
            .cast(pa.large_string())
            .to_pylist()
        )
        encoded = pa.array(
            map(self._encode_text, uncached), self._known_ids.type, size=len(uncached)
        )
        self._known_ids = pa.concat_arrays([self._known_ids, encoded])
        ids = self._known_ids.take(cache_indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
            else:
                for word, _ in self._words(self._normalized(segment)):
                    ids += self._merges.encode(word)
        return ids

    def _forget(self) -> None:
        self._known = IncrementalIndexer(pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))


def _map_arrow_batches(df: DataFrame, func: Callable, result_ddl: str) -> DataFrame:
    """Apply `func` to (kept, input) batches and flatten the `kept` struct alongside the results."""
    result_schema = StructType.fromDDL(result_ddl)
    result_df = df.mapInArrow(func, StructType([df.schema["kept"], *result_schema]))
    passthrough_cols = [
        name
        for name in df.schema["kept"].dataType.names
        if name.lower() not in result_schema.names
    ]
    result_df = result_df.select(
        *[col("kept")[name].alias(name) for name in passthrough_cols],
        *result_schema.names,
    )
    decoded_text = make_valid_utf8(col("decoded").cast("string"))
    return (
        result_df.withColumn("decoded", decoded_text)
        if "decoded" in result_schema.names
        else result_df
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: Broadcast,
    keep_cols: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Encode each row's full `text` and return `keep_cols` plus the token `ids`, without a shuffle.

    Special tokens are not inserted, but any that appear in a text are encoded to their ids. If
    `decode` is set, the same pass also adds `decoded`, as `decode_documents` would. `vocabulary`
    comes from `broadcast_vocabulary`.

    Null and empty texts produce no ids. Duplicate rows are preserved, empty input returns no rows,
    and a result column replaces a passthrough column of the same name. A very long text needs about
    20 times its size in memory.
    """
    spec = json.loads(vocabulary.value)
    _validate_tokenizer_spec(spec)
    decoder = OffsetTable(spec) if decode else None

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch["kept"]
            for texts in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
                ids = BacktrackingEncoder.of(vocabulary).encode(texts)
                decoded = {"decoded": decoder.decode(ids)} if decoder else {}
                yield pa.record_batch(
                    {"kept": passthrough[: len(texts)], "ids": ids, **decoded}
                )
                passthrough = passthrough[len(texts) :]

    input_df = docs.select(
        struct(*map(quoted, keep_cols)).alias("kept"),
        sanitize_text("text").alias("text"),
    )
    return _map_arrow_batches(
        input_df,
        encode_batches,
        "ids array<int>" + (", decoded binary" if decode else ""),
    )


def decode_documents(
    df: DataFrame,
    vocabulary: Broadcast,
    keep_cols: Sequence[str] = ("doc_id",),
    readable: bool = False,
) -> DataFrame:
    """Decode each row's `ids` and return `keep_cols` plus the `decoded` text; see `OffsetTable`.

    Null lists decode to empty strings, null or unknown ids are skipped, and invalid UTF-8 is
    replaced. Rows and columns are otherwise handled as in `encode_documents`.
    """
    spec = json.loads(vocabulary.value)
    _validate_tokenizer_spec(spec)
    decoder = OffsetTable(spec, readable)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"kept": batch["kept"], "decoded": decoder.decode(batch["ids"])}
            )

    input_df = df.select(struct(*map(quoted, keep_cols)).alias("kept"), "ids")
    return _map_arrow_batches(input_df, decode_batches, "decoded binary")
