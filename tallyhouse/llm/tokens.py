"""Encode text as token IDs using a `tokenizers` vocabulary file."""

import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from tallyhouse.llm.arrays import (
    to_list_array,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    chunk_by_bytes,
)
from tallyhouse.llm.frames import sanitize_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Encoding uses about ten times the text size in memory.
CHUNK_BYTES = 6 * 1024 * 1024
# The tokenizer uses a few hundred times its input size in memory.
_BYTES_PER_CALL = 16 * 1024
_MAX_CACHE_BYTES = 32 * 1024 * 1024

# Whether a UTF-8 character with this leading byte is guaranteed not to be whitespace.
_IS_VISIBLE = np.ones(256, bool)
_IS_VISIBLE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False
_PUNCTUATION = '.,;:!?"#$%&*)'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))

# A word the pre-tokenizer never splits: Latin or Cyrillic letters with an optional leading space.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-žЀ-џ]+$"
# Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256 up.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
BYTE_TO_CODE_POINT = np.where(
    _IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors, defaulting to the one in `$TOKENIZER_DIR`."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocab_path.read_text(encoding="utf-8"))


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer splits regardless of context.

    Boundaries fall before a word's leading space, after a single newline, and between a Latin-1
    letter and a punctuation mark.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    is_boundary[offsets] = True
    word_follows = _IS_VISIBLE[next_byte] & ~is_boundary[2:-1]
    is_boundary[1:-2] |= (curr_byte == ord(" ")) & word_follows
    is_boundary[2:-1] |= (
        (curr_byte == ord("\n")) & ((prev_byte - ord("!")) < 94) & word_follows
    )
    is_letter = (((curr_byte | 0x20) - ord("a")) < 26) | (prev_byte == 0xC3) & (
        (curr_byte | 0x20) != 0xB7
    )
    is_boundary[2:-1] |= is_letter & _IS_PUNCTUATION[next_byte]
    return np.flatnonzero(is_boundary)


def touches_words(added: AddedToken) -> bool:
    """Return whether an added token could match inside a plain word or span a word boundary."""
    spans_boundary = not {*added.content}.isdisjoint(f"{_PUNCTUATION} \n")
    depends_on_context = added.lstrip or added.rstrip or added.single_word
    return spans_boundary or depends_on_context or added.content.isalpha()


class Encoder:
    """Batch encoder that produces the same token IDs as tokenizing each full text.

    A byte-level tokenizer never merges across words, so IDs are cached per word and only cache
    misses are tokenized. Other tokenizers receive the full texts. With `plain_specials`, special
    token strings are encoded as ordinary text.
    """

    def __init__(self, vocabulary: str, plain_specials: bool = False):
        # Spark runs one task per core, so the tokenizer must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = plain_specials
        self.id_type = np.dtype("<u2" if tokenizer.get_vocab_size() <= 2**16 else "<u4")
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                map(touches_words, tokenizer.get_added_tokens_decoder().values())
            )
        )
        self._id_lists = pa.list_(pa.from_numpy_dtype(self.id_type))
        self._words, self._word_ids = pa.array([], pa.large_string()), pa.array(
            [], self._id_lists
        )

    @classmethod
    def of(cls, vocabulary: Broadcast, plain_specials: bool = False) -> Self:
        """Return the worker's encoder, cached across tasks for the lifetime of the broadcast."""
        cache = vars(vocabulary).setdefault("encoders", {})
        if plain_specials not in cache:
            cache[plain_specials] = cls(vocabulary.value, plain_specials)
        return cache[plain_specials]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets. `texts` must not contain nulls."""
        data, offsets = flatten_bytes(texts)
        if not len(data):
            return np.empty(0, self.id_type), offsets
        if not self._by_word:
            ids = pa.concat_arrays(
                [self._each(chunk) for chunk in chunk_by_bytes(texts, _BYTES_PER_CALL)]
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        boundaries = find_word_boundaries(data, offsets)
        words = (
            unflatten_bytes(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids = self._recalled(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return ids.values.to_numpy(), id_offsets.astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        if not self._by_word:
            return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return (
            flatten_bytes(self._token_bytes.take(ids))[0]
            .tobytes()
            .decode(errors="replace")
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        byte_decoder = dict(zip(BYTE_TO_CODE_POINT.tolist(), range(256)))
        base_vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        id_to_bytes = {
            id: token.translate(byte_decoder).encode("latin-1")
            for token, id in base_vocab.items()
        }
        id_to_bytes |= {
            id: token.content.encode() for id, token in added_tokens.items()
        }
        return pa.array(
            [id_to_bytes.get(id, b"") for id in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    def _each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._id_lists)

    def _merged(self, plain_words: pa.Array) -> pa.ListArray:
        """Encode plain words by applying the BPE merges directly, at a third of `_each`'s cost."""
        data, offsets = flatten_bytes(plain_words)
        byte_level_text = BYTE_TO_CODE_POINT[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        word_tokens = [
            tokenize(byte_level_text[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        ids = np.array(
            [token.id for tokens in word_tokens for token in tokens], self.id_type
        )
        return to_list_array(ids, sizes_to_offsets([*map(len, word_tokens)]))

    def _recalled(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct words, encoding only cache misses.

        The cache keeps the first words seen, which tend to be the most frequent.
        """
        hit_positions = pc.index_in(self._words, distinct_words)
        indices = np.full(len(distinct_words), -1)
        indices[hit_positions.drop_null().to_numpy()] = np.flatnonzero(
            hit_positions.is_valid()
        )
        misses = np.flatnonzero(indices < 0)
        is_plain = np.array(
            pc.match_substring_regex(distinct_words.take(misses), _PLAIN_WORD), bool
        )
        words, ids = [self._words], [self._word_ids]
        for subset, encode in (
            (misses[is_plain], self._merged),
            (misses[~is_plain], self._each),
        ):
            indices[subset] = sum(map(len, words)) + np.arange(len(subset))
            words.append(distinct_words.take(subset))
            ids += map(encode, chunk_by_bytes(words[-1], _BYTES_PER_CALL))
        ids = pa.concat_arrays(ids)
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._word_ids = pa.concat_arrays(words), ids
        return ids.take(indices)


def token_count(text: Column | str, vocabulary: Broadcast) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null."""

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        encoded = map(Encoder.of(vocabulary).encode, chunk_by_bytes(texts, CHUNK_BYTES))
        return pa.array(np.concatenate([np.diff(offsets) for _, offsets in encoded]))

    return count_tokens(sanitize_text(text))
