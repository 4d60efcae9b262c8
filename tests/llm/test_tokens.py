import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import split_at_spaces, chunk_by_bytes
from tallyhouse.llm.tokens import Encoder, broadcast_vocabulary, token_count
from tests.helpers import evaluate
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    plain_ids,
    generate_text,
    tokenizer,
    vocabulary_file,
)

FRAGMENTS = [*" \n\t.,'!aZ9éßÿ×÷ждž*€\u00a0\u2003\u0085\u3000\x1f\x7f"]
FRAGMENTS += ["'s", "the", "\n\n", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(vocabulary_file().read_text())


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_distinct_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))
    assert [encoder.decode(np.array(plain_ids(text), int)) for text in texts] == texts


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocab_name = "word_bpe_49k.json"
    texts = [generate_text(1), "", generate_text(1), "It's A  B."]
    expected = [
        tokenizer(vocab_name).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        encode_texts(Encoder(vocabulary_file(vocab_name).read_text()), texts)
        == expected
    )


def test_special_tokens_can_be_encoded_as_plain_text():
    (token_ids,) = encode_texts(
        Encoder(vocabulary_file().read_text(), True), ["<|endoftext|>"]
    )
    assert len(token_ids) > 1 and tokenizer().decode(token_ids) == "<|endoftext|>"


def test_chunk_by_bytes_never_splits_a_text():
    texts = pa.array(["ab", "", "c", "too long", "d"])
    chunks = [chunk.to_pylist() for chunk in chunk_by_bytes(texts, 3)]
    assert chunks == [["ab", "", "c"], ["too long"], ["d"]]


def test_splits_long_texts_at_word_boundaries():
    pieces, start_indices = split_at_spaces(
        pa.array(["", "ab cd\né f", "unbroken", "", "a b"]), 4
    )
    assert pieces.to_pylist() == ["", "ab cd", "\né", " f", "unbroken", "", "a b"]
    assert start_indices.tolist() == [0, 1, 4, 5, 6]


def test_token_counts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 5000)]
    counts = evaluate(
        spark, token_count("x", broadcast_vocabulary(spark)), "string", texts
    )
    assert counts == [len(plain_ids(text)) for text in texts]
