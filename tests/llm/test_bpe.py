"""Test the backtracking encoder and offset table against naive BPE and the tokenizers library."""

import json
import random
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import (
    BacktrackingEncoder,
    MergeTables,
    OffsetTable,
    decode_documents,
    encode_documents,
)
from tallyhouse.llm.tokens import broadcast_vocabulary
from tests.helpers import assert_rows, frame, explain_plan, stored_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    tokenizer,
    vocabulary_file,
    with_clashing_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r.,!;'<>=/0aAzéÉßİΣ\u0301\u0338\u00a0\u0085\u2003\u3000\x1c\x00한😀",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "the",
        "  ",
        "12",
    ],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@cache
def codec(name: str) -> tuple[BacktrackingEncoder, OffsetTable]:
    vocabulary = vocabulary_file(name).read_text(encoding="utf-8")
    return BacktrackingEncoder(vocabulary), OffsetTable(json.loads(vocabulary))


def reference_round_trip(text: str | None, name: str = WORDS) -> tuple[list[int], str]:
    ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer(name).decode(ids, skip_special_tokens=False)


def assert_matches_reference(texts: list[str], name: str) -> None:
    encoder, offset_table = codec(name)
    ids = encoder.encode(pa.array(texts, pa.string()))
    decoded = [text.decode() for text in offset_table.decode(ids).to_pylist()]
    assert [*zip(ids.to_pylist(), decoded)] == [
        reference_round_trip(text, name) for text in texts
    ]


def apply_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = [*word]
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_backtracking_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    tables = MergeTables(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for word in (
        "".join(w) for size in range(1, 10) for w in product("ab", repeat=size)
    ):
        assert [tokens[token_id] for token_id in tables.encode(word)] == apply_merges(
            word, merges
        )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    assert_matches_reference(texts, name)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_very_long_words(name):
    letters = "".join(random.Random(0).choices("etaoinshr", k=200_000))
    assert_matches_reference(
        [letters, "a" * 100_001, "!" * 50_000, "ha" * 30_000, " " * 70_000], name
    )


def test_encoding_edge_case_rows_preserves_passthrough_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "No id"), (7, "Twice"), (7, "Twice")]
    rows.append((8, generate_text(1, 300_000)))
    docs_df = with_clashing_columns(documents(spark, rows))
    vocabulary = broadcast_vocabulary(spark, vocabulary_file(WORDS))
    encoded_df = encode_documents(
        docs_df, vocabulary, ["doc_id", "a.b", "ids"], decode=True
    )
    assert encoded_df.columns == ["doc_id", "a.b", "ids", "decoded"]
    assert "Exchange" not in explain_plan(encoded_df)
    expected = [(doc_id, "a.b", *reference_round_trip(text)) for doc_id, text in rows]
    assert [tuple(row) for row in encoded_df.collect()] == expected
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_byte_level_round_trip_is_lossless(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(2, language="cc"), "a<|endoftext|> b"]
        )
    ]
    vocabulary = broadcast_vocabulary(spark, vocabulary_file(BYTES))
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), vocabulary), vocabulary
    )
    assert_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_decode_skips_null_and_unknown_ids(spark):
    ids, _ = reference_round_trip("Crème brûlée")
    id_lists = [None, [], [-1, None, 10**6], [10**6, *ids, None]]
    df = frame(spark, "doc_id long, ids array<long>", enumerate(id_lists))
    vocabulary = broadcast_vocabulary(spark, vocabulary_file(WORDS))
    for readable, text in (
        (True, "crème brûlée "),
        (False, reference_round_trip("Crème brûlée")[1]),
    ):
        decoded_df = decode_documents(df, vocabulary, readable=readable)
        assert_rows(decoded_df, [(0, ""), (1, ""), (2, ""), (3, text)])


def test_rejects_unsupported_tokenizer_config(spark):
    spec = json.loads(vocabulary_file(WORDS).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        encode_documents(
            documents(spark, []), spark.sparkContext.broadcast(json.dumps(spec))
        )


def test_query_matches_reference_tokenizer(spark, data_dir):
    expected = []
    for row in stored_rows(data_dir, "documents"):
        ids, decoded = reference_round_trip(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, data_dir), expected)
