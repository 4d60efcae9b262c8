import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import DeficitRoundRobin, pack_sequences
from tallyhouse.llm.queries import packed_pieces
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import stored_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    plain_ids,
    generate_text,
    with_clashing_columns,
)


def reference_round_robin(
    sizes: list[int], quanta: list[float], grain: int
) -> list[int]:
    """Return the queue index of each output token using textbook deficit round robin."""
    remaining = list(sizes)
    deficits = [0.0] * len(sizes)
    order = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= grain:
                order += [queue] * min(grain, remaining[queue])
                remaining[queue] -= min(grain, remaining[queue])
                deficits[queue] -= grain
    return order


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 80)), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_schedule_can_resume_from_any_position(queues, grain):
    sizes = [size for size, _ in queues]
    quanta = [eighths / 8 for _, eighths in queues]
    order = np.array(reference_round_robin(sizes, quanta, grain))
    schedule = DeficitRoundRobin(np.array(sizes), np.array(quanta), grain)
    positions = np.arange(len(order))
    consumed = schedule.taken(np.arange(len(order) + 2))
    for position, counts in enumerate(consumed):
        assert (
            counts.tolist()
            == np.bincount(order[:position], minlength=len(sizes)).tolist()
        )
    assert (
        schedule.position(order, consumed[positions, order]).tolist()
        == positions.tolist()
    )


def unpack_documents(sequences: list, window_size: int) -> list[tuple]:
    """Return (doc_id, token_ids) for each document, asserting that the windows have no gaps."""
    sequences = sorted(sequences)
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    partial_docs = defaultdict(list)
    complete_docs = []
    for sequence in sequences:
        end_offset = 0
        for piece in sequence.pieces:
            token_ids = partial_docs[piece.doc_id, piece.source]
            assert (piece.offset, piece.start) == (
                end_offset,
                len(token_ids),
            ) and piece.length > 0
            end_offset += piece.length
            token_ids += sequence.input_ids[piece.offset : end_offset]
            if len(token_ids) == piece.doc_tokens:
                complete_docs.append((piece.doc_id, tuple(token_ids)))
                del partial_docs[piece.doc_id, piece.source]
        assert len(sequence.input_ids) == window_size and not any(
            sequence.input_ids[end_offset:]
        )
        assert end_offset == window_size or sequence is sequences[-1]
    assert not partial_docs
    return complete_docs


def tokens_by_source(sequence) -> Counter:
    return sum(
        (Counter({piece.source: piece.length}) for piece in sequence.pieces), Counter()
    )


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_edge_case_rows_round_trip(spark, settings, broadcast_limit):
    settings(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(7, generate_text(7, 20_000), "aa", "books"), (None, "no id", "aa", "")]
    rows += [(8, generate_text(8), "aa", "web")] * 2
    rows += [(n, "rare", "aa", f"host {n}") for n in range(10, 60)]
    docs = with_clashing_columns(documents(spark, rows)).repartition(3)
    unpacked = unpack_documents(
        pack_sequences(docs, window=64, block_windows=16).collect(), 64
    )
    assert Counter(unpacked) == Counter(
        (row[0], (*plain_ids(row[1]), 0)) for row in rows
    )


@pytest.mark.parametrize("grain", [1, 16])
def test_windows_match_target_mix_across_blocks_until_a_source_is_exhausted(
    spark, grain
):
    targets = {"a": 0.555, "b": 0.44, "c": 0.005}
    rows = [(n, generate_text(n), "aa", "abc"[n % 3]) for n in range(90)]
    docs = documents(spark, rows).repartition(4)
    sequences = sorted(
        pack_sequences(
            docs, targets, window=100, grain=grain, block_windows=7
        ).collect()
    )
    assert len(unpack_documents(sequences, 100)) == len(rows)

    source_a_tokens = sum(
        len(plain_ids(text)) + 1 for _, text, _, source in rows if source == "a"
    )
    windows_before_exhaustion = int(source_a_tokens / 55.5) - 1
    cumulative_counts = Counter()
    assert windows_before_exhaustion > 50
    for window_count, sequence in enumerate(sequences[:windows_before_exhaustion], 1):
        cumulative_counts += tokens_by_source(sequence)
        for source, share in targets.items():
            assert (
                abs(cumulative_counts[source] - 100 * window_count * share) <= 2 * grain
            )
    assert set(tokens_by_source(sequences[-1])) == {"c"}


def test_window_mix_defaults_to_corpus_proportions(spark):
    rows = [(n, generate_text(n), "aa", "aab"[n // 20]) for n in range(60)]
    sequences = pack_sequences(documents(spark, rows), window=128, grain=1)
    counts = list(map(tokens_by_source, sorted(sequences.collect())))
    total = sum(counts, Counter())
    assert all(
        abs(count["b"] - 128 * total["b"] / total.total()) < 2 for count in counts[:-1]
    )


@pytest.mark.parametrize("sources", [1000, 1100])
def test_many_sources_stay_balanced_without_fragmentation(spark, monkeypatch, sources):
    monkeypatch.setattr("tallyhouse.llm.packing._SORTED_TOKENS", 50_000)
    rows = [
        (n, "a" + " a" * 318, "aa", f"host {n % sources}") for n in range(2 * sources)
    ]
    sequences = sorted(pack_sequences(documents(spark, rows).repartition(3)).collect())
    assert len(unpack_documents(sequences, 1024)) == len(rows)
    assert {piece.length for sequence in sequences for piece in sequence.pieces} == {64}
    cumulative_counts = Counter(dict.fromkeys((row[-1] for row in rows), 0))
    for sequence in sequences[:-1]:
        cumulative_counts.update(source_counts := tokens_by_source(sequence))
        assert (
            len(source_counts) == 16
            and max(cumulative_counts.values()) - min(cumulative_counts.values()) <= 64
        )


def test_source_without_target_is_packed_last(spark):
    rows = [
        (1, generate_text(1), "aa", "unnamed"),
        (2, generate_text(2), "aa", "wanted"),
    ]
    sequences = pack_sequences(
        documents(spark, rows), {"wanted": 1, "gone": 1}, window=32
    )
    unpacked = unpack_documents(sequences.collect(), 32)
    assert [doc_id for doc_id, _ in unpacked] == [2, 1]


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(documents(spark, [])).collect() == []


def test_manifest_covers_each_token_exactly_once(spark, small_data_dir):
    docs = stored_rows(small_data_dir, "documents")
    tokens_by_doc = {doc["doc_id"]: [*plain_ids(doc["text"]), 0] for doc in docs}
    covered = Counter()
    for piece in sorted(packed_pieces(spark, small_data_dir).collect()):
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.start, piece.doc_tokens) == (
            covered[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())
        covered[piece.doc_id] += piece.length
    assert covered == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
